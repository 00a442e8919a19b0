"""Utilities for writing output tables and persisting intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import warnings
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, cycle

from pyspark.sql import DataFrame, SparkSession

from cohortforge.errors import MissingInputError, MissingSharedDirectoryError
from cohortforge.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"
# Writer options for large tables of mostly IDs, which the default codec compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}
# Target rows per task and output file for narrow tables (a few numeric columns).
NARROW_ROWS_PER_FILE = 1_000_000

Store = Callable[[DataFrame], DataFrame]


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write a DataFrame to the Parquet table ``folder/name`` and return a DataFrame that reads it back.

    Any existing or partially written version is overwritten, so rerunning a job never duplicates
    rows. Nothing else in ``folder`` is modified.
    """
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def compact_times(spark: SparkSession) -> Iterator[None]:
    """Temporarily write 8-byte timestamps instead of Spark's 12-byte INT96, unless a type is already configured."""
    if spark.conf.get(TIMESTAMP_TYPE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.unset(TIMESTAMP_TYPE_SETTING)


def read_completed_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table that has a ``_SUCCESS`` marker. Pass ``schema`` for a partitioned table, in case it is empty."""
    if not files.exists(spark, f"{folder}/{name}/_SUCCESS"):
        raise MissingInputError(
            f"The stored table {name} is missing from {folder}, or was not written to the end."
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{folder}/{name}"
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table so that several jobs can reuse it without recomputation.

    Downstream reads benefit from column pruning, and the planner gets accurate size statistics.
    """
    return write_table(
        rows, make_scratch_folder(rows.sparkSession, "table"), "rows", **options
    )


@contextmanager
def scratch_tables(spark: SparkSession, keep: int | None = None) -> Iterator[Store]:
    """Yield a function like `materialize` whose intermediate tables are deleted when the context exits.

    Iterative algorithms can set ``keep`` to retain only that many recent tables and overwrite older ones.
    """
    step_ids = count() if keep is None else cycle(range(keep))
    with files.temporary_folder(
        spark, _get_shared_folder(spark), "cohortforge-steps"
    ) as folder:
        yield lambda rows: write_table(rows, folder, f"step-{next(step_ids)}")


def make_narrow_table_store(store: Store, expected_rows: int) -> Store:
    """Wrap a store to coalesce narrow tables to one file per core, or more if they are large.

    Shuffle partitions are sized for a job's widest rows. For a narrow table, one file per partition
    would produce small files whose overhead dominates the write and every later read.
    """

    def coalesce_and_store(rows: DataFrame) -> DataFrame:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return store(
            rows.coalesce(max(num_cores, expected_rows // NARROW_ROWS_PER_FILE + 1))
        )

    return coalesce_and_store


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame, preserving its partitioning and ordering."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            make_scratch_folder(rows.sparkSession, "checkpoints")
        )
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context; lost partitions are recomputed.

    The cache is populated eagerly so that joins inside the context are planned with accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors and is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, _get_shared_folder(spark), f"cohortforge-{purpose}"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    is_local_mode = spark_context.master.partition("[")[0] == "local"
    if folder:
        if folder.startswith("file:") and not is_local_mode:
            warnings.warn(
                f"{folder} must be the same mounted folder on every machine.",
                stacklevel=1,
            )
        return folder
    if is_local_mode:
        return f"file:{tempfile.gettempdir()}"
    raise MissingSharedDirectoryError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )
