"""Parquet tables written incrementally in numbered batches, for deliveries and streaming sinks.

Each batch is written to its own directory and is committed only once its marker file exists. An
interrupted write is therefore invisible to readers and safe to retry, and a committed batch is
never rewritten. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, pmod, when, xxhash64, zeroifnull

from cohortforge.errors import BatchOrderError
from cohortforge.operators.joins import flag_probable_matches
from cohortforge.sources import files
from cohortforge.sources.storage import COMPRESSION_OPTIONS, Store, cached, write_table
from cohortforge.sources.tables import create_small_df

BATCHES_PER_SNAPSHOT = 16
# Bucket count for new tables. Defaults to one per core and cannot change after a table is created.
BUCKETS_SETTING = "spark.cohortforge.table.buckets"
# Keys hash to slots, which map to buckets. Filters on up to MAX_NAMED_SLOTS slots are pushed down to Parquet.
SLOTS, MAX_NAMED_SLOTS = 2**20, 1_000
# Marks tables bucketed with Spark's shuffle hash (Murmur3). Legacy tables keep their original hash.
SHUFFLE_HASH_SUFFIX = ".murmur3"
# Target rows per task for in-memory grouping and sorting. Row counts are estimated from a 1-in-KEYS_PER_DRAW sample.
ROWS_PER_TASK, KEYS_PER_DRAW = 500_000, 1_000

MergeFunction = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name)
            for name in files.list_folder(self.spark, f"{self.path}/_finished")
        )

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, f"{self.path}/_finished/{batch}")

    def append(self, batch: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch):
            self.replace(batch, rows)

    def replace(
        self, batch: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, overwriting any previous attempt. Only safe for batches that have no readers yet."""
        write_table(
            rows, self.path, f"batch={batch}", partition_by, **COMPRESSION_OPTIONS
        )
        files.touch(self.spark, f"{self.path}/_finished/{batch}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        return self.read_folders([f"batch={batch}" for batch in batch_ids]).drop(
            "batch"
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given partition directories, including the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


class _BucketPartition(NamedTuple):
    """The partition directory for one bucket of a change batch or snapshot."""

    kind: str
    batch: int
    bucket: int


class BucketedTable:
    """A hash-bucketed table whose lookup cost scales with the number of keys requested, not the table size.

    Each batch has one directory per bucket of the ``by`` column, sorted by a finer-grained hash, the
    slot. Lookups prune to the matching buckets, and Parquet statistics skip pages of other slots. A
    bucket is compacted into a snapshot after `BATCHES_PER_SNAPSHOT` changes, which bounds the number
    of directories a read opens. Older directories are retained until the table's owner expires them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str):
        self.spark = spark
        self.path = path
        self._by = by
        storage_schema = f"{schema}, slot int, bucket int"
        self._tables = {
            kind: AppendTable(spark, f"{path}/{kind}", storage_schema)
            for kind in ("changes", "snapshots")
        }
        self._listed: dict[tuple[str, int], list[_BucketPartition]] = {}

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, fixed when the table is first used."""
        return int(self._layout.removesuffix(SHUFFLE_HASH_SUFFIX))

    def replace(
        self,
        batch: int,
        rows: DataFrame,
        merge_fn: MergeFunction | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Write a batch, overwriting any previous attempt. Only safe for batches that have no readers yet.

        If given, ``merge_fn`` is applied first and shares its shuffle with the write, so its grouping columns
        must include ``by``. It requires ``keys``, a cheap-to-read DataFrame in which each ``by`` value occurs
        about as often as in ``rows``.
        """
        if merge_fn is None:
            self._write("changes", batch, rows)
            return
        sample_counts = (
            keys.select(self._by)
            .sample(1 / KEYS_PER_DRAW, seed=0)
            .groupBy(self._by)
            .agg(count("*").alias("_n"))
        )
        total_rows, max_key_rows = sample_counts.agg(
            *(zeroifnull(agg_fn("_n")) * KEYS_PER_DRAW for agg_fn in (F.sum, F.max))
        ).first()
        if max_key_rows > max(
            ROWS_PER_TASK, total_rows / self.spark.sparkContext.defaultParallelism
        ):
            # Aggregate in a separate shuffle to reduce a skewed key before its rows land in a single task.
            self._write("changes", batch, merge_fn(rows))
        else:
            num_partitions = self.buckets * (
                total_rows // (self.buckets * ROWS_PER_TASK) + 1
            )
            self._write(
                "changes",
                batch,
                merge_fn(rows.repartition(num_partitions, self._by)),
                is_dealt=True,
            )

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._read(self._folders("changes", batch)).drop("batch")

    def rows(
        self, batch_ids: Sequence[int], near: DataFrame | None = None
    ) -> DataFrame:
        """Read ``batch_ids``, which must list every batch up to the last one requested.

        Passing ``near`` triggers a Spark job and prunes the result to a superset of the rows matching its keys.
        """
        return self._read(
            self._parts(batch_ids), None if near is None else near.select(self._by)
        ).drop("batch")

    def compact(
        self,
        batch_ids: Sequence[int],
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Snapshot frequently changed buckets as of the latest batch. ``batch_ids`` must list all batches so far."""
        partitions = self._parts(batch_ids)
        change_counts = Counter(
            part.bucket for part in partitions if part.kind == "changes"
        )
        to_compact = [
            part
            for part in partitions
            if change_counts[part.bucket] >= BATCHES_PER_SNAPSHOT
        ]
        if to_compact:
            self._write(
                "snapshots",
                batch_ids[-1],
                merge_fn(self._read(to_compact)).drop("batch"),
            )

    @cached_property
    def _layout(self) -> str:
        if not files.list_folder(self.spark, f"{self.path}/_buckets"):
            num_buckets = (
                self.spark.conf.get(BUCKETS_SETTING, None)
                or self.spark.sparkContext.defaultParallelism
            )
            files.touch(
                self.spark,
                f"{self.path}/_buckets/{int(num_buckets)}{SHUFFLE_HASH_SUFFIX}",
            )
        return files.list_folder(self.spark, f"{self.path}/_buckets")[0]

    @cached_property
    def _slot(self) -> Column:
        if self._layout.endswith(SHUFFLE_HASH_SUFFIX):
            return pmod(F.hash(self._by), SLOTS - SLOTS % self.buckets).alias("slot")
        return pmod(xxhash64(self._by), SLOTS).cast("int").alias("slot")

    def _write(
        self, kind: str, batch: int, rows: DataFrame, is_dealt: bool = False
    ) -> None:
        rows = rows.withColumn("bucket", self._slot % self.buckets)
        if not is_dealt:
            # Rebalancing also splits skewed buckets, but it requires AQE, which stateful streams disable.
            aqe_enabled = (
                rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            rows = (
                rows.hint("rebalance", "bucket")
                if aqe_enabled
                else rows.repartition("bucket")
            )
        self._listed.pop((kind, batch), None)
        sorted_df = rows.select("*", self._slot).sortWithinPartitions("bucket", "slot")
        self._tables[kind].replace(batch, sorted_df, partition_by=["bucket"])

    def _folders(self, kind: str, batch: int) -> list[_BucketPartition]:
        if (kind, batch) not in self._listed:
            entries = (
                name.partition("=")
                for name in files.list_folder(
                    self.spark, f"{self.path}/{kind}/batch={batch}"
                )
            )
            self._listed[kind, batch] = [
                _BucketPartition(kind, batch, int(value))
                for key, _, value in entries
                if key == "bucket"
            ]
        return self._listed[kind, batch]

    def _parts(self, batch_ids: Sequence[int]) -> set[_BucketPartition]:
        """Return each bucket's latest snapshot as of ``batch_ids``, if any, and its later change partitions."""
        if not batch_ids:
            return set()
        snapshot_ids = [
            batch
            for batch in self._tables["snapshots"].batches()
            if batch <= batch_ids[-1]
        ]
        latest_snapshots = {
            part.bucket: part
            for batch in snapshot_ids
            for part in self._folders("snapshots", batch)
        }
        compacted_through = [
            latest_snapshots[bucket].batch if bucket in latest_snapshots else -math.inf
            for bucket in range(self.buckets)
        ]
        min_compacted_batch = min(compacted_through)
        change_partitions = (
            part
            for batch in batch_ids
            if batch > min_compacted_batch
            for part in self._folders("changes", batch)
        )
        return {
            *latest_snapshots.values(),
            *(
                part
                for part in change_partitions
                if part.batch > compacted_through[part.bucket]
            ),
        }

    def _read(
        self, partitions: Collection[_BucketPartition], near: DataFrame | None = None
    ) -> DataFrame:
        slot_filter, slots = "true", ()
        if partitions and near is not None:
            slots = near.select(self._slot).distinct().toArrow()["slot"].to_numpy()
            matching_buckets = set((slots % self.buckets).tolist())
            partitions = [
                part for part in partitions if part.bucket in matching_buckets
            ]
            if 0 < len(slots) <= MAX_NAMED_SLOTS:
                slot_filter = f"slot IN ({', '.join(map(str, slots))})"
        folders = {kind: [] for kind in self._tables}
        for kind, batch, bucket in sorted(partitions):
            folders[kind].append(f"batch={batch}/bucket={bucket}")
        rows = self._tables["changes"].read_folders(folders["changes"])
        if folders["snapshots"]:
            rows = rows.unionByName(
                self._tables["snapshots"].read_folders(folders["snapshots"])
            )
        rows = rows.where(slot_filter).drop("slot", "bucket")
        return (
            flag_probable_matches(rows, near, "_near").where("_near").drop("_near")
            if len(slots) > MAX_NAMED_SLOTS
            else rows
        )


class KeyedTable(BucketedTable):
    """A merge-on-read table with one current row per key, bucketed by the first key column.

    Upserts write only the changed rows, and reads resolve each key to its latest version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema, by=key[0])
        self.key = list(key)

    def batches(self, as_of: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally up to and including ``as_of``."""
        return [
            batch
            for batch in self._tables["changes"].batches()
            if as_of is None or batch <= as_of
        ]

    def accepts(self, batch: int) -> bool:
        """Return whether a batch still needs to be applied. New batches must arrive in ascending order."""
        applied_ids = self.batches()
        if batch in applied_ids:
            return False
        if applied_ids and batch < applied_ids[-1]:
            raise BatchOrderError(
                f"Batch {batch} is new, but batch {applied_ids[-1]} is applied already."
            )
        return True

    def upsert(
        self,
        batch: int,
        rows: DataFrame,
        merge_fn: MergeFunction | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Insert or replace one row per key, applying ``merge_fn`` as in `replace`. Replaying a batch is a no-op."""
        if self.accepts(batch):
            self.replace(batch, rows, merge_fn, keys)
            self.compact(self.batches(), self._newest)

    def merge(
        self, batch: int, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the new rows and the existing rows with the same keys, then upsert the result."""
        if not self.batches():
            self.upsert(batch, merge_fn(rows))
        elif self.accepts(batch):
            with cached(rows):
                self._merge_stored(batch, rows, merge_fn)

    def merge_and_read(
        self,
        batch: int,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        store: Store,
    ) -> DataFrame:
        """Merge as in `merge`, then return all rows that match a new row on the first key column.

        Only the changed keys are merged. The result is shuffled once, by the first key column,
        so any downstream grouping that includes this column can reuse the partitioning.
        """
        rows = store(rows)
        if self.accepts(batch):
            self._merge_stored(batch, rows, merge_fn)
        affected_keys = store(rows.select(self._by).distinct())
        versions = self._read(self._parts(self.batches(batch)), near=affected_keys)
        return self._newest(
            versions.join(affected_keys.hint("shuffle_hash"), self._by, "left_semi")
        )

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state as of batch ``as_of``.

        ``matching`` filters the result by key and must contain either the first key column or all of them.
        """
        partitions = self._parts(self.batches(as_of))
        rows = self._read(partitions, near=matching)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi").select(
                *rows.columns
            )
        needs_dedup = len({part.bucket for part in partitions}) < len(partitions)
        return self._newest(rows) if needs_dedup else rows.drop("batch")

    def read_with_old(self, column: str, as_of: int) -> DataFrame:
        """Return the current rows with ``old_<column>``, the value as of batch ``as_of`` (null for newer keys)."""
        partitions = self._parts(self.batches()) | self._parts(self.batches(as_of))
        base_partitions = {
            part.bucket: part
            for part in sorted(partitions, key=lambda part: (-part.batch, part.kind))
        }.values()
        delta_df = self._read(partitions.difference(base_partitions))
        # Keys found only in their bucket's oldest partition have a single version and can skip the shuffle.
        base_df = flag_probable_matches(
            self._read(base_partitions), delta_df.select(*self.key), "_again"
        )
        versions = base_df.where("_again").drop("_again").union(delta_df)
        is_old = col("batch") <= as_of
        old_column = f"old_{column}"
        unchanged_df = (
            base_df.where("NOT _again")
            .withColumn(old_column, when(is_old, col(column)))
            .drop("batch", "_again")
        )
        return self._newest(
            versions, **{old_column: max_by(column, when(is_old, col("batch")))}
        ).union(unchanged_df)

    def changes_with_old(self, batch: int, column: str, by: Sequence[str]) -> DataFrame:
        """Return each key's value after a batch (``column``) and before it (``old_<column>``).

        The result covers the batch's keys, flagged as ``changed``, and at least all keys that match
        them on ``by``. It is shuffled once, by the first key column.
        """
        new_df = self._read(self._folders("changes", batch))
        previous_df = self._read(
            self._parts(self.batches(batch - 1)), near=new_df.select(*by)
        )
        versions = (
            new_df.unionByName(previous_df)
            .select(*self.key, column, "batch")
            .repartition(self._by)
        )
        return versions.groupBy(*self.key).agg(
            max_by(column, "batch").alias(column),
            max_by(column, when(col("batch") < batch, col("batch"))).alias(
                f"old_{column}"
            ),
            (F.max("batch") == batch).alias("changed"),
        )

    def _merge_stored(
        self, batch: int, rows: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Merge new rows with their keys' current rows and upsert in one shuffle. ``rows`` must be cheap to read."""
        versions = self._read(self._parts(self.batches()), near=rows.select(*self.key))
        combined_df = rows.unionByName(
            versions.select(*rows.columns, "batch"), allowMissingColumns=True
        )
        is_new = col("batch").isNull()
        key_window = Window.partitionBy(*self.key)
        is_current = col("batch") == F.max("batch").over(key_window)
        should_merge = is_new | (is_current & F.max(is_new).over(key_window))

        def filter_and_merge(df: DataFrame) -> DataFrame:
            return merge_fn(
                df.withColumn("_wanted", should_merge)
                .where("_wanted")
                .select(*rows.columns)
            )

        self.upsert(batch, combined_df, filter_and_merge, keys=rows)

    def _newest(self, versions: DataFrame, **extra_aggs: Column) -> DataFrame:
        columns = versions.drop("batch").columns
        aggs = {
            column: max_by(column, "batch")
            for column in columns
            if column not in self.key
        } | extra_aggs
        latest_df = versions.groupBy(*self.key).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        return latest_df.select(*columns, *extra_aggs)
