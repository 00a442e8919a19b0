"""Helpers for reading file streams and running streaming queries.

Every job takes a trigger ``interval``. If it is None, the job processes all available files and
stops, which suits a nightly schedule; with a value such as ``"5 minutes"`` it runs continuously. Either
way it resumes from the checkpoint in its output folder, which must be kept together with the tables there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortforge.sources.batch_tables import KeyedTable
from cohortforge.sources.storage import cached
from cohortforge.sources.tables import get_schema_ddl

# By default Spark silently skips files that are more than a week older than the newest file it has seen.
MAX_FILE_AGE = "365000d"


def read_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder/<table>`` as a stream, oldest first and regardless of age."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}")


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location and trigger interval."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until a query terminates, raising its exception if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a writer that upserts the updated rows of a streaming aggregation, once per micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.accepts(batch_id):
            table.upsert(batch_id, batch_df)
        else:
            # This batch was written before a restart. Consume it anyway: Spark commits state only as rows are read.
            batch_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def make_multi_stream_writer(
    streams: Sequence[DataFrame], handler: Callable[..., None]
) -> DataStreamWriter:
    """Create a writer that calls ``handler(batch_id, *batch_dfs)`` with the new rows from each stream.

    The streams share one query and one checkpoint, so a micro-batch contains the same rows when it
    is replayed after a restart.
    """
    tagged_dfs = (
        stream.withColumn("_stream", lit(index)) for index, stream in enumerate(streams)
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_dfs = (
                batch_df.where(col("_stream") == index).select(*stream.columns)
                for index, stream in enumerate(streams)
            )
            handler(batch_id, *batch_dfs)

    return combined_df.writeStream.foreachBatch(dispatch_batch)
