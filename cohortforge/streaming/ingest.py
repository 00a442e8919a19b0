"""Streaming ingestion of raw feed rows into cleaned event tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, pmod, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cohortforge.operators.events import (
    DIAGNOSIS,
    EVENT_SCHEMAS,
    LAB,
    clean_codes,
    clean_labs,
    clean_visits,
)
from cohortforge.operators.quality import find_invalid_rows
from cohortforge.session import run_concurrently
from cohortforge.sources import files
from cohortforge.sources.batch_tables import AppendTable
from cohortforge.sources.tables import get_schema_ddl
from cohortforge.streaming.runner import make_multi_stream_writer, start

MAX_WAIT = timedelta(days=30)


class LabIngest:
    """Appends each incoming lab row, exactly once, to either the lab events table or the quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = AppendTable(spark, f"{folder}/labs", EVENT_SCHEMAS[LAB])
        rejected_schema = f"{get_schema_ddl('lab_results')}, feed string, reason string"
        self.rejected = AppendTable(spark, f"{folder}/quarantine", rejected_schema)

    def start(
        self, lab_results: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that routes valid and invalid rows to their tables."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.table.append(batch_id, clean_labs(batch_df)),
                lambda: self.rejected.append(
                    batch_id, find_invalid_rows(batch_df, "lab_results")
                ),
            )

        return start(
            lab_results.writeStream.foreachBatch(process_batch),
            f"{self.folder}/checkpoints/labs",
            interval,
        )

    def events(self) -> DataFrame:
        """Return the stored lab events."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with all their original columns and the rejection reason."""
        return self.rejected.read()


class DiagnosisIngest:
    """Joins incoming codes and encounters whose ``received_at`` values are at most ``max_wait`` apart.

    A stream-stream join would keep all codes for a placeholder ID in one state partition, and its
    watermark would drop out-of-order files. Instead, each micro-batch is joined to the buffered rows
    that are recent enough to match it, using a batch join that can split skewed keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = MAX_WAIT
    ):
        self.spark = spark
        self.folder = folder
        self.wait_micros = max_wait // timedelta(microseconds=1)
        self.table = AppendTable(
            spark,
            f"{folder}/diagnoses",
            f"encounter_id string, {EVENT_SCHEMAS[DIAGNOSIS]}",
        )

    def start(
        self,
        encounters: DataFrame,
        encounter_dx: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query that joins the encounter and diagnosis code streams."""
        arrival_micros = unix_micros("received_at")
        streams = (
            clean_visits(encounters, arrival_micros.alias("visit_arrival")),
            clean_codes(encounter_dx, arrival_micros.alias("code_arrival")),
        )
        return start(
            make_multi_stream_writer(streams, self._match),
            f"{self.folder}/checkpoints/diagnoses",
            interval,
        )

    def diagnoses(self) -> DataFrame:
        """Return the diagnoses stored so far."""
        return self.table.read()

    def _match(self, batch_id: int, visits: DataFrame, codes: DataFrame) -> None:
        if self.table.has(batch_id):
            return
        arrivals = visits.select(col("visit_arrival").alias("arrival")).union(
            codes.select("code_arrival")
        )
        min_arrival, max_arrival = arrivals.agg(
            F.min("arrival"), F.max("arrival")
        ).first()
        if min_arrival is None:
            return
        buffer_path = f"{self.folder}/waiting"
        recent_ids = self._batches_since(min_arrival - self.wait_micros, batch_id)
        visit_log = AppendTable(
            self.spark, f"{buffer_path}/visits", visits.schema.toDDL()
        )
        code_log = AppendTable(self.spark, f"{buffer_path}/codes", codes.schema.toDDL())
        run_concurrently(
            self.spark,
            lambda: visit_log.replace(batch_id, visits),
            lambda: code_log.replace(batch_id, codes),
        )
        files.touch(self.spark, f"{buffer_path}/last_arrival/{batch_id}_{max_arrival}")
        # Join new codes to recent and new visits, and earlier codes to new visits only, so each pair is emitted once.
        new_code_matches = self.pairs_in_time(
            code_log.read([batch_id]), visit_log.read([*recent_ids, batch_id])
        )
        self.table.append(
            batch_id,
            new_code_matches.union(
                self.pairs_in_time(
                    code_log.read(recent_ids), visit_log.read([batch_id])
                )
            ),
        )

    def pairs_in_time(self, codes: DataFrame, visits: DataFrame) -> DataFrame:
        """Return diagnoses by joining codes and visits that arrived within ``max_wait`` of each other.

        The join key includes a time bucket of twice ``max_wait``, so a long backfill does not compare
        every pair of rows for a repeated ID. A visit's match window overlaps at most two buckets.
        """

        def time_bucket(arrival_micros: Column) -> Column:
            return arrival_micros - pmod(arrival_micros, 2 * self.wait_micros + 1)

        code_arrival = col("code_arrival")
        visit_arrival = col("visit_arrival")
        buckets = array(
            time_bucket(visit_arrival - self.wait_micros),
            time_bucket(visit_arrival + self.wait_micros),
        )
        return (
            codes.withColumn("period", time_bucket(code_arrival))
            .join(
                visits.withColumn("period", explode(array_distinct(buckets))),
                ["encounter_id", "period"],
            )
            .where(F.abs(code_arrival - visit_arrival) <= self.wait_micros)
            .select("encounter_id", "patient_id", "event_ts", "code")
        )

    def _batches_since(self, cutoff: int, current_id: int) -> list[int]:
        """Return the IDs of earlier batches whose marker files record an arrival at or after ``cutoff``."""
        markers = files.list_folder(self.spark, f"{self.folder}/waiting/last_arrival")
        parsed = (map(int, marker.split("_")) for marker in markers)
        return sorted(
            batch_id
            for batch_id, max_arrival in parsed
            if batch_id < current_id and max_arrival >= cutoff
        )
