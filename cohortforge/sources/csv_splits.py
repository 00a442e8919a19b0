"""Parallel reader for large CSV files with multiline quoted fields.

Spark's built-in reader parses such a file in a single task, and an unclosed quote consumes the lines
after it. This reader splits files like plain text. A first pass determines whether each split ends
inside a quoted field, for both possible initial quote states. Chaining these results gives the actual
initial state of every split. Only records that cross a split boundary are shuffled.

Gzip files are not splittable, so a directory of them needs only a header scan instead of the first pass.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortforge.errors import InvalidRowsError
from cohortforge.sources.csv_kernels import (
    HEADER_BYTES,
    RecordJoiner,
    group_by_split,
    gzip_header,
    parse_records,
    survey_splits,
    extract_header,
)
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df

# Null for valid records. For corrupt records, a struct of file_name, reason and text; all other columns are null.
CORRUPT_RECORD_COLUMN = "_damage"
BYTE_ORDER_MARK = "\ufeff"
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# The header scan loads a whole gzip file into memory. Larger files are streamed through the first pass instead.
MAX_BUFFERED_FILE_BYTES = 2**26

_SPLIT_SCAN_SCHEMA = "file_id bigint, start bigint, starts_inside boolean, ends_inside boolean, head binary, tail binary"


class CsvFiles:
    """Reader for the CSV files under a path, each with its own header. The constructor runs the first pass.

    Attributes:
        headers: Maps each file name to the lowercased column names in its first non-empty line.
            Duplicate names are suffixed with their position. Empty files are omitted.
    """

    def __init__(self, spark: SparkSession, path: str, line_end: str = "\n"):
        # Pin the minimum split count so both passes use the same splits, even if the cluster scales up between them.
        if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
            spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
        self._line_end = line_end.encode()
        self._lines = spark.read.text(path, lineSep=line_end).select(
            _file_id(),
            col("_metadata.file_block_start").alias("start"),
            col("value").cast("binary").alias("line"),
        )
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select(_file_id(), "_metadata.file_name", "*")
        )
        file_infos = (
            files_df.where("length > 0")
            .select("file_id", "file_name", "length")
            .collect()
        )
        self._file_names = {file.file_id: file.file_name for file in file_infos}
        all_small_gzip = all(
            file.file_name.endswith(".gz") and file.length <= MAX_BUFFERED_FILE_BYTES
            for file in file_infos
        )
        self._survey, splits = None, (
            self._gzip_splits(files_df) if all_small_gzip else None
        )
        if splits is None:
            self._survey = materialize(
                self._lines.mapInArrow(
                    partial(survey_splits, self._line_end), _SPLIT_SCAN_SCHEMA
                )
            )
            header = when(
                (col("start") == 0) & ~col("starts_inside"), col("head").cast("string")
            )
            splits = self._survey.select(
                "file_id", "start", "starts_inside", "ends_inside", header
            ).collect()

        self.headers: dict[str, tuple[str, ...]] = {}
        self._header_by_id: dict[int, tuple[str, ...]] = {}
        self._starts_inside: dict[tuple[int, int], bool] = {}
        in_quotes = False
        for file_id, start, starts_inside, ends_inside, line in sorted(
            splits, key=lambda row: row[:3]
        ):
            if line is not None:
                file_name = self._file_names[file_id]
                if "\r" in line.removesuffix("\r"):
                    raise InvalidRowsError(
                        f"Lines of {file_name} end in bare carriage returns; say so in the layout."
                    )
                self.headers[file_name] = self._header_by_id[file_id] = (
                    _parse_header_names(line)
                )
            if (file_id, start) not in self._starts_inside and starts_inside == (
                in_quotes and start > 0
            ):
                self._starts_inside[file_id, start], in_quotes = (
                    starts_inside,
                    ends_inside,
                )
        self._has_open_ends = any(
            ends_inside and self._starts_inside[file_id, start] == starts_inside
            for file_id, start, starts_inside, ends_inside, _ in splits
        )

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read the requested columns as strings, plus `CORRUPT_RECORD_COLUMN`.

        Values are null if empty or if the file's header lacks the column. Every non-empty line
        belongs to exactly one row.
        """
        headers = self._header_by_id
        starts_inside = self._starts_inside
        line_end = self._line_end
        file_names = self._file_names
        is_unsplit = self._survey is None

        def parse(records: pa.Array, file_id: int) -> Iterator[pa.RecordBatch]:
            return parse_records(
                records, file_names[file_id], headers[file_id], columns, line_end
            )

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (file_id, start), chunks in group_by_split(batches):
                joiner = RecordJoiner(starts_inside[file_id, start], line_end)
                for lines in extract_header(chunks)[1] if start == 0 else chunks:
                    yield from parse(joiner.join(lines), file_id)
                if is_unsplit and joiner.tail is not None:
                    yield from parse(pa.array([joiner.tail]), file_id)

        def read_boundary_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (file_id, _), chunks in group_by_split(batches):
                for records in chunks:
                    yield from parse(records, file_id)

        field_names = [f"field_{i}" for i in range(len(columns) + 3)]
        schema = ", ".join(f"{name} binary" for name in field_names)
        parsed_df = self._lines.mapInArrow(read_splits, schema)
        if self._has_open_ends:
            parsed_df = parsed_df.union(
                self._straddlers().mapInArrow(read_boundary_records, schema)
            )
        *values, file_name, reason, text = (
            col(name).cast("string") for name in field_names
        )
        error_details = struct(
            file_name.alias("file_name"), reason.alias("reason"), text.alias("text")
        )
        corrupt_record = when(reason.isNotNull(), error_details)
        return parsed_df.select(
            *(value.alias(name) for value, name in zip(values, columns)),
            corrupt_record.alias(CORRUPT_RECORD_COLUMN),
        )

    def _gzip_splits(self, files_df: DataFrame) -> list[tuple] | None:
        """Return one self-contained split per gzip file, with its header, or None if any header is not found."""
        read_header = partial(gzip_header, self._line_end)

        @arrow_udf("binary")
        def header_udf(prefixes: pa.Array) -> pa.Array:
            return pa.array(
                [read_header(prefix.as_py()) for prefix in prefixes], pa.binary()
            )

        line = header_udf(substring("content", 1, HEADER_BYTES)).cast("string")
        header_lines = dict(
            files_df.where("length > 0").select("file_id", line).collect()
        )
        return (
            None
            if None in header_lines.values()
            else [
                (file_id, 0, False, False, text)
                for file_id, text in header_lines.items()
            ]
        )

    def _straddlers(self) -> DataFrame:
        """Reassemble records that cross split boundaries, each keyed by the ``start`` of the split it begins in."""
        resolved_states = [
            (*split, starts_inside)
            for split, starts_inside in self._starts_inside.items()
        ]
        resolved_states = create_small_df(
            self._survey.sparkSession,
            resolved_states,
            "file_id bigint, start bigint, starts_inside boolean",
        )
        splits_df = self._survey.join(resolved_states, resolved_states.columns).where(
            "starts_inside OR ends_inside"
        )
        splits_df = splits_df.withColumn(
            "head", when(col("starts_inside"), col("head"))
        )
        # Each head terminates a record, so the running count of heads serves as the record index.
        running_head_count = "count(head) OVER (PARTITION BY file_id ORDER BY start)"
        fragments_df = splits_df.selectExpr(
            "*", f"{running_head_count} AS heads"
        ).selectExpr(
            "file_id",
            "start",
            "stack(2, heads - 1, head, heads, tail) AS (record, piece)",
        )
        sorted_fragments = array_sort(
            collect_list(struct("start", col("piece").cast("string").alias("piece")))
        )
        line = array_join(sorted_fragments["piece"], self._line_end.decode()).cast(
            "binary"
        )
        grouped_fragments = fragments_df.where("piece IS NOT NULL").groupBy(
            "file_id", "record"
        )
        return grouped_fragments.agg(F.min("start").alias("start"), line.alias("line"))


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")


@lru_cache
def _parse_header_names(line: str) -> tuple[str, ...]:
    names = [
        name.lower()
        for name in next(
            csv.reader(line.removeprefix(BYTE_ORDER_MARK).splitlines()), []
        )
    ]
    return tuple(
        name if name and names.index(name) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    )
