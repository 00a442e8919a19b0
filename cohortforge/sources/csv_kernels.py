"""Executor-side Arrow kernels for parsing CSV file splits. All text is processed as bytes."""

from __future__ import annotations

import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle

# A quoted field that stays open for more than this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 2**20
# Number of leading bytes of a gzip file to search for the header.
HEADER_BYTES = 2**16

# RFC 4180 fields. A quote is special only at the start of a field, so values like 5" needle are valid.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n][^,\r\n]*|)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSplit(NamedTuple):
    """An input split, identified by its file and starting byte offset, that one task reads line by line."""

    file_id: int
    start: int


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.Array]]]:
    """Group a task's input by split, yielding each split with an iterator over chunks of its lines."""

    def iter_chunks() -> Iterator[tuple[FileSplit, pa.Array]]:
        for batch in batches:
            file_id = batch["file_id"].to_numpy()
            start = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_id[1:] != file_id[:-1]) | (start[1:] != start[:-1])
                )
                + 1
            )
            for begin, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield FileSplit(
                    *(batch[name][begin].as_py() for name in FileSplit._fields)
                ), batch["line"][begin:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


class RecordJoiner:
    """Reassembles a split's lines into CSV records, given whether the split starts inside a quoted field.

    Attributes:
        inside: Whether a quoted field is open after the lines processed so far.
        head: The leading lines that complete a record begun in an earlier split, or None until known.
        tail: The lines of the trailing incomplete record, truncated to one byte over `MAX_RECORD_BYTES`.
    """

    def __init__(self, in_quotes: bool, line_end: bytes):
        self.inside = self._needs_head = in_quotes
        self.head: bytes | None = None
        self.tail: bytes | None = None
        self._line_end = line_end

    def join(self, lines: pa.Array) -> pa.Array:
        """Consume the next chunk of lines and return the records it completes that began in this split."""
        in_quotes = _compute_quote_states(lines, self.inside)
        if not self.inside and not in_quotes.any():
            return lines
        if self.tail is not None:
            lines = pa.concat_arrays([pa.array([self.tail], lines.type), lines])
            in_quotes = np.append(True, in_quotes)
        self.inside = bool(in_quotes[-1])
        offsets = np.concatenate(
            [[0], np.flatnonzero(~in_quotes[:-1]) + 1, [len(lines)]]
        ).astype(np.int32)
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines),
            pa.scalar(self._line_end, lines.type),
        )
        self.tail = records[-1].as_py()[: MAX_RECORD_BYTES + 1] if self.inside else None
        records = records[: len(records) - self.inside]
        if self._needs_head and len(records):
            self.head, self._needs_head, records = (
                records[0].as_py(),
                False,
                records[1:],
            )
        return records


def extract_header(
    chunks: Iterator[pa.Array],
) -> tuple[bytes | None, Iterator[pa.Array]]:
    """Return the first non-empty line (None if there is none) and an iterator over the remaining lines."""
    for lines in chunks:
        for i, line in enumerate(lines):
            if line.as_py().strip(b"\r"):
                return line.as_py()[:MAX_RECORD_BYTES], filter(
                    len, chain([lines[i + 1 :]], chunks)
                )
    return None, chunks


def gzip_header(line_end: bytes, start: bytes) -> bytes | None:
    """Return a gzip file's first non-empty line, or None if the leading bytes do not contain all of it."""
    try:
        text = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(start, HEADER_BYTES)
    except zlib.error:
        return None
    return next(
        (
            line
            for line in text.removeprefix(BOM_UTF8).split(line_end)[:-1]
            if line.strip(b"\r")
        ),
        None,
    )


def survey_splits(
    line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the final quote state, head and tail for each split and each possible initial quote state.

    For the first split of a file, ``head`` holds the header line.
    """
    for split, chunks in group_by_split(batches):
        joiners = {
            starts_inside: RecordJoiner(starts_inside, line_end)
            for starts_inside in (False, split.start > 0)
        }
        if split.start == 0:
            joiners[False].head, chunks = extract_header(chunks)
        for lines in chunks:
            for joiner in joiners.values():
                joiner.join(lines)
        for starts_inside, joiner in joiners.items():
            row = {
                **split._asdict(),
                "starts_inside": starts_inside,
                "ends_inside": joiner.inside,
            }
            fragments = {
                "head": pa.array([joiner.head], pa.binary()),
                "tail": pa.array([joiner.tail], pa.binary()),
            }
            yield pa.record_batch(
                {name: [value] for name, value in row.items()} | fragments
            )


def parse_records(
    records: pa.Array,
    file_name: str,
    header: Sequence[str],
    columns: Sequence[str],
    line_end: bytes,
) -> Iterator[pa.RecordBatch]:
    """Yield the requested fields of valid records, then the ``file_name``, ``reason`` and text of corrupt ones.

    Records with invalid quoting are retried line by line, so an unclosed quote invalidates only its own line.
    """
    if (pc.max(pc.binary_length(records)).as_py() or 0) > MAX_RECORD_BYTES:
        raise ValueError(
            f"A quote in {file_name} is not closed, or a record is longer than {MAX_RECORD_BYTES} bytes."
        )
    valid_record_pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header) - 1}}}\r?\z"
    )
    valid_quoting_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\z"
    valid, invalid = _partition_by_pattern(records, valid_record_pattern)
    ragged, misquoted = _partition_by_pattern(invalid, valid_quoting_pattern)
    recovered, misquoted = _partition_by_pattern(
        pc.split_pattern(misquoted, line_end).flatten(), valid_record_pattern
    )

    def build_batch(num_rows: int, values: Sequence[pa.Array | None]) -> pa.RecordBatch:
        arrays = [
            (
                pa.nulls(num_rows, pa.binary())
                if array is None
                else array.cast(pa.binary())
            )
            for array in values
        ]
        return pa.record_batch(arrays, [f"field_{i}" for i in range(len(arrays))])

    for fields in _read_fields(pa.concat_arrays([valid, recovered]), header, columns):
        yield build_batch(
            len(fields),
            [
                *(fields[name] if name in header else None for name in columns),
                None,
                None,
                None,
            ],
        )
    for reason, corrupt_records in (
        ("wrong_field_count", ragged),
        ("broken_quoting", misquoted),
    ):
        _, corrupt_records = _partition_by_pattern(corrupt_records, r"\A\r?\z")
        if len(corrupt_records):
            error_metadata = pa.repeat(file_name, len(corrupt_records)), pa.repeat(
                reason, len(corrupt_records)
            )
            yield build_batch(
                len(corrupt_records),
                [*(None for _ in columns), *error_metadata, corrupt_records],
            )


def _partition_by_pattern(values: pa.Array, pattern: str) -> tuple[pa.Array, pa.Array]:
    matches = pc.match_substring_regex(values, pattern)
    return values.filter(matches), values.filter(pc.invert(matches))


def _compute_quote_states(lines: pa.Array, starts_inside: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line. Each line preserves, toggles or overwrites the state."""
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    quoted_lines = lines.filter(has_quote)
    state_if_closed, state_if_open = (
        np.append(
            starts_inside,
            pc.match_substring_regex(quoted_lines, pattern).to_numpy(
                zero_copy_only=False
            ),
        )
        for pattern in (
            rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
            rf'\A{_QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_QUOTE_PATTERN})?\z',
        )
    )
    last_reset = np.maximum.accumulate(
        np.where(state_if_closed == state_if_open, np.arange(len(state_if_open)), 0)
    )
    toggle_counts = np.cumsum(state_if_closed & ~state_if_open)
    return (
        state_if_closed[last_reset]
        ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)
    )[np.cumsum(has_quote)]


def _read_fields(
    records: pa.Array, header: Sequence[str], columns: Sequence[str]
) -> list[pa.RecordBatch]:
    if not len(records):
        return []
    # Prepend an empty line so the reader does not strip a byte order mark from the first value.
    lines = pa.concat_arrays([pa.array([b""], records.type), records])
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )[0].as_buffer()
    selected_columns = [name for name in columns if name in header]
    return csv.read_csv(
        pa.BufferReader(buffer),
        csv.ReadOptions(
            column_names=header, use_threads=False, block_size=buffer.size + 1
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            include_columns=selected_columns,
            column_types=dict.fromkeys(selected_columns, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    ).to_batches()
