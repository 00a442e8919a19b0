"""Hierarchical multi-length packing of documents into training sequences.

Each document is routed to the shortest context size (tier) that fits it. Tiers are packed from
longest to shortest, and leftover space in their windows is filled with documents from shorter tiers.
Each tier's windows are then grouped into training steps with attention cost balanced across devices.

Documents are packed within their input partition, in pools of about a million tokens, to avoid a shuffle.
Windows that do not fill a step are carried over to the task's next pool.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cohortforge.llm.batches import (
    RaggedArray,
    limit_arrow_batch_size,
    cache_per_worker,
    slice_texts_by_bytes,
)
from cohortforge.llm.vocabularies import load_tokenizer

POOL_BYTES = 4 * 2**20
PIECE_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier bigint, step_id bigint, device bigint, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Tokenization and sequence packing settings.

    Attributes:
        tokenizer_path: Path to a ``tokenizers`` JSON file readable by every executor.
        end_id: ID of the end-of-document token appended to every document.
        tiers: Context sizes in ascending order. Each must evenly divide the largest.
        devices: Number of devices per training step. Each device's token budget is the largest tier.
    """

    tokenizer_path: str
    end_id: int
    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8

    def __post_init__(self) -> None:
        is_ascending = bool(self.tiers) and list(self.tiers) == sorted(set(self.tiers))
        if (
            not is_ascending
            or self.devices < 1
            or any(tier < 1 or self.tiers[-1] % tier for tier in self.tiers)
        ):
            raise ValueError(
                "Tiers must rise and divide the last one, and there must be a device."
            )


class Piece(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, of a document in the current pool."""

    length: int
    document: int
    start: int


class MaterializedPiece(NamedTuple):
    """A piece with its document's keys and a copy of its token ids, so that it can outlive its pool."""

    doc_id: int | None
    row_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


Window = list[Piece] | list[MaterializedPiece]
Step = list[tuple[int, Window]]


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize and pack each ``text`` without truncation, returning one row per document piece.

    Each row has the document's ``doc_id`` and ``doc_tokens``, the piece's ``start`` and ``length`` within
    the document, its ``ids`` as little-endian 32-bit integers, and its ``offset`` in sequence ``sequence_id``.
    The sequence has a ``tier`` and runs on ``device`` in step ``step_id``. Every sequence fills its tier
    exactly, except the last one in each pool. Every step gives all devices their full number of
    sequences, except a task's last step for each tier.

    Null or empty text yields only the end token, and text longer than the largest tier is split. Duplicate
    rows and null ids are packed normally and distinguished by ``row_id``. Other columns are
    ignored, and empty input produces empty output. Rows are sorted within each partition, which also
    breaks ties, so task retries produce the same packing.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sorted_docs = docs.select(
        col("doc_id").cast("bigint"), "text"
    ).sortWithinPartitions(xxhash64("doc_id", "text"))
    get_tokenizer = cache_per_worker(
        docs.sparkSession, lambda: load_tokenizer(config.tokenizer_path)
    )

    def iter_packed_pools(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[int, list[Window]]]:
        for batch in batches:
            for pool_slice in slice_texts_by_bytes(batch["text"], POOL_BYTES):
                ids, offsets = get_tokenizer()(batch["text"][pool_slice].fill_null(""))
                tokens = RaggedArray(
                    np.insert(ids, offsets[1:], config.end_id).astype("<u4"),
                    offsets + np.arange(len(offsets)),
                )
                yield _pack_pool(batch[pool_slice], tokens, config.tiers)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        # Count from the partition's first row id so that ids do not collide across tasks.
        first_row_id = batch["row_id"][0].as_py()
        sequence_ids = count(first_row_id)
        step_ids = count(first_row_id)
        for steps in filter(
            None,
            _iter_steps_across_pools(
                iter_packed_pools(chain([batch], batches)), config
            ),
        ):
            yield _build_piece_batch(steps, sequence_ids, step_ids)

    return sorted_docs.withColumn("row_id", monotonically_increasing_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    group_keys = ("sequence_id", "tier", "step_id", "device")
    return (
        pieces.groupBy(*group_keys)
        .agg(sorted_pieces)
        .select(
            *group_keys,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[Window]]:
    """Bin-pack documents of the given lengths into windows, grouped by tier.

    The longest pending piece starts a window of its tier. The remaining space is filled with the longest
    pieces that fit, from that tier or shorter ones. If none fits, the shortest piece is split to fill it.
    """
    windows: dict[int, list[Window]] = {tier: [] for tier in tiers}
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        windows[max_tier] += (
            [Piece(max_tier, doc_index, start)]
            for start in range(0, length - remainder, max_tier)
        )
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        window = [pending.pop()]
        tier = tiers[bisect_left(tiers, window[0].length)]
        free_space = tier - window[0].length
        while free_space and pending:
            piece = pending.pop(max(bisect_left(pending, (free_space + 1,)) - 1, 0))
            if piece.length > free_space:
                insort(
                    pending,
                    Piece(
                        piece.length - free_space,
                        piece.document,
                        piece.start + free_space,
                    ),
                )
                piece = piece._replace(length=free_space)
            window.append(piece)
            free_space -= piece.length
        windows[tier].append(window)
    return windows


def attention_cost(window: Window) -> int:
    """Return the window's attention cost, assuming attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: list[Window], devices: int, per_device: int
) -> Iterator[Step]:
    """Group one tier's windows into steps by similar cost, and assign them to devices in snake order."""
    sorted_windows = sorted(windows, key=attention_cost, reverse=True)
    device_order = [*range(devices), *reversed(range(devices))] * per_device
    for start in range(0, len(sorted_windows), devices * per_device):
        yield list(
            zip(device_order, sorted_windows[start : start + devices * per_device])
        )


def _pack_pool(
    batch: pa.RecordBatch, tokens: RaggedArray, tiers: Sequence[int]
) -> dict[int, list[Window]]:
    documents = list(
        zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist(), tokens.each())
    )

    def materialize_piece(length: int, doc_index: int, start: int) -> MaterializedPiece:
        doc_id, row_id, token_ids = documents[doc_index]
        return MaterializedPiece(
            doc_id,
            row_id,
            start,
            length,
            len(token_ids),
            token_ids[start : start + length].tobytes(),
        )

    windows_by_tier = fill_windows(tokens.lengths.tolist(), tiers)
    return {
        tier: [[materialize_piece(*piece) for piece in window] for window in windows]
        for tier, windows in windows_by_tier.items()
    }


def _iter_steps_across_pools(
    pools: Iterator[dict[int, list[Window]]], config: PackingConfig
) -> Iterator[list[tuple[int, Step]]]:
    """Yield the ``(tier, step)`` pairs completed by each pool, then flush any partial steps (at most one per tier)."""
    partial_steps: dict[int, Step] = {}
    for pool in pools:
        full_steps = []
        for tier, windows in pool.items():
            per_device = config.tiers[-1] // tier
            carryover = [window for _, window in partial_steps.pop(tier, [])]
            for step in balance_steps(carryover + windows, config.devices, per_device):
                if len(step) == config.devices * per_device:
                    full_steps.append((tier, step))
                else:
                    partial_steps[tier] = step
        yield full_steps
    yield list(partial_steps.items())


def _build_piece_batch(
    steps: list[tuple[int, Step]], sequence_ids: Iterator[int], step_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for (tier, step), step_id in zip(steps, step_ids):
        for (device, window), sequence_id in zip(step, sequence_ids):
            offset = 0
            for piece in window:
                rows.append(
                    (*piece[:-1], sequence_id, offset, tier, step_id, device, piece.ids)
                )
                offset += piece.length
    *int_columns, ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    )
