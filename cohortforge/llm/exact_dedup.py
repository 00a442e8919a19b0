"""Exact deduplication by composable polynomial fingerprints, confirmed by comparing bytes.

The hash of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime, so that
``hash(x + y) = hash(x) + base**len(x) * hash(y)``. Chunks of a huge document can therefore be
hashed by different tasks, shifted by their offsets and simply added up. Fingerprints only propose
groups: the members of a group are compared chunk by chunk, and a group whose bytes differ is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
)

from cohortforge.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    limit_arrow_batch_size,
    utf8_bytes,
)
from cohortforge.llm.corpus import filter_kept_rows, row_key, mark_duplicates
from cohortforge.operators.joins import join_name_lookup
from cohortforge.sources.storage import Store, materialize, scratch_tables


@dataclass(frozen=True)
class Fingerprinter:
    """A polynomial hash in several independent lanes.

    Attributes:
        lanes: A base and a prime modulus below 2**31 for each lane.
        chunk_bytes: The bytes hashed or compared at once, at most 2**24. Results do not depend on it.
    """

    lanes: tuple[tuple[int, int], ...] = (
        (1_583_458_089, 2_147_483_647),
        (742_938_285, 2_147_483_629),
    )
    chunk_bytes: int = 2**16

    def powers(self) -> np.ndarray:
        """Each lane's base to the power of every place in a chunk."""
        moduli = np.array([[modulus] for _, modulus in self.lanes])
        powers = np.ones_like(moduli)
        while powers.shape[1] < self.chunk_bytes:
            shift = np.array(
                [[pow(base, powers.shape[1], modulus)] for base, modulus in self.lanes]
            )
            powers = np.hstack([powers, powers * shift % moduli])
        return powers

    def terms(self, chunk: np.ndarray, offset: int, powers: np.ndarray) -> list[int]:
        """What a chunk at this offset adds to its document's hash, in each lane."""
        hashes = (powers[:, : len(chunk)] @ chunk.astype(np.int64)).tolist()
        return [
            value * pow(base, offset, modulus) % modulus
            for value, (base, modulus) in zip(hashes, self.lanes)
        ]


DEFAULT_FINGERPRINTER = Fingerprinter()


def find_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER
) -> DataFrame:
    """Every row of ``docs`` without its ``text``, and its fate among the equal texts. Runs jobs when called.

    Adds ``fingerprint``, ``group_size``, ``keep_id`` (the group's largest ``doc_id``) and ``kept``,
    replacing input columns of those names. Texts are equal if their bytes are, null counting as
    empty. Exactly one row of each group is kept, even among repeated rows or ids, and a null id
    loses to any other. An empty table gives an empty one.
    """
    verdicts = _compute_dedup_decisions(docs, fingerprinter)
    added = ("fingerprint", "keep_id", "group_size", "kept")
    own = [name for name in docs.drop("text").columns if name.lower() not in added]
    return verdicts.select(*(col("row")[name].alias(name) for name in own), *added)


def drop_exact_duplicates(
    docs: DataFrame, fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER
) -> DataFrame:
    """The rows that `find_exact_duplicates` keeps, with all their columns unchanged. Runs jobs when called."""
    verdicts = _compute_dedup_decisions(docs.select("doc_id", "text"), fingerprinter)
    return filter_kept_rows(docs, verdicts.where(col("group_size") > 1))


def _compute_dedup_decisions(
    docs: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        rows = materialize(_compute_fingerprints(docs, fingerprinter, store))
        shared = store(
            rows.groupBy("fingerprint").count().where(col("count") > 1).drop("count")
        )
        suspects = join_name_lookup(
            rows.select("row_key", "fingerprint"), shared, "fingerprint"
        )
        suspects = store(suspects.dropDuplicates(["row_key"]))
        rows = _with_equivalence_classes(
            rows, docs.select(row_key(), "text"), suspects, fingerprinter, store
        )
    return mark_duplicates(
        rows, "class", struct(col("row_key.doc_id"), "serial"), F.max
    )


def _compute_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter, store: Store
) -> DataFrame:
    """One row per document. A single chunk is hashed where it is read; more are dealt out first."""
    row = struct("*").dropFields("text").alias("row")
    numbered = docs.select(
        monotonically_increasing_id().alias("serial"), row_key(), row, "text"
    )
    chunks = store(_split_into_chunks(numbered, fingerprinter, hash_single=True))
    dealt = chunks.where(col("chunk").isNotNull()).repartition("serial", "offset")
    lanes = range(len(fingerprinter.lanes))
    combined = (
        dealt.withColumn("terms", _hash_chunks(fingerprinter))
        .groupBy("serial")
        .agg(array(*(F.sum(col("terms")[lane]) for lane in lanes)).alias("terms"))
    )
    heads = chunks.where(col("offset") == 0).drop("offset", "chunk")
    single = col("length") <= fingerprinter.chunk_bytes
    hashed = heads.where(single).unionByName(
        heads.where(~single).drop("terms").join(combined, "serial")
    )
    values = (
        F.hex(col("terms")[lane] % modulus)
        for lane, (_, modulus) in enumerate(fingerprinter.lanes)
    )
    return hashed.select(
        "serial",
        "row_key",
        "row",
        concat_ws(":", F.hex("length"), *values).alias("fingerprint"),
    )


def _with_equivalence_classes(
    rows: DataFrame,
    texts: DataFrame,
    suspects: DataFrame,
    fingerprinter: Fingerprinter,
    store: Store,
) -> DataFrame:
    """Add ``class``, which is equal exactly where the texts are.

    Equal chunks fold into one in the task that reads them, so the shuffle carries a group's text
    once per task however many copies there are, and no task holds two whole documents.
    """
    place = ["fingerprint", "offset"]

    def chunks_of(wanted: DataFrame) -> DataFrame:
        return _split_into_chunks(
            join_name_lookup(texts, wanted, "row_key"), fingerprinter, hash_single=False
        )

    versions = chunks_of(suspects).select(*place, "chunk").distinct()
    disputed = store(
        versions.groupBy(*place).count().where(col("count") > 1).select("fingerprint")
    )
    if disputed.isEmpty():
        return rows.withColumn("class", col("fingerprint"))
    chunks = chunks_of(suspects.join(disputed, "fingerprint", "left_semi"))
    numbered = store(
        chunks.select(*place, "chunk")
        .distinct()
        .withColumn("version", monotonically_increasing_id())
    )
    variant = array_sort(collect_set(F.hex("version"))).alias("variant")
    variants = materialize(
        chunks.join(numbered, [*place, "chunk"]).groupBy("row_key").agg(variant)
    )
    return rows.join(variants, "row_key", "left").withColumn(
        "class", concat_ws(":", "fingerprint", "variant")
    )


def _split_into_chunks(
    rows: DataFrame, fingerprinter: Fingerprinter, hash_single: bool
) -> DataFrame:
    """A row per chunk of ``text``, at least one. With ``hash_single``, a text's only chunk gives way to its terms."""
    limit_arrow_batch_size(rows.sparkSession)
    size = fingerprinter.chunk_bytes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = fingerprinter.powers()
        for batch in batches:
            texts = utf8_bytes(batch["text"].fill_null(""))
            counts = np.maximum(-(-texts.lengths // size), 1)
            owners = np.repeat(np.arange(len(batch)), counts)
            offsets = (
                np.arange(len(owners)) - lengths_to_offsets(counts)[owners]
            ) * size
            chunks = RaggedArray(
                texts.values,
                np.append(texts.bounds[owners] + offsets, texts.bounds[-1]),
            )
            pairs = list(
                zip(chunks.each(), ((counts == 1) & hash_single)[owners].tolist())
            )
            added = {
                "length": pa.array(texts.lengths[owners]),
                "offset": pa.array(offsets),
                "chunk": pa.array(
                    [None if now else chunk.tobytes() for chunk, now in pairs],
                    pa.binary(),
                ),
                "terms": pa.array(
                    [
                        fingerprinter.terms(chunk, 0, powers) if now else None
                        for chunk, now in pairs
                    ],
                    pa.list_(pa.int64()),
                ),
            }
            carried = batch.drop_columns("text").take(owners)
            yield pa.record_batch(
                [*carried.columns, *added.values()], [*carried.schema.names, *added]
            )

    types = {
        "length": "bigint",
        "offset": "bigint",
        "chunk": "binary",
        "terms": "array<bigint>",
    }
    shape = rows.drop("text").withColumns(
        {name: lit(None).cast(kind) for name, kind in types.items()}
    )
    return rows.mapInArrow(cut, shape.schema)


def _hash_chunks(fingerprinter: Fingerprinter) -> Column:
    @arrow_udf("array<bigint>")
    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers = fingerprinter.powers()
        pairs = zip(utf8_bytes(chunks).each(), offsets.to_pylist())
        return pa.array(
            [fingerprinter.terms(chunk, offset, powers) for chunk, offset in pairs],
            pa.list_(pa.int64()),
        )

    return hash_chunks("chunk", "offset")
