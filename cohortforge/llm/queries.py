"""Predefined corpus queries over the ``documents``, ``labels`` and ``pages`` tables in a directory.

Where a query's result, or its exact part, can be expressed in SQL, the equivalent DuckDB statement is defined with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cohortforge.llm.corpus import read_corpus
from cohortforge.llm.exact_dedup import find_exact_duplicates
from cohortforge.llm.jaccard import find_near_duplicates
from cohortforge.llm.jaccard_tasks import SimilarityConfig
from cohortforge.llm.language import fit_languages, identify_languages
from cohortforge.llm.line_dedup import drop_boilerplate
from cohortforge.llm.mixing import MixConfig, plan_mix, build_cyclic_weights
from cohortforge.llm.packing import PackingConfig, pack_documents
from cohortforge.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii
from cohortforge.llm.quality import COUNT_COLUMNS, QualityRules, evaluate_quality
from cohortforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cohortforge.llm.vocabularies import vocabulary_path
from cohortforge.llm.web_pages import extract_host, extract_visible_text
from cohortforge.sources.storage import materialize

# Training mix: sources are weighted 3, 1, 2, 3, ... in name order, with a total budget of 1.5x the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixConfig(volume=1.5, max_copies=2)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Folds are assigned deterministically by the CRC-32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs_df = read_corpus(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    language_model = fit_languages(docs_df.where(~col("held_out")))
    return identify_languages(docs_df, language_model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the PII types that need no context to detect."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 4-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )


def document_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, its tokenizer fertility and whether it passes the quality filter."""
    rules = QualityRules(
        [vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES]
    )
    fertility_columns = (
        col("fertility")[name].alias(name.partition(".")[2])
        for name in rules.measure_names[:3]
    )
    quality_df = evaluate_quality(read_corpus(spark, data_dir), rules).withColumn(
        "reasons", array_join("reasons", ",")
    )
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *fertility_columns,
        "reasons",
    )


def training_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the config for packing sequences of 512, 1,024 and 2,048 tokens with the training tokenizer."""
    return PackingConfig(
        vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token IDs."""
    pieces_df = pack_documents(
        read_corpus(spark, data_dir), training_packing_config(tokenizer_dir)
    )
    placement_columns = ("sequence_id", "offset", "tier", "step_id", "device")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_columns,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model to predict ``labels.toxic``, holding out a fifth of the documents."""
    train_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~in_fold(0, 5)
    )
    return fit_toxicity(read_corpus(spark, data_dir), train_labels_df)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    offsets = transform(
        "toxic_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(offsets, ",").alias("spans"),
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the latest (highest ``doc_id``) as kept."""
    text_hash = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    groups_df = find_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text", text_hash)
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    docs_df = read_corpus(spark, data_dir)
    plan_df = plan_mix(
        docs_df, build_cyclic_weights(docs_df, SOURCE_WEIGHTS), TRAINING_MIX
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, dropping lines that appear on more than 5% of its host's pages."""
    columns = extract_host(col("url")).alias("host"), extract_visible_text(
        col("html")
    ).alias("text")
    return drop_boilerplate(
        materialize(read_corpus(spark, data_dir, "pages").select("page_id", *columns))
    )
