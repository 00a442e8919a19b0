"""Corpus pipeline from raw documents to training sequences: toxicity filtering, deduplication, source mixing, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
but the last return rows of ``docs`` with their columns unchanged, including any extra columns. Every
stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.llm.corpus import read_corpus
from cohortforge.llm.exact_dedup import drop_exact_duplicates
from cohortforge.llm.jaccard import drop_near_duplicates
from cohortforge.llm.jaccard_tasks import SimilarityConfig
from cohortforge.llm.mixing import mix_documents, build_cyclic_weights
from cohortforge.llm.packing import pack_documents
from cohortforge.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    train_toxicity_model,
    training_packing_config,
)
from cohortforge.llm.toxicity import drop_toxic
from cohortforge.sources import files
from cohortforge.sources.storage import make_scratch_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are treated as non-toxic. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per cluster.

    Texts are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including the null source, matches its target weight.

    Upsampled rows keep their id. A text with no words is sampled once, provided its source has any words.
    """
    return mix_documents(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per sequence piece with its token ids.

    Duplicate rows are packed separately and distinguished by ``row_id``. A null or empty text
    becomes a single end token.
    """
    return pack_documents(docs, training_packing_config())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage writes ``<stage>.parquet`` to ``output`` (a shared scratch directory by default),
    and the next stage reads it from there. With ``resume``, stages already completed in ``output``
    by an earlier run over the same input tables are skipped.
    """
    output = output or make_scratch_folder(spark, "corpus")
    completed_stages = get_completed_stages(spark, output) if resume else []
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if name not in completed_stages:
            write_table(stage(spark, docs, sf_dir), output, f"{name}.parquet")
        docs = read_corpus(spark, output, name)
    return spark.read.parquet(f"{output}/{STAGES[-1][0]}.parquet")


def get_completed_stages(spark: SparkSession, output: str) -> list[str]:
    """Return the names of the completed stages, stopping at the first incomplete or stale one.

    An output that is older than its input is stale: it was left over from another run.
    """
    completed_stages, input_mtime = [], 0
    for name, _ in STAGES:
        output_mtime = files.get_modification_time(
            spark, f"{output}/{name}.parquet/_SUCCESS"
        )
        if output_mtime is None or output_mtime < input_mtime:
            break
        completed_stages.append(name)
        input_mtime = output_mtime
    return completed_stages
