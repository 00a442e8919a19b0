"""Build the feature vocabulary and one sparse Spark ML vector per patient."""

from __future__ import annotations

from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, inline
from pyspark.sql.types import StructType

from cohortforge.functions.vectors import unpack_sparse_vector
from cohortforge.ml.kernels import gather_vectors
from cohortforge.operators.joins import join_name_lookup
from cohortforge.operators.numbering import add_row_numbers


def build_vocabulary(features: DataFrame) -> DataFrame:
    """Return the distinct feature names, each with an ``idx`` in code point order. Triggers Spark jobs."""
    indexed = add_row_numbers(features.select("feature").distinct(), "feature", "idx")
    return indexed.withColumn("idx", col("idx").cast("int"))


def build_vectors(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert a long-format feature table to one ``(patient_id, features)`` row per patient, in a single shuffle.

    The vector size equals the vocabulary size, and out-of-vocabulary features are dropped. Zeros
    are stored explicitly, and duplicate features resolve to the maximum value.
    """
    entries = join_name_lookup(features, vocabulary, "feature").select(
        "patient_id", "idx", col("value").cast("double")
    )
    schema = StructType([features.schema["patient_id"]]).add("features", VectorUDT())
    sorted_entries = entries.repartition("patient_id").sortWithinPartitions(
        "patient_id"
    )
    return sorted_entries.mapInArrow(
        partial(gather_vectors, vocabulary.count()), schema
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode sparse vectors into ``(patient_id, idx, value, vector_size)`` rows."""
    entries = arrays_zip(
        col("parts.indices").alias("idx"), col("parts.values").alias("value")
    )
    return vectors.withColumn("parts", unpack_sparse_vector("features")).select(
        "patient_id", inline(entries), col("parts.size").alias("vector_size")
    )


def vectors_to_features(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert sparse vectors back to the long-format feature table used for clustering."""
    return join_name_lookup(explode_vectors(vectors), vocabulary, "idx").select(
        "patient_id", "feature", "value"
    )


def index_patients(features: DataFrame) -> DataFrame:
    """Return each patient's matrix ``row_no``, ordered by id, and number of ``entries``. Triggers Spark jobs."""
    entry_counts = features.groupBy("patient_id").agg(
        count("*").cast("int").alias("entries")
    )
    return add_row_numbers(entry_counts, "patient_id", "row_no").select(
        "patient_id", "row_no", "entries"
    )
