"""Conversions between arrays and Spark ML sparse vectors, without a Python UDF."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json, unwrap_udt
from pyspark.sql.types import StructType

SPARSE_TYPE_TAG = 0


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from strictly increasing indices and their values.

    Spark cannot cast a struct to a vector, and ``array_to_vector`` returns dense vectors. The JSON parser
    is the only built-in that produces sparse vectors, and doubles round-trip through it without loss.
    """
    vector_struct = struct(
        lit(SPARSE_TYPE_TAG).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def unpack_sparse_vector(vector: Column | str) -> Column:
    """Return a struct with the ``size``, ``indices`` and ``values`` of a sparse vector."""
    return unwrap_udt(vector)
