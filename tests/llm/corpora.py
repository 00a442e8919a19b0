"""Helpers for building and loading small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortforge.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "size",
    "serial",
    "node",
    "count",
    "label",
    "lot",
    "lines",
    "kept",
    "score",
)


def get_sample_folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(table_name: str, scale: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{get_sample_folder(scale)}/{table_name}.parquet")


def run_sql_on_table(
    table_name: str, data: pa.Table | pd.DataFrame, sql: str
) -> pa.Table:
    """Run a DuckDB query with ``data`` registered as ``table_name``."""
    with duckdb.connect() as conn:
        conn.register(table_name, data)
        return conn.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple | str | None]
) -> DataFrame:
    """Create a documents DataFrame from row tuples or plain texts, which get their index as ``doc_id``.

    The result has extra columns whose names collide with the operators' internal columns.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")}
    )
