"""Helpers for comparing results with each other and with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding error."""
    left = _sort_table(actual)
    right = _sort_table(expected)
    assert list(zip(left.schema.names, left.schema.types)) == list(
        zip(right.schema.names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        assert left[name].is_null().equals(right[name].is_null()), name
        if pa.types.is_floating(left[name].type):
            values = left[name].to_numpy(), right[name].to_numpy()
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
        else:
            assert left[name].equals(right[name]), _describe_first_difference(
                name, left, right
            )


def to_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row, keyed by the row as a tuple."""
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _describe_first_difference(column: str, left: pa.Table, right: pa.Table) -> str:
    row_pairs = zip(left.to_pylist(), right.to_pylist())
    return next(
        f"{left_row} != {right_row}"
        for left_row, right_row in row_pairs
        if left_row[column] != right_row[column]
    )
