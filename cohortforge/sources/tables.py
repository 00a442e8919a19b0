"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "encounters": {
        "encounter_id": "string",
        "member_id": "string",
        "encounter_datetime": "timestamp",
        "received_at": "timestamp",
    },
    "encounter_dx": {
        "encounter_id": "string",
        "code_id": "string",
        "received_at": "timestamp",
    },
    "lab_results": {
        "member_id": "string",
        "date_resulted": "timestamp",
        "result_name": "string",
        "numeric_result": "string",
        "units": "string",
        "result_note": "string",
        "received_at": "timestamp",
    },
    "medication_orders": {
        "member_id": "string",
        "order_date": "timestamp",
        "drug_name": "string",
        "received_at": "timestamp",
    },
    "order_files": {"file_name": "string", "file_text": "string"},
    "feature_lines": {"line_no": "bigint", "line_text": "string"},
    "label_lines": {"line_no": "bigint", "line_text": "string"},
    "patient_groupings": {
        "run_id": "bigint",
        "member_id": "string",
        "cluster_id": "bigint",
    },
    "site_tallies": {
        "study_id": "bigint",
        "site_id": "bigint",
        "cluster_id": "bigint",
        "class_id": "bigint",
        "patients": "bigint",
    },
    "candidate_lines": {"list_name": "string", "line_text": "string"},
    "criteria_lines": {
        "phenotype": "string",
        "set_name": "string",
        "line_text": "string",
    },
    "lab_limits": {
        "phenotype": "string",
        "result_name": "string",
        "threshold": "double",
        "is_inclusive": "boolean",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``folder/<table>.parquet`` with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(get_schema_ddl(table)).parquet(f"{folder}/{table}.parquet")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows.

    Passing the rows as an Arrow table embeds them in the query plan, so the planner knows their
    size and reading them does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
