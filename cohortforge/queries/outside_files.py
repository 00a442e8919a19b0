"""Queries that parse files from external clinics and hospitals, and manually maintained reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators.features import sample_by_id
from cohortforge.plans.outside_orders import ingest_orders
from cohortforge.queries.loading import DECIMAL_PATTERN, TRIM_PATTERN
from cohortforge.sources import csv_files, exports, lists
from cohortforge.sources.storage import make_scratch_folder, write_table
from cohortforge.sources.tables import read_table


def scan_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order CSV files with differing headers, selecting columns by name and keeping raw string values."""
    order_files = read_table(spark, folder, "order_files")
    return csv_files.scan_columns(order_files, ["member_id", "order_date", "drug_name"])


ORDER_FILE_LINES_SQL = r"""
WITH file_lines AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{feff}', ''), '\r?\n')
                       IF line <> ''] AS lines
    FROM order_files
), line_fields AS (
    SELECT file_name, line_no, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') AS well_quoted,
           [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM file_lines)
)
SELECT file_name, line_no, fields, header, len(fields) <> len(header) AS ragged,
       NOT (well_quoted AND header_quoted) AS misquoted
FROM line_fields
JOIN (SELECT file_name, [lower(name) FOR name IN fields] AS header, well_quoted AS header_quoted
      FROM line_fields WHERE line_no = 1) USING (file_name)
"""

ORDER_LINES_SQL = f"""
SELECT file_name, nullif(fields[list_position(header, 'member_id')], '') AS member_id,
       nullif(fields[list_position(header, 'order_date')], '') AS order_date,
       nullif(fields[list_position(header, 'drug_name')], '') AS drug_name, ragged
FROM ({ORDER_FILE_LINES_SQL}) WHERE line_no > 1
"""


def parse_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order date into a timestamp, a local calendar date and epoch seconds."""
    orders = csv_files.scan_columns(
        read_table(spark, folder, "order_files"), ["member_id", "order_date"]
    )
    return csv_files.add_event_times(orders.drop("ragged"), "order_date")


# Parses the ``text`` column of a ``texts`` relation and adds ``micros`` (microseconds since the Unix epoch).
PARSED_TIMESTAMPS_SQL = r"""
SELECT * EXCLUDE (part, minutes),
       CASE WHEN minutes <= 18 * 60 AND text NOT LIKE '0000%'
            THEN epoch_us(try_cast(part.clock AS TIMESTAMP)) - if(part.sign = '-', -minutes, minutes) * 60000000
       END AS micros
FROM (
    SELECT *, coalesce(try_cast(part.hh AS BIGINT), 0) * 60 + coalesce(try_cast(part.mm AS BIGINT), 0) AS minutes
    FROM (
        SELECT *,
               regexp_extract(text, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                                    || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)$', ['clock', 'sign', 'hh', 'mm']) AS part
        FROM texts
    )
)
"""

ORDER_TIMES_SQL = f"""
WITH texts AS (SELECT file_name, member_id, order_date AS text FROM ({ORDER_LINES_SQL}))
SELECT file_name, member_id, text AS order_date, make_timestamptz(micros) AS event_ts,
       CASE WHEN micros IS NOT NULL THEN try_cast(text[1:10] AS DATE) END AS written_date,
       micros / 1e6 AS epoch_seconds
FROM ({PARSED_TIMESTAMPS_SQL})
"""


def ingest_order_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the order files into a medication table and return a per-file report of loaded and rejected rows."""
    return ingest_orders(
        read_table(spark, folder, "order_files"),
        output or make_scratch_folder(spark, "orders"),
    )


ORDER_REPORT_SQL = f"""
WITH texts AS (
    SELECT file_name, nullif(fields[list_position(header, 'order_date')], '') AS text,
           nullif(fields[list_position(header, 'member_id')], '') AS patient,
           nullif(fields[list_position(header, 'drug_name')], '') AS drug,
           CASE WHEN ragged OR misquoted THEN 'malformed' WHEN patient IS NULL THEN 'no_patient'
                WHEN drug IS NULL THEN 'no_name' ELSE 'loaded' END AS fate, fate = 'loaded' AS stored
    FROM ({ORDER_FILE_LINES_SQL}) WHERE line_no > 1
)
SELECT file_name, count(fate) AS data_lines, count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'no_patient') AS no_patient, count(*) FILTER (fate = 'no_name') AS no_name,
       count(*) FILTER (stored) AS loaded, count(DISTINCT patient) FILTER (stored) AS patients,
       count(DISTINCT lower(regexp_replace(drug, {TRIM_PATTERN}, '', 'g'))) FILTER (stored) AS medicines,
       count(*) FILTER (stored AND text IS NULL) AS undated,
       count(text) FILTER (stored AND micros IS NULL) AS unreadable_times,
       make_timestamptz(min(micros) FILTER (stored)) AS first_ts,
       make_timestamptz(max(micros) FILTER (stored)) AS last_ts
FROM order_files LEFT JOIN ({PARSED_TIMESTAMPS_SQL}) USING (file_name) GROUP BY file_name
"""


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each order file column's type from all its values, and report where a cast would drop leading zeros."""
    return csv_files.infer_column_types(read_table(spark, folder, "order_files"))


COLUMN_TYPES_SQL = f"""
WITH texts AS (
    SELECT file_name, column_name,
           CASE WHEN line_no > 1 THEN nullif(fields[list_position(header, column_name)], '') END AS text
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({ORDER_FILE_LINES_SQL}) WHERE NOT ragged)
)
SELECT column_name, count(DISTINCT file_name) AS files, count(text) AS filled_values,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, {DECIMAL_PATTERN}) AND isfinite(try_cast(text AS DOUBLE))) THEN 'double'
            WHEN count(micros) = count(text) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (regexp_full_match(text, '0[0-9]+')) AS leading_zero_values
FROM ({PARSED_TIMESTAMPS_SQL}) GROUP BY column_name
"""


def load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the allowlist for each feature family, with entries lowercased and deduplicated."""
    return lists.parse_candidates(read_table(spark, folder, "candidate_lines"))


CANDIDATES_SQL = r"""
SELECT DISTINCT list_name, lower(piece) AS entry
FROM (SELECT list_name, unnest(regexp_split_to_array(line_text, '[\r\n]')) AS piece FROM candidate_lines)
WHERE piece <> ''
"""


def load_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Load the criteria files and lab thresholds for user-defined phenotypes into a single rule table."""
    return lists.parse_rules(
        read_table(spark, folder, "criteria_lines"),
        read_table(spark, folder, "lab_limits"),
    )


RULES_SQL = rf"""
WITH criteria_entries AS (
    SELECT phenotype, set_name, regexp_replace(line_text, '\r$', '') AS line,
           CASE WHEN line LIKE '"%' THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"(?:[^"]|$)', 1), '""', '"')
                ELSE split_part(line, ',', 1) END AS field,
           CASE WHEN ends_with(set_name, '_dx') THEN field
                ELSE lower(regexp_replace(field, {TRIM_PATTERN}, '', 'g')) END AS written
    FROM criteria_lines
)
SELECT * FROM (
    SELECT phenotype, set_name, regexp_replace(written, '\*$', '') AS entry, ends_with(written, '*') AS is_prefix,
           NULL::DOUBLE AS threshold, NULL::BOOLEAN AS is_inclusive
    FROM criteria_entries
    UNION
    SELECT phenotype, 'lab_limit', lower(regexp_replace(result_name, {TRIM_PATTERN}, '', 'g')), false,
           threshold, is_inclusive
    FROM lab_limits WHERE isfinite(threshold)
) WHERE entry <> ''
"""


def load_label_tsv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Precomputed patient labels from tab-separated lines; malformed lines are set aside."""
    labels, malformed = exports.parse_labels(read_table(spark, folder, "label_lines"))
    write_table(
        malformed, output or make_scratch_folder(spark, "export"), "malformed/labels"
    )
    return labels


EXPORTED_LABELS_SQL = f"""
SELECT line_no, patient_id, try_cast(digits AS INTEGER) AS label
FROM (SELECT line_no, split_part(line_text, chr(9), 1) AS patient_id,
             regexp_replace(split_part(line_text, chr(9), 2), {TRIM_PATTERN}, '', 'g') AS digits
      FROM label_lines)
WHERE patient_id <> '' AND regexp_full_match(digits, '[+-]?[0-9]{{1,9}}')
"""


def load_feature_tsv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load precomputed patient features from TSV lines, quarantining malformed lines."""
    features, malformed = exports.parse_features(
        read_table(spark, folder, "feature_lines")
    )
    write_table(
        malformed, output or make_scratch_folder(spark, "export"), "malformed/features"
    )
    return features


EXPORTED_FEATURES_SQL = f"""
SELECT line_no, patient_id, feature, try_cast(digits AS DOUBLE) AS value
FROM (SELECT line_no, split_part(line_text, chr(9), 1) AS patient_id, split_part(line_text, chr(9), 2) AS feature,
             regexp_replace(split_part(line_text, chr(9), 3), {TRIM_PATTERN}, '', 'g') AS digits
      FROM feature_lines)
WHERE patient_id <> '' AND feature <> '' AND regexp_full_match(digits, {DECIMAL_PATTERN}) AND isfinite(value)
"""


def sample_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return all exported features for a deterministic sample of about 1 in 17 patients."""
    return sample_by_id(
        exports.parse_features(read_table(spark, folder, "feature_lines")).records
    )


SAMPLED_FEATURES_SQL = f"""
SELECT * FROM ({EXPORTED_FEATURES_SQL})
WHERE regexp_matches(patient_id, '^[0-9]{{9}}') AND try_cast(patient_id[1:9] AS BIGINT) % 17 = 0
"""
