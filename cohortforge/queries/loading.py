"""Queries that load the four source feeds and audit their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import events, quality
from cohortforge.plans.ingest import validate_feeds
from cohortforge.sources.feeds import read_feeds
from cohortforge.sources.storage import make_scratch_folder
from cohortforge.sources.tables import read_table

# SQL regex literals matching leading or trailing Unicode whitespace, and a decimal number.
TRIM_PATTERN = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def load_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Load lab events with normalised test names and numeric values, dropping invalid results."""
    return events.clean_labs(read_table(spark, folder, "lab_results"))


PARSED_RESULTS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(digits, {DECIMAL_PATTERN}) AND isfinite(try_cast(digits AS DOUBLE))
               THEN try_cast(digits AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(replace(numeric_result, ',', ''), {TRIM_PATTERN}, '', 'g') AS digits
      FROM lab_results)
"""

LAB_EVENTS_SQL = f"""
SELECT member_id AS patient_id, date_resulted AS event_ts,
       lower(regexp_replace(result_name, {TRIM_PATTERN}, '', 'g')) AS result_name, value
FROM ({PARSED_RESULTS_SQL}) raw
WHERE member_id <> '' AND raw.result_name <> '' AND value IS NOT NULL
"""


def load_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw diagnosis codes, joined to encounters for the patient ID and timestamp."""
    return events.join_diagnoses(
        read_table(spark, folder, "encounters"),
        read_table(spark, folder, "encounter_dx"),
    )


LINKED_CODES_SQL = """
SELECT encounter_id, member_id AS patient_id, encounter_datetime AS event_ts, code_id AS code,
       encounters.received_at AS visit_received_at, encounter_dx.received_at AS code_received_at
FROM encounter_dx JOIN encounters USING (encounter_id)
WHERE encounter_id <> '' AND code_id <> '' AND member_id <> ''
"""

DIAGNOSIS_EVENTS_SQL = f"SELECT patient_id, event_ts, code FROM ({LINKED_CODES_SQL})"


def load_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Load medication events with normalised drug names."""
    return events.clean_medications(read_table(spark, folder, "medication_orders"))


MEDICATION_EVENTS_SQL = f"""
SELECT member_id AS patient_id, order_date AS event_ts,
       lower(regexp_replace(drug_name, {TRIM_PATTERN}, '', 'g')) AS medicine
FROM medication_orders WHERE member_id <> '' AND drug_name <> ''
"""

ALL_EVENTS_SQL = f"""
SELECT 'diagnosis' AS family, patient_id, event_ts, code AS name, NULL::DOUBLE AS value
FROM ({DIAGNOSIS_EVENTS_SQL})
UNION ALL SELECT 'medication', patient_id, event_ts, medicine, NULL FROM ({MEDICATION_EVENTS_SQL})
UNION ALL SELECT 'lab', patient_id, event_ts, result_name, value FROM ({LAB_EVENTS_SQL})
"""


def quarantine_rejects(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write invalid rows to quarantine and return reject counts by feed and reason."""
    return validate_feeds(
        read_feeds(spark, folder),
        output or make_scratch_folder(spark, "quarantine"),
        strict,
    )


REJECT_COUNTS_SQL = f"""
WITH checked AS (
    SELECT 'lab_results' AS feed,
           CASE WHEN coalesce(numeric_result, '') = '' THEN 'no_result'
                WHEN coalesce(member_id, '') = '' THEN 'no_patient'
                WHEN coalesce(result_name, '') = '' THEN 'no_name'
                WHEN value IS NULL THEN 'bad_number' END AS reason
    FROM ({PARSED_RESULTS_SQL})
    UNION ALL
    SELECT 'medication_orders',
           CASE WHEN coalesce(member_id, '') = '' THEN 'no_patient'
                WHEN coalesce(drug_name, '') = '' THEN 'no_name' END
    FROM medication_orders
    UNION ALL
    SELECT 'encounters',
           CASE WHEN coalesce(encounter_id, '') = '' THEN 'no_encounter_id'
                WHEN coalesce(member_id, '') = '' THEN 'no_patient' END
    FROM encounters
    UNION ALL
    SELECT 'encounter_dx',
           CASE WHEN coalesce(encounter_id, '') = '' THEN 'no_encounter_id'
                WHEN coalesce(code_id, '') = '' THEN 'no_code'
                WHEN encounter_id NOT IN (SELECT encounter_id FROM encounters
                                          WHERE encounter_id <> '' AND member_id <> '') THEN 'orphan' END
    FROM encounter_dx
)
SELECT feed, reason, count(*) AS rejected_rows, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM checked GROUP BY feed, reason QUALIFY reason IS NOT NULL
"""


def encounter_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report encounter IDs whose diagnosis codes are dropped or duplicated by the join, with the cause."""
    return quality.audit_encounter_links(
        read_table(spark, folder, "encounters"),
        read_table(spark, folder, "encounter_dx"),
    )


ENCOUNTER_ISSUES_SQL = f"""
WITH code_counts AS (
    SELECT encounter_id, count(*) AS code_rows FROM encounter_dx WHERE encounter_id <> '' GROUP BY ALL
), visit_counts AS (
    SELECT encounter_id, count(*) AS visits, count(DISTINCT nullif(member_id, '')) AS people
    FROM encounters GROUP BY ALL
), link_counts AS (
    SELECT encounter_id, count(*) AS links FROM ({LINKED_CODES_SQL}) GROUP BY ALL
)
SELECT encounter_id,
       CASE WHEN visits IS NULL THEN 'no_encounter' WHEN people = 0 THEN 'no_member'
            WHEN people > 1 THEN 'several_members' WHEN visits > 1 THEN 'repeated' END AS issue,
       coalesce(visits, 0) AS encounter_rows, code_rows,
       coalesce(people, 0) AS members, coalesce(links, 0) AS diagnoses
FROM code_counts LEFT JOIN visit_counts USING (encounter_id) LEFT JOIN link_counts USING (encounter_id)
WHERE issue IS NOT NULL
"""


def sql_member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each member's activity before cleaning, using Spark SQL over the raw feed views."""
    return read_feeds(spark, folder).sql(quality.MEMBER_ACTIVITY_QUERY)


MEMBER_ACTIVITY_SQL = """
WITH activity AS (
    SELECT member_id, 'encounter' AS kind, encounter_datetime AS ts FROM encounters
    UNION ALL SELECT member_id, 'lab', date_resulted FROM lab_results
    UNION ALL SELECT member_id, 'order', order_date FROM medication_orders
    UNION ALL SELECT member_id, 'code', NULL
    FROM encounter_dx JOIN (SELECT DISTINCT encounter_id, member_id FROM encounters) USING (encounter_id)
    WHERE encounter_id <> ''
)
SELECT member_id,
       count(*) FILTER (kind = 'encounter') AS encounter_rows, count(*) FILTER (kind = 'code') AS code_rows,
       count(*) FILTER (kind = 'lab') AS lab_rows, count(*) FILTER (kind = 'order') AS order_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM activity WHERE member_id <> '' GROUP BY member_id
"""


def encounter_only_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return members who have an encounter but no valid events, and therefore get no label."""
    return quality.find_members_without_events(read_feeds(spark, folder))


MEMBERS_WITHOUT_EVENTS_SQL = f"""
SELECT member_id, count(*) AS encounter_rows, max(encounter_datetime) AS last_ts
FROM encounters
WHERE member_id <> '' AND member_id NOT IN (SELECT patient_id FROM ({ALL_EVENTS_SQL}))
GROUP BY member_id
"""


def lab_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the units used for each lab test, since thresholds and lab means assume one unit per test."""
    return quality.audit_lab_units(read_table(spark, folder, "lab_results"))


LAB_UNITS_SQL = f"""
SELECT name AS result_name, unit AS units, count(*) AS results, avg(value) AS mean_value,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM (SELECT lower(regexp_replace(result_name, {TRIM_PATTERN}, '', 'g')) AS name,
             nullif(regexp_replace(units, {TRIM_PATTERN}, '', 'g'), '') AS unit, value
      FROM ({PARSED_RESULTS_SQL}) WHERE member_id <> '' AND result_name <> '' AND value IS NOT NULL)
GROUP BY name, unit
"""
