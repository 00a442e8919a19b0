"""Queries that evaluate and profile externally produced clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import groupings, purity
from cohortforge.queries.features import PATIENT_FEATURES_SQL, patient_features
from cohortforge.queries.phenotyping import LABELS_SQL, phenotype_labels
from cohortforge.sources.tables import read_table


def _load_labelled_groupings(spark: SparkSession, folder: str) -> DataFrame:
    return groupings.join_labels(
        read_table(spark, folder, "patient_groupings"), phenotype_labels(spark, folder)
    )


def cluster_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Build a contingency table of clusters against diabetes labels for each clustering run."""
    return purity.build_contingency_table(
        _load_labelled_groupings(spark, folder), by=["run_id"]
    )


CONTINGENCY_SQL = f"""
SELECT run_id, cluster_id, label, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, cluster_id) AS share_of_cluster,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share_of_label
FROM patient_groupings JOIN ({LABELS_SQL}) ON member_id = patient_id
WHERE cluster_id IS NOT NULL GROUP BY run_id, cluster_id, label
"""


def cluster_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's majority diabetes label and that label's share of the cluster."""
    return purity.find_majority_labels(
        _load_labelled_groupings(spark, folder), by=["run_id"]
    )


MAJORITIES_SQL = f"""
SELECT run_id, cluster_id, sum(cell)::BIGINT AS samples, max(cell) AS majority,
       first(label ORDER BY cell DESC, label) AS majority_label, max(cell) / sum(cell) AS majority_share
FROM (SELECT run_id, cluster_id, label, samples AS cell FROM ({CONTINGENCY_SQL})) GROUP BY run_id, cluster_id
"""


def cluster_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the purity of each clustering run against the diabetes labels."""
    return purity.purity(_load_labelled_groupings(spark, folder), by=["run_id"]).drop(
        "ignored_rows"
    )


RUN_PURITY_SQL = f"""
SELECT run_id, coalesce(sum(found.samples), 0)::BIGINT AS samples, count(cluster_id) AS clusters,
       coalesce(sum(majority), 0)::BIGINT AS majority_total, sum(majority) / sum(found.samples) AS purity
FROM (SELECT DISTINCT run_id FROM patient_groupings) LEFT JOIN ({MAJORITIES_SQL}) found USING (run_id)
GROUP BY run_id
"""


def cluster_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's adjusted Rand index and NMI, which, unlike purity, do not reward many small clusters."""
    return purity.compute_agreement_scores(
        _load_labelled_groupings(spark, folder), by=["run_id"]
    )


RUN_AGREEMENT_SQL = f"""
WITH cells AS (
    SELECT run_id, cluster_id, samples AS n, sum(n) OVER (PARTITION BY run_id, cluster_id) AS a,
           sum(n) OVER (PARTITION BY run_id, label) AS b, sum(n) OVER (PARTITION BY run_id) AS total
    FROM ({CONTINGENCY_SQL})
), runs AS (
    SELECT run_id, total, count(DISTINCT cluster_id) AS clusters,
           sum(n * (n - 1)) AS same_cell, sum(n * (a - 1)) AS same_cluster, sum(n * (b - 1)) AS same_label,
           same_cluster * same_label / nullif(total * (total - 1), 0) AS expected,
           sum(n * ln(n * total / (a * b))) AS shared, sum(n * ln(total / a)) + sum(n * ln(total / b)) AS entropies
    FROM cells GROUP BY run_id, total
)
SELECT run_id, total::BIGINT AS samples, clusters,
       (same_cell - expected) / nullif((same_cluster + same_label) / 2 - expected, 0) AS adjusted_rand,
       2 * shared / nullif(entropies, 0) AS mutual_information
FROM runs
"""


def weighted_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each study's purity from pre-aggregated counts, pooled across its sites."""
    site_counts = read_table(spark, folder, "site_tallies").withColumnRenamed(
        "class_id", "label"
    )
    return purity.purity(site_counts, by=["study_id"], weight="patients").drop(
        "clusters"
    )


STUDY_PURITY_SQL = """
WITH checked AS (
    SELECT *, cluster_id IS NULL OR class_id IS NULL OR patients IS NULL OR patients < 0 AS ignored FROM site_tallies
), cells AS (
    SELECT study_id, cluster_id, class_id, sum(patients) AS cell FROM checked WHERE NOT ignored GROUP BY ALL
), clusters AS (
    SELECT study_id, cluster_id, sum(cell) AS size, max(cell) AS majority FROM cells GROUP BY ALL
)
SELECT study_id, ignored_rows, coalesce(sum(size), 0)::BIGINT AS samples,
       coalesce(sum(majority), 0)::BIGINT AS majority_total, sum(majority) / nullif(sum(size), 0) AS purity
FROM (SELECT study_id, count(*) FILTER (ignored) AS ignored_rows FROM checked GROUP BY study_id)
LEFT JOIN clusters USING (study_id) GROUP BY study_id, ignored_rows
"""


def cluster_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most over-represented features in each cluster."""
    return groupings.rank_top_features(
        read_table(spark, folder, "patient_groupings"), patient_features(spark, folder)
    )


TOP_FEATURES_SQL = f"""
WITH held AS (
    SELECT DISTINCT run_id, cluster_id, patient_id, feature
    FROM patient_groupings JOIN ({PATIENT_FEATURES_SQL}) ON member_id = patient_id WHERE cluster_id IS NOT NULL
), counted AS (
    SELECT DISTINCT run_id, cluster_id, feature,
           count(*) OVER (PARTITION BY run_id, cluster_id, feature) AS patients_with,
           count(DISTINCT patient_id) OVER (PARTITION BY run_id, cluster_id) AS cluster_size,
           count(DISTINCT patient_id) OVER (PARTITION BY run_id, feature) AS run_with,
           count(DISTINCT patient_id) OVER (PARTITION BY run_id) AS run_size
    FROM held
)
SELECT run_id, cluster_id,
       (row_number() OVER ranking)::INTEGER AS place,
       feature, patients_with, patients_with / cluster_size - run_with / run_size AS excess
FROM counted
WINDOW ranking AS (PARTITION BY run_id, cluster_id
                   ORDER BY patients_with * run_size - run_with * cluster_size DESC, feature)
QUALIFY place <= 5
"""
