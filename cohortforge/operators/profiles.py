"""Model input datasets: a long-format feature table plus per-patient attributes such as the label."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    collect_list,
    count,
    get,
    lit,
    struct,
    transform,
    when,
)

from cohortforge.criteria import DIABETES, Criteria
from cohortforge.functions.building import nested_literal
from cohortforge.functions.vectors import unpack_sparse_vector
from cohortforge.operators.events import FAMILIES
from cohortforge.operators.features import aggregate_feature_value, flag_candidates
from cohortforge.operators.joins import group_by_patient
from cohortforge.operators.phenotype import Evidence
from cohortforge.operators.vectors import vectors_to_features
from cohortforge.sources.storage import COMPRESSION_OPTIONS, materialize


@dataclass(frozen=True, eq=False)
class Patients:
    """Patient data in long format, so a patient can have any number of features.

    Attributes:
        rows: ``patient_id``, ``feature`` and ``value``, unique per patient and feature. Rows with a
            null value are used only for ``facts``, and patients with only such rows are excluded.
        facts: Per-patient aggregate expressions, keyed by the column name they get in results.
        is_stored: Whether the rows are cheap to re-read, which model fitting requires.
    """

    rows: DataFrame
    facts: Mapping[str, Column] = field(default_factory=dict)
    is_stored: bool = False

    @property
    def features(self) -> DataFrame:
        """The long-format feature table."""
        return self.rows.select("patient_id", "feature", "value").where(
            col("value").isNotNull()
        )

    def stored(self) -> Patients:
        """Return these patients with their rows materialized to a scratch table, unless already stored."""
        return (
            self
            if self.is_stored
            else replace(
                self, rows=materialize(self.rows, **COMPRESSION_OPTIONS), is_stored=True
            )
        )

    def roster(self) -> DataFrame:
        """Return one row per patient with the ``facts`` columns."""
        return self.summarize(self.rows.groupBy("patient_id"))

    @cached_property
    def profiles(self) -> DataFrame:
        """The `roster` plus each patient's unordered feature ``entries``. Use only with a small vocabulary."""
        entry = when(col("value").isNotNull(), struct("feature", "value"))
        profiles = self.summarize(
            group_by_patient(self.rows), entries=collect_list(entry)
        )
        return (
            materialize(profiles, **COMPRESSION_OPTIONS) if self.is_stored else profiles
        )

    def summarize(self, grouped: GroupedData, **aggregates: Column) -> DataFrame:
        """Compute ``facts`` and any additional aggregates over rows grouped by patient."""
        agg_exprs = {**self.facts, **aggregates, "_values": count("value")}
        summary_df = grouped.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return summary_df.where(col("_values") > 0).drop("_values")


@dataclass(frozen=True, eq=False, kw_only=True)
class _VectorPatients(Patients):
    """Patients whose rows are also stored as ``vectors`` indexed by a ``vocabulary``."""

    vectors: DataFrame
    vocabulary: DataFrame

    @cached_property
    def profiles(self) -> DataFrame:
        """Profiles built by mapping vector indices to names. Vectors are already per patient, so no shuffle is needed."""
        vocab_array = nested_literal(
            [name for _, name in sorted(self.vocabulary["idx", "feature"].collect())],
            "array<string>",
        )
        feature_names = transform("parts.indices", lambda idx: get(vocab_array, idx))
        entries = arrays_zip(
            feature_names.alias("feature"), col("parts.values").alias("value")
        )
        return self.vectors.withColumn(
            "parts", unpack_sparse_vector("features")
        ).select("patient_id", entries.alias("entries"))


def patients_from_vectors(vectors: DataFrame, vocabulary: DataFrame) -> Patients:
    """Create `Patients` from the materialized output of `build_vectors`."""
    return _VectorPatients(
        vectors_to_features(vectors, vocabulary),
        is_stored=True,
        vectors=vectors,
        vocabulary=vocabulary,
    )


def build_labelled_patients(
    events: DataFrame, criteria: Criteria = DIABETES
) -> Patients:
    """Build each patient's features and ``label`` in a single pass over unified events."""
    return _aggregate_evidence_and_values(events, criteria, value=lit(True))


def build_candidate_patients(
    events: DataFrame, candidates: DataFrame, criteria: Criteria = DIABETES
) -> Patients:
    """Build labelled patients with candidate features only. Labels are still derived from all events."""
    relevant_events = flag_candidates(events, candidates).where(
        col("listed") | Evidence.of_event(criteria).any_flag()
    )
    return _aggregate_evidence_and_values(
        relevant_events, criteria, value=col("listed")
    )


def build_paired_patients(
    events: DataFrame,
    candidates: DataFrame,
    criteria: Criteria = DIABETES,
    families: Collection[str] = FAMILIES,
) -> tuple[Patients, Patients]:
    """Build labelled patients with all features and with candidate features only, materialized in a single pass."""
    flagged_df = flag_candidates(events, candidates, families)
    all_patients = _aggregate_evidence_and_values(
        flagged_df, criteria, value=lit(True), candidate_value=col("listed")
    ).stored()
    relevant_rows = all_patients.rows.where(
        col("candidate_value").isNotNull() | (col("flags") > 0)
    )
    return all_patients, replace(
        all_patients, rows=relevant_rows.withColumn("value", col("candidate_value"))
    )


def _aggregate_evidence_and_values(
    events: DataFrame, criteria: Criteria, **value_conditions: Column
) -> Patients:
    """Aggregate evidence per patient and name, adding a value column per keyword from the events that meet its condition."""
    event_evidence = Evidence.of_event(criteria)
    merged_evidence = Evidence.of_columns().merged()
    # Pack the flags into one bitmask, since each column takes eight bytes in a shuffle.
    flag_bits = {
        name: 1 << position for position, name in enumerate(event_evidence.flags())
    }
    bitmask = sum(
        flag.cast("int") * flag_bits[name]
        for name, flag in event_evidence.flags().items()
    )
    timestamp_fields = [name for name in Evidence._fields if name not in flag_bits]
    aggregated_df = (
        events.withColumns(
            {
                "flags": bitmask,
                **{name: getattr(event_evidence, name) for name in timestamp_fields},
            }
        )
        .groupBy("patient_id", col("name").alias("feature"))
        .agg(
            bit_or("flags").alias("flags"),
            *(getattr(merged_evidence, name).alias(name) for name in timestamp_fields),
            *(
                aggregate_feature_value(condition).alias(name)
                for name, condition in value_conditions.items()
            ),
        )
    )
    patient_evidence = merged_evidence._replace(
        **{name: bit_or("flags").bitwiseAND(bit) > 0 for name, bit in flag_bits.items()}
    )
    return Patients(aggregated_df, {"label": patient_evidence.label()})
