"""Tests for the patient count computed during model fitting."""

from __future__ import annotations

from cohortforge.ml.pca import fit_projection
from cohortforge.ml.scaling import fit_scaling
from cohortforge.operators.profiles import Patients
from cohortforge.sources.tables import create_small_df
from tests.compare import assert_same_rows


def test_projection_counts_patients_without_extra_shuffle(spark, monkeypatch):
    rows = [(f"p{i % 5}", f"f{i % 3}", float(i)) for i in range(12)] + [
        ("valueless", "f0", None)
    ]
    patients = Patients(
        create_small_df(spark, rows, "patient_id string, feature string, value double")
    ).stored()
    expected = fit_scaling(patients)

    with monkeypatch.context() as patch:
        patch.setattr(type(patients.rows), "distinct", None)
        fitted = fit_projection(patients).features
    assert fitted.patients == expected.patients == 5
    assert_same_rows(fitted.table.drop("loadings"), expected.table)
