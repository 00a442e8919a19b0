"""Phenotype criteria, including the default criteria for type 2 diabetes."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace


@dataclass(frozen=True)
class LabThreshold:
    """Threshold above which a lab result is abnormal, or at or above which if ``is_inclusive`` is set."""

    result_name: str
    threshold: float
    is_inclusive: bool


@dataclass(frozen=True)
class Criteria:
    """Value sets that define the case and control rules for one condition.

    Codes are matched case-sensitively; drug and test names are matched in lowercase. A trailing ``*``
    makes a code or drug entry a prefix match. An omitted set matches nothing.

    Attributes:
        include_dx: Diagnosis codes for the condition. A case must have at least one.
        exclude_dx: Diagnosis codes for similar conditions. A case must have none.
        related_dx: Diagnosis codes that exclude a patient from the controls.
        first_rx: First-line drugs.
        second_rx: Second-line drugs. A case with both kinds must have received a first-line drug first.
        screen_lab: Substrings that identify screening tests by name. A control must have had such a test.
        lab_limits: Thresholds for abnormal lab results. A control must have no abnormal result.
    """

    include_dx: tuple[str, ...] = ()
    exclude_dx: tuple[str, ...] = ()
    related_dx: tuple[str, ...] = ()
    first_rx: tuple[str, ...] = ()
    second_rx: tuple[str, ...] = ()
    screen_lab: tuple[str, ...] = ()
    lab_limits: tuple[LabThreshold, ...] = ()

    def __post_init__(self) -> None:
        """Convert each collection to a tuple so that instances are hashable."""
        for field in fields(self):
            entries = getattr(self, field.name)
            if isinstance(entries, str):
                raise TypeError(
                    f"{field.name} takes a collection of entries, not the text {entries!r}."
                )
            object.__setattr__(self, field.name, tuple(entries))

    @property
    def sets(self) -> dict[str, tuple[str, ...]]:
        """The code, drug and test value sets, keyed by field name."""
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "lab_limits"
        }

    @property
    def codes(self) -> tuple[str, ...]:
        """The entries of all three diagnosis code sets. The rules do not distinguish between other codes."""
        return (*self.include_dx, *self.exclude_dx, *self.related_dx)


# ICD-9 codes for type 1 diabetes.
TYPE1_CODES = (
    "250.01",
    "250.03",
    "250.11",
    "250.13",
    "250.21",
    "250.23",
    "250.31",
    "250.33",
    "250.41",
    "250.43",
    "250.51",
    "250.53",
    "250.61",
    "250.63",
    "250.71",
    "250.73",
    "250.81",
    "250.83",
    "250.91",
    "250.93",
)

# ICD-9 codes for type 2 diabetes.
TYPE2_CODES = (
    "250.00",
    "250.02",
    "250.2",
    "250.22",
    "250.3",
    "250.32",
    "250.4",
    "250.42",
    "250.5",
    "250.52",
    "250.6",
    "250.62",
    "250.7",
    "250.72",
    "250.8",
    "250.82",
    "250.9",
    "250.92",
)

# ICD-9 codes for any diabetes, its risk factors, diabetes in pregnancy, abnormal glucose and
# diabetes screening.
RELATED_CODES = (
    "250.*",
    "256.4",
    "277.7",
    "648",
    "648.01",
    "648.02",
    "648.03",
    "648.04",
    "648.81",
    "648.82",
    "648.83",
    "648.84",
    "790.2",
    "790.21",
    "790.22",
    "790.29",
    "791.5",
    "V77.1",
)

# Insulins, used to treat type 1 diabetes and as second-line treatment for type 2.
TYPE1_DRUGS = (
    "insulin aspart",
    "insulin detemir",
    "insulin glargine",
    "insulin lente",
    "insulin nph",
    "insulin reg",
    "insulin,ultralente",
    "lantus",
)

# First-line drugs for type 2 diabetes, including generic names, brand names and common misspellings.
TYPE2_DRUGS = (
    "acarbose",
    "acetohexamide",
    "actos",
    "amaryl",
    "avandia",
    "chlorpropamide",
    "diabanase",
    "diabeta",
    "diabetamide",
    "diabinase",
    "diabinese",
    "exenatide",
    "glimepiride",
    "glipizide",
    "glucotrol",
    "glucotrol xl",
    "glyburide",
    "glynase",
    "metformin",
    "micronase",
    "miglitol",
    "nateglinide",
    "pioglitazone",
    "prandin",
    "repaglinide",
    "rosiglitazone",
    "sitagliptin",
    "tolazamide",
    "tolbutamide",
    "troglitazone",
)

# Glucose thresholds are in mg/dL and HbA1c thresholds in percent. Result units are not validated.
GLUCOSE_THRESHOLDS = (
    LabThreshold("fasting blood glucose", 110.0, is_inclusive=True),
    LabThreshold("fasting glucose", 110.0, is_inclusive=True),
    LabThreshold("fasting plasma glucose", 110.0, is_inclusive=True),
    LabThreshold("glucose", 110.0, is_inclusive=False),
    LabThreshold("glucose, serum", 110.0, is_inclusive=False),
    LabThreshold("hba1c", 6.0, is_inclusive=True),
    LabThreshold("hemoglobin a1c", 6.0, is_inclusive=True),
)

# Default criteria (the "coded" profile).
DIABETES = Criteria(
    include_dx=TYPE2_CODES,
    exclude_dx=TYPE1_CODES,
    related_dx=RELATED_CODES,
    first_rx=TYPE2_DRUGS,
    second_rx=TYPE1_DRUGS,
    screen_lab=("glucose",),
    lab_limits=GLUCOSE_THRESHOLDS,
)

# The published criteria include an extra spelling of Glucotrol and keep the trailing zeros in the
# pregnancy codes.
DIABETES_PUBLISHED = replace(
    DIABETES,
    first_rx=(*TYPE2_DRUGS, "glucatrol"),
    related_dx=(*(code for code in RELATED_CODES if code != "648"), "648.0", "648.00"),
)

PROFILES = {"coded": DIABETES, "published": DIABETES_PUBLISHED}

# All variants of the ICD-9 diabetes code, with and without the complication and type digits.
_DIABETES_CODE_FORMS = (
    "250",
    *(
        f"250.{complication}{type_digit}"
        for complication in range(10)
        for type_digit in ("", "0", "1", "2", "3")
    ),
)
_CANDIDATE_CODES = (
    *_DIABETES_CODE_FORMS,
    *(code for code in DIABETES_PUBLISHED.related_dx if code != "250.*"),
)

# Diabetes-related candidate features by profile and feature family. Like lists read from files, the
# "coded" lists are fully lowercased, so they do not match the screening code V77.1.
CANDIDATE_LISTS = {
    "coded": {
        "diagnosis": tuple(code.lower() for code in _CANDIDATE_CODES),
        "medication": (*DIABETES.second_rx, *DIABETES.first_rx),
        "lab": tuple(threshold.result_name for threshold in GLUCOSE_THRESHOLDS),
    },
    "published": {
        "diagnosis": _CANDIDATE_CODES,
        "medication": (*DIABETES_PUBLISHED.second_rx, *DIABETES_PUBLISHED.first_rx),
        "lab": tuple(threshold.result_name for threshold in GLUCOSE_THRESHOLDS),
    },
}
