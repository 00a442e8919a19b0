"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.llm.pii import RECOGNIZERS, find_pii, find_spans, redact_pii
from cohortforge.llm.queries import document_pii
from tests.llm.corpora import create_documents_df, get_sample_folder, read_sample_table


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_scores(text: str) -> dict[tuple[str, str], float]:
    spans = find_spans(pa.array([text]), RECOGNIZERS, 0.5)[0]
    return {(span.kind, text[span.start : span.end]): span.score for span in spans}


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "x@y.z",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "256",
    "1.2",
    "0000",
    "4111 ",
    "😀",
    " test ",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=500)
def test_base_pii_types_match_reference_regexes_in_any_context(text):
    spans = find_spans(pa.array([text]), RECOGNIZERS, 0.5)[0]
    assert [
        span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "before", "valid", "invalid"),
    [
        ("card", "", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "", "DE89370400440532013000", "DE89370400440532013001"),
        ("ipv6", "", "2001:db8::1", "12:30:45"),
        ("ssn", "", "123-45-6789", "666-45-6789"),
        ("npi", "provider ", "1234567893", "1234567890"),
        ("nhs", "NHS ", "943 476 5919", "943 476 5918"),
        ("national_number", "call ", "(202) 555-0123", "555-0123"),
        (
            "secret",
            "token = ",
            "0f1e2d3c4b5a69788796a5b4c3d2e1f0",
            "0a0a0a0a0a0a0a0a0a0a0a0a0a0a0a0a",
        ),
    ],
)
def test_detection_depends_on_validator_and_context(kind, before, valid, invalid):
    assert (kind, valid) in detect_pii_scores(f"{before}{valid}.")
    assert kind not in {
        detected_kind for detected_kind, _ in detect_pii_scores(f"{before}{invalid}.")
    }
    assert ((kind, valid) in detect_pii_scores(valid)) == (not before)


def test_context_words_adjust_confidence_score():
    penalized, neutral, boosted = (
        detect_pii_scores(f"{word} 10.0.0.1")["ip", "10.0.0.1"]
        for word in ("Version", "at", "server")
    )
    assert 0.5 <= penalized < neutral < boosted <= 1


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a@", "a.", ":"):
        assert ("email", "z@y.org") in detect_pii_scores(
            fragment * 100_000 + " z@y.org"
        )
    assert time.process_time() - start_time < 30


def test_detection_and_redaction_handle_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, None), (1, ""), *[(None, "é a@b.org, 1.2.3.4@c.org")] * 2]
    )
    assert [len(row.pii_spans) for row in find_pii(find_pii(docs_df)).collect()] == [
        0,
        0,
        3,
        3,
    ]
    assert [row.text for row in redact_pii(docs_df).collect()] == [
        None,
        "",
        *["é <EMAIL>, <EMAIL>"] * 2,
    ]
    assert redact_pii(docs_df).columns == docs_df.columns
    assert find_pii(create_documents_df(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_pii_spans(spark):
    result = (
        document_pii(spark, get_sample_folder())
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    for row in result.itertuples():
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [getattr(row, f"n_{kind}") for kind in REFERENCE_DETECTORS] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_DETECTORS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert result.n_email.any()
