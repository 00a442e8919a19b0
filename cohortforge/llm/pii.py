"""PII detection: regexes find candidate spans, validators check them, and context words adjust their scores.

Every pattern runs in time linear in the text length, so no document can stall a task. Detection is a
single pass without a shuffle.
"""

from __future__ import annotations

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortforge.llm.batches import to_python_list, map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("score", pa.float64()),
]

CONTEXT_WINDOW_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words suggesting that a match is a placeholder or some other kind of number.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "dummy",
        "example",
        "invoice",
        "isbn",
        "order",
        "sample",
        "serial",
        "test",
        "version",
    }
)
CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A detected PII entity. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rules for one PII entity type.

    Attributes:
        kind: Entity type assigned to the detected spans.
        pattern: Regex for candidates, matched left to right without overlap. Rejected candidates are not retried.
        hint: RE2 prefilter that must match every text containing a candidate. Other texts are skipped in bulk.
        confirms: Validator that checks the matched text against the entity type's checksum or rules.
        score: Base score of a validated span, before context adjustments.
        context: Lowercase words that boost the score of a nearby span.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[str], bool]
    score: float
    context: tuple[str, ...]


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the last digit is the Luhn check digit of the preceding digits."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    """Check that a card number has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    """Check that each IPv4 octet is at most 255, allowing any number of leading zeros."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_phone(text: str) -> bool:
    """Check that a phone number has 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum (ISO 13616)."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_ipv6(text: str) -> bool:
    """Check for a well-formed IPv6 address with at least three non-empty groups."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_ssn(text: str) -> bool:
    """Check that a US Social Security number falls within the issued ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_npi(text: str) -> bool:
    """Validate a US National Provider Identifier, whose Luhn check includes the issuer prefix 80840."""
    return passes_luhn(extract_digits(f"80840{text}"))


def is_nhs_number(text: str) -> bool:
    """Validate a UK NHS number: its digits, weighted 10 down to 1, must sum to a multiple of 11."""
    return (
        sum(digit * (10 - i) for i, digit in enumerate(extract_digits(text))) % 11 == 0
    )


def is_secret(text: str) -> bool:
    """Check for a mix of digits and non-digits with a Shannon entropy of at least 3 bits per character."""
    probabilities = [count / len(text) for count in Counter(text).values()]
    return (
        0 < len(extract_digits(text)) < len(text)
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


NETWORK_CONTEXT_WORDS = ("address", "host", "ip", "ipv", "server")
PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# Entity types that score high enough to be reported in any context. (*SKIP) resumes the search after
# a run of characters that failed to match, since no later start inside that run could match either.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        r"\.[0-9]+\.",
        is_ip,
        0.75,
        NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){11}",
        is_card,
        0.8,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        is_phone,
        0.75,
        PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)\b",
        r"[A-Z]{2}[0-9]{2}",
        is_iban,
        0.85,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
        is_ipv6,
        0.6,
        NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"-[0-9]{2}-",
        is_ssn,
        0.5,
        ("social", "ssn"),
    ),
    Recognizer(
        "npi",
        r"\b[12][0-9]{9}\b",
        r"[0-9]{10}",
        is_npi,
        0.25,
        ("npi", "physician", "provider"),
    ),
    Recognizer(
        "nhs",
        r"\b[0-9]{3} ?[0-9]{3} ?[0-9]{4}\b",
        r"[0-9]{3} ?[0-9]{4}",
        is_nhs_number,
        0.25,
        ("nhs",),
    ),
    Recognizer(
        "national_number",
        r"(?<![\w+(.-]|[0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?!\w|[ .-][0-9])",
        r"[0-9]{3}[ .-][0-9]{4}",
        is_phone,
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}",
        r"[0-9][A-Za-z0-9+/_-]{12}|[A-Za-z0-9+/_-]{12}[0-9]",
        is_secret,
        0.3,
        ("apikey", "bearer", "key", "password", "secret", "token"),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` with the kind, start, end and score of each PII entity in the full ``text``.

    Offsets are in code points. Spans are sorted by start offset and then by recognizer order, and
    spans of different kinds may overlap. Null or empty text has no spans. All rows are preserved,
    including duplicates, and an existing ``pii_spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_spans(texts, recognizers, min_score), pa.list_(pa.struct(SPAN_FIELDS))
        )

    return docs.withColumn("pii_spans", map_texts(lambda: detect_batch, SPANS_SCHEMA))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``<EMAIL>``. Overlapping spans share one tag, and nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _redact,
                to_python_list(texts),
                find_spans(texts, recognizers, min_score),
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), map_texts(lambda: redact_batch, "string"))
    )


def find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        candidate_mask = pc.match_substring_regex(texts, recognizer.hint)
        recognize = partial(_recognize, recognizer, regex.compile(recognizer.pattern))
        for row_index, text in zip(
            np.flatnonzero(candidate_mask).tolist(),
            to_python_list(texts.filter(candidate_mask)),
        ):
            spans_by_row[row_index].extend(
                span for span in recognize(text) if span.score >= min_score
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _recognize(
    recognizer: Recognizer, pattern: regex.Pattern, text: str
) -> Iterator[Span]:
    for match in pattern.finditer(text):
        if recognizer.confirms(match[0]):
            start, end = match.span()
            context = f"{text[max(start - CONTEXT_WINDOW_CHARS, 0) : start]} {text[end : end + CONTEXT_WINDOW_CHARS]}"
            context_words = set(CONTEXT_WORD_PATTERN.findall(context.lower()))
            boost = CONTEXT_BOOST * (not context_words.isdisjoint(recognizer.context))
            penalty = CONTEXT_PENALTY * (
                not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
            )
            yield Span(
                recognizer.kind,
                start,
                end,
                round(min(max(recognizer.score + boost - penalty, 0), 1), 6),
            )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
