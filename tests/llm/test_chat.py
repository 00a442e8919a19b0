"""Template compiler tests and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortforge.llm.chat import (
    ROLE_HEADER_FORMAT,
    Escaper,
    audit_formatting,
    format_conversations,
)
from cohortforge.llm.templates import (
    Constant,
    Field,
    OutputBuffer,
    Print,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from cohortforge.sources.tables import create_small_df
from tests.llm.corpora import with_clashing_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "#",
    "###",
    "\\",
    "\\0;",
    "</turn>",
    "</tu",
    "\n",
    " ",
    "assistant",
    "é😀",
]


def looped(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def printed(expression: str) -> str:
    return looped("{{ " + expression + " }}")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ '<' + upper(m.role) + '>' }} {#- note -#} !", "<[USER]>!"),
        (
            "{% if loop.last %}a{% elif loop.index % 2 == 0 and not loop.first %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{{ 'x' if m.role in ['system', 'user'] or 1 > loop.index else m.text }}",
            "x",
        ),
        ("{{ length(trim(m.text)) - 1 }}{{ -2 }}{{ name }}", "[1]-2N"),
        (
            "{{ m.role or 'nobody' }}{{ loop.first or m.role and m.text }}{{ '' or name }}",
            "[user][ hi ]N",
        ),
        ("{{ loop.index - 2 and 4 % (loop.index - 2) }}", "[0]"),
    ],
)
def test_template_escapes_only_non_constant_values(body, expected):
    output = OutputBuffer()
    turn = {"role": "user", "text": " hi ", "index": 2, "first": False, "last": False}
    compile_template(looped(body), {"name": "N"}, "[{}]".format)[1](turn, output)
    assert "".join(output.parts) == expected


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{{ upper(bos) + 'c' }}{% if flag and m.role %}dead{% elif 2 > 1 %}d{% endif %}{{ m.text + '' }}"
    tree = parse(looped(body), {"bos": "b", "flag": False})
    assert fold_constants(tree.turn) == (Print(Constant("aBcd")), Print(Field("text")))


@pytest.mark.parametrize(
    "template",
    [
        *map(
            printed, ("m.__class__", "m.text.format", "open('x')", "'a' * 9", "x", "")
        ),
        *map(
            printed, ("[c for c in 'a']", "(lambda: 1)()", "'%9999999d' % 1", "1 % 0")
        ),
        *map(printed, ("length(loop.index)", "m.text - 1", "m.role < 2", "m.text % 2")),
        *map(
            looped,
            ("{% if 1 %}", "{% endif %}", "{{ m.text", "{% include 'x' %}", looped("")),
        ),
        "no loop",
        "{{ m.text }}" + looped(""),
        "{% for m in range(9) %}{% endfor %}",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(TemplateError):
        replace(ROLE_HEADER_FORMAT, template=template)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_round_trips_and_leaves_no_control_strings(text):
    escaper = Escaper(ROLE_HEADER_FORMAT.control_strings)
    assert escaper.unescape(escaper.escape(text)) == text
    assert not any(
        control in escaper.escape(text)
        for control in ROLE_HEADER_FORMAT.control_strings
    )


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_edge_case_conversations_round_trip(spark, turns_per_part):
    rng, roles = random.Random(0), ["user", "assistant", "assistant", None, " ###\n"]
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(60)]
    rows = [
        (
            rng.choice([1, 1, 2, None]),
            rng.choice([0, 1, 2, None]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [rows[0], (3, 0, "assistant", None), (4, 0, "assistant", "é#" * 500_000)]
    turns_df = with_clashing_columns(create_small_df(spark, rows, TURN_SCHEMA))
    audits = audit_formatting(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    ).collect()
    assert len(audits) == 5
    for audit in audits:
        conv_turns = [row[1:] for row in rows if row[0] == audit.conv_id]
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assert audit[1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    template = (
        "<"
        + looped(
            "{{ loop.index }}/{{ loop.length }}{{ m.text }}{{ '.' if loop.last else ',' }}"
        )
        + ">"
    )
    turns_df = create_small_df(
        spark,
        [(1, 10 * turn, "user", text) for turn, text in enumerate("abcde")],
        TURN_SCHEMA,
    )
    parts_df = format_conversations(
        turns_df, replace(ROLE_HEADER_FORMAT, template=template), turns_per_part=2
    )
    expected = [(0, 3, "<1/5a,2/5b,"), (1, 3, "3/5c,4/5d,"), (2, 3, "5/5e.>")]
    assert sorted(row[1:4] for row in parts_df.collect()) == expected


def test_empty_table(spark):
    assert audit_formatting(
        format_conversations(create_small_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
