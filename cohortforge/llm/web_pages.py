"""Spark SQL expressions that extract the host and visible text of web pages."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    concat,
    conv,
    decode,
    instr,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from cohortforge.functions.building import nested_literal

# HTML elements whose opening and closing tags are treated as line breaks.
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|"
    "pre|section|table|td|th|title|tr|ul"
)
HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
BLOCK_TAG_PATTERN = rf"(?i)</?(?:{BLOCK_ELEMENTS})(?:[\s/][^<>]*+)?>"
OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+>"
HOST_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]++)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Return a page's text with one trimmed line per block, dropping scripts, styles, comments and empty lines.

    Unclosed elements are tolerated, and null input returns null.
    """
    text = regexp_replace(
        regexp_replace(
            regexp_replace(html, HIDDEN_CONTENT_PATTERN, ""), BLOCK_TAG_PATTERN, "\n"
        ),
        OTHER_TAG_PATTERN,
        "",
    )
    lines = transform(
        split(decode_entities(text), "\n"), lambda line: btrim(line, lit(" \t\r\f\xa0"))
    )
    return array_join(array_remove(lines, ""), "\n")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references in a single pass. Unknown references are left unchanged."""
    entity_map = nested_literal(name2codepoint | {"apos": ord("'")}, "map<string, int>")

    def decode_segment(segment: Column, index: Column) -> Column:
        name = substring_index(segment, ";", 1)
        parsed_code_point = (
            when(~name.startswith("#"), try_element_at(entity_map, name))
            .when(name.rlike(r"\A#[0-9]{1,7}\z"), substring(name, 2, 7).cast("int"))
            .when(
                name.rlike(r"\A#[xX][0-9A-Fa-f]{1,6}\z"),
                conv(substring(name, 3, 6), 16, 10).cast("int"),
            )
        )

        def replace_entity(code_point: Column) -> Column:
            is_valid = segment.contains(";") & (
                code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
            )
            character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
            suffix = substr(segment, instr(segment, ";") + 1)
            return when(is_valid, concat(character, suffix)).otherwise(
                concat(lit("&"), segment)
            )

        # Wrap the code point in a one-element array so that Spark evaluates it only once.
        return when(index == 0, segment).otherwise(
            transform(array(parsed_code_point), replace_entity)[0]
        )

    return array_join(transform(split(text, "&"), decode_segment), "")
