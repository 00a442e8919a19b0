"""Tests for boilerplate removal against a pure-Python reference, and for text extraction from synthetic web pages."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import col

from cohortforge.llm.line_dedup import drop_boilerplate
from cohortforge.llm.queries import pages_without_boilerplate
from cohortforge.llm.web_pages import extract_host, extract_visible_text
from cohortforge.sources.tables import create_small_df
from tests.compare import to_row_counts
from tests.llm.corpora import get_sample_folder, with_clashing_columns
from tests.test_plans import get_query_plan

PAGE_SCHEMA = "host string, text string"


def reference_line_dedup(
    pages: list[tuple], max_share: float, min_pages: int
) -> Counter:
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if all(key) and n >= min_pages and n / pages_per_host[key[0]] > max_share
    }
    return Counter(
        (
            host,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if (host, line.strip()) not in boilerplate
            ),
        )
        for host, text in pages
    )


def test_drops_lines_by_per_host_page_frequency(spark):
    rng = random.Random(0)
    lines = ["", " ", "menu", " menu\r", "é", *map(str, range(12))]
    hosts = ["big"] * 5 + ["small", None]
    pages = [
        (rng.choice(hosts), "\n".join(rng.choices(lines, k=rng.randrange(9))))
        for _ in range(150)
    ]
    pages += (
        [("tie", "a\nb")] * 3
        + [("tie", "b")]
        + [("tie", None)] * 8
        + [("tiny", "only page\nonly page")]
    )
    pages += [
        ("long", "\n".join([*map(str, range(20_000)), f"own {page}"]))
        for page in range(3)
    ]
    cleaned_df = drop_boilerplate(
        with_clashing_columns(create_small_df(spark, pages, PAGE_SCHEMA)),
        max_share=0.25,
    )
    assert to_row_counts(cleaned_df.select("host", "text")) == reference_line_dedup(
        pages, 0.25, 3
    )
    at_threshold_df = cleaned_df.where("host = 'tie'").select(
        "text", "n_lines", "n_dropped", "lines"
    )
    assert to_row_counts(at_threshold_df) == {
        ("a", 2, 1, "mine"): 3,
        ("", 1, 1, "mine"): 1,
        (None, 0, 0, "mine"): 8,
    }


def test_empty_table(spark):
    assert drop_boilerplate(create_small_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_host_and_visible_text(spark):
    html = (
        '<!DOCTYPE html><title>A &amp;lt; B</title><script>x = "</p>"</script><!-- <p>ad --><P class="a">'
        "1 < 2 <b>&eacute;&#233;&#x1F600;</b> &no; &#55296; &amp<br/>&nbsp;last<style>p {}"
    )
    rows = [("HTTPS://me@Shop.Example.com:80/a?b", html), ("not a url", None)]
    pages_df = create_small_df(spark, rows, "url string, html string")
    pages_df = pages_df.select(
        extract_host(col("url")), extract_visible_text(col("html"))
    )
    assert pages_df.collect() == [
        ("shop.example.com", "A &lt; B\n1 < 2 éé😀 &no; &#55296; &amp\nlast"),
        (None, None),
    ]


def test_query_cleans_all_pages_without_python_udfs(spark):
    data_dir = get_sample_folder("sf0.01")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        extract_host(col("url")), extract_visible_text(col("html"))
    )
    result_df = pages_without_boilerplate(spark, data_dir)
    assert to_row_counts(result_df.select("host", "text")) == reference_line_dedup(
        pages_df.collect(), 0.05, 3
    )
    assert not result_df.where("n_dropped > 0").isEmpty()
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
