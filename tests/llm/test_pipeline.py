"""End-to-end tests for the corpus pipeline, using the sample documents plus synthetic and edge-case rows."""

from __future__ import annotations

from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import make_random_text, get_sample_folder


def test_every_stage_is_applied_and_preserves_columns(spark, tmp_path):
    # Synthetic texts injected for this test.
    text = make_random_text(0, 300)
    injected_texts = {
        -1: f"idiot {make_random_text(1, 20)} stupid moron",
        -2: text,
        -3: text,
        -4: f"{text} more",
        -5: None,
        -6: "",
    }
    rows = [
        *injected_texts.items(),
        (-7, make_random_text(2, 50_000)),
        (-8, "twice"),
        (-8, "twice"),
    ]
    source = pq.read_table(f"{get_sample_folder('sf0.01')}/documents.parquet")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], source.schema
    )
    source = pa.concat_tables([source, injected_table])
    source = source.append_column("size", source["doc_id"]).append_column(
        "row", source["doc_id"]
    )
    pq.write_table(source, tmp_path / "documents.parquet")
    labels = pd.read_parquet(f"{get_sample_folder('sf0.01')}/labels.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .drop("ids")
        .toPandas()
    )
    stage_outputs = [
        pd.read_parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    cleaned, exact_deduped, fuzzy_deduped, mixed = stage_outputs
    assert all(
        list(output.columns) == source.column_names
        and output["size"].equals(output.doc_id)
        for output in stage_outputs
    )
    assert [
        sorted(-output.doc_id[output.doc_id < 0]) for output in stage_outputs[:3]
    ] == [
        [2, 3, 4, 5, 6, 7, 8, 8],
        [2, 4, 5, 7, 8],
        [4, 5, 7, 8],
    ]
    assert labels[labels.toxic == 0].doc_id.isin(cleaned.doc_id).mean() > 0.99
    assert len(exact_deduped) == cleaned.text.fillna("").nunique()
    word_counts = [
        output.text.str.split().str.len().sum() for output in (fuzzy_deduped, mixed)
    ]
    assert (
        abs(word_counts[1] / word_counts[0] - 1.5) < 0.1
        and mixed.doc_id.value_counts().max() == 2
    )
    assert (
        chunks.groupby("doc_id").row_id.nunique().to_dict()
        == mixed.doc_id.value_counts().to_dict()
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{get_sample_folder()}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    executed_stages, failing_stages = [], set()

    def run_fake_stage(name, spark, docs, sf_dir):
        if name in failing_stages:
            raise ConnectionError(name)
        executed_stages.append(name)
        return docs.where(docs.doc_id != "abc".index(name))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_fake_stage, name)) for name in "abc"],
    )
    run_pipeline = partial(
        corpus_pipeline.run, spark, get_sample_folder(), str(tmp_path)
    )
    expected = sorted(run_pipeline(resume=True).collect())
    failing_stages.add("b")
    with pytest.raises(ConnectionError):
        run_pipeline()
    failing_stages.clear()
    assert (
        sorted(run_pipeline(resume=True).collect())
        == expected
        == sorted(run_pipeline(resume=True).collect())
    )
    assert executed_stages == [*"abc", "a", *"bc"]
