"""End-to-end tests for the corpus CLI, from raw documents to sequences. All texts and addresses are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest

from cohortforge.llm.cli import main
from cohortforge.llm.vocabularies import vocabulary_path
from tests.llm.corpora import make_random_text, get_sample_folder, read_sample_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, source: str, *options: str) -> pd.DataFrame:
        assert (
            main(
                [command, str(tmp_path / source), str(tmp_path / command), *options],
                spark,
            )
            == 0
        )
        return pd.read_parquet(tmp_path / command)

    return run_command


def test_commands_chain_from_documents_to_sequences(run, tmp_path):
    texts = [
        f"{make_random_text(i, 60)}{' zqoof wxurg' * (i >= 40)}" for i in range(50)
    ]
    texts[1:5] = [
        texts[0],
        f"{texts[0]} more",
        "too short",
        f"{texts[4]} mail ann@mail.test",
    ]
    pd.DataFrame(
        {"doc_id": range(50), "text": texts, "lang": "xx", "source": "web"}
    ).to_parquet(tmp_path / "raw")
    pd.DataFrame({"doc_id": range(50), "toxic": [0] * 40 + [1] * 10}).to_parquet(
        tmp_path / "labels"
    )

    assert set(run("languages", "raw").lang_pred) == {"xx"}
    assert run("redact", "languages").text.str.endswith("<EMAIL>").sum() == 1
    assert set(
        run("toxicity", "redact", "--labels", str(tmp_path / "labels")).doc_id
    ) == set(range(40))
    quality_ids = set(
        run(
            "quality",
            "toxicity",
            "--vocabulary",
            vocabulary_path("piece_bpe_32k.model"),
        ).doc_id
    )
    assert quality_ids == set(range(40)) - {3}
    assert set(run("copies", "quality").doc_id) == quality_ids - {0}
    assert set(run("near-copies", "copies").doc_id) == quality_ids - {0, 2}
    mixed = run("mix", "near-copies", "--weight", "web=1", "--volume", "2")
    assert sorted(mixed.doc_id) == sorted([*quality_ids - {0, 2}] * 2)
    packed = run(
        "pack",
        "mix",
        "--tokenizer",
        vocabulary_path("word_bpe_49k.json"),
        "--end-id",
        "1",
        "--tiers",
        "256",
    )
    assert (
        set(packed.doc_ids.explode()) == set(mixed.doc_id)
        and packed.ids.map(len).max() == 4 * 256
    )


def test_outputs_one_row_per_page_and_per_conversation(run):
    pages = run("boilerplate", f"{get_sample_folder('sf0.01')}/pages.parquet")
    assert (
        sorted(pages.page_id) == sorted(read_sample_table("pages", "sf0.01").page_id)
        and pages.n_dropped.any()
    )
    chats = run("chat", f"{get_sample_folder()}/conversations.parquet")
    assert sorted(chats.conv_id) == sorted(
        read_sample_table("conversations").conv_id.unique()
    )


@pytest.mark.parametrize(
    ("source", "output", "message"),
    [
        ("absent", "new", "no table"),
        ("table", "new", "lacks doc_id"),
        ("table", "table", "exists already"),
    ],
)
def test_rejects_invalid_paths_without_writing_output(
    spark, tmp_path, capsys, source, output, message
):
    pd.DataFrame({"text": ["a"]}).to_parquet(tmp_path / "table")
    assert main(["copies", str(tmp_path / source), str(tmp_path / output)], spark) == 1
    assert message in capsys.readouterr().err and [
        path.name for path in tmp_path.iterdir()
    ] == ["table"]
