"""CLI for the corpus operators. Each command reads one Parquet table and writes a new one, so they can be chained."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortforge.errors import JobError, MissingColumnError, MissingInputError
from cohortforge.llm.chat import format_conversations
from cohortforge.llm.exact_dedup import drop_exact_duplicates
from cohortforge.llm.jaccard import drop_near_duplicates
from cohortforge.llm.jaccard_tasks import SimilarityConfig
from cohortforge.llm.language import fit_languages, identify_languages
from cohortforge.llm.line_dedup import MAX_SHARE, MIN_PAGES, drop_boilerplate
from cohortforge.llm.mixing import MixConfig, mix_documents
from cohortforge.llm.packing import PackingConfig, assemble_sequences, pack_documents
from cohortforge.llm.pii import redact_pii
from cohortforge.llm.quality import QualityRules, drop_low_quality
from cohortforge.llm.toxicity import drop_toxic, fit_toxic_spans, fit_toxicity
from cohortforge.llm.web_pages import extract_host, extract_visible_text
from cohortforge.session import build_session
from cohortforge.sources import files
from cohortforge.sources.storage import materialize
from cohortforge.sources.tables import create_small_df

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Existing output is never overwritten."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(f"cohortforge.llm {args.command}", dict(args.conf))
    try:
        if files.exists(spark, args.output):
            raise JobError(f"{args.output} exists already.")
        result_df = args.run(spark, args)
    except (JobError, ValueError) as error:
        print(f"cohortforge.llm: {error}", file=sys.stderr)
        return 1
    result_df.write.parquet(args.output)
    print(f"Wrote {spark.read.parquet(args.output).count():,} rows to {args.output}.")
    return 0


def _detect_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each text's predicted language, learned from the texts that have one."""
    model = fit_languages(_read(spark, args.examples or args.source, "text", "lang"))
    return identify_languages(_read(spark, args.source, "text"), model)


def _redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data by tags."""
    return redact_pii(_read(spark, args.source, "text"), min_score=args.min_score)


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop texts that are short, repetitive, or tokenise unlike the others of their language."""
    docs = _read(spark, args.source, "doc_id", "text", "lang")
    return drop_low_quality(docs, QualityRules(args.vocabulary, args.min_words))


def _filter_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop toxic texts, learning from labelled ids or from annotated spans."""
    docs = _read(spark, args.source, "doc_id", "text")
    if args.labels:
        model = fit_toxicity(docs, _read(spark, args.labels, "doc_id", "toxic"))
    else:
        model = fit_toxic_spans(_read(spark, args.spans, "text", "toxic_spans"))
    return drop_toxic(docs, model, args.threshold)


def _dedup_exact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one of each group of identical texts."""
    return drop_exact_duplicates(_read(spark, args.source, "doc_id", "text"))


def _dedup_near(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one of each group of texts that share most of their word shingles."""
    return drop_near_duplicates(
        _read(spark, args.source, "doc_id", "text"),
        SimilarityConfig(args.words, args.threshold),
    )


def _remove_boilerplate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn web pages into their text, without the lines that their site repeats."""
    pages = _read(spark, args.source, "url", "html")
    pages = pages.withColumns(
        {"host": extract_host(col("url")), "text": extract_visible_text(col("html"))}
    )
    return drop_boilerplate(
        materialize(pages.drop("html")), args.max_share, args.min_pages
    )


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat and leave out documents, so that the sources' words meet their weights."""
    weights = [(source, float(weight)) for source, weight in args.weight]
    weights = create_small_df(spark, weights, "source string, weight double")
    docs = _read(spark, args.source, "doc_id", "text", "source")
    return mix_documents(
        docs, weights, MixConfig(args.volume, args.max_copies, args.seed)
    )


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    config = PackingConfig(args.tokenizer, args.end_id, tuple(args.tiers), args.devices)
    return assemble_sequences(
        pack_documents(_read(spark, args.source, "doc_id", "text"), config)
    )


def _format_chat(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    return format_conversations(
        _read(spark, args.source, "conv_id", "turn", "role", "text")
    )


def _read(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}.")
    df = spark.read.parquet(path)
    if missing := [
        name for name in required_columns if name not in map(str.lower, df.columns)
    ]:
        raise MissingColumnError(f"The table at {path} lacks {', '.join(missing)}.")
    return df


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cohortforge.llm",
        description="Prepare text for language-model training on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    key_value_options = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "source", metavar="SOURCE", help="the Parquet table to read"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="the Parquet table to create"
        )
        subparser.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_options
        )
        return subparser

    add_command("languages", _detect_languages).add_argument(
        "--examples", help="a table of text and lang, if not SOURCE"
    )
    add_command("redact", _redact).add_argument(
        "--min-score", type=float, default=0.5, help="spans below this score stay"
    )

    quality = add_command("quality", _filter_quality)
    quality.add_argument(
        "--vocabulary",
        action="append",
        required=True,
        help="a .model or .tiktoken file",
    )
    quality.add_argument(
        "--min-words", type=int, default=QualityRules.min_words, help="shorter texts go"
    )

    toxicity = add_command("toxicity", _filter_toxicity)
    training_data = toxicity.add_mutually_exclusive_group(required=True)
    training_data.add_argument(
        "--labels", help="a table of doc_id and toxic, for some rows of SOURCE"
    )
    training_data.add_argument("--spans", help="a table of text and toxic_spans")
    toxicity.add_argument(
        "--threshold", type=float, default=0.5, help="texts with this score or more go"
    )

    add_command("copies", _dedup_exact)
    near_dedup = add_command("near-copies", _dedup_near)
    near_dedup.add_argument(
        "--words",
        type=int,
        default=SimilarityConfig.words,
        help="the words of a shingle",
    )
    near_dedup.add_argument(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="the similarity that links",
    )

    boilerplate = add_command("boilerplate", _remove_boilerplate)
    boilerplate.add_argument(
        "--max-share",
        type=float,
        default=MAX_SHARE,
        help="lines on more of a site's pages go",
    )
    boilerplate.add_argument(
        "--min-pages", type=int, default=MIN_PAGES, help="lines on fewer pages stay"
    )

    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weight",
        metavar="NAME=WEIGHT",
        required=True,
        help="a source to take",
        **key_value_options,
    )
    mix.add_argument(
        "--volume",
        type=float,
        default=MixConfig.volume,
        help="the words to take, as a multiple of all words",
    )
    mix.add_argument(
        "--max-copies",
        type=int,
        default=MixConfig.max_copies,
        help="how often a document may be taken",
    )
    mix.add_argument(
        "--seed",
        type=int,
        default=MixConfig.seed,
        help="decides which documents are rounded up",
    )

    pack = add_command("pack", _pack)
    pack.add_argument("--tokenizer", required=True, help="a tokenizers JSON file")
    pack.add_argument(
        "--end-id",
        type=int,
        required=True,
        help="the token that follows every document",
    )
    pack.add_argument(
        "--tiers",
        type=int,
        nargs="+",
        default=PackingConfig.tiers,
        help="the context sizes, rising",
    )
    pack.add_argument(
        "--devices",
        type=int,
        default=PackingConfig.devices,
        help="the devices that share a step",
    )

    add_command("chat", _format_chat)
    return parser
