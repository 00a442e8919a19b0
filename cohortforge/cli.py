"""Command-line interface. Each subcommand runs one job from an input directory to an output directory."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from cohortforge.criteria import CANDIDATE_LISTS, PROFILES
from cohortforge.errors import JobError
from cohortforge.ml.settings import DEFAULT_SETTINGS, Settings
from cohortforge.operators.cohorts import compute_cohort_sizes
from cohortforge.operators.events import FAMILIES, build_feed_events
from cohortforge.operators.features import SAMPLE_MODULUS
from cohortforge.operators.rule_tables import label_by_rules
from cohortforge.plans import cohorts, experiment, feature_store, ingest, outside_orders
from cohortforge.plans.incremental import FeatureTable, LabelTable
from cohortforge.queries.catalog import QUERIES
from cohortforge.queries.features import patient_features
from cohortforge.session import build_session
from cohortforge.sources import csv_files
from cohortforge.sources.exports import DEFAULT_EXPORT_NAMES, ExportNames
from cohortforge.sources.feeds import CsvLayout, Feeds, read_csv_feeds, read_feeds
from cohortforge.sources.lists import create_candidates_df, read_candidates, read_rules
from cohortforge.sources.storage import write_table
from cohortforge.sources.tables import read_table
from cohortforge.streaming.aggregates import AbnormalLabMonitor, FeatureStream
from cohortforge.streaming.clusters import ClusterScoring, OnlineKMeans
from cohortforge.streaming.ingest import DiagnosisIngest, LabIngest
from cohortforge.streaming.labels import LabelStream
from cohortforge.streaming.runner import read_arrivals, await_termination

MAX_DISPLAY_ROWS = 40
STREAMS = (
    "labs",
    "diagnoses",
    "labels",
    "features",
    "abnormal-labs",
    "scores",
    "centres",
)
STATEFUL_STREAMS = ("labels", "scores", "centres")

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, show the first rows of its result, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "stream"
        and args.job in STATEFUL_STREAMS
        and args.tables is None
    ):
        parser.error(f"the {args.job} stream needs --tables")
    spark = spark or build_session(f"cohortforge {args.command}", dict(args.conf))
    try:
        result_df = args.run(spark, args)
    except JobError as error:
        print(f"cohortforge: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV feeds into event tables and a quarantine."""
    return ingest.ingest_files(
        spark, args.source, args.output, _layout(args), args.strict
    )


def _ingest_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load outside clinics' order files, whose headers differ, and profile their columns."""
    order_files_df = csv_files.read_whole_files(spark, args.source)
    write_table(
        csv_files.infer_column_types(order_files_df), args.output, "column_types"
    )
    return outside_orders.ingest_orders(order_files_df, args.output)


def _label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label the patients as diabetes cases, controls and others."""
    criteria = PROFILES[args.profile]
    return cohorts.write_labels(
        _load_events(spark, args, criteria.codes), args.output, criteria
    )


def _label_phenotypes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label the patients of CSV feeds for every phenotype in a folder of criteria files."""
    labels_df = label_by_rules(
        _load_csv_feeds(spark, args), read_rules(spark, args.rules)
    )
    stored_df = write_table(
        labels_df, args.output, "phenotype_labels", partition_by=["phenotype"]
    )
    return stored_df.groupBy("phenotype", "label").count().orderBy("phenotype", "label")


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the events of the cases and of the controls in CSV feeds."""
    stored_df = cohorts.export_cohorts(
        _load_csv_feeds(spark, args), args.output, PROFILES[args.profile]
    )
    return stored_df.groupBy("cohort", "family").count().orderBy("cohort", "family")


def _export_tsv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all labels and features as tab-separated files, and show the rejected rows."""
    return cohorts.export_patients(
        _load_events(spark, args),
        args.output,
        _build_export_names(args),
        PROFILES[args.profile],
    )


def _build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build features, their vocabulary and patient vectors."""
    candidates_df, families = _load_candidate_lists(spark, args, default={})
    return feature_store.write_feature_store(
        _load_events(spark, args), args.output, candidates_df, families
    )


def _cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the vectors that the features command stored, and score them against the stored labels."""
    return experiment.cluster_stored_vectors(
        spark, args.source, args.output, _build_settings(args)
    )


def _run_experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the patients on all features and on candidate features, and compare cluster purity."""
    candidate_lists = _load_candidate_lists(
        spark,
        args,
        default={
            family: f"{args.source}/candidates/{family}.txt" for family in FAMILIES
        },
    )
    criteria = PROFILES[args.profile]
    return experiment.compare_feature_sets(
        _load_events(spark, args),
        args.output,
        *candidate_lists,
        criteria,
        _build_settings(args),
    )


def _cluster_sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster a patient sample of exported features, and score it against exported labels."""
    export_names = _build_export_names(args)
    return experiment.cluster_exported_sample(
        spark,
        args.source,
        args.output,
        _build_settings(args),
        args.one_in,
        export_names,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the scaler, PCA and both clustering models."""
    experiment.train_model(
        _load_events(spark, args), args.output, _build_settings(args)
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign patients to clusters using a saved model."""
    return write_table(
        experiment.score(_load_events(spark, args), args.model), args.output, "scores"
    )


def _merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery of CSV feeds into stored feature and label tables."""
    feeds = read_csv_feeds(
        spark, args.source, f"{args.output}/deliveries/{args.number}", _layout(args)
    )
    label_table = LabelTable(spark, args.output, PROFILES[args.profile])
    FeatureTable(spark, args.output).apply(args.number, feeds)
    label_table.apply(args.number, feeds)
    return compute_cohort_sizes(label_table.labels())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in SOURCE/<table>."""
    read_stream = partial(
        read_arrivals, spark, args.source, files_per_batch=args.files_per_batch
    )
    output = args.output
    criteria = PROFILES[args.profile]
    match args.job:
        case "labs":
            job = LabIngest(spark, output)
            inputs = [read_stream("lab_results")]
        case "diagnoses":
            job = DiagnosisIngest(spark, output)
            inputs = [read_stream("encounters"), read_stream("encounter_dx")]
        case "labels":
            event_streams = map(
                read_stream, ("encounter_dx", "lab_results", "medication_orders")
            )
            job = LabelStream(spark, output, criteria)
            inputs = [read_table(spark, args.tables, "encounters"), *event_streams]
        case "features":
            job = FeatureStream(spark, output)
            inputs = [read_stream("lab_results"), read_stream("medication_orders")]
        case "abnormal-labs":
            job = AbnormalLabMonitor(spark, output, criteria)
            inputs = [read_stream("lab_results")]
        case "scores":
            job = ClusterScoring(spark, output, _build_settings(args))
            inputs = [
                patient_features(spark, args.tables),
                read_stream("feature_lines"),
            ]
        case "centres":
            job = OnlineKMeans(spark, output, _build_settings(args))
            inputs = [
                read_feeds(spark, args.tables),
                Feeds(*map(read_stream, Feeds._fields)),
            ]
    await_termination(job.start(*inputs, interval=args.interval))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    query = QUERIES[args.name]
    output_kwargs = (
        {"output": args.output} if "output" in signature(query).parameters else {}
    )
    return write_table(
        query(spark, args.source, **output_kwargs), args.output, args.name
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query on CSV feeds, each registered as a view named after the feed."""
    feeds = read_csv_feeds(spark, args.source, args.output, _layout(args), whole=True)
    return write_table(feeds.sql(args.question), args.output, "answer")


def _layout(args: Namespace) -> CsvLayout:
    return CsvLayout(dict(args.file), line_end="\r" if args.carriage_returns else "\n")


def _load_csv_feeds(spark: SparkSession, args: Namespace) -> Feeds:
    return read_csv_feeds(spark, args.source, args.output, _layout(args))


def _load_events(
    spark: SparkSession, args: Namespace, relevant_codes: Collection[str] | None = None
) -> DataFrame:
    return (
        ingest.read_ingested_events(spark, args.source)
        if args.stored
        else build_feed_events(_load_csv_feeds(spark, args), relevant_codes)
    )


def _load_candidate_lists(
    spark: SparkSession, args: Namespace, default: dict[str, str]
) -> tuple[DataFrame | None, Collection[str]]:
    """Return the candidate features, if any, and the feature families that have a candidate list."""
    if args.diabetes_candidates:
        return create_candidates_df(spark, CANDIDATE_LISTS[args.profile]), FAMILIES
    paths = {
        family: path for family in FAMILIES if (path := getattr(args, f"{family}_list"))
    } or default
    return read_candidates(spark, paths) if paths else None, list(paths)


def _build_export_names(args: Namespace) -> ExportNames:
    return ExportNames(args.labels_file, args.features_file)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        components=args.components,
        clusters=args.clusters,
        seed=args.seed,
        fit_tasks=args.fit_tasks,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    csv_opts, stored_opts, profile_opts, candidate_opts, export_opts, fit_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    csv_opts.add_argument(
        "--file",
        metavar="FEED=NAME",
        help="the file of a feed that is not in <feed>.csv",
        **key_value_kwargs,
    )
    csv_opts.add_argument(
        "--carriage-returns",
        action="store_true",
        help="lines end in bare carriage returns",
    )
    stored_opts.add_argument(
        "--stored",
        action="store_true",
        help="SOURCE is the output of ingest, not CSV feeds",
    )
    for family in FAMILIES:
        candidate_opts.add_argument(
            f"--{family}-list",
            metavar="FILE",
            help=f"keep only these {family} features",
        )
    candidate_opts.add_argument(
        "--diabetes-candidates", action="store_true", help="use the built-in lists"
    )
    for kind, name in DEFAULT_EXPORT_NAMES._asdict().items():
        export_opts.add_argument(
            f"--{kind}-file",
            metavar="NAME",
            default=name,
            help=f"the tab-separated {kind}",
        )
    profile_opts.add_argument(
        "--profile",
        choices=PROFILES,
        default="coded",
        help="the version of the diabetes criteria",
    )
    fit_opts.add_argument(
        "--components",
        type=int,
        default=DEFAULT_SETTINGS.components,
        help="principal components to keep",
    )
    fit_opts.add_argument(
        "--clusters",
        type=int,
        default=DEFAULT_SETTINGS.clusters,
        help="clusters to fit",
    )
    fit_opts.add_argument(
        "--seed", type=int, default=DEFAULT_SETTINGS.seed, help="seed of the fits"
    )
    fit_opts.add_argument(
        "--fit-tasks",
        type=int,
        help="tasks of the fits; like the seed, this affects their result",
    )

    parser = ArgumentParser(
        prog="cohortforge",
        description="Patient cohorts, features and clusters on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, /, *parents: ArgumentParser, **leading_args: dict
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for arg_name, arg_kwargs in leading_args.items():
            subparser.add_argument(arg_name, metavar=arg_name.upper(), **arg_kwargs)
        subparser.add_argument("source", metavar="SOURCE", help="the input folder")
        subparser.add_argument("output", metavar="OUTPUT", help="the output folder")
        subparser.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
        )
        return subparser

    add_command("ingest", _ingest, csv_opts).add_argument(
        "--strict", action="store_true", help="fail on invalid rows"
    )
    add_command("orders", _ingest_orders)
    add_command("label", _label, csv_opts, stored_opts, profile_opts)
    add_command("phenotypes", _label_phenotypes, csv_opts).add_argument(
        "--rules", required=True, help="the folder of criteria files"
    )
    add_command("export", _export, csv_opts, profile_opts)
    add_command("share", _export_tsv, csv_opts, stored_opts, profile_opts, export_opts)
    add_command(
        "features", _build_features, csv_opts, stored_opts, profile_opts, candidate_opts
    )
    add_command("cluster", _cluster, fit_opts)
    add_command(
        "experiment",
        _run_experiment,
        csv_opts,
        stored_opts,
        profile_opts,
        candidate_opts,
        fit_opts,
    )
    add_command("sample", _cluster_sample, export_opts, fit_opts).add_argument(
        "--one-in",
        type=int,
        default=SAMPLE_MODULUS,
        help="sample one patient in this many",
    )
    add_command("train", _train, csv_opts, stored_opts, fit_opts)
    add_command("score", _score, csv_opts, stored_opts).add_argument(
        "--model", required=True, help="the output folder of train"
    )
    add_command("deliver", _merge_delivery, csv_opts, profile_opts).add_argument(
        "--number",
        type=int,
        required=True,
        help="the delivery's number, higher than any before",
    )
    stream_parser = add_command(
        "stream",
        _stream,
        profile_opts,
        fit_opts,
        job={"choices": STREAMS, "help": ", ".join(STREAMS)},
    )
    stream_parser.add_argument(
        "--tables",
        help="the Parquet feeds known so far, for encounters or to fit the model",
    )
    stream_parser.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a feed that one batch takes",
    )
    add_command(
        "query", _run_query, name={"choices": QUERIES, "help": ", ".join(QUERIES)}
    )
    add_command("sql", _run_sql, csv_opts, question={"help": "the SQL text"})
    return parser
