"""Command-line interface. Run ``python -m timbrel <command> --help`` for usage."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.dense import NetworkSettings
from timbrel.models.network import NetworkModel
from timbrel.operators.features import FEATURE_VIEW, run_sql
from timbrel.operators.profile import preview_profile
from timbrel.plans.comparison import compare_from_audio
from timbrel.plans.extraction import extract_corpus, refresh_features
from timbrel.plans.neural import (
    EXTRA_EPOCHS,
    TrainingSet,
    resume_training,
    load_export,
    load_training_set,
    train_and_test,
)
from timbrel.plans.profiling import profile_csv
from timbrel.plans.scoring import classify_features, classify_uploads, publish_forest
from timbrel.plans.training import analyse_feature_files
from timbrel.runtime import SESSION_SETTINGS
from timbrel.schema import FEATURE_COLUMNS, INPUT_WIDTH
from timbrel.settings import NUM_MAIN_GENRES, TARGET_GENRE
from timbrel.sources.corpus import Corpus, FolderCorpus, TableCorpus
from timbrel.sources.feature_csv import parse_lines, publish_feature_csv, read_lines
from timbrel.sources.storage import resolve_latest_path, publish_table
from timbrel.sources.tables import read_stream, read_table
from timbrel.sources.training_export import read_unkeyed_export
from timbrel.streaming.reports import STREAMING_REPORTS
from timbrel.streaming.scoring import start_scoring
from timbrel.streaming.uploads import start_feature_updates

ARGUMENTS = {
    "corpus": {"help": "folder with one subfolder of WAV files per genre"},
    "csv": {"help": "feature CSV file, or a folder of them"},
    "uploads": {"help": "Parquet feed of uploaded and removed files"},
    "matrix": {"help": "training export; with --labels, just the feature matrix"},
    "model": {"help": "where the forest is published"},
    "weights": {"help": "Parquet table of network tensors"},
    "names": {"help": "Parquet table of class names"},
    "input": {"help": "folder to which Parquet files are added"},
    "output": {"help": "where to publish the results"},
    "report": {"choices": sorted(STREAMING_REPORTS)},
    "statement": {"help": f"a SELECT on the view {FEATURE_VIEW}"},
    "--table": {
        "action": "store_true",
        "help": "the input is Parquet, with one row per file or line",
    },
    "--labels": {
        "help": "the labels of the matrix; as CSV files without ids, the two are paired line by line"
    },
    "--width": {
        "type": int,
        "default": INPUT_WIDTH,
        "help": "with --labels, the number of inputs",
    },
    "--classes": {
        "type": int,
        "default": NUM_MAIN_GENRES,
        "help": "with --labels, the number of classes",
    },
    "--wave-bytes": {
        "type": int,
        "help": "save progress after so much audio; by default 8 GiB for each core",
    },
    "--target": {
        "default": TARGET_GENRE,
        "help": "genre that the boosted trees detect",
    },
    "--epochs": {"type": int, "help": "passes over the training rows"},
    "--patience": {
        "type": int,
        "help": "stop after this many epochs without a lower validation loss",
    },
    "--every": {"help": "keep running and poll at this interval, such as '1 minute'"},
}


def _load_corpus(spark: SparkSession, args: argparse.Namespace) -> Corpus:
    return (TableCorpus if args.table else FolderCorpus)(spark, args.corpus)


def _load_csv_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_table(spark, args.csv, "feature_csv_lines")
        if args.table
        else read_lines(spark, args.csv)
    )


def _load_training_set(spark: SparkSession, args: argparse.Namespace) -> TrainingSet:
    if not args.labels:
        return load_export(spark, args.matrix)
    if args.table:
        features_df = read_table(spark, args.matrix, "training_features")
        labels_df = read_table(spark, args.labels, "training_labels")
    else:
        features_df, labels_df = read_unkeyed_export(spark, args.matrix, args.labels)
    return load_training_set(features_df, labels_df, args.width, args.classes)


def _load_network(spark: SparkSession, args: argparse.Namespace) -> NetworkModel:
    return NetworkModel.from_table(
        read_table(spark, resolve_latest_path(spark, args.weights), "network_weights")
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the feature table from a corpus of WAV clips. Reruns resume from saved progress."""
    return extract_corpus(
        spark, _load_corpus(spark, args), args.output, wave_bytes=args.wave_bytes
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge uploads into an existing feature table and regenerate its CSV export."""
    features_df = refresh_features(
        spark, read_table(spark, args.uploads, "audio_uploads"), args.output
    )
    publish_feature_csv(features_df, f"{args.output}/features")
    return features_df


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile feature files by genre."""
    return preview_profile(
        profile_csv(_load_csv_lines(spark, args), args.output).profile
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the complete rows of feature files."""
    features_df = parse_lines(_load_csv_lines(spark, args)).select(*FEATURE_COLUMNS)
    return publish_table(run_sql(features_df, args.statement), args.output)


def train_trees(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune and evaluate a random forest and a boosted detector on feature files, and export the training set."""
    results_df = analyse_feature_files(
        _load_csv_lines(spark, args), args.output, args.target
    )
    return results_df.select("model", "metric", "score").distinct()


def fit_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a random forest on all rows of feature files, without tuning, and save it."""
    publish_forest(parse_lines(_load_csv_lines(spark, args)), args.model)


def train_network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and evaluate the neural network."""
    settings = NetworkSettings(
        epochs=args.epochs or NetworkSettings.epochs, patience=args.patience
    )
    return train_and_test(
        _load_training_set(spark, args), args.output, settings
    ).test_scores


def resume_network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Continue training a saved network. Reruns resume from saved progress."""
    examples_df = _load_training_set(spark, args).pairs
    return resume_training(
        _load_network(spark, args),
        examples_df,
        args.output,
        args.epochs or EXTRA_EPOCHS,
    )


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train all three models from a corpus and compare their test scores. Reruns resume from saved progress."""
    return compare_from_audio(
        spark, _load_corpus(spark, args), args.output, args.target
    )


def classify_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the genre of each row in feature files with a saved random forest."""
    return publish_table(
        classify_features(parse_lines(_load_csv_lines(spark, args)), args.model),
        args.output,
    )


def classify_audio(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the genre of uploaded audio with a saved random forest."""
    return classify_uploads(
        read_table(spark, args.uploads, "audio_uploads"), args.model, args.output
    )


def stream_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a feature table from a stream of uploads."""
    start_feature_updates(
        read_stream(spark, args.input, "audio_uploads"), args.output, args.every
    ).awaitTermination()


def stream_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a report from a stream."""
    report = STREAMING_REPORTS[args.report]
    report.start(spark, args.input, args.output, args.every).awaitTermination()
    return report.read(spark, args.output)


def stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify a stream of feature vectors with a saved network."""
    vectors_df = read_stream(spark, args.input, "training_features")
    names_df = read_table(spark, args.names, "label_names")
    start_scoring(
        vectors_df, _load_network(spark, args), names_df, args.output, args.every
    ).awaitTermination()


COMMANDS: dict[Callable, str] = {
    extract: "corpus output --table --wave-bytes",
    refresh: "uploads output",
    profile: "csv output --table",
    sql: "csv statement output --table",
    train_trees: "csv output --table --target",
    fit_forest: "csv model --table",
    train_network: "matrix output --labels --table --width --classes --epochs --patience",
    resume_network: "matrix weights output --labels --table --width --classes --epochs",
    compare: "corpus output --table --target",
    classify_csv: "csv model output --table",
    classify_audio: "uploads model output",
    stream_features: "input output --every",
    stream_report: "report input output --every",
    stream_scores: "input weights names output --every",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per `COMMANDS` entry, using each function's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="timbrel",
        description="Audio descriptors and genre classification on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in arguments.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the current or a new Spark session, and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("timbrel").setLevel(logging.INFO)
    result = args.run(
        SparkSession.builder.appName("timbrel")
        .config(map=SESSION_SETTINGS)
        .getOrCreate(),
        args,
    )
    if result is not None:
        result.show(truncate=False)
