"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED
from iowarden.operators import alarms, inspection, scoring
from iowarden.operators.features import has_all_features, filter_trainable_rows
from iowarden.operators.learners import LEARNERS, Learner
from iowarden.operators.metrics import CONFUSION_CELLS, with_auc_rank
from iowarden.operators.sampling import N_FOLDS, SPLIT_UNITS, TEST_FRACTION
from iowarden.plans import detection, features, ingest, retraining, training, workflow
from iowarden.queries import catalog
from iowarden.schema import FEATURE_SETS, TABLE_SCHEMAS
from iowarden.session import build_session
from iowarden.sources import storage
from iowarden.sources.folder_tree import FolderTreeSource
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.models import SavedModels
from iowarden.sources.recordings import (
    RecordingSource,
    TraceTables,
    UploadedFiles,
    read_traces,
)
from iowarden.sources.sinks import save_table, write_table
from iowarden.sources.stage_tables import read_training_table
from iowarden.sources.tables import (
    MAX_FILES_PER_TRIGGER,
    read_parquet_stream,
    read_parquet,
    table_path,
)
from iowarden.streaming import monitors
from iowarden.streaming.features import append_features
from iowarden.streaming.ingest import compact_uploads, ingest_arrivals, upsert_uploads

SOURCES = {
    "tree": FolderTreeSource,
    "uploads": UploadedFiles.at,
    "tables": TraceTables.at,
}
FILE_SOURCES = ("tree", "uploads")
# Stream name -> (source table, function that starts the streaming query).
STREAMS = {
    "ingest": ("recordings", ingest_arrivals),
    "uploads": ("recording_files", upsert_uploads),
    "features": ("trace_v1", append_features),
    "classes": ("trace_v1", monitors.monitor_classes),
    "alarms": ("trace_v1", monitors.monitor_alarms),
    "quality": ("score_log", monitors.monitor_quality),
}
# Row limit for printing tables that grow with the input; reports are printed in full.
PREVIEW_ROWS = 200
PROGRESS_BAR_WIDTH = 60

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("iowarden").setLevel(logging.INFO)
    spark = build_session(f"iowarden {args.command}", dict(args.conf))
    _check_inputs_not_overwritten(spark, args)
    args.run(spark, args)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select recordings and write their normalised requests in batches, resuming earlier runs."""
    output = IngestOutput(spark, args.output)
    ingest.ingest(_create_source(spark, args), output, **_get_ingest_options(args))
    _show_quarantine(output)


def run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest recording files and record the selection decision and outcome for each folder."""
    output = IngestOutput(spark, args.output)
    report = ingest.audit(
        _create_source(spark, args), output, **_get_ingest_options(args)
    )
    totals = (F.count("*").alias("n_folders"), F.sum("n_rows").alias("n_rows"))
    _show_all_rows(
        report.groupBy("decision", "outcome")
        .agg(*totals)
        .orderBy("decision", "outcome")
    )


def run_retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry the quarantined files of an ingest output and add the recovered requests."""
    output = IngestOutput(spark, args.output)
    ingest.retry_quarantined(_create_source(spark, args), output)
    _show_quarantine(output)


def run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine ingested requests that no model can use, with the rejection reason."""
    _show_all_rows(
        features.quarantine_unusable(spark, args.input, args.output)
        .groupBy("reason")
        .count()
    )


def run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training table from ingested requests."""
    keep_id = args.keep_recording_id
    features.build_training_table(
        spark, args.input, args.output, keep_recording_id=keep_id
    )


def run_classes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the class balance of a training table or sample."""
    _show_all_rows(features.read_class_balance(spark, args.input))


def run_sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stratified sample of a training table, using the same fraction for every class."""
    features.downsample(
        spark, args.input, args.output, args.fraction, args.seed, args.files
    )
    _show_all_rows(
        features.compare_sample_balance(spark, args.input, args.output).orderBy("label")
    )


def run_balance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an approximately class-balanced sample of a training table."""
    _show_all_rows(
        features.balance_training_table(spark, args.input, args.output, args.seed)
    )


def run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, evaluate and save classifiers with their configured hyperparameters."""
    _show_model_reports(
        training.train(spark, args.input, args.output, **_get_model_options(args))
    )


def run_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a cross-validated grid search, then fit, evaluate and save the best models."""
    options = _get_model_options(args) | {"sample_fraction": args.sample}
    _show_model_reports(training.tune(spark, args.input, args.output, **options))


def run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, build the training table and train, keeping every stage's output."""
    source = _create_source(spark, args)
    _show_model_reports(
        workflow.recordings_to_models(
            spark, source, args.output, **_get_model_options(args)
        )
    )


def run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a new boosted model, and promote it if it beats the saved one on the latest requests."""
    retraining.retrain(spark, args.input, args.models, args.output)
    for table in ("reports", "current"):
        _show_all_rows(read_parquet(spark, storage.join(args.output, table)))


def run_inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size and the feature importances of saved tree models."""
    saved_models = SavedModels.at(spark, args.models)
    importances = _write_if_requested(
        inspection.feature_importances(saved_models), args.output
    )
    bar = F.rpad(
        F.repeat(F.lit("#"), F.round(F.col("importance") * PROGRESS_BAR_WIDTH)),
        PROGRESS_BAR_WIDTH,
        " ",
    )
    _show_all_rows(importances.withColumn("bar", bar).orderBy("model_id", "place"))
    if args.trees:
        save_table(inspection.describe_trees(saved_models), args.trees)


def run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a training table with saved models and write the scored rows."""
    rows = read_training_table(spark, args.input).where(has_all_features())
    save_table(
        scoring.score_with_models(rows, SavedModels.at(spark, args.models)), args.output
    )


def run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate saved models on a training table and show the metrics."""
    saved_models = SavedModels.at(spark, args.models)
    metrics = scoring.evaluate_models(
        filter_trainable_rows(read_training_table(spark, args.input)), saved_models
    )
    named_metrics = saved_models.models.select("model_id", "model_name").join(
        metrics, "model_id"
    )
    _show_all_rows(_write_if_requested(named_metrics, args.output).orderBy("model_id"))


def run_detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the alarms that the latest boosted model raises on a table of uploaded files."""
    summaries = detection.detect(spark, args.input, args.models, args.output)
    _show_preview(summaries.orderBy("readable", F.desc("n_alarms"), "recording_id"))


def run_delays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each saved model's detection delay for each attack in a training table."""
    rows = filter_trainable_rows(read_training_table(spark, args.input))
    saved_models = SavedModels.at(spark, args.models)
    _show_preview(
        write_table(alarms.compute_detection_delays(rows, saved_models), args.output)
    )


def run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the feature contributions to the alarms in each recording of a training table."""
    rows = read_training_table(spark, args.input).where(has_all_features())
    _show_preview(
        write_table(
            alarms.explain(rows, SavedModels.at(spark, args.models)), args.output
        )
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    table, job = STREAMS[args.stream]
    if "traces" in args:
        job = partial(job, read_traces=partial(read_traces, spark, args.traces))
    if "models" in args:
        job = partial(job, saved=SavedModels.at(spark, args.models))
    stream_df = read_parquet_stream(spark, args.input, table, args.max_files)
    job(stream_df, output=args.output, interval=args.interval).awaitTermination()


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the output of a stopped uploads stream to reclaim space from superseded uploads."""
    print(f"Rewrote {compact_uploads(spark, args.output)} folders")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries over a folder of tables."""
    _show_preview(
        _write_if_requested(
            catalog.QUERIES[args.name](spark, args.data_dir), args.output
        )
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser; each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        "iowarden", description="Detect ransomware in disk traces."
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    paths = ("input", "output")
    _add_ingest_args(add_command("ingest", run_ingest, *paths), list(SOURCES))
    _add_ingest_args(add_command("audit", run_audit, *paths), FILE_SOURCES)
    _add_source_args(add_command("retry", run_retry, *paths), FILE_SOURCES)
    add_command("validate", run_validate, *paths)
    add_command("features", run_features, *paths).add_argument(
        "--keep-recording-id",
        action="store_true",
        help="needed for --split-by recording",
    )
    add_command("classes", run_classes, "input")
    sample_parser = add_command("sample", run_sample, *paths)
    sample_parser.add_argument("fraction", type=float)
    sample_parser.add_argument("--seed", type=int, default=SEED)
    sample_parser.add_argument(
        "--files", type=int, help="write so many files instead of label folders"
    )
    add_command("balance", run_balance, *paths).add_argument(
        "--seed", type=int, default=SEED
    )

    _add_model_args(add_command("train", run_train, *paths))
    tune_parser = add_command("tune", run_tune, *paths)
    _add_model_args(tune_parser)
    _add_key_value_arg(
        tune_parser,
        "--grid",
        "values to search, as in maxDepth=4,6,8, instead of the usual grid",
    )
    tune_parser.add_argument("--folds", type=int, default=N_FOLDS)
    tune_parser.add_argument(
        "--sample", type=float, help="search on this fraction of the train rows"
    )
    workflow_parser = add_command("workflow", run_workflow, *paths)
    _add_source_args(workflow_parser, list(SOURCES))
    _add_model_args(workflow_parser)
    add_command("retrain", run_retrain, "models", *paths)

    inspect_parser = add_command("inspect", run_inspect, "models")
    inspect_parser.add_argument(
        "--trees", metavar="PATH", help="also write every tree's rules"
    )
    add_command("score", run_score, "models", *paths)
    evaluate_parser = add_command("evaluate", run_evaluate, "models", "input")
    add_command("detect", run_detect, "models", *paths)
    add_command("delays", run_delays, "models", *paths)
    add_command("explain", run_explain, "models", *paths)
    _add_stream_subparsers(add_command("stream", run_stream))
    add_command("compact", run_compact, "output")

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    for report_parser in (inspect_parser, evaluate_parser, query_parser):
        report_parser.add_argument("--output", help="also write the whole result there")
    return parser


def _add_source_args(parser: argparse.ArgumentParser, choices: Sequence[str]) -> None:
    parser.add_argument(
        "--source", choices=choices, default="tree", help="form of the input"
    )
    parser.add_argument(
        "--inventory", help="Parquet table of a tree's paths, to save listing it"
    )


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_ingest_args(parser: argparse.ArgumentParser, sources: Sequence[str]) -> None:
    _add_source_args(parser, sources)
    parser.add_argument(
        "--add-new", action="store_true", help="also list new recordings"
    )
    parser.add_argument(
        "--refresh", action="store_true", help="list anew and start over"
    )
    parser.add_argument(
        "--victim-sets", nargs="+", metavar="SET", help="default: Set 1 and Set 2"
    )
    parser.add_argument(
        "--batch-size", type=int, help="recordings per batch; default: 50"
    )
    parser.add_argument(
        "--batches-per-commit", type=int, help="how often progress is recorded"
    )
    parser.add_argument(
        "--max-batches", type=int, help="leave further batches to the next run"
    )
    parser.add_argument("--run-id", help="name of this run in the progress table")


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(folds=N_FOLDS, grid=[])
    parser.add_argument("--learners", nargs="+", choices=LEARNERS, default=["gbt"])
    _add_key_value_arg(
        parser, "--param", "an MLlib parameter, for the learners that have it"
    )
    parser.add_argument("--features", choices=FEATURE_SETS, default="full19")
    parser.add_argument(
        "--scale", action="store_true", help="standardise for linear models"
    )
    parser.add_argument("--split-by", choices=SPLIT_UNITS, default="row")
    parser.add_argument("--test-fraction", type=float, default=TEST_FRACTION)
    parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of the split and the folds"
    )


def _add_stream_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="stream", required=True)
    for name, (table, job) in STREAMS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "input", help=f"folder in which files like {table} arrive"
        )
        subparser.add_argument("output")
        subparser.add_argument(
            "--interval", help="keep running and poll this often, as in '1 minute'"
        )
        subparser.add_argument("--max-files", type=int, default=MAX_FILES_PER_TRIGGER)
    subparsers.choices["ingest"].add_argument(
        "--traces", required=True, help="folder of trace tables"
    )
    subparsers.choices["alarms"].add_argument(
        "--models", required=True, help="saved models"
    )


def _check_inputs_not_overwritten(
    spark: SparkSession, args: argparse.Namespace
) -> None:
    """Reject any command whose output paths would overwrite one of its inputs."""
    arg_values = vars(args)
    inputs = [
        *filter(
            None,
            map(arg_values.get, ("input", "models", "traces", "data_dir", "inventory")),
        )
    ]
    table_paths = [
        table_path(folder, table) for folder in inputs for table in TABLE_SCHEMAS
    ]
    for output in filter(None, map(arg_values.get, ("output", "trees"))):
        storage.validate_no_path_overlap(spark, [*inputs, *table_paths], output)


def _create_source(spark: SparkSession, args: argparse.Namespace) -> RecordingSource:
    if args.source == "tree" and args.inventory:
        return FolderTreeSource(
            spark, args.input, inventory=read_parquet(spark, args.inventory)
        )
    return SOURCES[args.source](spark, args.input)


def _get_ingest_options(args: argparse.Namespace) -> dict:
    selection_options = ("add_new", "refresh", "victim_sets", "batch_size")
    progress_options = ("batches_per_commit", "max_batches", "run_id")
    return {
        name: getattr(args, name) for name in (*selection_options, *progress_options)
    }


def _get_model_options(args: argparse.Namespace) -> dict:
    params = {name: _parse_value(text) for name, text in args.param}
    grid = {name: tuple(map(_parse_value, text.split(","))) for name, text in args.grid}
    learners = [LEARNERS[name] for name in dict.fromkeys(args.learners)]
    for name in params | grid:
        if not any(hasattr(learner.estimator, name) for learner in learners):
            raise SystemExit(f"none of the learners has the parameter {name}")
    if not all(
        isinstance(value, int | float) for values in grid.values() for value in values
    ):
        raise SystemExit("only numbers can be searched")

    def configure_learner(learner: Learner) -> Learner:
        learner_params, learner_grid = (
            {
                name: value
                for name, value in overrides.items()
                if hasattr(learner.estimator, name)
            }
            for overrides in (params, grid)
        )
        return replace(
            learner.with_params(**learner_params),
            grid=learner_grid or learner.grid,
            scaled=args.scale and learner.is_linear,
        )

    experiment = training.ExperimentConfig(
        FEATURE_SETS[args.features],
        args.split_by,
        args.test_fraction,
        args.folds,
        args.seed,
    )
    return {
        "learners": [configure_learner(learner) for learner in learners],
        "experiment": experiment,
    }


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _write_if_requested(rows: DataFrame, path: str | None) -> DataFrame:
    return write_table(rows, path) if path else rows


def _show_all_rows(df: DataFrame) -> None:
    df.show(2**31 - 1, truncate=False)


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _show_quarantine(output: IngestOutput) -> None:
    quarantine = output.quarantine()
    if not quarantine.isEmpty():
        _show_preview(
            quarantine.select("batch_no", "data_path", "reason", "error").orderBy(
                "data_path"
            )
        )


def _show_model_reports(reports: DataFrame) -> None:
    """Print each model's full report, then the tuning trials, then the AUC ranking."""
    for report in reports.drop("trials").collect():
        fields = {
            name: value for name, value in report.asDict().items() if value is not None
        }
        print(*(f"{name:<22}{value}" for name, value in fields.items()), "", sep="\n")
    trials = reports.select("model_name", F.inline("trials"))
    if not trials.isEmpty():
        _show_all_rows(trials)
    metric_names = ("auc_roc", "auc_pr", "f1_benign", "f1_ransomware", "accuracy")
    rounded_metrics = (F.round(name, 4).alias(name) for name in metric_names)
    _show_all_rows(
        with_auc_rank(reports, "model_name").select(
            "place", "model_name", *rounded_metrics, *CONFUSION_CELLS
        )
    )
    if not reports.where(F.isnull("model_path")).isEmpty():
        raise SystemExit("the input has no usable train rows")
