"""Queries that run a streaming job over all files of a table and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from iowarden.sources.models import SavedModels
from iowarden.sources.recordings import read_traces
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import read_parquet_stream, table_path
from iowarden.streaming import features, ingest, monitors


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests of approved recordings as their metadata arrives."""
    job = partial(
        ingest.ingest_arrivals, read_traces=partial(read_traces, spark, data_dir)
    )
    return _run_stream_to_completion(
        spark, data_dir, "recordings", job, ingest.INGESTED_REQUESTS.read
    )


def stream_upload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming uploads, keeping the requests of each recording's latest readable one."""
    job = ingest.upsert_uploads
    return _run_stream_to_completion(
        spark, data_dir, "recording_files", job, ingest.current_requests
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the training table as requests arrive."""
    job = features.append_features
    return _run_stream_to_completion(
        spark, data_dir, "trace_v1", job, features.TRAINING_TABLE.read
    )


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming requests per hour and label, along with how many are complete."""
    job = monitors.monitor_classes
    return _run_stream_to_completion(
        spark, data_dir, "trace_v1", job, monitors.HOURLY_CLASSES.read
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the latest GBT model and aggregate alarms per process."""
    job = partial(monitors.monitor_alarms, saved=SavedModels.at(spark, data_dir))
    return _run_stream_to_completion(
        spark, data_dir, "trace_v1", job, monitors.PROCESS_ALARMS.read
    )


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's daily confusion matrix and accuracy as scores arrive."""
    job = monitors.monitor_quality
    return _run_stream_to_completion(
        spark, data_dir, "score_log", job, monitors.DAILY_CONFUSION.read
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: Callable[..., StreamingQuery],
    read_result: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    output_path = make_temp_path(spark, "stream")
    stream_df = read_parquet_stream(spark, table_path(data_dir, source), source)
    job(stream_df, output=output_path).awaitTermination()
    return read_result(spark, output_path)
