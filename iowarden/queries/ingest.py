"""Queries for selecting, ingesting and auditing recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators import audit
from iowarden.operators.normalize import count_cast_losses, union_traces
from iowarden.operators.selection import (
    SelectionOptions,
    filter_approved,
    decide_approval,
)
from iowarden.plans.ingest import ingest, prepare_manifest, write_batches
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.parquet_files import read_footers
from iowarden.sources.recordings import TraceTables, UploadedFiles
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import read_table


def recording_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording folder's ingestion decision: approved, or the rejection reason."""
    return decide_approval(read_table(spark, data_dir, "recordings"))


def recording_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered manifest of approved recording files and their batches."""
    output = _create_ingest_output(spark)
    prepare_manifest(lambda: read_table(spark, data_dir, "recordings"), output)
    return output.manifest.read().drop(*SelectionOptions._fields)


def ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the approved recordings from both trace tables and return the written requests."""
    output = _create_ingest_output(spark)
    ingest(TraceTables.at(spark, data_dir), output)
    return output.requests()


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest upload of each approved recording and return the written requests."""
    output = _create_ingest_output(spark)
    ingest(UploadedFiles.at(spark, data_dir), output)
    return output.requests()


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted ingest and return each batch's size and the run that completed it.

    Run 1 completes half of the batches, then writes the next one without marking it as completed.
    Run 2 completes the remaining batches, and run 3 is a no-op.
    """
    source = TraceTables.at(spark, data_dir)
    output = _create_ingest_output(spark)
    midpoint = prepare_manifest(source.recordings, output).n_batches // 2
    ingest(source, output, max_batches=midpoint, run_id="1")
    write_batches(source, output, range(midpoint, midpoint + 1))
    ingest(source, output, run_id="2")
    ingest(source, output, run_id="3")

    grouped_by_batch = output.rows_per_recording().groupBy("batch_no")
    progress_df = output.progress().selectExpr(
        "batch_no", "int(run_id) as completed_in_run"
    )
    batch_sizes_df = grouped_by_batch.agg(
        F.count("*").alias("n_recordings"), F.sum("n_rows").alias("n_rows")
    )
    return batch_sizes_df.join(progress_df, "batch_no")


def quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved recordings whose latest upload is unreadable, with the batch and reason."""
    source = UploadedFiles.at(spark, data_dir)
    output = _create_ingest_output(spark)
    ingest(source, output)
    columns = ("recording_id", "upload_id", "batch_no", "n_bytes", "reason", "error")
    return output.quarantine().select(*columns)


def file_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct upload schemas with their file, recording and row counts."""
    return audit.summarize_layouts(_read_upload_footers(spark, data_dir))


def file_schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns in each upload that would break a strict union with the canonical schema."""
    return audit.find_header_conflicts(_read_upload_footers(spark, data_dir))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values rejected or truncated by casting, per ``trace_v2`` column."""
    return count_cast_losses(read_table(spark, data_dir, "trace_v2"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each approved recording's rows before and after cleaning; flag label/folder conflicts."""
    source = TraceTables.at(spark, data_dir)
    return audit.reconcile_recordings(
        filter_approved(source.recordings()), union_traces(source.traces)
    )


def _create_ingest_output(spark: SparkSession) -> IngestOutput:
    return IngestOutput(spark, make_temp_path(spark, "ingest"))


def _read_upload_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "recording_files")
    return read_footers(
        uploads_df.selectExpr("upload_id", "recording_id", "file_bytes as file")
    )
