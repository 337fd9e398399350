"""Ingestion job: select recordings, normalise their requests and write them in batches.

Output and progress are tracked per batch of 50 recordings, but execution is per *commit*: a commit
writes multiple batches in one Spark job and then marks them all as completed. Each commit runs only
a few waves of tasks, regardless of input size. An interrupted run can be resumed from any point by
rerunning it with the same arguments.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.operators.selection import (
    SelectionOptions,
    assign_batches,
    decide_approval,
    with_paths,
)
from iowarden.sources import storage
from iowarden.sources.ingest_output import IngestOutput, ManifestSize
from iowarden.sources.parquet_files import is_outcome_row
from iowarden.sources.recordings import FileSource, RecordingSource, broadcast_if_small
from iowarden.sources.sinks import materialize, write_table
from iowarden.sources.staging import staged_by_commit

log = logging.getLogger(__name__)

_FILE_KEY_COLUMNS = ("recording_id", "list_position", "batch_no", "data_path")


def ingest(
    source: RecordingSource,
    output: IngestOutput,
    *,
    batches_per_commit: int | None = None,
    max_batches: int | None = None,
    run_id: str | None = None,
    **manifest_options,
) -> range:
    """Write the pending batches and return their batch numbers.

    Args:
        batches_per_commit: Batches per progress checkpoint. Estimated from input size by default.
        max_batches: Maximum number of batches to write. The rest stay pending for the next run.
        run_id: Identifier for this run in the progress table. Defaults to the application ID.
        manifest_options: Options passed to ``prepare_manifest``.
    """
    manifest_size = prepare_manifest(source.recordings, output, **manifest_options)
    pending_batches = range(output.first_pending_batch(), manifest_size.n_batches)[
        :max_batches
    ]
    log.info(
        "%d recordings in %d batches, %d of them to write",
        *manifest_size,
        len(pending_batches),
    )
    if pending_batches:
        commit_size = batches_per_commit or _estimate_batches_per_commit(
            source, output, pending_batches
        )
        run_id = run_id or output.spark.sparkContext.applicationId
        _commit_pending_batches(source, output, pending_batches, commit_size, run_id)
    elif manifest_size.n_batches == 0:
        write_batches(source, output, range(0))
    return pending_batches


def prepare_manifest(
    read_recordings: Callable[[], DataFrame],
    output: IngestOutput,
    *,
    add_new: bool = False,
    refresh: bool = False,
    victim_sets: Sequence[str] | None = None,
    batch_size: int | None = None,
) -> ManifestSize:
    """Ensure the approval decisions and the manifest are saved, and return the manifest size.

    The manifest lists the approved recordings. An existing manifest is reused without reading any
    metadata. With ``add_new``, recordings missing from it are re-evaluated and, if approved,
    appended as new batches, so existing batch assignments stay stable.
    ``victim_sets`` and ``batch_size`` default to the existing manifest's values. Changing them
    requires ``refresh``, which rebuilds the manifest. Rebuilding also resets progress, because
    batch numbers may change.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"a batch holds at least one recording, not {batch_size}")
    saved_size, saved_selection = output.describe_manifest()
    selection = (saved_selection or SelectionOptions()).with_options(
        victim_sets, batch_size
    )
    if refresh:
        saved_size = ManifestSize()
    if saved_size.n_recordings and selection != saved_selection:
        raise ValueError(
            f"{output.root} was listed with {saved_selection}; refresh to start over"
        )
    if saved_size.n_recordings and not add_new:
        return saved_size

    decisions_df = _build_decisions(read_recordings(), selection)
    if saved_size.n_recordings:
        _extend_manifest(decisions_df, output, selection, saved_size)
    else:
        output.start_over()
        output.manifest.replace(
            _build_manifest_entries(
                output.decisions.replace(decisions_df), selection, saved_size
            )
        )
    return output.manifest_size()


def write_batches(
    source: RecordingSource, output: IngestOutput, batches: range
) -> None:
    """Write the requests in ``batches`` without marking the batches as completed."""
    manifest_df = output.listed(batches)
    if not isinstance(source, FileSource):
        output.write_requests(source.requests(manifest_df), first_batch=batches.start)
        return
    with _decode_and_stage(source, manifest_df, "ingested") as (decoded_df, files_df):
        files_df = output.write_files(files_df, first_batch=batches.start)
        output.write_requests(
            _drop_damaged_file_rows(decoded_df, files_df), first_batch=batches.start
        )


def retry_quarantined(source: FileSource, output: IngestOutput) -> int:
    """Reprocess the current files of quarantined recordings and return the number recovered.

    Recovered requests are written as a new attempt, which is committed only once it also appears
    in the files table. A retry interrupted before that point is overwritten by the next retry.
    """
    attempt = output.next_attempt()
    quarantined_df = output.quarantine()
    outcome_columns = [*_FILE_KEY_COLUMNS, "upload_id", "n_bytes", "reason"]
    with _decode_and_stage(source, quarantined_df, "recovered") as (
        decoded_df,
        files_df,
    ):
        files_df = materialize(files_df, "retried-files")
        changed_df = files_df.select(*outcome_columns).subtract(
            quarantined_df.select(*outcome_columns)
        )
        n_changed, n_recovered = changed_df.agg(
            F.count("*"), F.count_if(F.isnull("reason"))
        ).first()
        if n_recovered or output.has_requests(attempt):
            output.write_requests(
                _drop_damaged_file_rows(decoded_df, files_df), attempt=attempt
            )
    if n_changed:
        output.write_files(files_df, attempt=attempt)
    log.info("Recovered %d recordings", n_recovered)
    return n_recovered


def audit(source: FileSource, output: IngestOutput, **options) -> DataFrame:
    """Run ``ingest``, then write and return an audit report with one row per recording folder.

    ``outcome`` is one of 'skipped', 'pending', 'no_file', 'quarantined' or 'ingested'. ``error``
    holds the metadata file's error, falling back to the data file's error.
    """
    ingest(source, output, **options)
    files_df = output.files().select(
        "data_path", "reason", "n_rows", F.col("error").alias("fault")
    )
    outcome = (
        F.when(F.isnull("batch_no"), "skipped")
        .when(F.col("batch_no") >= output.first_pending_batch(), "pending")
        .when(F.isnull("n_rows") | (F.col("reason") == "missing"), "no_file")
        .when(F.isnotnull("reason"), "quarantined")
        .otherwise("ingested")
    )
    return output.report.replace(
        output.decisions.read()
        .join(
            output.manifest.read().select("data_path", "batch_no"), "data_path", "left"
        )
        .join(files_df, "data_path", "left")
        .select(
            *("recording_id", "class_folder", "data_path", "decision", "batch_no"),
            outcome.alias("outcome"),
            F.zeroifnull("n_rows").alias("n_rows"),
            F.coalesce("error", "fault").alias("error"),
        )
    )


def _build_decisions(
    recordings_df: DataFrame, selection: SelectionOptions
) -> DataFrame:
    error_col = (
        F.col("error")
        if "error" in recordings_df.columns
        else F.lit(None).cast("string")
    )
    enriched_df = with_paths(recordings_df).withColumn("error", error_col)
    return decide_approval(
        enriched_df, selection.victim_sets, keep=["error", "data_path", "metadata_path"]
    )


def _build_manifest_entries(
    decisions_df: DataFrame, selection: SelectionOptions, saved_size: ManifestSize
) -> DataFrame:
    """Build manifest rows from persisted approvals, continuing the numbering from ``saved_size``."""
    approved_df = decisions_df.where(F.col("decision") == "approved")
    return assign_batches(approved_df, selection.batch_size, *saved_size).select(
        *("recording_id", "list_position", "batch_no", "data_path", "metadata_path"),
        F.lit(list(selection.victim_sets)).cast("array<string>").alias("victim_sets"),
        F.lit(selection.batch_size).cast("bigint").alias("batch_size"),
    )


def _extend_manifest(
    decisions_df: DataFrame,
    output: IngestOutput,
    selection: SelectionOptions,
    saved: ManifestSize,
) -> None:
    manifest_df = output.manifest.read()
    saved_decisions_df = output.decisions.read()
    unlisted_df = materialize(
        decisions_df.join(manifest_df, "data_path", "left_anti"), "unlisted"
    )
    if (
        not unlisted_df.select(*saved_decisions_df.columns)
        .subtract(saved_decisions_df)
        .isEmpty()
    ):
        unchanged_df = saved_decisions_df.join(unlisted_df, "data_path", "left_anti")
        output.decisions.revise(unchanged_df.unionByName(unlisted_df))
    if not unlisted_df.where(F.col("decision") == "approved").isEmpty():
        output.manifest.revise(
            manifest_df.unionByName(
                _build_manifest_entries(unlisted_df, selection, saved)
            )
        )


def _estimate_batches_per_commit(
    source: RecordingSource, output: IngestOutput, pending_batches: range
) -> int:
    if len(pending_batches) <= 1:
        return 1
    return math.ceil(
        len(pending_batches) / source.n_commits(output.listed(pending_batches))
    )


def _commit_pending_batches(
    source: RecordingSource,
    output: IngestOutput,
    pending_batches: range,
    commit_size: int,
    run_id: str,
) -> None:
    with staged_by_commit(source, output, pending_batches, commit_size) as get_source:
        for offset in range(0, len(pending_batches), commit_size):
            batches = pending_batches[offset : offset + commit_size]
            write_batches(get_source(batches), output, batches)
            output.record_completed(batches, run_id)
            log.info("Completed batches %d to %d", batches[0], batches[-1])


@contextmanager
def _decode_and_stage(
    source: FileSource, listed: DataFrame, if_readable: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Decode the listed files once and yield the staged rows and one status row per file."""
    spark = listed.sparkSession
    listed = listed.select(*_FILE_KEY_COLUMNS)
    is_readable = F.max("reason").isNull()
    agg_exprs = (
        *(
            F.max(name).alias(name)
            for name in ("upload_id", "n_bytes", "reason", "error")
        ),
        F.when(is_readable, F.sum("n_rows")).otherwise(0).alias("n_rows"),
        F.when(is_readable, if_readable).otherwise("quarantined").alias("status"),
    )
    with storage.scratch(
        spark, storage.make_temp_path(spark, "decoded")
    ) as staging_dir:
        decoded_df = write_table(source.requests(listed), staging_dir)
        outcomes_df = (
            decoded_df.where(is_outcome_row()).groupBy("list_position").agg(*agg_exprs)
        )
        yield decoded_df, listed.join(outcomes_df, "list_position")


def _drop_damaged_file_rows(decoded_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the decoded requests, excluding rows from partial reads of corrupt files."""
    quarantined_df = files_df.where(F.col("status") == "quarantined").select(
        "list_position"
    )
    quarantined_df = broadcast_if_small(quarantined_df, quarantined_df.count())
    return decoded_df.where(~is_outcome_row()).join(
        quarantined_df, "list_position", "left_anti"
    )
