"""Tables in the ingest job's output directory.

::

    decisions/    every discovered recording, either approved or with a rejection reason
    manifest/     the approved recordings, in order, with their batch numbers
    progress/     one row per completed batch
    requests/attempt=<a>/from_batch=<b>/batch_no=<n>/    the canonical requests
    files/attempt=<a>/from_batch=<b>/status=<status>/    the read outcome of each data file
    report/       decision and outcome of every recording, as of the last audit
    staging/      table rows partitioned by commit; only left behind by an interrupted run

Attempt 0 is the initial read, and each retry increments it. A commit writes only the partitions
keyed by its first batch. A restart resumes from that same batch, overwriting any partial output.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iowarden.operators.selection import SelectionOptions
from iowarden.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from iowarden.sources import storage
from iowarden.sources.sinks import READ_ERRORS, RevisableTable, save_table, write_table
from iowarden.sources.tables import create_report_df, read_parquet

log = logging.getLogger(__name__)

REQUESTS_FOLDER = "requests"
DECISIONS_SCHEMA = (
    "recording_id bigint, class_folder string, victim_data string, decision string, error string, "
    "data_path string, metadata_path string"
)
MANIFEST_SCHEMA = (
    "recording_id bigint, list_position bigint, batch_no bigint, "
    "data_path string, metadata_path string, victim_sets array<string>, batch_size bigint"
)
PROGRESS_SCHEMA = "batch_no bigint, run_id string, completed_at timestamp"
FILES_SCHEMA = (
    "recording_id bigint, list_position bigint, batch_no bigint, data_path string, "
    "upload_id bigint, n_bytes bigint, n_rows bigint, reason string, error string, "
    "attempt int, from_batch bigint, status string"
)
REPORT_SCHEMA = (
    "recording_id bigint, class_folder string, data_path string, decision string, "
    "batch_no bigint, outcome string, n_rows bigint, error string"
)


class ManifestSize(NamedTuple):
    n_recordings: int = 0
    n_batches: int = 0


@dataclass(frozen=True)
class IngestOutput:
    """Reads and writes the tables under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def manifest(self) -> RevisableTable:
        return RevisableTable(self.spark, self._path("manifest"), MANIFEST_SCHEMA)

    @property
    def decisions(self) -> RevisableTable:
        return RevisableTable(self.spark, self._path("decisions"), DECISIONS_SCHEMA)

    @property
    def report(self) -> RevisableTable:
        return RevisableTable(self.spark, self._path("report"), REPORT_SCHEMA)

    def listed(self, batches: range) -> DataFrame:
        """Return the manifest rows for ``batches``."""
        in_batch_range = F.col("batch_no").between(batches.start, batches.stop - 1)
        return self.manifest.read().where(in_batch_range)

    def files(self) -> DataFrame:
        """Return every attempted data file with the outcome of its latest completed attempt."""
        if not storage.exists(self.spark, self._path("files")):
            return create_report_df(self.spark, [], FILES_SCHEMA)
        attempts_df = read_parquet(self.spark, self._path("files"), FILES_SCHEMA)
        latest_attempt = F.max("attempt").over(Window.partitionBy("list_position"))
        completed_df = attempts_df.where(
            F.col("attempt") < self.next_attempt()
        ).withColumn("last", latest_attempt)
        return completed_df.where(F.col("attempt") == F.col("last")).drop("last")

    def quarantine(self) -> DataFrame:
        """Return the data files that were unreadable on their latest attempt."""
        return self.files().where(F.col("status") == "quarantined")

    def manifest_size(self) -> ManifestSize:
        """Return the manifest size, or zero if it is missing, unreadable or incomplete."""
        return self.describe_manifest()[0]

    def describe_manifest(self) -> tuple[ManifestSize, SelectionOptions | None]:
        """Return the manifest size and selection options; options are None if the size is zero."""
        if not storage.exists(self.spark, self.manifest.path):
            return ManifestSize(), None
        max_exprs = map(F.max, ("list_position", "batch_no", *SelectionOptions._fields))
        try:
            stats_df = self.manifest.read().agg(F.count("*"), *max_exprs)
            n_recordings, last_position, last_batch, *options = stats_df.first()
        except READ_ERRORS:
            log.warning("The manifest in %s is unreadable", self.root)
            return ManifestSize(), None
        if last_position != n_recordings - 1:
            return ManifestSize(), None
        return ManifestSize(
            n_recordings, last_batch + 1
        ), SelectionOptions().with_options(*options)

    def progress(self) -> DataFrame:
        """Return one row per completed batch, with the run that completed it."""
        if not storage.exists(self.spark, self._path("progress")):
            return create_report_df(self.spark, [], PROGRESS_SCHEMA)
        return read_parquet(self.spark, self._path("progress"), PROGRESS_SCHEMA)

    def first_pending_batch(self) -> int:
        """Return the batch to resume from, or 0 if progress is missing, unreadable or has gaps."""
        if not storage.exists(self.spark, self._path("progress")):
            return 0
        try:
            n_completed, last_batch = (
                self.progress().agg(F.count("*"), F.max("batch_no")).first()
            )
        except READ_ERRORS:
            log.warning("The progress in %s is unreadable", self.root)
            return 0
        return n_completed if last_batch == n_completed - 1 else 0

    def record_completed(self, batches: range, run_id: str) -> None:
        """Mark ``batches`` as completed, writing a single file so that the update is atomic."""
        path = self._path("progress")
        completed_df = self.spark.range(
            batches.start, batches.stop, numPartitions=1
        ).select(
            F.col("id").alias("batch_no"),
            F.lit(run_id).alias("run_id"),
            F.current_timestamp().alias("completed_at"),
        )
        if batches.start == 0:
            save_table(completed_df, path)
        else:
            completed_df.write.mode("append").parquet(path)

    def start_over(self) -> None:
        """Clear the progress and manifest tables so that a new manifest can be saved."""
        if storage.exists(self.spark, self._path("progress")):
            self.record_completed(range(0), run_id="")
        if storage.exists(self.spark, self.manifest.path):
            self.manifest.revise(create_report_df(self.spark, [], MANIFEST_SCHEMA))

    def requests(self) -> DataFrame:
        """Return all ingested requests with their ``batch_no``."""
        schema = f"{REQUEST_SCHEMA}, attempt int, from_batch bigint, batch_no bigint"
        return _select_batch_requests(
            read_parquet(self.spark, self._path(REQUESTS_FOLDER), schema)
        )

    def rows_per_recording(self) -> DataFrame:
        """Return each manifest recording with its ``batch_no`` and output row count, ``n_rows``."""
        join_keys = ["recording_id", "batch_no"]
        counts_df = (
            self.requests().groupBy(*join_keys).agg(F.count("*").alias("n_rows"))
        )
        return (
            self.manifest.read()
            .select(*join_keys)
            .join(counts_df, join_keys, "left")
            .fillna(0, ["n_rows"])
        )

    def write_requests(
        self, requests_df: DataFrame, attempt: int = 0, first_batch: int = 0
    ) -> None:
        """Write a commit's requests, partitioned by batch."""
        self._write_commit(
            _select_batch_requests(requests_df),
            REQUESTS_FOLDER,
            "batch_no",
            attempt,
            first_batch,
        )

    def write_files(
        self, files_df: DataFrame, attempt: int = 0, first_batch: int = 0
    ) -> DataFrame:
        """Write the outcomes of a commit's data files and read them back."""
        return self._write_commit(
            files_df, "files", "status", attempt, first_batch, write_table
        )

    def next_attempt(self) -> int:
        """Return the attempt number of the first retry that has not completed."""
        paths = (
            (attempt, self._commit_path("files", attempt, 0)) for attempt in count(1)
        )
        return next(
            attempt
            for attempt, path in paths
            if not storage.is_write_complete(self.spark, path)
        )

    def has_requests(self, attempt: int) -> bool:
        """Return whether the given retry attempt wrote any requests."""
        names = storage.list_entry_names(
            self.spark, self._commit_path(REQUESTS_FOLDER, attempt, 0)
        )
        return any(name.startswith("batch_no=") for name in names)

    def staging(self) -> str:
        """Return the staging path, which changes whenever the manifest is modified."""
        modified_at = storage.get_latest_modification_time(
            self.spark, self.manifest.path
        )
        return self._path("staging", f"{modified_at:%Y%m%dT%H%M%S.%f}")

    def _write_commit(
        self,
        df: DataFrame,
        table_name: str,
        partition_col: str,
        attempt: int,
        first_batch: int,
        write_fn: Callable = save_table,
    ) -> DataFrame | None:
        """Overwrite the whole table on the initial commit, otherwise only the commit's partition."""
        if attempt or first_batch:
            return write_fn(
                df, self._commit_path(table_name, attempt, first_batch), [partition_col]
            )
        commit_cols = {"attempt": F.lit(0), "from_batch": F.lit(0)}
        return write_fn(
            df.withColumns(commit_cols),
            self._path(table_name),
            [*commit_cols, partition_col],
        )

    def _commit_path(self, table_name: str, attempt: int, first_batch: int) -> str:
        return self._path(table_name, f"attempt={attempt}", f"from_batch={first_batch}")

    def _path(self, *parts: str) -> str:
        return storage.join(self.root, *parts)


def _select_batch_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.select("batch_no", *REQUEST_COLUMNS)
