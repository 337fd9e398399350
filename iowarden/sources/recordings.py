"""The ingest job's recording source interface and its table-backed implementations."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators.normalize import union_traces
from iowarden.operators.salting import repartition_salted, join_salted
from iowarden.session import count_splits, get_shuffle_parallelism
from iowarden.sources.parquet_files import decode_files
from iowarden.sources.tables import read_table

# Commit progress after about this many task waves, to limit the work lost in a crash.
TASK_WAVES_PER_COMMIT = 8
# This many recordings, with their paths, take about 150 MB as a broadcast hash table.
MAX_BROADCAST_RECORDINGS = 1_000_000


class RecordingSource(ABC):
    """Interface for the ingest job's input sources."""

    @abstractmethod
    def recordings(self) -> DataFrame:
        """Return one row per recording, with ``recording_id``, ``class_folder`` and ``metadata``."""

    @abstractmethod
    def requests(self, manifest_df: DataFrame) -> DataFrame:
        """Return the canonical requests of the recordings in ``manifest_df``, with ``batch_no``.

        Each batch spans few partitions to limit the number of output files; large batches are split.
        """

    @abstractmethod
    def n_commits(self, manifest_df: DataFrame) -> int:
        """Return the number of commits to use when ingesting the recordings in ``manifest_df``."""


class FileSource(RecordingSource):
    """A source of files that may be corrupt.

    ``requests`` returns the output of ``decode_files``, with ``list_position`` and ``upload_id``.
    """


class TableSource(RecordingSource):
    """A source whose recordings are spread across tables with a ``recording_id`` column."""

    @property
    @abstractmethod
    def tables(self) -> Sequence[DataFrame]:
        """The underlying input tables."""

    @abstractmethod
    def with_tables(self, tables: Sequence[DataFrame]) -> Self:
        """Return a copy of this source that reads from the given ``tables``."""

    def n_commits(self, manifest_df: DataFrame) -> int:
        return commits_for_tasks(
            manifest_df.sparkSession, sum(map(count_splits, self.tables))
        )


def commits_for_tasks(spark: SparkSession, n_tasks: int) -> int:
    """Return the number of commits to use for a workload of ``n_tasks`` tasks."""
    return max(
        1, math.ceil(n_tasks / (TASK_WAVES_PER_COMMIT * get_shuffle_parallelism(spark)))
    )


@dataclass(frozen=True)
class TraceTables(TableSource):
    """A source of requests already stored in tables, one per recorder schema."""

    catalog: DataFrame
    traces: Sequence[DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "TraceTables":
        return cls(
            read_table(spark, data_dir, "recordings"), read_traces(spark, data_dir)
        )

    def recordings(self) -> DataFrame:
        return self.catalog

    def requests(self, manifest_df: DataFrame) -> DataFrame:
        requests_df = join_requests(
            manifest_df.select("recording_id", "batch_no"), self.traces
        )
        return repartition_salted(requests_df, "batch_no", salt_from="ts")

    @property
    def tables(self) -> Sequence[DataFrame]:
        return self.traces

    def with_tables(self, tables: Sequence[DataFrame]) -> Self:
        return replace(self, traces=tables)


def read_traces(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the trace tables of both recorders from ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in ("trace_v1", "trace_v2")]


def join_requests(recordings: DataFrame, traces: Sequence[DataFrame]) -> DataFrame:
    """Join distinct ``recordings`` to their canonical requests in the trace tables."""
    return join_recording_list(union_traces(traces), recordings, ["recording_id"])


@dataclass(frozen=True)
class UploadedFiles(FileSource, TableSource):
    """A source of data files stored as bytes in a table, using each recording's latest upload."""

    catalog: DataFrame
    uploads: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "UploadedFiles":
        return cls(
            *(read_table(spark, data_dir, t) for t in ("recordings", "recording_files"))
        )

    def recordings(self) -> DataFrame:
        return self.catalog

    def requests(self, manifest_df: DataFrame) -> DataFrame:
        recordings_df = manifest_df.select("recording_id", "list_position", "batch_no")
        return decode_files(
            get_latest_uploads(self.uploads, recordings_df).hint(
                "rebalance", "batch_no"
            )
        )

    @property
    def tables(self) -> Sequence[DataFrame]:
        return [self.uploads]

    def with_tables(self, tables: Sequence[DataFrame]) -> Self:
        return replace(self, uploads=tables[0])


def get_latest_uploads(
    uploads: DataFrame, recordings: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``upload_id`` and ``file`` for each of ``recordings`` (default: all)."""
    join_keys = ["recording_id", "upload_id"]
    latest_df = uploads.groupBy("recording_id").agg(
        F.max("upload_id").alias("upload_id")
    )
    selected_df = (
        latest_df if recordings is None else recordings.join(latest_df, "recording_id")
    )
    return join_recording_list(
        uploads.select(*join_keys, F.col("file_bytes").alias("file")),
        selected_df,
        join_keys,
    )


def broadcast_if_small(recordings: DataFrame, n_recordings: int) -> DataFrame:
    """Add a broadcast hint to ``recordings`` if ``n_recordings`` is within the broadcast limit."""
    return (
        F.broadcast(recordings)
        if n_recordings <= MAX_BROADCAST_RECORDINGS
        else recordings
    )


def join_recording_list(
    df: DataFrame, recordings: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join a large table to ``recordings``, using a broadcast join if the list is small enough.

    The recording ID range is pushed down to the scan, which skips most row groups if the table was
    appended to in recording order. Larger lists use a salted shuffle join, which spreads very large
    recordings across many tasks.
    """
    stats_df = recordings.agg(
        F.min("recording_id"), F.max("recording_id"), F.count("*")
    )
    min_id, max_id, n_recordings = stats_df.first()
    filtered_df = df.where(F.col("recording_id").between(min_id, max_id))
    if n_recordings > MAX_BROADCAST_RECORDINGS:
        return join_salted(filtered_df, recordings, join_keys)
    return filtered_df.join(F.broadcast(recordings), join_keys)
