"""Streaming sinks that write to plain Parquet tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same ID and the same rows, so every write here
is idempotent. Micro-batch 0 overwrites its table, because a stream with a new checkpoint
reprocesses all of its input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from iowarden.sources import storage
from iowarden.sources.sinks import replace_partitions, save_table, write_table
from iowarden.sources.tables import create_report_df, read_parquet

CHECKPOINT_DIR = "checkpoint"
# Partition values are taken modulo this, which bounds the partition count even for sparse keys.
MAX_PARTITIONS = 4_096

_BATCH_COLUMN = "micro_batch"


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output``.

    With a trigger ``interval`` such as '1 minute', it runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = storage.join(output, CHECKPOINT_DIR)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class StreamTable:
    """A streaming output table stored at ``<output>/<name>``."""

    name: str
    schema: str

    def path(self, output: str) -> str:
        return storage.join(output, self.name)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the current table contents, which are empty before the first micro-batch."""
        empty_df = create_report_df(spark, [], self.schema)
        if not storage.exists(spark, self.path(output)):
            return empty_df
        return read_parquet(spark, self.path(output), self.schema).select(
            *empty_df.columns
        )

    def _drafts(self, output: str) -> str:
        return storage.join(output, CHECKPOINT_DIR, "drafts", self.name)


@dataclass(frozen=True)
class AppendOnlyTable(StreamTable):
    """An append-only table partitioned by micro-batch. A replay overwrites its own partition."""

    def append(self, df: DataFrame, output: str, batch_id: int) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage."""
        if batch_id > 0:
            return write_table(
                df, storage.join(self.path(output), f"{_BATCH_COLUMN}={batch_id}")
            )
        initial_df = df.withColumn(_BATCH_COLUMN, F.lit(0))
        return write_table(initial_df, self.path(output), [_BATCH_COLUMN]).drop(
            _BATCH_COLUMN
        )

    def before(self, spark: SparkSession, output: str, batch_id: int) -> DataFrame:
        """Return the rows of earlier micro-batches, excluding any failed attempt of this one."""
        if batch_id == 0:
            return create_report_df(spark, [], self.schema)
        return (
            self._scan(spark, self.path(output))
            .where(F.col(_BATCH_COLUMN) < batch_id)
            .drop(_BATCH_COLUMN)
        )

    def compact(
        self,
        spark: SparkSession,
        output: str,
        filter_live: Callable[[DataFrame], DataFrame],
        max_stale_ratio: float,
    ) -> int:
        """Rewrite partitions whose stale fraction exceeds ``max_stale_ratio``; return their count.

        Rows that ``filter_live`` drops are stale and must never become live again. Live rows are
        staged first, so an interrupted compaction is completed by the next run.
        """
        path = self.path(output)
        staging_path = self._drafts(output)
        if not storage.exists(spark, path):
            return 0
        if storage.is_write_complete(spark, staging_path):
            replace_partitions(self._scan(spark, staging_path), path, _BATCH_COLUMN, ())
        existing_df = self._scan(spark, path)
        live_df = filter_live(existing_df)
        live_counts = dict(live_df.groupBy(_BATCH_COLUMN).count().collect())
        stale_batch_ids = [
            batch_id
            for batch_id, n_rows in existing_df.groupBy(_BATCH_COLUMN).count().collect()
            if live_counts.get(batch_id, 0) < (1 - max_stale_ratio) * n_rows
        ]
        if stale_batch_ids:
            save_table(
                live_df.where(F.col(_BATCH_COLUMN).isin(stale_batch_ids)),
                staging_path,
                [_BATCH_COLUMN],
            )
            replace_partitions(
                self._scan(spark, staging_path), path, _BATCH_COLUMN, stale_batch_ids
            )
        save_table(existing_df.limit(0), staging_path, [_BATCH_COLUMN])
        return len(stale_batch_ids)

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        return read_parquet(spark, path, f"{self.schema}, {_BATCH_COLUMN} bigint")


@dataclass(frozen=True)
class MergedTable(StreamTable):
    """A table that supports upserts. A micro-batch rewrites only the affected partitions.

    ``partition_of`` computes the bigint partition column ``partition`` from a row's key.
    """

    partition: str
    partition_of: Callable[[], Column]

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        output: str,
        batch_id: int,
    ) -> None:
        """Overwrite the partitions affected by ``keys_df`` with ``merge_fn`` applied to their rows.

        The merged rows are staged in the checkpoint directory before any partition is overwritten.
        A replay that finds its staged output republishes it instead of applying the update twice.
        """
        spark = keys_df.sparkSession
        path = self.path(output)
        if batch_id == 0:
            initial_df = merge_fn(create_report_df(spark, [], self.schema))
            save_table(self._partitioned(initial_df), path, [self.partition])
            return

        affected_partitions = {
            row[0] for row in keys_df.select(self._partition_no()).distinct().collect()
        }
        if not affected_partitions:
            return
        staging_path = self._drafts(output)
        batch_path = storage.join(staging_path, f"{_BATCH_COLUMN}={batch_id}")
        if not (
            storage.is_write_complete(spark, staging_path)
            and storage.exists(spark, batch_path)
        ):
            existing_df = read_parquet(
                spark, path, f"{self.schema}, {self.partition} bigint"
            )
            merged_df = merge_fn(
                existing_df.where(F.col(self.partition).isin(affected_partitions)).drop(
                    self.partition
                )
            )
            save_table(
                merged_df.withColumn(_BATCH_COLUMN, F.lit(batch_id)),
                staging_path,
                [_BATCH_COLUMN],
            )
        staged_df = read_parquet(spark, staging_path, self.schema).drop(_BATCH_COLUMN)
        replace_partitions(
            self._partitioned(staged_df), path, self.partition, affected_partitions
        )

    def _partition_no(self) -> Column:
        return F.pmod(self.partition_of(), F.lit(MAX_PARTITIONS))

    def _partitioned(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn(self.partition, self._partition_no())
        return partitioned_df.hint("rebalance", self.partition)
