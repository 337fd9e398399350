"""Streaming ingestion: append recordings as their metadata arrives, and upsert uploads."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iowarden.functions.arithmetic import floor_div
from iowarden.functions.metadata import APPROVED_SETS
from iowarden.operators.selection import filter_approved
from iowarden.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from iowarden.session import ensure_parallelism
from iowarden.sources.parquet_files import OUTCOME_SCHEMA, decode_files, is_outcome_row
from iowarden.sources.recordings import join_recording_list, join_requests
from iowarden.sources.tables import file_id_column
from iowarden.streaming.sinks import AppendOnlyTable, MergedTable, start

# Consecutive IDs arrive at about the same time, so a micro-batch touches few range partitions.
RECORDINGS_PER_BLOCK = 1_024
# Compaction rewrites a micro-batch partition once its fraction of stale rows exceeds this.
MAX_STALE_RATIO = 0.25


def recording_block() -> Column:
    """Return the range partition expression for tables that are upserted by recording ID."""
    return floor_div(F.col("recording_id"), RECORDINGS_PER_BLOCK)


INGESTED_RECORDINGS = AppendOnlyTable("recordings", "recording_id bigint")
INGESTED_REQUESTS = AppendOnlyTable("requests", REQUEST_SCHEMA)
# Maps each recording to the trace files that contain its requests.
TRACE_INDEX = AppendOnlyTable("trace_index", "recording_id bigint, file_id bigint")
INDEXED_FILES = AppendOnlyTable("indexed_files", "file_id bigint")

DECODED_UPLOADS = AppendOnlyTable(
    "decoded",
    f"upload_id bigint, arrived_in bigint, {REQUEST_SCHEMA}, {OUTCOME_SCHEMA}",
)
CURRENT_UPLOADS = MergedTable(
    "uploads",
    "recording_id bigint, upload_id bigint, arrived_in bigint",
    "block_no",
    recording_block,
)
QUARANTINED_UPLOADS = AppendOnlyTable(
    "quarantine", "upload_id bigint, recording_id bigint, reason string, error string"
)


def ingest_arrivals(
    recordings: DataFrame,
    read_traces: Callable[[], Sequence[DataFrame]],
    output: str,
    interval: str | None = None,
    victim_sets: Sequence[str] = APPROVED_SETS,
) -> StreamingQuery:
    """Append the requests of every approved recording in a stream to ``INGESTED_REQUESTS``.

    ``read_traces`` is called per micro-batch, so trace tables may grow while the stream runs, but
    a recording's requests must land before its metadata. Redelivered metadata is deduplicated.
    Each trace file is indexed once, and a micro-batch reads only the files of its recordings.
    """

    def append_requests(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.distinct()
        ingested_df = INGESTED_RECORDINGS.before(
            batch_df.sparkSession, output, batch_id
        )
        unseen_df = batch_df.subtract(
            join_recording_list(ingested_df, batch_df, ["recording_id"])
        )
        appended_df = INGESTED_RECORDINGS.append(unseen_df, output, batch_id)
        traces = _index_and_prune_trace_files(
            appended_df, read_traces(), output, batch_id
        )
        INGESTED_REQUESTS.append(join_requests(appended_df, traces), output, batch_id)

    approved_df = filter_approved(recordings, victim_sets).select("recording_id")
    return start(
        approved_df.writeStream.foreachBatch(append_requests), output, interval
    )


def upsert_uploads(
    uploads: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert uploads so that ``current_requests`` returns each recording's latest readable upload.

    Each upload is decoded and stored once. It supersedes an older one by replacing its row in the
    small ``CURRENT_UPLOADS`` table, so other recordings' requests are not rewritten, and a
    late-arriving older upload has no effect. Unreadable uploads go to ``QUARANTINED_UPLOADS``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = ensure_parallelism(batch_df).withColumn(
            "arrived_in", F.lit(batch_id).cast("bigint")
        )
        outcomes_df = DECODED_UPLOADS.append(
            decode_files(files_df), output, batch_id
        ).where(is_outcome_row())
        errors_df = outcomes_df.select(
            "upload_id", "recording_id", "reason", "error"
        ).dropna()
        QUARANTINED_UPLOADS.append(errors_df.hint("rebalance"), output, batch_id)
        valid_df = outcomes_df.where(F.isnull("reason"))

        def get_latest_uploads(existing_df: DataFrame) -> DataFrame:
            candidates_df = existing_df.unionByName(
                valid_df.select(*existing_df.columns)
            )
            latest = F.max(F.struct("upload_id", "arrived_in")).alias("newest")
            return (
                candidates_df.groupBy("recording_id")
                .agg(latest)
                .select("recording_id", "newest.*")
            )

        CURRENT_UPLOADS.merge(valid_df, get_latest_uploads, output, batch_id)

    payloads_df = uploads.select(
        "upload_id", "recording_id", F.col("file_bytes").alias("file")
    )
    return start(payloads_df.writeStream.foreachBatch(upsert_batch), output, interval)


def current_requests(spark: SparkSession, output: str) -> DataFrame:
    """Return the current requests maintained by ``upsert_uploads``, with their ``upload_id``."""
    requests_df = _filter_current_uploads(DECODED_UPLOADS.read(spark, output), output)
    return requests_df.select("upload_id", *REQUEST_COLUMNS)


def compact_uploads(
    spark: SparkSession, output: str, max_stale_ratio: float = MAX_STALE_RATIO
) -> int:
    """Reclaim the space of superseded uploads and return the number of partitions rewritten.

    Run this only while the stream is stopped.
    """
    return DECODED_UPLOADS.compact(
        spark, output, partial(_filter_current_uploads, output=output), max_stale_ratio
    )


def _filter_current_uploads(decoded: DataFrame, output: str) -> DataFrame:
    current_df = CURRENT_UPLOADS.read(decoded.sparkSession, output)
    return join_recording_list(
        decoded.where(~is_outcome_row()), current_df, current_df.columns
    )


def _index_and_prune_trace_files(
    recordings: DataFrame, traces: Sequence[DataFrame], output: str, batch_id: int
) -> Sequence[DataFrame]:
    """Index new trace files and return the traces pruned to the files containing ``recordings``."""
    spark = recordings.sparkSession
    file_id_cols = [file_id_column(trace) for trace in traces]
    if any(col is None for col in file_id_cols):
        return traces
    traces = [
        trace.withColumn("file_id", col) for trace, col in zip(traces, file_id_cols)
    ]
    is_indexed = _file_id_filter(INDEXED_FILES.before(spark, output, batch_id))
    entries = (
        trace.where(~is_indexed).select("recording_id", "file_id") for trace in traces
    )
    entries = (
        reduce(DataFrame.union, entries).distinct().sortWithinPartitions("recording_id")
    )
    appended_df = TRACE_INDEX.append(entries, output, batch_id)
    INDEXED_FILES.append(appended_df.select("file_id").distinct(), output, batch_id)
    required_df = join_recording_list(
        TRACE_INDEX.read(spark, output), recordings, ["recording_id"]
    )
    is_required = _file_id_filter(required_df.select("file_id").distinct())
    return [trace.where(is_required) for trace in traces]


def _file_id_filter(files_df: DataFrame) -> Column:
    """Build an IN predicate for file pruning, with one literal ID per row of ``files_df``."""
    file_ids = files_df.toArrow()["file_id"].to_pylist()
    return F.expr(
        f"file_id in ({', '.join(map(str, file_ids))})" if file_ids else "false"
    )
