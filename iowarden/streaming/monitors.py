"""Running aggregates over streams of requests and scores.

Late data is always counted, so there is no watermark, and a streaming aggregation would keep
every key in its state store indefinitely. The output table serves as the state instead: each
micro-batch is aggregated independently and then merged into the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iowarden.functions.arithmetic import floor_div
from iowarden.operators.features import derive_features, has_all_features, is_complete
from iowarden.operators.metrics import (
    CONFUSION_CELLS,
    accuracy,
    is_in_confusion_cell,
    filter_valid_scores,
)
from iowarden.operators.scoring import score_with_models
from iowarden.sources.models import SavedModels
from iowarden.streaming.ingest import recording_block
from iowarden.streaming.sinks import MergedTable, start

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

HOURLY_CLASSES = MergedTable(
    "hourly_classes",
    "hour_no bigint, label bigint, n_rows bigint, n_complete bigint",
    "week_no",
    lambda: floor_div(F.col("hour_no"), 7 * 24),
)
DAILY_CONFUSION = MergedTable(
    "daily_confusion",
    "run_name string, score_day date, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double",
    "week_no",
    lambda: floor_div(F.unix_date("score_day"), 7),
)
PROCESS_ALARMS = MergedTable(
    "process_alarms",
    "recording_id bigint, process_id bigint, n_scored bigint, n_alarms bigint, "
    "first_alarm_ts bigint, max_probability double",
    "block_no",
    recording_block,
)


def monitor_classes(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_CLASSES``: total and post-cleaning request counts per hour and label."""
    row_metrics_df = requests.where(is_complete(["ts", "label"])).select(
        floor_div(F.col("ts"), MICROS_PER_HOUR).alias("hour_no"),
        "label",
        F.lit(1).alias("n_rows"),
        is_complete().cast("int").alias("n_complete"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_complete"))
        return df.groupBy("hour_no", "label").agg(*sums)

    return _start_summary_stream(
        row_metrics_df, aggregate, HOURLY_CLASSES, output, interval
    )


def monitor_quality(
    scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_CONFUSION``: confusion matrix counts and accuracy per run and UTC day."""
    epoch_day = floor_div(F.unix_micros("scored_at"), MICROS_PER_DAY).cast("int")
    row_metrics_df = filter_valid_scores(scores.where(F.isnotnull("scored_at"))).select(
        "run_name",
        F.date_from_unix_date(epoch_day).alias("score_day"),
        *(
            is_in_confusion_cell(cell).cast("int").alias(cell)
            for cell in CONFUSION_CELLS
        ),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("run_name", "score_day").agg(
            *(F.sum(c).alias(c) for c in CONFUSION_CELLS)
        )
        return counts_df.withColumn("accuracy", accuracy())

    return _start_summary_stream(
        row_metrics_df, aggregate, DAILY_CONFUSION, output, interval
    )


def monitor_alarms(
    requests: DataFrame, saved: SavedModels, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``PROCESS_ALARMS`` by scoring requests, labelled or not, with a GBT model.

    Uses the latest model saved at the time the stream starts.
    """
    features_df = derive_features(requests).where(has_all_features())
    row_metrics_df = score_with_models(
        features_df, saved.of_kind("gbt").newest()
    ).select(
        "recording_id",
        "process_id",
        F.lit(1).alias("n_scored"),
        F.col("prediction").alias("n_alarms"),
        F.when(F.col("prediction") == 1, F.col("ts")).alias("first_alarm_ts"),
        F.col("probability").alias("max_probability"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("recording_id", "process_id").agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_alarms").alias("n_alarms"),
            F.min("first_alarm_ts").alias("first_alarm_ts"),
            F.max("max_probability").alias("max_probability"),
        )

    return _start_summary_stream(
        row_metrics_df, aggregate, PROCESS_ALARMS, output, interval
    )


def _start_summary_stream(
    row_metrics_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that aggregates each micro-batch and merges the result into ``table``.

    ``row_metrics_df`` holds one partial aggregate per input row; ``aggregate`` combines partial
    aggregates that share a key.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate(batch_df).cache()
        try:
            table.merge(
                updates_df,
                lambda df: aggregate(df.unionByName(updates_df)),
                output,
                batch_id,
            )
        finally:
            updates_df.unpersist()

    return start(row_metrics_df.writeStream.foreachBatch(merge_batch), output, interval)
