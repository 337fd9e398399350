"""Detection job: score uploaded recording files, labelled or not, and write alarms.

::

    <output>/alarms/        every request that raised an alarm, with its process and path
    <output>/recordings/    one row per recording: decode status, counts and suspect process
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators.features import derive_features, has_all_features
from iowarden.operators.scoring import score_with_models
from iowarden.schema import FEATURES, NAME_COLUMNS, TABLE_SCHEMAS
from iowarden.session import ensure_parallelism
from iowarden.sources import storage
from iowarden.sources.models import SavedModels
from iowarden.sources.parquet_files import decode_files, is_outcome_row
from iowarden.sources.recordings import broadcast_if_small, get_latest_uploads
from iowarden.sources.sinks import materialize, save_table, write_table
from iowarden.sources.tables import read_parquet

ALARMS, RECORDINGS = "alarms", "recordings"

_ALARM_COLUMNS = ("ts", "offset_bytes", "size_bytes", "process_id", *NAME_COLUMNS)
_FILE_COLUMNS = ("upload_id", "n_rows", "reason", "error")


def detect(
    spark: SparkSession, uploads_path: str, models_path: str, output: str
) -> DataFrame:
    """Score each recording's latest upload with the latest GBT model and return the summaries.

    Files are decoded and scored in one pass, keeping only the probability for requests that raise
    no alarm. An unreadable file is reported with its error, and its rows are excluded from the
    results. If there is no GBT model, both output tables are empty.
    """
    for table in (ALARMS, RECORDINGS):
        storage.validate_no_path_overlap(
            spark, [uploads_path, models_path], storage.join(output, table)
        )
    files = get_latest_uploads(
        ensure_parallelism(
            read_parquet(spark, uploads_path, TABLE_SCHEMAS["recording_files"])
        )
    )
    model = SavedModels.at(spark, models_path).of_kind("gbt").newest()
    scored = materialize(_score(decode_files(files), model), "scored-files")

    summaries = write_table(
        _summarize_recordings(scored), storage.join(output, RECORDINGS)
    )
    unreadable_ids = summaries.where(~F.col("readable")).select("recording_id")
    alarms = (
        scored.where(F.isnotnull("alarm"))
        .join(
            broadcast_if_small(unreadable_ids, unreadable_ids.count()),
            "recording_id",
            "left_anti",
        )
        .select("recording_id", "alarm.*", "probability")
    )
    save_table(alarms, storage.join(output, ALARMS))
    return summaries


def _score(decoded: DataFrame, model: SavedModels) -> DataFrame:
    rows = derive_features(decoded, keep=[*_FILE_COLUMNS, *NAME_COLUMNS])
    # Per-file outcome rows pass through scoring with zero-filled features; their scores are ignored.
    rows = rows.where(has_all_features() | is_outcome_row()).fillna(0, list(FEATURES))
    is_alarm = ~is_outcome_row() & (F.col("prediction") == 1)
    return score_with_models(rows, model).select(
        "recording_id",
        *_FILE_COLUMNS,
        F.when(~is_outcome_row(), F.col("probability")).alias("probability"),
        F.when(is_alarm, F.struct(*_ALARM_COLUMNS)).alias("alarm"),
    )


def _summarize_recordings(scored: DataFrame) -> DataFrame:
    per_process = scored.groupBy("recording_id", "upload_id", "alarm.process_id").agg(
        *(F.max(name).alias(name) for name in ("n_rows", "reason", "error")),
        F.count("probability").alias("n_scored"),
        F.count("alarm.ts").alias("n_alarms"),
        F.sum("probability").alias("probabilities"),
        F.min("alarm.ts").alias("first_ts"),
    )
    is_readable = F.max("reason").isNull()
    suspect_sort_key = F.struct(-F.col("n_alarms"), "process_id")
    count_columns = ("n_rows", "n_scored", "n_alarms")
    detection_aggs = {
        "mean_probability": F.try_divide(F.sum("probabilities"), F.sum("n_scored")),
        "first_alarm_ts": F.min("first_ts"),
        "suspect_process_id": F.min(suspect_sort_key)["process_id"],
    }
    return per_process.groupBy("recording_id", "upload_id").agg(
        is_readable.alias("readable"),
        *(
            F.when(is_readable, F.sum(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
        *(
            F.when(is_readable, expr).alias(name)
            for name, expr in detection_aggs.items()
        ),
        *(F.max(name).alias(name) for name in ("reason", "error")),
    )
