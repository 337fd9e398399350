"""DuckDB SQL equivalents of the final output tables in ``streams``."""

from iowarden.queries.ingest_sql import INGESTED_REQUESTS_SQL
from iowarden.queries.inputs_sql import (
    CONFUSION_COUNTS_SQL,
    IS_COMPLETE_SQL,
    LOGGED_SCORES_SQL,
)
from iowarden.queries.saved_models_sql import MODEL_SCORES_SQL

APPROVED_REQUESTS_SQL = f"SELECT * EXCLUDE (batch_no) FROM ({INGESTED_REQUESTS_SQL})"

HOURLY_CLASSES_SQL = f"""
    SELECT ts // 3600000000 - (ts % 3600000000 < 0)::INT AS hour_no, label, count(*) AS n_rows,
           count(*) FILTER ({IS_COMPLETE_SQL}) AS n_complete
    FROM trace_v1 WHERE ts IS NOT NULL AND label IS NOT NULL GROUP BY hour_no, label
"""

DAILY_CONFUSION_SQL = f"""
    SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {CONFUSION_COUNTS_SQL},
           avg((label = prediction)::INT) AS accuracy
    FROM ({LOGGED_SCORES_SQL}) WHERE scored_at IS NOT NULL GROUP BY run_name, score_day
"""

PROCESS_ALARMS_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT recording_id, process_id, count(*) AS n_scored, count(*) FILTER (score > 0) AS n_alarms,
           min(ts) FILTER (score > 0) AS first_alarm_ts,
           max(1 / (1 + exp(-2 * score))) AS max_probability
    FROM scores
    WHERE model_id = (SELECT first(model_id ORDER BY saved_at DESC, model_id DESC)
                      FROM saved_models WHERE kind = 'gbt')
    GROUP BY recording_id, process_id
"""
