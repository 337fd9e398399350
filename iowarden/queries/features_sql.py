"""DuckDB reference SQL for the queries in ``features``."""

from iowarden.queries.ingest_sql import INGESTED_REQUESTS_SQL
from iowarden.queries.inputs_sql import (
    FEATURE_COLUMNS_SQL,
    FEATURE_VECTOR_SQL,
    IS_COMPLETE_SQL,
    MID_RANK_SQL,
    RANK_SUM_AUC_SQL,
    USABLE_ROWS_SQL,
)
from iowarden.schema import FEATURES, NUMERIC_COLUMNS

TRAINING_TABLE_SQL = (
    f"SELECT {FEATURE_COLUMNS_SQL} FROM trace_v1 WHERE {IS_COMPLETE_SQL}"
)

INGESTED_TRAINING_TABLE_SQL = f"""
    SELECT {FEATURE_COLUMNS_SQL} FROM ({INGESTED_REQUESTS_SQL}) WHERE {IS_COMPLETE_SQL}
"""

UNUSABLE_ROWS_SQL = f"""
    SELECT *,
           CASE WHEN NOT ({IS_COMPLETE_SQL}) THEN 'null_value'
                WHEN offset_bytes < 0 OR size_bytes < 0 THEN 'negative'
                WHEN TRY_CAST(war::HUGEINT + rar + raw + waw AS BIGINT) IS NULL
                  OR TRY_CAST(war_lapse::HUGEINT + rar_lapse + raw_lapse + waw_lapse AS BIGINT)
                     IS NULL THEN 'overflow'
                WHEN label NOT IN (0, 1) THEN 'bad_label' END AS reason,
           concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in NUMERIC_COLUMNS)})
               AS null_columns
    FROM trace_v1 WHERE reason IS NOT NULL
"""

FEATURE_VECTORS_SQL = f"""
    SELECT recording_id, label, {FEATURE_VECTOR_SQL} AS features, features[2:18] AS reduced_features
    FROM ({USABLE_ROWS_SQL})
"""

FEATURE_VALUES_SQL = f"""
    SELECT label, unnest({list(FEATURES)}) AS feature, unnest({FEATURE_VECTOR_SQL}) AS value
    FROM ({USABLE_ROWS_SQL})
"""

FEATURE_PROFILE_SQL = f"""
    SELECT label, feature, count(*) AS n_rows, count(*) FILTER (value = 0) AS n_zero,
           min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM ({FEATURE_VALUES_SQL}) GROUP BY label, feature
"""

FEATURE_AUCS_SQL = f"""
    SELECT feature, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative, {RANK_SUM_AUC_SQL}
    FROM (SELECT *, {MID_RANK_SQL} FROM ({FEATURE_VALUES_SQL})
          WINDOW ranking AS (PARTITION BY feature ORDER BY value))
    GROUP BY feature
"""

IDENTIFIER_LEAKAGE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_values,
           count(*) FILTER (positives IN (0, n)) AS n_pure_values,
           sum(if(positives IN (0, n), n, 0))::BIGINT AS n_pure_rows,
           sum(greatest(positives, n - positives)) / sum(n) AS lookup_accuracy,
           greatest(sum(positives), sum(n - positives)) / sum(n) AS baseline_accuracy
    FROM (SELECT count(*) AS n, sum(label) AS positives
          FROM trace_v1 WHERE label IN (0, 1) GROUP BY {name})
    HAVING count(*) > 0
    """ for name in ("process_name", "path_name", "process_id", "recording_id"))
