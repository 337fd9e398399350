"""DuckDB SQL for the inputs shared by several queries."""

from iowarden.schema import FEATURES, NUMERIC_COLUMNS

IS_COMPLETE_SQL = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS)
HAS_ALL_FEATURES_SQL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
FEATURE_VECTOR_SQL = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"

FEATURE_COLUMNS_SQL = """
    ts, (op_code = 1)::BIGINT AS is_write, (op_code = 2)::BIGINT AS is_read,
    offset_bytes, CASE WHEN offset_bytes >= 0 THEN ln(1 + offset_bytes::DOUBLE) END AS log_offset,
    size_bytes, CASE WHEN size_bytes >= 0 THEN ln(1 + size_bytes::DOUBLE) END AS log_size,
    war, rar, raw, waw, war_lapse, rar_lapse, raw_lapse, waw_lapse,
    CASE WHEN size_bytes > 0 THEN war::DOUBLE / size_bytes
         WHEN size_bytes <= 0 AND war IS NOT NULL THEN 0 END AS write_read_ratio,
    TRY_CAST(war::HUGEINT + rar + raw + waw AS BIGINT) AS total_overlap,
    TRY_CAST(war_lapse::HUGEINT + rar_lapse + raw_lapse + waw_lapse AS BIGINT) AS total_lapse,
    process_id, label
"""

SCORABLE_ROWS_SQL = f"""
    SELECT * FROM (SELECT recording_id, {FEATURE_COLUMNS_SQL} FROM trace_v1)
    WHERE {HAS_ALL_FEATURES_SQL}
"""
USABLE_ROWS_SQL = f"{SCORABLE_ROWS_SQL} AND label IN (0, 1)"

LOGGED_SCORES_SQL = """
    SELECT * FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) AND isfinite(score)
"""

CONFUSION_COUNTS_SQL = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

# ROC AUC using the rank-sum formula. MID_RANK_SQL requires a window named ``ranking``.
MID_RANK_SQL = "(rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank"
RANK_SUM_AUC_SQL = """
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc_roc
"""

PARSED_RECORDINGS_SQL = """
    SELECT *, (SELECT last(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END ORDER BY id)
               FROM json_each(object) WHERE key = 'Victim Data') AS victim_data
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(metadata AS JSON)) = 'OBJECT'
                         THEN metadata END AS object
          FROM recordings)
"""
