"""DuckDB reference SQL for the queries in ``ingest``."""

from iowarden.queries.inputs_sql import IS_COMPLETE_SQL, PARSED_RECORDINGS_SQL
from iowarden.schema import LAPSE_COLUMNS, OVERLAP_COLUMNS

# Maps each numeric trace_v2 column to a SQL expression for its value as a BIGINT.
_CAST_EXPRESSIONS = {
    "ts": "ts",
    "op_code": "op_code::BIGINT",
    "io_offset": (
        r"TRY_CAST(regexp_extract(io_offset, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)"
    ),
    "io_size": "TRY_CAST(trunc(io_size) AS BIGINT)",
    **{name: f"{name}::BIGINT" for name in OVERLAP_COLUMNS},
    **{name: f"TRY_CAST(trunc({name}) AS BIGINT)" for name in LAPSE_COLUMNS},
    "process_id": "process_id",
    "label": "label::BIGINT",
}
_HAS_FRACTION_EXPRESSIONS = {
    "io_offset": r"regexp_matches(io_offset, '\.[0-9]*[1-9]')",
    **{name: f"{name} <> trunc({name})" for name in ("io_size", *LAPSE_COLUMNS)},
}

RECORDING_DECISIONS_SQL = f"""
    SELECT recording_id, class_folder, victim_data,
           CASE WHEN class_folder NOT IN ('Benign', 'Ransomware') THEN 'other_folder'
                WHEN metadata IS NULL THEN 'no_metadata'
                WHEN object IS NULL THEN 'bad_json'
                WHEN victim_data IS NULL THEN 'no_victim_data'
                WHEN victim_data NOT IN ('Set 1', 'Set 2') THEN 'other_set'
                ELSE 'approved' END AS decision
    FROM ({PARSED_RECORDINGS_SQL})
"""

APPROVED_RECORDINGS_SQL = f"""
    SELECT recording_id, class_folder FROM ({RECORDING_DECISIONS_SQL}) WHERE decision = 'approved'
"""

MANIFEST_SQL = f"""
    SELECT recording_id, list_position, list_position // 50 AS batch_no,
           stem || '.parquet' AS data_path, stem || '_metadata.json' AS metadata_path
    FROM (SELECT recording_id,
                 row_number() OVER (ORDER BY class_folder, recording_id) - 1 AS list_position,
                 class_folder || '/' || recording_id || '/recording_' || recording_id AS stem
          FROM ({APPROVED_RECORDINGS_SQL}))
"""

CANONICAL_REQUESTS_SQL = f"""
    SELECT * FROM trace_v1
    UNION ALL BY NAME
    SELECT * RENAME (io_offset AS offset_bytes, io_size AS size_bytes, io_path AS path_name)
    FROM (SELECT * REPLACE ({", ".join(f"{sql} AS {name}" for name, sql in _CAST_EXPRESSIONS.items())})
          FROM trace_v2)
"""

INGESTED_REQUESTS_SQL = f"""
    SELECT batch_no, requests.*
    FROM ({CANONICAL_REQUESTS_SQL}) requests JOIN ({MANIFEST_SQL}) USING (recording_id)
"""

RESUMED_BATCHES_SQL = f"""
    SELECT batch_no, count(DISTINCT listed.recording_id) AS n_recordings,
           count(requests.recording_id) AS n_rows,
           CASE WHEN batch_no < count(*) OVER () // 2 THEN 1 ELSE 2 END AS completed_in_run
    FROM ({MANIFEST_SQL}) listed LEFT JOIN ({CANONICAL_REQUESTS_SQL}) requests USING (recording_id)
    GROUP BY batch_no
"""

CAST_LOSSES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (original IS NULL) AS n_null,
           count(*) FILTER (original IS NOT NULL AND converted IS NULL) AS n_rejected,
           count(converted) FILTER (has_fraction) AS n_truncated,
           count(converted) FILTER (NOT has_fraction) AS n_exact
    FROM (SELECT {name} AS original, {sql} AS converted,
                 {_HAS_FRACTION_EXPRESSIONS.get(name, "false")} AS has_fraction
          FROM trace_v2)
    """ for name, sql in _CAST_EXPRESSIONS.items())

RECONCILIATION_SQL = f"""
    SELECT recording_id, class_folder, count(is_complete) AS n_rows,
           count(*) FILTER (is_complete) AS n_complete, count(*) FILTER (label = 1) AS n_positive,
           CASE class_folder WHEN 'Benign' THEN n_positive > 0
                             ELSE n_rows > 0 AND n_positive = 0 END AS folder_conflict
    FROM ({APPROVED_RECORDINGS_SQL})
    LEFT JOIN (SELECT *, {IS_COMPLETE_SQL} AS is_complete FROM ({CANONICAL_REQUESTS_SQL}))
        USING (recording_id)
    GROUP BY recording_id, class_folder
"""
