"""DuckDB SQL equivalents of the ``sampling`` queries that involve no randomness."""

from iowarden.queries.inputs_sql import IS_COMPLETE_SQL

CLASS_BALANCE_SQL = f"""
    SELECT label, n_rows, floor(10000 * n_rows / total_rows + 0.5) / 100 AS pct, total_rows
    FROM (SELECT label, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
          FROM trace_v1 WHERE {IS_COMPLETE_SQL} GROUP BY label)
    ORDER BY label
"""

CLASS_WEIGHTS_SQL = f"""
    SELECT recording_id, ts, offset_bytes, size_bytes, process_id, label,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
               AS class_weight
    FROM trace_v1 WHERE label IN (0, 1) AND {IS_COMPLETE_SQL}
"""
