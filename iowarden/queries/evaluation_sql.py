"""DuckDB reference SQL for the queries in ``evaluation``."""

from iowarden.queries.inputs_sql import (
    CONFUSION_COUNTS_SQL,
    LOGGED_SCORES_SQL,
    MID_RANK_SQL,
    PARSED_RECORDINGS_SQL,
    RANK_SUM_AUC_SQL,
)

THRESHOLD_CURVE_SQL = f"""
    SELECT DISTINCT run_name, score AS threshold,
           count(*) FILTER (label = 1) OVER above AS tp,
           count(*) FILTER (label = 0) OVER above AS fp,
           tp / nullif(sum(label) OVER run, 0) AS recall,
           fp / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate,
           tp / (tp + fp) AS "precision"
    FROM ({LOGGED_SCORES_SQL})
    WINDOW run AS (PARTITION BY run_name), above AS (PARTITION BY run_name ORDER BY score DESC)
"""

CURVE_AREAS_SQL = f"""
    SELECT run_name, max(tp + fp) AS n_rows, max(tp) AS n_positive,
           sum((fp - last_fp) * (tp + last_tp)) / nullif(2 * max(tp) * max(fp), 0) AS auc_roc,
           sum((tp - last_tp) * ("precision" + last_precision)) / nullif(2 * max(tp), 0) AS auc_pr
    FROM (SELECT *, lag(tp, 1, 0) OVER down AS last_tp, lag(fp, 1, 0) OVER down AS last_fp,
                 lag("precision", 1, "precision") OVER down AS last_precision
          FROM ({THRESHOLD_CURVE_SQL})
          WINDOW down AS (PARTITION BY run_name ORDER BY threshold DESC))
    GROUP BY run_name
"""

ALARM_THRESHOLDS_SQL = f"""
    SELECT run_name, budget_per_mille, min(threshold) FILTER (fits) AS threshold,
           max(if(fits, tp, 0)) AS tp, max(if(fits, fp, 0)) AS fp,
           max(recall * fits::INT) AS recall
    FROM (SELECT *, 1000 * fp <= budget_per_mille * max(fp) OVER (PARTITION BY run_name) AS fits
          FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM ({THRESHOLD_CURVE_SQL})))
    GROUP BY run_name, budget_per_mille
"""

RUN_CONFUSION_SQL = f"""
    SELECT run_name, {CONFUSION_COUNTS_SQL}, avg((label = prediction)::INT) AS accuracy
    FROM ({LOGGED_SCORES_SQL}) GROUP BY run_name
"""

CONFUSION_MATRIX_SQL = f"""
    SELECT run_name, unnest([0, 1])::BIGINT AS actual_label,
           unnest([tn, fn]) AS predicted_0, unnest([fp, tp]) AS predicted_1
    FROM ({RUN_CONFUSION_SQL})
"""

CLASSIFICATION_METRICS_SQL = f"""
    WITH classes AS (
        SELECT run_name, class_name, support,
               coalesce(hits / nullif(predicted, 0), 0) AS "precision",
               coalesce(hits / nullif(support, 0), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
               accuracy
        FROM (SELECT run_name, accuracy, unnest(['benign', 'ransomware']) AS class_name,
                     unnest([tn, tp]) AS hits, unnest([tn + fp, fn + tp]) AS support,
                     unnest([tn + fn, fp + tp]) AS predicted
              FROM ({RUN_CONFUSION_SQL})))
    SELECT * FROM classes
    UNION ALL
    SELECT run_name, 'weighted', sum(support)::BIGINT, sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1 * support) / sum(support), accuracy
    FROM classes GROUP BY run_name, accuracy
"""

LEADERBOARD_SQL = f"""
    SELECT run_name, (row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, run_name))::INT AS place,
           auc_roc, auc_pr, coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_benign, accuracy
    FROM ({CURVE_AREAS_SQL}) JOIN ({RUN_CONFUSION_SQL}) USING (run_name)
"""

RECORDING_OUTCOMES_SQL = f"""
    SELECT run_name, recording_id, {CONFUSION_COUNTS_SQL},
           CASE WHEN tp > 0 THEN 'detected' WHEN fn > 0 THEN 'missed'
                WHEN fp > 0 THEN 'false_alarm' ELSE 'quiet' END AS outcome
    FROM ({LOGGED_SCORES_SQL}) WHERE recording_id IS NOT NULL GROUP BY run_name, recording_id
"""

VICTIM_SET_QUALITY_SQL = f"""
    SELECT run_name, victim_data, {CONFUSION_COUNTS_SQL}, {RANK_SUM_AUC_SQL}
    FROM (SELECT run_name, victim_data, label, prediction, {MID_RANK_SQL}
          FROM ({LOGGED_SCORES_SQL}) LEFT JOIN ({PARSED_RECORDINGS_SQL}) USING (recording_id)
          WINDOW ranking AS (PARTITION BY run_name, victim_data ORDER BY score))
    GROUP BY run_name, victim_data
"""
