"""DuckDB SQL equivalents of the queries in ``saved_models``."""

from iowarden.queries.inputs_sql import (
    CONFUSION_COUNTS_SQL,
    FEATURE_VECTOR_SQL,
    MID_RANK_SQL,
    RANK_SUM_AUC_SQL,
    SCORABLE_ROWS_SQL,
)
from iowarden.schema import FEATURES, SCORED_COLUMNS

# Shared CTEs: ``leaves`` holds the leaf that each request reaches in each tree, and ``scores``
# holds one scored row per request and model.
MODEL_SCORES_SQL = f"""
    WITH RECURSIVE
    requests AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, {", ".join(SCORED_COLUMNS)},
               {FEATURE_VECTOR_SQL} AS features
        FROM ({SCORABLE_ROWS_SQL})),
    inputs AS MATERIALIZED (
        SELECT row_no, unnest(range(1, 20)) AS feature_no, unnest(features) AS value FROM requests),
    nodes AS MATERIALIZED (
        SELECT trees.*,
               list_position({list(FEATURES)}, feature_names[feature_index + 1]) AS feature_no
        FROM (SELECT * EXCLUDE (nodes), unnest(nodes, recursive := true) FROM model_trees) trees
        JOIN saved_models USING (model_id)),
    visits AS (
        SELECT row_no, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node_no
        FROM requests
        UNION ALL
        SELECT row_no, tree_id, if(value <= threshold, left_child, right_child)
        FROM visits JOIN nodes USING (tree_id, node_no) JOIN inputs USING (row_no, feature_no)
        WHERE left_child >= 0),
    leaves AS (
        SELECT row_no, model_id, tree_no, weight, node_value
        FROM visits JOIN nodes USING (tree_id, node_no) WHERE left_child < 0),
    terms AS (
        SELECT model_id, intercept, unnest(coefficients) AS coefficient,
               list_position({list(FEATURES)}, unnest(feature_names)) AS feature_no
        FROM saved_models WHERE kind IN ('logistic', 'svm')),
    raw_scores AS (
        SELECT row_no, model_id,
               if(kind = 'gbt', sum(weight * node_value ORDER BY tree_no),
                  sum(node_value ORDER BY tree_no) / count(*)) AS score
        FROM leaves JOIN saved_models USING (model_id) GROUP BY row_no, model_id, kind
        UNION ALL
        SELECT row_no, model_id, intercept + sum(coefficient * value ORDER BY feature_no)
        FROM inputs JOIN terms USING (feature_no) GROUP BY row_no, model_id, intercept),
    scores AS (
        SELECT *, (score > if(kind IN ('forest', 'tree'), 0.5, 0))::INT AS prediction
        FROM raw_scores JOIN requests USING (row_no) JOIN saved_models USING (model_id))
"""

BOOSTED_SCORES_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, {", ".join(SCORED_COLUMNS)}, score AS margin,
           1 / (1 + exp(-2 * score)) AS probability, prediction
    FROM scores WHERE kind = 'gbt' AND label IN (0, 1)
"""

FOREST_SCORES_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, {", ".join(SCORED_COLUMNS)}, score AS probability, prediction
    FROM scores WHERE kind IN ('forest', 'tree') AND label IN (0, 1)
"""

LINEAR_SCORES_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, {", ".join(SCORED_COLUMNS)}, score AS margin,
           CASE kind WHEN 'logistic' THEN 1 / (1 + exp(-score)) END AS probability, prediction
    FROM scores WHERE kind IN ('logistic', 'svm') AND label IN (0, 1)
"""

MODEL_QUALITY_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, {CONFUSION_COUNTS_SQL}, avg((label = prediction)::INT) AS accuracy,
           {RANK_SUM_AUC_SQL}
    FROM saved_models
    LEFT JOIN (SELECT model_id, label, prediction, {MID_RANK_SQL} FROM scores WHERE label IN (0, 1)
               WINDOW ranking AS (PARTITION BY model_id ORDER BY score)) USING (model_id)
    GROUP BY model_id
"""

BOOSTING_CURVE_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, tree_no + 1 AS n_trees, count(*) AS n_rows,
           count(*) FILTER ((margin > 0) <> (label = 1)) AS n_errors,
           avg(ln(1 + exp(-2 * (2 * label - 1) * margin))) AS log_loss
    FROM (SELECT model_id, tree_no, label,
                 sum(weight * node_value) OVER (PARTITION BY model_id, row_no ORDER BY tree_no)
                     AS margin
          FROM leaves JOIN requests USING (row_no) JOIN saved_models USING (model_id)
          WHERE kind = 'gbt' AND label IN (0, 1))
    GROUP BY model_id, tree_no
"""

DETECTION_DELAYS_SQL = f"""
    {MODEL_SCORES_SQL}
    SELECT model_id, recording_id, min(ts) AS attack_ts, detected_ts,
           TRY_CAST(detected_ts::HUGEINT - min(ts) AS BIGINT) AS delay_us,
           count(*) FILTER (is_write AND is_early) AS writes_before,
           TRY_CAST(sum(if(is_write AND is_early, size_bytes, 0)) AS BIGINT) AS bytes_before,
           TRY_CAST(sum(if(is_write, size_bytes, 0)) AS BIGINT) AS attack_bytes
    FROM (SELECT model_id, recording_id, ts, size_bytes,
                 features[{FEATURES.index("is_write") + 1}] = 1 AS is_write,
                 min(if(prediction = 1, ts, NULL)) OVER attack AS detected_ts,
                 coalesce(ts < detected_ts, true) AS is_early
          FROM scores WHERE label = 1 WINDOW attack AS (PARTITION BY model_id, recording_id))
    GROUP BY model_id, recording_id, detected_ts
"""

ALARM_CONTRIBUTIONS_SQL = f"""
    {MODEL_SCORES_SQL},
    newest AS (
        SELECT * FROM saved_models WHERE kind = 'gbt'
        ORDER BY saved_at DESC, model_id DESC LIMIT 1),
    own_nodes AS (SELECT * FROM nodes SEMI JOIN newest USING (model_id)),
    alarms AS (
        SELECT row_no, recording_id FROM scores SEMI JOIN newest USING (model_id) WHERE score > 0),
    credits AS (
        SELECT recording_id, {list(FEATURES)}[parent.feature_no] AS feature,
               sum(parent.weight * (child.node_value - parent.node_value)) AS credit
        FROM alarms JOIN visits USING (row_no) JOIN own_nodes child USING (tree_id, node_no)
        JOIN (SELECT *, unnest([left_child, right_child]) AS child_no FROM own_nodes) parent
            ON parent.tree_id = child.tree_id AND child_no = child.node_no
        GROUP BY ALL)
    SELECT recording_id, feature, n_alarms, coalesce(credit, 0) / n_alarms AS mean_contribution,
           (SELECT sum(weight * node_value) FROM own_nodes WHERE node_no = 0) AS base_margin
    FROM (SELECT recording_id, count(*) AS n_alarms,
                 unnest((SELECT feature_names FROM newest)) AS feature
          FROM alarms GROUP BY recording_id)
    LEFT JOIN credits USING (recording_id, feature)
"""

FEATURE_IMPORTANCES_SQL = """
    WITH
    nodes AS (SELECT model_id, tree_id, unnest(nodes, recursive := true) FROM model_trees),
    sizes AS (
        SELECT model_id, count(DISTINCT tree_id) AS n_trees, count(*) AS total_nodes
        FROM nodes GROUP BY model_id),
    splits AS (
        SELECT model_id, feature_index, gain * row_count AS credit,
               sum(gain * row_count) OVER (PARTITION BY tree_id) AS tree_credit
        FROM nodes WHERE left_child >= 0),
    credits AS (
        SELECT model_id, feature_index, feature,
               coalesce(sum(credit / if(kind = 'gbt' OR tree_credit = 0, 1, tree_credit)), 0)
                   AS credit
        FROM (SELECT model_id, kind, unnest(feature_names) AS feature,
                     unnest(range(len(feature_names)))::INT AS feature_index
              FROM saved_models)
        LEFT JOIN splits USING (model_id, feature_index)
        GROUP BY model_id, feature_index, feature),
    shares AS (
        SELECT * EXCLUDE (credit),
               coalesce(credit / nullif(sum(credit) OVER (PARTITION BY model_id), 0), 0)
                   AS importance
        FROM credits)
    SELECT shares.*,
           (row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature_index))::INT
               AS place,
           n_trees, total_nodes
    FROM shares JOIN sizes USING (model_id)
"""
