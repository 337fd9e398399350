"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from iowarden.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    sampling,
    sampling_sql,
    saved_models,
    saved_models_sql,
    streams,
    streams_sql,
)
from iowarden.session import session_settings
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    ingest.recording_decisions: ingest_sql.RECORDING_DECISIONS_SQL,
    ingest.recording_manifest: ingest_sql.MANIFEST_SQL,
    ingest.ingest_recordings: ingest_sql.INGESTED_REQUESTS_SQL,
    ingest.ingest_resume: ingest_sql.RESUMED_BATCHES_SQL,
    ingest.cast_loss_report: ingest_sql.CAST_LOSSES_SQL,
    ingest.ingest_reconciliation: ingest_sql.RECONCILIATION_SQL,
    features.prepare_features: features_sql.TRAINING_TABLE_SQL,
    features.raw_to_features: features_sql.INGESTED_TRAINING_TABLE_SQL,
    features.unusable_rows: features_sql.UNUSABLE_ROWS_SQL,
    features.assemble_vectors: features_sql.FEATURE_VECTORS_SQL,
    features.feature_profile: features_sql.FEATURE_PROFILE_SQL,
    features.single_feature_auc: features_sql.FEATURE_AUCS_SQL,
    features.identifier_leakage: features_sql.IDENTIFIER_LEAKAGE_SQL,
    sampling.class_balance: sampling_sql.CLASS_BALANCE_SQL,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS_SQL,
    evaluation.curve_areas: evaluation_sql.CURVE_AREAS_SQL,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE_SQL,
    evaluation.alarm_thresholds: evaluation_sql.ALARM_THRESHOLDS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS_SQL,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD_SQL,
    evaluation.recording_confusion: evaluation_sql.RECORDING_OUTCOMES_SQL,
    evaluation.metrics_by_victim_set: evaluation_sql.VICTIM_SET_QUALITY_SQL,
    saved_models.inspect_saved_models: saved_models_sql.FEATURE_IMPORTANCES_SQL,
    saved_models.score_saved_gbt: saved_models_sql.BOOSTED_SCORES_SQL,
    saved_models.score_saved_forests: saved_models_sql.FOREST_SCORES_SQL,
    saved_models.score_saved_linear: saved_models_sql.LINEAR_SCORES_SQL,
    saved_models.evaluate_saved_models: saved_models_sql.MODEL_QUALITY_SQL,
    saved_models.gbt_round_losses: saved_models_sql.BOOSTING_CURVE_SQL,
    saved_models.detection_delay: saved_models_sql.DETECTION_DELAYS_SQL,
    saved_models.explain_alarms: saved_models_sql.ALARM_CONTRIBUTIONS_SQL,
    streams.stream_ingest: streams_sql.APPROVED_REQUESTS_SQL,
    streams.stream_features: features_sql.TRAINING_TABLE_SQL,
    streams.stream_class_balance: streams_sql.HOURLY_CLASSES_SQL,
    streams.stream_scoring: streams_sql.PROCESS_ALARMS_SQL,
    streams.stream_daily_confusion: streams_sql.DAILY_CONFUSION_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query",
    [
        ingest.cast_loss_report,
        features.raw_to_features,
        features.unusable_rows,
        evaluation.threshold_curve,
        evaluation.metrics_by_victim_set,
        streams.stream_daily_confusion,
    ],
)
def test_result_does_not_depend_on_session_settings(spark, odd_dir, query):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with session_settings(spark, settings):
        assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))
