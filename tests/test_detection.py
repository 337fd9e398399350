"""Tests for the detection and retraining jobs against a row-by-row reference tree traversal."""

import math
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from iowarden.operators.learners import GBT
from iowarden.plans.detection import detect
from iowarden.plans.retraining import retrain
from iowarden.queries.inputs import materialize_training_table
from iowarden.queries.inputs_sql import SCORABLE_ROWS_SQL, USABLE_ROWS_SQL
from iowarden.queries.saved_models import raw_to_alarms
from iowarden.schema import REDUCED_FEATURES, SCORED_COLUMNS
from iowarden.sources.models import SavedModels
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_latest_uploads,
    reference_auc,
    reference_decode_file,
    read_rows,
    run_sql,
    write_tables,
)


def with_probabilities(rows: list[dict], data_dir: str) -> list[dict]:
    """Add the probability predicted by the latest GBT model in ``data_dir`` to each feature row."""
    gbt_models = [
        model for model in read_rows(data_dir, "saved_models") if model["kind"] == "gbt"
    ]
    model = max(gbt_models, key=lambda m: (m["saved_at"], m["model_id"]), default=None)
    trees = [
        t
        for t in read_rows(data_dir, "model_trees")
        if t["model_id"] == model["model_id"]
    ]

    def score_tree(tree: dict, row: dict) -> float:
        node = tree["nodes"][0]
        while node["left_child"] >= 0:
            go_left = (
                float(row[model["feature_names"][node["feature_index"]]])
                <= node["threshold"]
            )
            node = tree["nodes"][node["left_child" if go_left else "right_child"]]
        return tree["weight"] * node["node_value"]

    margins = (sum(score_tree(tree, row) for tree in trees) for row in rows)
    return [
        row | {"probability": 1 / (1 + math.exp(-2 * m))}
        for row, m in zip(rows, margins)
    ]


def test_raw_to_alarms_summarises_every_recording(spark, data_dir, tmp_path):
    uploads = get_latest_uploads(read_rows(data_dir, "recording_files"))
    decoded_files = {
        recording_id: reference_decode_file(upload["file_bytes"])
        for recording_id, upload in uploads.items()
    }
    requests = [
        {"recording_id": recording_id, **row}
        for recording_id, rows in decoded_files.items()
        for row in rows or []
    ]
    scorable_rows = run_sql(
        write_tables(tmp_path, trace_v1=requests), SCORABLE_ROWS_SQL
    )
    scored_rows = with_probabilities(scorable_rows, data_dir)
    expected = []
    for recording_id, rows in decoded_files.items():
        recording_scores = [
            row for row in scored_rows if row["recording_id"] == recording_id
        ]
        alarms = [row for row in recording_scores if row["probability"] > 0.5]
        alarms_per_process = Counter(sorted(row["process_id"] for row in alarms))
        expected.append(
            {
                "recording_id": recording_id,
                "upload_id": uploads[recording_id]["upload_id"],
                "readable": rows is not None,
                "n_rows": len(rows or []),
                "n_scored": len(recording_scores),
                "n_alarms": len(alarms),
                "mean_probability": (
                    fmean(row["probability"] for row in recording_scores)
                    if recording_scores
                    else None
                ),
                "first_alarm_ts": min((row["ts"] for row in alarms), default=None),
                "suspect_process_id": max(
                    alarms_per_process, key=alarms_per_process.get, default=None
                ),
            }
        )
    assert_same_rows(raw_to_alarms(spark, data_dir), expected)


def test_detect_overwrites_previous_alarms_and_includes_path_names(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        summary_df = detect(
            spark, f"{tiny_dir}/recording_files.parquet", tiny_dir, str(tmp_path)
        )
    alarms_pdf = spark.read.parquet(str(tmp_path / "alarms")).toPandas()
    alarm_counts = (
        summary_df.where("n_alarms > 0").select("recording_id", "n_alarms").collect()
    )
    assert Counter(alarms_pdf.recording_id) == dict(alarm_counts) != {}
    assert (alarms_pdf.probability > 0.5).all() and alarms_pdf.path_name.notna().any()
    assert summary_df.where("readable = (error is not null)").isEmpty()


def test_retrain_promotes_model_only_if_auc_improves(spark, tiny_dir, tmp_path):
    def run_retraining(models_dir: str, run_name: str, **params) -> tuple:
        output_dir = str(tmp_path / run_name)
        scores_pdf = retrain(
            spark, training_df, models_dir, output_dir, GBT.with_params(**params)
        ).toPandas()
        return scores_pdf, spark.read.parquet(f"{output_dir}/current").first()

    training_df = materialize_training_table(spark, tiny_dir)
    scores_pdf, current = run_retraining(tiny_dir, "weak", maxIter=1, maxDepth=1)
    assert (
        not (current.promoted or scores_pdf.promoted.any())
        and current.location == tiny_dir
    )
    usable_rows = run_sql(tiny_dir, f"{USABLE_ROWS_SQL} ORDER BY ts")
    assert (
        current.cutoff_ts == usable_rows[math.ceil(len(usable_rows) * 4 / 5) - 1]["ts"]
    )
    holdout_rows = with_probabilities(
        [row for row in usable_rows if row["ts"] > current.cutoff_ts], tiny_dir
    )
    expected = [
        {c: r[c] for c in SCORED_COLUMNS} | {"old_score": r["probability"]}
        for r in holdout_rows
    ]
    assert_same_rows(
        scores_pdf[[*SCORED_COLUMNS, "old_score"]].to_dict("records"), expected
    )

    scores_pdf, current = run_retraining(
        str(tmp_path / "weak"), "strong", maxIter=3, maxDepth=4
    )
    assert (
        scores_pdf.promoted.all()
        and Path(current.location) == tmp_path / "strong" / "GBT"
    )
    for model in ("old", "new"):
        auc = reference_auc(scores_pdf.label, scores_pdf[f"{model}_score"])
        assert (
            current[f"{model}_auc"]
            == scores_pdf[f"{model}_auc"][0]
            == pytest.approx(auc)
        )
    promoted_model = SavedModels.at(spark, current.location).models.first()
    assert promoted_model.feature_names == list(REDUCED_FEATURES)


def test_results_are_empty_without_gbt_model(spark, tmp_path):
    tables = {name: odd_tables.TABLES[name] for name in ("trace_v1", "recording_files")}
    data_dir = write_tables(tmp_path / "in", **tables)
    assert raw_to_alarms(spark, data_dir).isEmpty()
    assert retrain(
        spark,
        materialize_training_table(spark, data_dir),
        data_dir,
        str(tmp_path / "out"),
    ).isEmpty()
