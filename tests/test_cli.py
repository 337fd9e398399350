"""End-to-end CLI tests in which each job reads the output of the previous one."""

import re

import pytest

from iowarden import cli
from iowarden.cli import main
from iowarden.queries.catalog import QUERIES
from tests.odd_tables import CANONICAL_FILE
from tests.support import parquet_bytes
from tests.test_ingest_job import APPROVED_METADATA, write_recording_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_ingestion_to_scoring(
    spark, run, tiny_dir, tmp_path, caplog
):
    ingest_dir, table_dir, sample_dir, models_dir = (tmp_path / name for name in "abcd")
    run("ingest", tiny_dir, ingest_dir, "--source", "tables")
    assert "null_value" in run("validate", ingest_dir, tmp_path / "unusable")
    run("features", ingest_dir, table_dir)
    assert "total_rows" in run("classes", table_dir)
    run("sample", table_dir, sample_dir, 0.5)
    assert "sample_pct" in run("sample", table_dir, sample_dir, 0.5, "--files", 3)
    assert len(list(sample_dir.glob("part-*"))) == 3
    assert "Label 1:" in caplog.text
    assert "n_sampled" in run("balance", table_dir, tmp_path / "balanced")

    options = (
        "--learners",
        "gbt",
        "logistic",
        "--param",
        "maxIter=2",
        "--features",
        "reduced17",
    )
    assert "Logistic Regression" in run(
        "train", sample_dir, models_dir, *options, "--scale"
    )
    assert "size_bytes" in run(
        "inspect", models_dir / "GBT", "--trees", tmp_path / "trees"
    )
    assert spark.read.parquet(str(tmp_path / "trees")).count() == 2
    assert "Logistic_Regression" in run(
        "evaluate", models_dir, table_dir, "--output", tmp_path / "quality"
    )
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 2
    run("score", models_dir, table_dir, tmp_path / "scores")
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .select("model_id")
        .distinct()
        .count()
        == 2
    )

    run(
        "stream",
        "alarms",
        ingest_dir / "requests",
        tmp_path / "alarms",
        "--models",
        models_dir,
    )
    assert not spark.read.parquet(str(tmp_path / "alarms" / "process_alarms")).isEmpty()


def test_tune_searches_custom_parameter_grid(spark, run, tiny_dir, tmp_path):
    table_dir = tmp_path / "table"
    models_dir = tmp_path / "models"
    run("features", f"{tiny_dir}/trace_v1.parquet", table_dir, "--keep-recording-id")
    options = ("--learners", "tree", "--folds", 2, "--split-by", "recording")
    run("tune", table_dir, models_dir, *options, "--grid", "maxDepth=0,3")
    report = spark.read.parquet(str(models_dir / "reports" / "Decision_Tree")).first()
    assert [len(trial.fold_aucs) for trial in report.trials] == [2, 2]
    assert report.best_params == [3]


def test_unreadable_files_are_reported(run, odd_dir, tmp_path):
    assert "not_parquet" in run("ingest", odd_dir, tmp_path, "--source", "uploads")
    assert "not_parquet" in run("retry", odd_dir, tmp_path, "--source", "uploads")
    assert "quarantined" in run("audit", odd_dir, tmp_path, "--source", "uploads")


def test_audit_reads_directory_tree_from_inventory(run, tmp_path):
    for recording_dir in ("Benign/1", "Benign/2"):
        write_recording_dir(
            tmp_path / "tree", recording_dir, APPROVED_METADATA, CANONICAL_FILE
        )
    (tmp_path / "paths").write_bytes(
        parquet_bytes({"path": ["Benign/2/recording_2.parquet"]})
    )
    stdout = run(
        "audit", tmp_path / "tree", tmp_path / "out", "--inventory", tmp_path / "paths"
    )
    assert re.search(r"approved\|ingested\|1 +\|3", stdout)


def test_uploads_are_streamed_and_compacted(run, odd_dir, tmp_path):
    run("stream", "uploads", f"{odd_dir}/recording_files.parquet", tmp_path)
    assert [run("compact", tmp_path).split()[1] for _ in range(2)] == ["1", "0"]


def test_reports_are_not_truncated(spark, run, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "PREVIEW_ROWS", 5)
    output_lines = run("inspect", tiny_dir, "--output", tmp_path).strip().splitlines()
    assert len(output_lines) - 4 == spark.read.parquet(str(tmp_path)).count() > 50


def test_detect_delays_and_explain_print_reports(run, odd_dir, tmp_path):
    uploads_path = f"{odd_dir}/recording_files.parquet"
    table_dir = tmp_path / "table"
    assert "not_parquet" in run("detect", odd_dir, uploads_path, tmp_path / "detected")
    run("features", f"{odd_dir}/trace_v1.parquet", table_dir, "--keep-recording-id")
    assert "delay_us" in run("delays", odd_dir, table_dir, tmp_path / "delays")
    assert "base_margin" in run("explain", odd_dir, table_dir, tmp_path / "explained")


@pytest.mark.parametrize(
    "arguments",
    [
        "score models table table",
        "score models table* table",
        "evaluate models table --output table",
        "inspect data --trees data/model_trees.parquet",
        "query class_balance data --output data/trace_v1.parquet",
        "ingest output/requests output",
        "train models/search_sample models",
        "stream features output/training_table output",
        "retrain models table models",
    ],
)
def test_commands_refuse_to_overwrite_input(run, tmp_path, arguments):
    (tmp_path / "table").mkdir()
    is_path = re.compile("models|table|data|output").match
    with pytest.raises(ValueError, match="would replace the input"):
        run(*(tmp_path / arg if is_path(arg) else arg for arg in arguments.split()))


def test_workflow_fails_without_training_rows(run, empty_dir, tmp_path):
    with pytest.raises(SystemExit, match="no usable train rows"):
        run("workflow", empty_dir, tmp_path, "--source", "tables")


def test_unknown_parameter_is_rejected(run, tmp_path):
    with pytest.raises(SystemExit, match="numTrees"):
        run("tune", tmp_path / "table", tmp_path / "models", "--param", "numTrees=3")


def test_queries_run_by_name(run, odd_dir):
    assert "predicted_1" in run("query", "confusion_matrix", odd_dir)
    assert all(query.__doc__ for query in QUERIES.values())
