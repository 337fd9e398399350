"""Tests for overwriting existing output and for the intermediate tables passed between jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from iowarden.plans.features import (
    balance_training_table,
    build_training_table,
    downsample,
    quarantine_unusable,
)
from iowarden.plans.workflow import recordings_to_features
from iowarden.schema import SOURCE_HEADERS
from iowarden.sources import storage
from iowarden.sources.recordings import TraceTables
from iowarden.sources.sinks import RevisableTable, write_table
from iowarden.sources.stage_tables import read_requests, read_training_table
from tests.odd_tables import CANONICAL_FILE
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    parquet_bytes,
    make_request,
    collect_rows,
    write_rows,
)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.make_temp_path(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_removes_only_directories_it_created(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    for name in ("earlier", "new"):
        with storage.scratch(spark, str(tmp_path / name)) as scratch_dir:
            write_table(spark.range(1), scratch_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_job_does_not_overwrite_its_input(spark, odd_dir, tmp_path):
    table_path = str(tmp_path / "table")
    n_rows = build_training_table(
        spark, f"{odd_dir}/trace_v1.parquet", table_path
    ).count()
    with pytest.raises(ValueError, match="would replace the input"):
        downsample(spark, table_path, f"file:{table_path}/", 0.5)
    with pytest.raises(ValueError, match="would replace the input"):
        balance_training_table(spark, f"{table_path}/label=0", table_path)
    assert (
        downsample(spark, table_path, table_path.removesuffix("le"), 1.0).count()
        == n_rows
    )


def test_interrupted_revision_is_recovered_on_next_read(spark, tmp_path):
    table = RevisableTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    table.revise(table.read().union(spark.range(2, 4)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(4).where("raise_error('disk full') is null"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_training_table_overwrites_all_label_partitions(spark, tmp_path):
    table_path = tmp_path / "table"
    for labels in ([0, 1, -1], [1], []):
        write_rows(
            tmp_path / "in.parquet",
            "trace_v1",
            [make_request(label=label) for label in labels],
        )
        build_training_table(spark, str(tmp_path / "in.parquet"), str(table_path))
        assert {path.name for path in table_path.glob("label=*")} == {
            f"label={n}" for n in labels
        }
        training_df = read_training_table(spark, str(table_path))
        assert dict(training_df.dtypes)["label"] == "bigint"
        assert sorted(row.label for row in training_df.collect()) == sorted(labels)


def test_batch_directories_with_source_headers_are_read_as_one_table(spark, tmp_path):
    for batch in ("batch_0", "batch_1"):
        (tmp_path / "in" / batch).mkdir(parents=True)
        (tmp_path / "in" / batch / "part-0.parquet").write_bytes(CANONICAL_FILE)
    (tmp_path / "in" / "progress.txt").write_text("1")
    for path in (str(tmp_path / "in"), str(tmp_path / "in" / "batch_*")):
        assert build_training_table(spark, path, str(tmp_path / "table")).count() == 6
        assert quarantine_unusable(spark, path, str(tmp_path / "unusable")).isEmpty()


def test_schema_merge_accepts_header_aliases_and_rejects_type_conflicts(
    spark, tmp_path
):
    def write_batch(batch_no: int, alias_index: int, value: float) -> None:
        (tmp_path / f"batch_{batch_no}").mkdir()
        content = parquet_bytes(
            {aliases[alias_index]: [value] * 5 for aliases in SOURCE_HEADERS.values()}
        )
        (tmp_path / f"batch_{batch_no}" / "part-0.parquet").write_bytes(content)

    write_batch(0, 0, 1)
    write_batch(1, -1, 1)
    assert (
        build_training_table(spark, str(tmp_path), str(tmp_path / "table")).count()
        == 10
    )
    write_batch(2, 0, 1.5)
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        read_requests(spark, str(tmp_path))


def test_table_missing_required_columns_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="lacks the columns is_write"):
        read_training_table(spark, f"{odd_dir}/trace_v1.parquet")
    with pytest.raises(ValueError, match="lacks the columns ts"):
        read_requests(spark, f"{odd_dir}/score_log.parquet")


def test_workflow_rerun_is_idempotent_and_skips_ingest(spark, odd_dir, tmp_path):
    source = TraceTables.at(spark, odd_dir)
    first_run_rows = collect_rows(recordings_to_features(spark, source, str(tmp_path)))
    ingest_mtimes = get_parquet_mtimes(Path(tmp_path, "ingest"))
    assert_same_rows(
        recordings_to_features(spark, source, str(tmp_path)), first_run_rows
    )
    assert get_parquet_mtimes(Path(tmp_path, "ingest")) == ingest_mtimes
