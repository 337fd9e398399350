"""Tests for the physical plan properties that determine whether a query scales."""

import re
import statistics

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.operators.features import find_invalid_requests
from iowarden.operators.salting import repartition_salted
from iowarden.operators.selection import filter_approved
from iowarden.queries import evaluation, features, sampling, saved_models
from iowarden.queries.inputs import read_feature_rows
from iowarden.session import session_settings
from iowarden.sources import recordings
from iowarden.sources.folder_tree import FolderTreeSource
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.recordings import TraceTables, read_traces, join_requests
from tests.support import get_parquet_mtimes, parquet_bytes

# Lower the size thresholds so the planner treats a few megabytes as too large for one task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed_requests(spark) -> DataFrame:
    """Return skewed requests where a third of the rows belong to recording 0."""
    df = spark.range(300_000, numPartitions=16)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) as recording_id", "xxhash64(id) as ts"
    )


def test_null_filters_are_pushed_down_and_name_columns_are_pruned(spark, tiny_dir):
    plan = get_final_plan(read_feature_rows(spark, tiny_dir))
    assert "IsNotNull(waw_lapse)" in re.search(r"PushedFilters: \[.*?\]", plan).group()
    assert "path_name" not in plan and "process_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.assemble_vectors,
        features.scaled_features,
        sampling.class_weights,
        sampling.train_test_split,
        sampling.kfold_assign,
        saved_models.score_saved_linear,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        "Exchange|Python|InArrow", get_final_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        features.scaled_features,
        saved_models.score_saved_linear,
        lambda spark, data_dir: find_invalid_requests(read_traces(spark, data_dir)[0]),
    ],
    ids=["scaling", "linear scores", "validation"],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys, query):
    query(spark, tiny_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize(
    "query",
    [
        evaluation.threshold_curve,
        evaluation.curve_areas,
        evaluation.alarm_thresholds,
        evaluation.metrics_by_victim_set,
        features.single_feature_auc,
    ],
)
def test_score_windows_are_partitioned_by_range(spark, tiny_dir, query):
    plan = get_final_plan(query(spark, tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(
        "range_no" in window for window in windows if "score" in window
    )
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.threshold_curve,
        evaluation.curve_areas,
        evaluation.alarm_thresholds,
        evaluation.model_leaderboard,
    ],
)
def test_ranks_and_range_totals_share_one_scan(spark, tiny_dir, query):
    plan = get_final_plan(query(spark, tiny_dir)).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_recording_id_range_is_pushed_down_to_trace_scans(spark, tiny_dir):
    manifest_df = spark.range(10, 21).toDF("recording_id")
    plan = get_final_plan(join_requests(manifest_df, read_traces(spark, tiny_dir)))
    assert (
        "GreaterThanOrEqual(recording_id,10), LessThanOrEqual(recording_id,20)" in plan
    )


def test_skew_join_is_used_when_manifest_exceeds_broadcast_limit(
    spark, skewed_requests, monkeypatch
):
    manifest_df = spark.range(1_000).select(F.col("id").alias("recording_id"))
    with session_settings(spark, LARGE_DATA_CONF):
        assert "BroadcastHashJoin" in get_final_plan(
            join_requests(manifest_df, [skewed_requests]).limit(1)
        )
        monkeypatch.setattr(recordings, "MAX_BROADCAST_RECORDINGS", 999)
        assert "skew=true" in get_final_plan(
            join_requests(manifest_df, [skewed_requests]).select("ts")
        )


def test_only_hot_keys_are_salted(spark, skewed_requests):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        salted_df = repartition_salted(skewed_requests, "recording_id", salt_from="ts")
        counts_df = salted_df.groupBy(
            "recording_id", F.spark_partition_id().alias("task")
        ).count()
        counts = counts_df.toPandas()
    assert counts["count"].sum() == 300_000
    assert counts.groupby("task")["count"].sum().max() < 75_000
    assert counts[counts.recording_id != 0].recording_id.is_unique


def test_output_file_count_scales_with_batch_size(spark, skewed_requests, tmp_path):
    manifest_df = spark.range(20).selectExpr("id as recording_id", "id as batch_no")
    with session_settings(spark, LARGE_DATA_CONF):
        requests_df = TraceTables(manifest_df, [skewed_requests]).requests(manifest_df)
        IngestOutput(spark, str(tmp_path)).write_requests(requests_df)
    attempt_dir = tmp_path / "requests" / "attempt=0" / "from_batch=0"
    n_files = [
        len(get_parquet_mtimes(attempt_dir / f"batch_no={batch_no}"))
        for batch_no in range(20)
    ]
    assert n_files[0] >= 8 and statistics.median(n_files) == 1


def test_large_file_is_split_across_tasks_without_shuffling_rows(spark, tmp_path):
    content = parquet_bytes({"Timestamp": range(40_000)}, row_group_size=1_000)
    (tmp_path / "large.parquet").write_bytes(content)
    schema = (
        "batch_no bigint, recording_id bigint, data_path string, list_position bigint"
    )
    manifest_df = spark.createDataFrame([(0, 1, "large.parquet", 0)], schema)
    requests_df = FolderTreeSource(
        spark, str(tmp_path), piece_bytes=len(content) // 20
    ).requests(manifest_df)
    assert "Exchange" not in get_final_plan(requests_df).partition("MapInArrow")[0]
    counts_df = requests_df.groupBy(F.spark_partition_id()).agg(F.count("ts"))
    rows_per_task = [n for _, n in counts_df.collect()]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) <= 10_000


def test_metadata_files_are_read_once_after_repartitioning(spark, tmp_path):
    (tmp_path / "Benign" / "1").mkdir(parents=True)
    plan = get_final_plan(
        filter_approved(FolderTreeSource(spark, str(tmp_path)).recordings())
    )
    after_shuffle, _, before_shuffle = plan.partition("Initial Plan")[0].partition(
        "Exchange"
    )
    assert after_shuffle.count("read_text(") == 1 and "read_text(" not in before_shuffle
