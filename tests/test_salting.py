"""Tests for salted joins where one recording holds a third of all rows, with AQE disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.operators import salting
from iowarden.queries import evaluation, evaluation_sql, ingest, ingest_sql
from iowarden.session import session_settings
from iowarden.sources import recordings
from tests.support import assert_same_rows, collect_rows, run_sql

N_ROWS = 9_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(recordings, "MAX_BROADCAST_RECORDINGS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_requests(spark, hot_id: str) -> DataFrame:
    """Return requests where a third of the rows are duplicates with the key ``hot_id``."""
    id_expr = f"if(id % 3 = 0, {hot_id}, id % 1000) as recording_id"
    return spark.range(N_ROWS, numPartitions=24).selectExpr(id_expr)


def max_partition_rows(df: DataFrame) -> int:
    return max(
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize(
    "hot_id", ["7", "5000", "null"], ids=["listed", "unlisted", "null"]
)
def test_salted_left_join_distributes_hot_key_and_preserves_rows(spark, hot_id):
    requests_df = make_skewed_requests(spark, hot_id)
    lookup_df = spark.range(910).selectExpr("id % 900 as recording_id", "id as entry")
    joined_df = salting.join_salted(requests_df, lookup_df, ["recording_id"], "left")
    assert max_partition_rows(joined_df) < N_ROWS / 4
    assert_same_rows(
        joined_df, collect_rows(requests_df.join(lookup_df, "recording_id", "left"))
    )


def test_hot_key_is_split_when_manifest_exceeds_broadcast_limit(spark):
    requests_df = make_skewed_requests(spark, "7")
    manifest_df = spark.range(900).toDF("recording_id")
    joined_df = recordings.join_recording_list(
        requests_df, manifest_df, ["recording_id"]
    )
    assert max_partition_rows(joined_df) < N_ROWS / 6
    assert_same_rows(
        joined_df, collect_rows(requests_df.join(manifest_df, "recording_id"))
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (evaluation.metrics_by_victim_set, evaluation_sql.VICTIM_SET_QUALITY_SQL),
        (ingest.ingest_recordings, ingest_sql.INGESTED_REQUESTS_SQL),
    ],
    ids=["metrics", "ingest"],
)
def test_salting_does_not_change_results(spark, tiny_dir, query, statement):
    assert_same_rows(query(spark, tiny_dir), run_sql(tiny_dir, statement))
