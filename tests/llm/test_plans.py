"""Test the physical plan properties that the corpus operators need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.llm import joins, queries
from iowarden.session import session_settings
from iowarden.sources import sinks
from tests.support import assert_same_rows, collect_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [queries.benchmark_contamination, queries.source_mix])
def test_sql_operators_scan_documents_once_without_python_udfs(
    spark, tiny_dir, monkeypatch, query
):
    def spy_save_table(df: DataFrame, *args) -> None:
        plans.append(get_executed_plan(df))
        original_save_table(df, *args)

    plans, original_save_table = [], sinks.save_table
    monkeypatch.setattr(sinks, "save_table", spy_save_table)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_executed_plan(query(spark, tiny_dir)))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
    assert "".join(plans).count("documents.parquet") == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_not_shuffled_when_lookup_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100 * joins.ROW_OVERHEAD_BYTES)
    key_expr = "if(id % 3 = 0, 0, nullif(id % 1000, 7)) as key"
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(900).selectExpr("id as key", "-id as value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined = joins.skew_aware_join(skewed_df, lookup_df, "key", how)
        assert "SortMergeJoin" in get_executed_plan(joined)
        assert (
            max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
            < 4_000
        )
        assert_same_rows(joined, collect_rows(skewed_df.join(lookup_df, "key", how)))
