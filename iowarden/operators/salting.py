"""Salted repartitioning and joins that mitigate data skew from hot keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.session import get_shuffle_parallelism
from iowarden.sources.tables import create_report_df

# Hash partitioning distributes a hot key's salt buckets evenly only if each task gets several.
SALT_BUCKETS_PER_TASK = 4
# Salting a key with fewer rows is not worth the extra output files.
MIN_HOT_ROWS = 20_000

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def repartition_salted(rows: DataFrame, key: str, salt_from: str) -> DataFrame:
    """Repartition ``rows`` by the bigint ``key``, salting keys that exceed the mean rows per task.

    The salt is a hash of the ``salt_from`` column, so a retried task sends each row to the same
    partition. AQE splits any partition that is still too large, such as one full of duplicate rows.
    """
    hot_keys_df = _find_hot_keys(rows, key)
    if hot_keys_df is None:
        return rows.hint("rebalance", key)
    return (
        rows.join(hot_keys_df, key, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.col("_n_parts")))
        .hint("rebalance", key, "_salt")
        .select(*rows.columns)
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join scanned ``rows`` to a ``lookup_df`` of any size with few rows per key.

    The first join key must be a bigint. For its hot values, lookup rows are replicated across salt
    buckets and ``rows`` are salted by input partition ID. This distributes even duplicate rows and
    is deterministic across task retries. Null keys are salted too.

    Hot key detection and salting are skipped when AQE skew join handling is enabled.
    """
    key = join_keys[0]
    partition_id = F.spark_partition_id()
    aqe_handles_skew = all(
        rows.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS
    )
    hot_keys_df = None if aqe_handles_skew else _find_hot_keys(rows, key)
    if hot_keys_df is None:
        return rows.join(lookup_df, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, key, "left").select(
            *df.columns, salt.alias("_salt")
        )

    n_buckets = F.coalesce("_n_parts", F.lit(1))
    salted_df = add_salt(
        rows, F.when(F.isnull(key), partition_id).otherwise(partition_id % n_buckets)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (``_n_parts``), or None if there are none.

    The count reads only the columns that ``key`` needs. A hot key exceeds the mean rows per task,
    so there cannot be more hot keys than tasks, which bounds the collect and the broadcast.
    """
    spark = rows.sparkSession
    n_tasks = get_shuffle_parallelism(spark)
    counts_df = rows.rollup(key).agg(
        F.count("*").alias("n_rows"), F.grouping(key).alias("is_total")
    )
    top_counts = counts_df.orderBy(F.desc("n_rows")).take(n_tasks + 1)
    rows_per_task = max((row.n_rows for row in top_counts), default=0) / n_tasks
    hot_keys = [
        {
            key: value,
            "_n_parts": math.ceil(SALT_BUCKETS_PER_TASK * n_rows / rows_per_task),
        }
        for value, n_rows, is_total in top_counts
        if not is_total and n_rows > max(rows_per_task, MIN_HOT_ROWS)
    ]
    return (
        F.broadcast(create_report_df(spark, hot_keys, f"{key} bigint, _n_parts bigint"))
        if hot_keys
        else None
    )
