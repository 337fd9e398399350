"""Join helpers that check table size before broadcasting and avoid skew from hot keys."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.session import get_shuffle_parallelism
from iowarden.sources.sinks import materialize

MAX_BROADCAST_BYTES = 48 << 20
# Approximate size of a row with a few numeric columns in a hash table.
ROW_OVERHEAD_BYTES = 64
HOT_KEYS_PER_TASK = 4

_TABLE_SIZE_CACHE: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table of numeric, string and binary columns can be broadcast.

    The size is estimated once and cached. The scan runs in a single task and stops as soon as the
    row count alone exceeds the limit.
    """
    if table not in _TABLE_SIZE_CACHE:
        variable_width_cols = [
            name for name, dtype in table.dtypes if dtype in ("string", "binary")
        ]
        lengths = (
            F.zeroifnull(F.octet_length(name)).cast("bigint")
            for name in variable_width_cols
        )
        limited = table.coalesce(1).limit(MAX_BROADCAST_BYTES // ROW_OVERHEAD_BYTES + 1)
        [(_TABLE_SIZE_CACHE[table],)] = limited.agg(
            F.sum(sum(lengths, F.lit(ROW_OVERHEAD_BYTES)))
        ).collect()
    return (_TABLE_SIZE_CACHE[table] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it fits. Intended for joins with few rows per key."""
    return F.broadcast(table) if fits_broadcast(table) else table


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to a materialized ``table``.

    If the table is too large to broadcast, only its entries for the most frequent keys are
    broadcast. The remaining keys each hold a fraction of one task's rows and use a shuffle join.
    ``count`` optionally names a column of ``table`` with the precomputed row count per key.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    key_counts = (
        table.select(key, F.col(count).alias("count"))
        if count
        else rows.groupBy(key).count()
    )
    n_hot_keys = HOT_KEYS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)
    most_frequent = key_counts.orderBy(F.desc("count")).limit(n_hot_keys).select(key)
    hot_keys = F.broadcast(materialize(most_frequent, "hot-keys"))
    hot_entries = broadcast_if_small(
        materialize(table.join(hot_keys, key, "semi"), "hot-entries")
    )
    hot_joined = rows.join(hot_keys, key, "semi").join(hot_entries, key, how)
    return (
        rows.join(hot_keys, key, "anti").join(table, key, how).unionByName(hot_joined)
    )


def document_key() -> Column:
    """Build the ``document`` join key from doc_id and a text hash, as ids may be null or repeated."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("document")


def filter_documents(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose key is (``semi``) or is not (``anti``) in the materialized ``keys_df``."""
    keys = broadcast_if_small(keys_df.select("document"))
    wrapped = documents.select(document_key(), F.struct("*").alias("row"))
    return wrapped.join(keys, "document", how).select("row.*")
