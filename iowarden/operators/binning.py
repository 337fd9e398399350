"""Bin training rows into cached blocks for tree fitting, using at most one byte per feature."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from iowarden.functions.blocks import Block
from iowarden.functions.merging import (
    pack_records,
    partition_records,
    deduplicate_into_blocks,
    words_per_record,
)
from iowarden.operators.matrices import (
    ROWS_PER_MATRIX,
    to_feature_matrix,
    chunk_by_length,
)

MIN_SAMPLE_ROWS = 10_000
# Sized so that a block's intermediate arrays fit in the CPU cache.
ROWS_PER_BLOCK = 80_000
# Approximate number of rows a task searches at a time for duplicate and similar rows.
ROWS_PER_GROUP = 1_500_000
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class BinnedRows:
    """A full training set with binned features.

    Attributes:
        blocks: output of ``functions.merging.deduplicate_into_blocks``, with a random key per row.
        thresholds: per feature, the inclusive upper bound of every bin except the last.
    """

    blocks: RDD
    thresholds: list[np.ndarray]
    n_rows: int

    @property
    def n_bins(self) -> int:
        return max(1, *map(len, self.thresholds)) + 1

    def in_fewest_waves(self) -> "BinnedRows":
        """Coalesce the blocks into the fewest task waves needed for the deduplicated row count."""
        cores = self.blocks.context.defaultParallelism
        if self.blocks.getNumPartitions() <= cores:
            return self
        n_deduplicated = self.blocks.map(
            lambda fields: len(Block(*fields).labels)
        ).sum()
        return replace(
            self,
            blocks=self.blocks.coalesce(
                _count_task_waves(n_deduplicated, cores) * cores
            ),
        )


def bin_rows(
    rows: DataFrame,
    features: Sequence[str],
    n_rows: int,
    max_bins: int,
    seed: int,
    class_weights: np.ndarray,
) -> BinnedRows:
    """Discretize ``features`` into quantile bins. ``class_weights`` must average 1 over the rows."""
    fraction = min(1.0, max(max_bins**2, MIN_SAMPLE_ROWS) / n_rows)
    rows = rows.select(*features, F.col("label").cast("tinyint"))
    sample = _sample_like_mllib(rows, fraction, seed).toArrow()
    weights = class_weights[sample["label"].to_numpy()]
    thresholds = [
        _compute_bin_thresholds(
            values, weights, fraction * n_rows, min(max_bins, n_rows)
        )
        for values in to_feature_matrix(sample, features)
    ]
    n_tasks = _n_tasks(n_rows, rows.sparkSession.sparkContext.defaultParallelism)
    n_groups = n_tasks * math.ceil(n_rows / (n_tasks * ROWS_PER_GROUP))
    n_words = words_per_record(len(features))

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        bins = assign_bins(to_feature_matrix(batch, features), thresholds)
        return pack_records(bins, batch["label"].to_numpy(), batch["_key"].to_numpy())

    def split_into_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_length(
            map(encode_batch, filter(len, batches)), ROWS_PER_MATRIX
        ):
            for group_id, records in partition_records(np.concatenate(chunk), n_groups):
                columns = {
                    "group": pa.array([group_id], pa.int32()),
                    "records": [records.tobytes()],
                }
                yield pa.RecordBatch.from_pydict(columns)

    def build_blocks(partition: Iterator[Row]) -> Iterator[tuple]:
        for _, group_rows in groupby(partition, lambda row: row.group):
            record_arrays = (
                np.frombuffer(row.records, np.uint32).reshape(-1, n_words)
                for row in group_rows
            )
            for chunk in chunk_by_length(record_arrays, 2 * ROWS_PER_GROUP):
                yield from deduplicate_into_blocks(
                    ROWS_PER_BLOCK, np.concatenate(chunk), len(features)
                )

    random_key = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    packed = rows.withColumn("_key", random_key).mapInArrow(
        split_into_groups, "group int, records binary"
    )
    grouped = packed.repartitionById(
        n_tasks, F.col("group") % n_tasks
    ).sortWithinPartitions("group")
    blocks = grouped.rdd.mapPartitions(build_blocks)
    return BinnedRows(
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER), thresholds, n_rows
    )


def assign_bins(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin indices of ``values``, with shape (n_features, n_rows).

    With so few thresholds, counting those below each value is faster than a binary search.
    """
    bins = np.empty(values.shape, np.uint8)
    for feature_bins, column, bin_edges in zip(bins, values, thresholds):
        (column > bin_edges[:, None]).view(np.uint8).sum(
            axis=0, dtype=np.uint8, out=feature_bins
        )
    return bins


def _n_tasks(n_rows: int, cores: int) -> int:
    """Choose a task count that fills whole waves, as each tree level waits for its slowest task."""
    return min(
        _count_task_waves(n_rows, cores) * cores, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )


def _count_task_waves(n_rows: int, cores: int) -> int:
    return math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))


def _sample_like_mllib(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows MLlib uses to compute its bins, so that the splits match MLlib's."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints between values that split the expected ``total_weight`` into even bins.

    Any weight not accounted for by nonzero values is assigned to the value 0.
    """
    unique_values, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0]).astype(float)
    zero_weight = total_weight - value_weights.sum()
    if zero_weight > 1e-9 * total_weight:
        zero_idx = np.searchsorted(unique_values, 0)
        unique_values = np.insert(unique_values, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    target = total_weight / n_bins
    cum_weights = np.cumsum(value_weights).tolist()
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += total_weight / n_bins
    return np.array(thresholds)
