"""Shared helpers for Python tasks: size-bounded Arrow batches and distributed vector sums."""

import mmap
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from iowarden.session import get_shuffle_parallelism

BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_LENGTH = 1_024
SLICES_SCHEMA = "start bigint, numbers binary"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless already configured.

    By default, Spark buffers up to 10,000 texts off-heap on both the JVM and Python sides. Because
    evaluation is lazy, the setting is left on the session; it does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``BATCH_BYTES`` by at most one value in each."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def allocate_scratch_array(length: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, mmap-backed array that commits memory on write and releases it when freed.

    The allocator behind a regular array may retain its memory for the lifetime of the process.
    """
    return np.frombuffer(mmap.mmap(-1, max(1, length) * dtype.itemsize), dtype, length)


def vector_to_slices(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's vector as ``SLICES_SCHEMA`` rows, omitting all-zero slices."""
    starts = range(0, len(vector), SLICE_LENGTH)
    slices = {start: vector[start : start + SLICE_LENGTH] for start in starts}
    return _serialize_slices(
        {start: values for start, values in slices.items() if values.any()}
    )


def sum_slices(slices: DataFrame, length: int) -> np.ndarray:
    """Sum the vectors serialized by ``vector_to_slices``, collecting only the total to the driver."""
    repartitioned = slices.repartition(
        get_shuffle_parallelism(slices.sparkSession), "start"
    )
    total = np.zeros(length, np.float32)
    for start, values in _deserialize_slices(
        repartitioned.mapInArrow(_sum_partition_slices, SLICES_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        total[start : start + len(values)] = values
    return total


def _sum_partition_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for start, values in _deserialize_slices(batches):
        sums[start] = sums.get(start, 0.0) + values.astype(np.float64)
    yield _serialize_slices(sums)


def _serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [values.astype(np.float32).tobytes() for values in slices.values()]
    return pa.record_batch(
        {
            "start": pa.array(list(slices), pa.int64()),
            "numbers": pa.array(packed, pa.binary()),
        }
    )


def _deserialize_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, packed in zip(batch["start"], batch["numbers"]):
            yield start.as_py(), np.frombuffer(packed.as_py(), np.float32)
