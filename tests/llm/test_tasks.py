"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from iowarden.llm.tasks import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    limit_arrow_batch_size,
)


@pytest.fixture
def unconfigured(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def max_transfer_size(spark) -> int:
    texts = spark.range(2_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') as text"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    return max(row.n for row in batch_sizes.collect())


def test_limits_arrow_batch_size_for_long_texts(unconfigured):
    assert max_transfer_size(unconfigured) > 5 * BATCH_BYTES
    limit_arrow_batch_size(unconfigured)
    assert max_transfer_size(unconfigured) < 1.1 * BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(unconfigured):
    unconfigured.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    limit_arrow_batch_size(unconfigured)
    assert unconfigured.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
