"""Handing the rows of a training set to tasks as numpy matrices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_PER_MATRIX = 250_000
# So many rows repay the calls that walk a tree, and their arrays still stay in the CPU's cache.
ROWS_PER_SCORING_BATCH = 30_000

Part = TypeVar("Part")
# From values, feature by row, to scores, model by row.
Scorer = Callable[[np.ndarray], np.ndarray]


def to_feature_matrix(
    rows: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """The values as doubles, feature by row. Like MLlib's assembler, it refuses missing ones."""
    values = np.empty((len(features), len(rows)))
    for column, name in zip(values, features):
        column[:] = rows[name].to_numpy(zero_copy_only=False)
    if np.isnan(values).any():
        raise ValueError("features must be neither null nor NaN")
    return values


def iter_matrices(
    batches: Iterable[pa.RecordBatch], features: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The values and labels of a task's rows, a bounded number at a time."""
    for some in chunk_by_length(batches, ROWS_PER_MATRIX):
        table = pa.Table.from_batches(some)
        yield to_feature_matrix(table, features), table["label"].to_numpy().astype(
            np.uint8
        )


def score_column(scorer: Scorer, features: Sequence[str]) -> Column:
    """Each row's score from the one model that ``scorer`` stands for."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in chunk_by_length(
            map(pa.RecordBatch.from_struct_array, batches), ROWS_PER_SCORING_BATCH
        ):
            [scores] = scorer(to_feature_matrix(pa.Table.from_batches(some), features))
            yield pa.array(scores)

    return score(F.struct(*features))


def chunk_by_length(parts: Iterable[Part], length: int) -> Iterator[list[Part]]:
    """The parts that are not empty, in runs that end once their lengths add up to ``length``."""
    pending, total = [], 0
    for part in filter(len, parts):
        pending.append(part)
        total += len(part)
        if total >= length:
            yield pending
            pending, total = [], 0
    if pending:
        yield pending
