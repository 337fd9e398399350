"""Deterministic sampling, train/test splits and cross-validation folds.

Each operation is a filter or projection on a row hash, so none requires a shuffle, and the same
rows and seed give the same result regardless of storage layout. Duplicate rows always get the same
assignment.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED, hash_uniform
from iowarden.operators.classes import map_label_values
from iowarden.operators.features import operation_flags
from iowarden.schema import FEATURES, NUMERIC_COLUMNS

TEST_FRACTION = 0.2
N_FOLDS = 3
SPLIT_UNITS = ("row", "recording")

# Columns that identify a request and are available in both traces and training tables. The label
# is excluded so that correcting a label never moves a row to a different split.
_ROW_KEY_COLUMNS = (
    *(name for name in FEATURES if name in NUMERIC_COLUMNS),
    "is_write",
    "is_read",
)


def with_side(
    df: DataFrame,
    unit: str = "row",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``side`` column ('train' or 'test'), assigned per row or per recording."""
    _validate_fraction(test_fraction)
    is_test = _uniform_by_unit(df, unit, "split", seed) < test_fraction
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def with_fold(
    df: DataFrame, unit: str = "row", n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``n_folds - 1``, independent of the train/test split."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    return df.withColumn(
        "fold", (_uniform_by_unit(df, unit, "fold", seed) * n_folds).cast("int")
    )


def stratified_sample(
    df: DataFrame, fraction: float | Mapping[int, float], seed: int = SEED
) -> DataFrame:
    """Sample rows using either a single fraction or a fraction per label.

    A single fraction preserves the class ratio and needs no scan to discover the classes.
    """
    is_per_label = isinstance(fraction, Mapping)
    for value in fraction.values() if is_per_label else [fraction]:
        _validate_fraction(value)
    sample_rate = map_label_values(fraction) if is_per_label else F.lit(fraction)
    return df.where(_uniform_by_unit(df, "row", "sample", seed) < sample_rate)


def _uniform_by_unit(df: DataFrame, unit: str, namespace: str, seed: int) -> Column:
    if unit not in SPLIT_UNITS:
        raise ValueError(f"unit must be one of {SPLIT_UNITS}, not {unit!r}")
    if unit == "recording" and "recording_id" not in df.columns:
        raise ValueError("splitting by recording needs a table that keeps recording_id")
    return hash_uniform(
        ["recording_id"] if unit == "recording" else _row_key_columns(df),
        namespace,
        seed,
    )


def _row_key_columns(df: DataFrame) -> list[Column]:
    cols_by_name = {name: df[name] for name in df.columns}
    if "op_code" in cols_by_name:
        cols_by_name |= operation_flags()
    return [
        cols_by_name[name] for name in _ROW_KEY_COLUMNS if name in cols_by_name
    ] or list(cols_by_name.values())


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
