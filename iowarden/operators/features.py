"""Feature engineering on canonical requests.

All transformations are row-wise, need no shuffle, and work on batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import try_sum_four, sum_four_fits_bigint
from iowarden.schema import (
    FEATURES,
    LAPSE_COLUMNS,
    NUMERIC_COLUMNS,
    OVERLAP_COLUMNS,
    TRAINING_COLUMNS,
)

# Operation codes; all others are control requests.
WRITE, READ = 1, 2


def is_complete(columns: Iterable[str] = NUMERIC_COLUMNS) -> Column:
    """Check that none of ``columns`` is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" and ".join(f"{name} is not null" for name in columns))


def has_binary_label() -> Column:
    """Check that a row is labelled benign (0) or ransomware (1)."""
    return F.expr("label in (0, 1)")


def has_all_features() -> Column:
    """Check that no feature is null, using the raw inputs because that is cheaper."""
    raw_features = [name for name in FEATURES if name in NUMERIC_COLUMNS]
    return (
        is_complete([*raw_features, "is_write"])
        & ~_has_negative_offset_or_size()
        & _totals_fit_bigint()
    )


def operation_flags() -> dict[str, Column]:
    """Return the expressions for the ``is_write`` and ``is_read`` features."""
    return {
        "is_write": F.expr(f"bigint(op_code = {WRITE})"),
        "is_read": F.expr(f"bigint(op_code = {READ})"),
    }


def derive_features(requests_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the features and label of each request, plus ``recording_id`` if present.

    Other columns, notably names, are dropped unless listed in ``keep``. A feature is null if any
    input is null, if it is the logarithm of a negative number, or if its sum overflows 64 bits.
    """
    size, war = F.col("size_bytes"), F.col("war")
    derived_features = {
        **operation_flags(),
        "log_offset": F.log1p("offset_bytes"),
        "log_size": F.log1p("size_bytes"),
        "write_read_ratio": F.when(size > 0, war / size).when(
            (size <= 0) & war.isNotNull(), 0.0
        ),
        "total_overlap": try_sum_four(OVERLAP_COLUMNS),
        "total_lapse": try_sum_four(LAPSE_COLUMNS),
    }
    id_columns = ["recording_id"] if "recording_id" in requests_df.columns else []
    return requests_df.withColumns(derived_features).select(
        *id_columns, *TRAINING_COLUMNS, *keep
    )


def build_training_rows(requests_df: DataFrame) -> DataFrame:
    """Derive features for the requests that have no null measurements."""
    required_columns = (name for name in NUMERIC_COLUMNS if name != "recording_id")
    return derive_features(requests_df.where(is_complete(required_columns)))


def filter_trainable_rows(features_df: DataFrame) -> DataFrame:
    """Keep the rows that have a binary label and no null features."""
    return features_df.where(has_binary_label() & has_all_features())


def find_invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with ``reason`` and ``null_columns`` added."""
    numeric_columns = [name for name in NUMERIC_COLUMNS if name in requests_df.columns]
    reason = (
        F.when(~is_complete(numeric_columns), "null_value")
        .when(_has_negative_offset_or_size(), "negative")
        .when(~_totals_fit_bigint(), "overflow")
        .when(~has_binary_label(), "bad_label")
    )
    null_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in numeric_columns)
    )
    annotated_df = requests_df.withColumns(
        {"reason": reason, "null_columns": null_columns}
    )
    return annotated_df.where(F.isnotnull("reason"))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the given features into a dense array of doubles."""
    return F.array(*features).cast("array<double>")


def _has_negative_offset_or_size() -> Column:
    return F.expr("offset_bytes < 0 or size_bytes < 0")


def _totals_fit_bigint() -> Column:
    return sum_four_fits_bigint(OVERLAP_COLUMNS) & sum_four_fits_bigint(LAPSE_COLUMNS)
