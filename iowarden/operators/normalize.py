"""Normalise requests from any recorder to the canonical schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from iowarden.functions.casts import has_fraction, to_bigint
from iowarden.schema import (
    SOURCE_HEADERS,
    NUMERIC_COLUMNS,
    REQUEST_COLUMNS,
    TRACE_V2_RENAMES,
    column_type,
)


def find_source_fields(rows: DataFrame, column: str) -> list[StructField]:
    """Return the fields of ``rows`` that map to a canonical column, in order of precedence."""
    aliases = [
        alias
        for alias, canonical_name in TRACE_V2_RENAMES.items()
        if canonical_name == column
    ]
    candidate_names = (column, *SOURCE_HEADERS.get(column, ()), *aliases)
    return [rows.schema[name] for name in candidate_names if name in rows.columns]


def normalize(rows: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Project ``rows`` to canonical ``columns``; missing ones are null and unknown ones dropped."""

    def build_canonical_column(column: str) -> Column:
        target_type = column_type(column)
        candidates = [
            _cast_field(field, target_type)
            for field in find_source_fields(rows, column)
        ]
        return reduce(F.coalesce, candidates or [F.lit(None).cast(target_type)]).alias(
            column
        )

    return rows.select(*map(build_canonical_column, columns))


def union_traces(trace_dfs: Sequence[DataFrame]) -> DataFrame:
    """Normalise several trace tables and union them into one table of canonical requests."""
    return reduce(DataFrame.unionByName, map(normalize, trace_dfs))


def count_cast_losses(rows: DataFrame) -> DataFrame:
    """Count null, rejected, truncated and exact casts per numeric source column, in one pass."""
    measurement_columns = [
        column for column in NUMERIC_COLUMNS if column != "recording_id"
    ]

    def count_cast_outcomes(field: StructField) -> Column:
        value = F.col(field.name)
        converted = to_bigint(value, field.dataType)
        n_truncated = F.count_if(
            has_fraction(value, field.dataType) & converted.isNotNull()
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (F.count("*") - F.count(value)).alias("n_null"),
            (F.count(value) - F.count(converted)).alias("n_rejected"),
            n_truncated.alias("n_truncated"),
            (F.count(converted) - n_truncated).alias("n_exact"),
        )

    counts = [
        count_cast_outcomes(field)
        for column in measurement_columns
        for field in find_source_fields(rows, column)
    ]
    return rows.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def _cast_field(field: StructField, target_type: str) -> Column:
    value = F.col(field.name)
    if field.dataType.simpleString() == target_type:
        return value
    return (
        to_bigint(value, field.dataType)
        if target_type == "bigint"
        else value.cast(target_type)
    )
