"""Intermediate tables passed between jobs: the ingested requests and the training table."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from iowarden.operators.normalize import find_source_fields, normalize
from iowarden.schema import (
    SOURCE_HEADERS,
    NAME_COLUMNS,
    TRAINING_COLUMNS,
    build_schema_ddl,
)
from iowarden.sources import storage
from iowarden.sources.ingest_output import REQUESTS_FOLDER
from iowarden.sources.sinks import write_table
from iowarden.sources.tables import read_parquet


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read all requests under ``path`` into one DataFrame, regardless of batch directory layout.

    ``path`` may be the ingest job's output, a directory containing ``batch_*`` subdirectories (other
    entries are ignored), or any other Parquet table, directory or glob pattern. Files may have
    different column names, but conflicting types for the same column raise an error.
    """
    ingest_path, batch_glob = (
        storage.join(path, pattern) for pattern in (REQUESTS_FOLDER, "batch_*")
    )
    location = next(
        (p for p in (ingest_path, batch_glob) if storage.glob_exists(spark, p)), path
    )
    options = {"recursiveFileLookup": True, "mergeSchema": location != ingest_path}
    return _read_canonical_columns(spark, location, tuple(SOURCE_HEADERS), **options)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table or a sample of one, restoring the label from its partition paths."""
    return _read_canonical_columns(spark, path, TRAINING_COLUMNS, mergeSchema=True)


def write_training_table(
    df: DataFrame, path: str, n_files: int | None = None
) -> DataFrame:
    """Overwrite the training table, partitioned by label or, if set, as ``n_files`` flat files."""
    partition_by = ["label"] if n_files is None else []
    return write_table(
        df, path, partition_by, n_files=n_files, other_layouts=["label=", "part-"]
    )


def _read_canonical_columns(
    spark: SparkSession, path: str, columns: Sequence[str], **options: bool
) -> DataFrame:
    """Read ``columns``, and ``recording_id`` if present, mapping source headers to canonical names."""
    try:
        raw_df = read_parquet(spark, path, **options)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # An empty partitioned table has no files to infer a schema from.
        raw_df = read_parquet(
            spark, path, build_schema_ddl(("recording_id", *columns)), **options
        )
    missing = [
        c
        for c in columns
        if c not in NAME_COLUMNS and not find_source_fields(raw_df, c)
    ]
    if missing:
        raise ValueError(f"the table at {path} lacks the columns {', '.join(missing)}")
    id_columns = ["recording_id"] if "recording_id" in raw_df.columns else []
    return normalize(raw_df, [*id_columns, *columns])
