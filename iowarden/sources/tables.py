"""Batch and streaming readers that load the input tables with explicit schemas."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iowarden.schema import TABLE_SCHEMAS
from iowarden.session import session_settings, get_shuffle_parallelism
from iowarden.sources import storage

MAX_FILES_PER_TRIGGER = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return storage.join(data_dir, f"{table_name}.parquet")


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read the Parquet table at ``path``, inferring the schema if none is given."""
    # By default, partition discovery runs one listing task per subdirectory, up to 10,000 tasks.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session_settings(
        spark, {parallelism_key: str(get_shuffle_parallelism(spark))}
    ):
        return spark.read.load(path, "parquet", schema, **options)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``schema.TABLE_SCHEMAS``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def file_id_column(df: DataFrame) -> Column | None:
    """Return a hash identifying each row's source file version, or None if not file-based.

    Filters on this column prune the file listing, so non-matching files are never opened.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata)
    except AnalysisException:
        return None
    return F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema of ``table_name``."""
    if storage.is_file(spark, path):
        # The streaming file source only accepts a single file as a glob pattern.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(path)


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small report DataFrame; missing keys become null and extra keys are ignored."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
