"""Idempotent Parquet writes that are safe to retry after a crash."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from iowarden.session import session_settings
from iowarden.sources import storage
from iowarden.sources.tables import create_report_df, read_parquet

MAX_ROWS_PER_FILE = 500_000

# Exceptions that Spark raises when a table's files are corrupt.
READ_ERRORS = (PySparkException, Py4JJavaError)

# Each output partition has a fixed overhead, so stop AQE coalescing many small ones into one task.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"
}


def validate_overwrite_target(
    spark: SparkSession, path: str, prefixes: Sequence[str]
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains entries that the write would not produce."""
    allowed_prefixes = ("_", ".", *prefixes)
    unexpected = [
        name
        for name in storage.list_entry_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, so it is not an earlier output"
        )


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    n_files: int | None = None,
    other_layouts: Sequence[str] = (),
) -> None:
    """Write ``rows`` to ``path``, overwriting any previous version of the table.

    ``n_files`` repartitions the rows evenly into that many files, with no limit on file size.
    ``other_layouts`` lists additional entry prefixes that a previous version may have used.
    """
    prefix = f"{partition_by[0]}=" if partition_by else "part-"
    validate_overwrite_target(rows.sparkSession, path, [prefix, *other_layouts])
    output_df = rows if n_files is None else rows.repartition(n_files)
    _overwrite(output_df, path, partition_by, "static", limit_files=n_files is None)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write ``rows`` with ``save_table`` and read them back."""
    save_table(rows, path, partition_by, **options)
    quoted_columns = ("`{}`".format(name.replace("`", "``")) for name in rows.columns)
    return read_parquet(rows.sparkSession, path, rows.schema).select(*quoted_columns)


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, values: Iterable[int]
) -> None:
    """Overwrite the partitions whose ``partition_col`` is in ``values`` with ``rows``.

    Other partitions are not touched. Spark's dynamic partition overwrite skips partitions that
    receive no rows, so any target partition that still has its old files is then written as empty.
    """
    spark = rows.sparkSession
    partition_paths = (
        storage.join(path, f"{partition_col}={value}") for value in values
    )
    files_before = {
        partition_path: storage.list_entry_names(spark, partition_path)
        for partition_path in partition_paths
    }
    _overwrite(rows, path, [partition_col], "dynamic")
    for partition_path, files in files_before.items():
        if files and storage.list_entry_names(spark, partition_path) == files:
            save_table(rows.drop(partition_col).limit(0), partition_path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so that they survive executor loss.

    This also gives the planner their actual size, so it only broadcasts them if they are small.
    """
    return write_table(rows, storage.make_temp_path(rows.sparkSession, purpose))


@dataclass(frozen=True)
class RevisableTable:
    """A state table that can be safely overwritten with data derived from its current contents."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Return the current contents, first recovering from any interrupted revision."""
        if storage.is_write_complete(self.spark, self.path):
            return self._scan(self.path)
        if storage.is_write_complete(self.spark, self._draft):
            return self.replace(self._scan(self._draft))
        return create_report_df(self.spark, [], self.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which must not be derived from this table."""
        return write_table(rows, self.path)

    def revise(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table via a draft copy, so that a complete copy exists at all times."""
        return self.replace(write_table(rows, self._draft))

    @property
    def _draft(self) -> str:
        return f"{self.path}_draft"

    def _scan(self, path: str) -> DataFrame:
        return read_parquet(self.spark, path, self.schema)


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    limit_files: bool = True,
) -> None:
    writer = (
        rows.write.option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE if limit_files else 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )
    with session_settings(
        rows.sparkSession, _PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        writer.parquet(path, "overwrite", list(partition_by) or None)
