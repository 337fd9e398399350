"""Source for the recorders' native layout: one folder per recording, on any file system."""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import (
    FileSelector,
    FileSystem,
    FileType,
    LocalFileSystem,
    SubTreeFileSystem,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iowarden.functions.metadata import CLASS_FOLDERS, metadata_path
from iowarden.session import get_shuffle_parallelism
from iowarden.sources import storage
from iowarden.sources.parquet_files import decode_files
from iowarden.sources.recordings import FileSource, commits_for_tasks
from iowarden.sources.retries import with_retries

# Target input size per task. Opening a file is costed as reading OPEN_COST_BYTES.
SPLIT_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 128 * 1024
NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FolderTreeSource(FileSource):
    """Read ``<root>/<class folder>/<id>/`` folders, each with a metadata file and a data file.

    Listing and reading run on executors, and only paths are shuffled, never request rows. Files
    larger than ``piece_bytes`` are split across tasks by row group. A folder with a non-numeric
    name uses a hash of the name as its ID.

    Listings are streamed on a mounted file system, but an object store returns the full listing to
    a single task. For millions of recordings on an object store, skip listing by passing the
    store's ``inventory``: a DataFrame whose ``path`` is a file or folder relative to the root.
    """

    spark: SparkSession
    root: str
    piece_bytes: int = SPLIT_BYTES
    inventory: DataFrame | None = None

    def recordings(self) -> DataFrame:
        if not storage.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder tree at {self.root}")
        filesystem = self._filesystem

        @F.arrow_udf("struct<metadata: string, error: string>")
        def read_metadata_udf(paths: pa.Array) -> pa.Array:
            result_type = pa.struct({"metadata": pa.string(), "error": pa.string()})
            return pa.array(
                [_read_metadata_file(filesystem, path) for path in paths.to_pylist()],
                result_type,
            )

        name_col = F.col("folder_name")
        # Mark as nondeterministic so that filter pushdown cannot move the reads into the listing tasks.
        content_col = read_metadata_udf.asNondeterministic()(
            metadata_path(F.col("class_folder"), name_col)
        )
        folders_df = (
            self._list_folders()
            if self.inventory is None
            else _extract_folders(self.inventory)
        )
        return (
            folders_df.repartition(get_shuffle_parallelism(self.spark), "folder_name")
            .withColumn(
                "recording_id",
                F.coalesce(name_col.try_cast("bigint"), F.xxhash64(name_col)),
            )
            .withColumn("content", content_col)
            .select("class_folder", "folder_name", "recording_id", "content.*")
        )

    def requests(self, manifest_df: DataFrame) -> DataFrame:
        key_cols = ("recording_id", "list_position", "batch_no")
        file_sizes_df = self._with_sizes(manifest_df.select(*key_cols, "data_path"))
        batch_window = Window.partitionBy("batch_no").orderBy("file", "piece")
        bucket_col = F.floor(
            F.sum(F.expr("n_bytes / n_pieces")).over(batch_window) / self.piece_bytes
        )
        n_tasks = max(get_shuffle_parallelism(self.spark), self._n_tasks(file_sizes_df))
        splits_df = (
            self._pieces(file_sizes_df)
            .withColumn("portion", bucket_col)
            .repartition(n_tasks, "batch_no", "portion")
            .select(*key_cols, "file", "piece", "n_pieces")
        )
        decoded_df = decode_files(splits_df, self._filesystem)
        return decoded_df.withColumn("upload_id", F.lit(None).cast("bigint"))

    def n_commits(self, manifest_df: DataFrame) -> int:
        return commits_for_tasks(
            self.spark, self._n_tasks(self._with_sizes(manifest_df))
        )

    @property
    def _filesystem(self) -> FileSystem:
        return storage.get_arrow_filesystem(self.spark, self.root)

    def _list_folders(self) -> DataFrame:
        filesystem = self._filesystem
        n_classes = len(CLASS_FOLDERS)

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for parent in (
                parent for batch in batches for parent in batch[0].to_pylist()
            ):
                for names in batched(
                    _list_subfolders(filesystem, parent), NAMES_PER_BATCH
                ):
                    parents = [parent] * len(names)
                    yield pa.record_batch(
                        {"class_folder": parents, "folder_name": names}
                    )

        return (
            self.spark.range(n_classes, numPartitions=n_classes)
            .select(F.get(F.lit(list(CLASS_FOLDERS)), "id").alias("class_folder"))
            .mapInArrow(list_folders, "class_folder string, folder_name string")
        )

    def _with_sizes(self, manifest_df: DataFrame) -> DataFrame:
        filesystem = self._filesystem

        @F.arrow_udf("bigint")
        def file_size_udf(paths: pa.Array) -> pa.Array:
            return pa.array(
                [_get_file_size(filesystem, path) for path in paths.to_pylist()],
                pa.int64(),
            )

        repartitioned_df = manifest_df.repartition(
            get_shuffle_parallelism(self.spark), "data_path"
        )
        return repartitioned_df.withColumn("n_bytes", file_size_udf("data_path"))

    def _n_tasks(self, file_sizes_df: DataFrame) -> int:
        n_files, n_bytes = file_sizes_df.agg(F.count("*"), F.sum("n_bytes")).first()
        return math.ceil(
            (n_files * OPEN_COST_BYTES + (n_bytes or 0)) / self.piece_bytes
        )

    def _pieces(self, file_sizes_df: DataFrame) -> DataFrame:
        n_splits = F.greatest(F.ceil(F.col("n_bytes") / self.piece_bytes), F.lit(1))
        files_df = file_sizes_df.withColumns(
            {"file": F.col("data_path"), "n_pieces": n_splits}
        )
        return files_df.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
        )


def _extract_folders(inventory_df: DataFrame) -> DataFrame:
    parts = F.split("path", "/")
    recording_paths_df = inventory_df.where(
        (F.size(parts) > 2) & parts[0].isin(*CLASS_FOLDERS)
    )
    return recording_paths_df.select(
        parts[0].alias("class_folder"), parts[1].alias("folder_name")
    ).distinct()


def _list_subfolders(filesystem: SubTreeFileSystem, folder: str) -> Iterator[str]:
    if not isinstance(filesystem.base_fs, LocalFileSystem):
        selector = FileSelector(folder, allow_not_found=True)
        entries = with_retries(lambda: filesystem.get_file_info(selector))
        yield from (
            entry.base_name for entry in entries if entry.type == FileType.Directory
        )
    elif filesystem.get_file_info(folder).type == FileType.Directory:
        with os.scandir(filesystem.base_path + folder) as entries:
            yield from (entry.name for entry in entries if entry.is_dir())


def _get_file_size(filesystem: FileSystem, path: str) -> int:
    """Return the file size in bytes, or 0 if inaccessible; the later read reports the error."""
    try:
        return with_retries(lambda: filesystem.get_file_info(path)).size or 0
    except OSError:
        return 0


def _read_metadata_file(filesystem: FileSystem, path: str) -> dict[str, str]:
    """Return the file's text as ``metadata``, or an ``error`` if the read fails after retries.

    Invalid UTF-8 yields empty ``metadata`` along with the decoding error.
    """

    def read_bytes() -> bytes:
        with filesystem.open_input_file(path) as stream:
            return stream.read()

    try:
        return {"metadata": with_retries(read_bytes).decode()}
    except UnicodeDecodeError as error:
        return {"metadata": "", "error": str(error)}
    except OSError as error:
        return {"error": repr(error)}
