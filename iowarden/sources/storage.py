"""File system helpers for any Spark-accessible path, and the shared directory for temporary data."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    """Append path segments to the path or URI ``root``."""
    return "/".join((root.rstrip("/"), *parts))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a completed Spark write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def validate_no_path_overlap(
    spark: SparkSession, inputs: str | Sequence[str], output: str
) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains any input path or glob match."""
    output_prefix = f"{_resolve_hadoop_path(spark, output)[1].toString().rstrip('/')}/"
    for source in [inputs] if isinstance(inputs, str) else inputs:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
        matches = [
            status.getPath() for status in filesystem.globStatus(hadoop_path) or []
        ]
        if any(
            f"{path.toString()}/".startswith(output_prefix)
            for path in (hadoop_path, *matches)
        ):
            raise ValueError(f"writing to {output} would replace the input {source}")


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_latest_modification_time(spark: SparkSession, directory: str) -> datetime:
    """Return the latest modification time among a directory's entries.

    Object stores do not track modification times for the directories themselves.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    millis = max(
        status.getModificationTime() for status in filesystem.listStatus(hadoop_path)
    )
    return datetime.fromtimestamp(millis / 1000, UTC)


def get_arrow_filesystem(spark: SparkSession, root: str) -> arrow_fs.FileSystem:
    """Return an Arrow file system rooted at ``root`` that can be serialized to Python tasks."""
    uri = _resolve_hadoop_path(spark, root)[1].toUri()
    if uri.getScheme() == "file":
        return arrow_fs.SubTreeFileSystem(uri.getPath(), arrow_fs.LocalFileSystem())
    remote, base = arrow_fs.FileSystem.from_uri(
        uri.toASCIIString().replace("s3a://", "s3://", 1)
    )
    return arrow_fs.SubTreeFileSystem(base, remote)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    Also sets it on the SparkContext if it has none, so that MLlib can truncate the lineage of long
    training runs. Only a local session may omit the setting and use a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="iowarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared checkpoint directory."""
    app_dir = f"iowarden-{spark.sparkContext.applicationId}"
    return join(ensure_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield ``path`` as a scratch directory and delete it on success unless it already existed."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    is_new = not filesystem.exists(hadoop_path)
    yield path
    if is_new:
        filesystem.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and qualified Path via Py4J, as PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)
