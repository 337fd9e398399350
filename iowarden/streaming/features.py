"""Incrementally update the training table from a stream of ingested requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from iowarden.operators.features import build_training_rows
from iowarden.schema import TRAINING_COLUMNS, TRAINING_SCHEMA
from iowarden.sources.sinks import MAX_ROWS_PER_FILE
from iowarden.streaming.sinks import StreamTable, start

TRAINING_TABLE = StreamTable("training_table", TRAINING_SCHEMA)


def append_features(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append features from a request stream to ``TRAINING_TABLE``, partitioned by label.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those.
    """
    writer = (
        build_training_rows(requests)
        .select(*TRAINING_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("label")
        .option("path", TRAINING_TABLE.path(output))
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    )
    return start(writer, output, interval)
