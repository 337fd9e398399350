"""Tests that jobs produce the same result when tasks fail mid-execution and are retried."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from iowarden.operators.curves import exact_auc
from iowarden.operators.features import filter_trainable_rows
from iowarden.operators.learners import GBT
from iowarden.operators.training import training_set, with_scores
from iowarden.plans.ingest import ingest
from iowarden.queries.evaluation_sql import CURVE_AREAS_SQL
from iowarden.queries.ingest_sql import INGESTED_REQUESTS_SQL
from iowarden.queries.inputs import read_feature_rows, read_valid_scores
from iowarden.queries.streams_sql import APPROVED_REQUESTS_SQL
from iowarden.sources import recordings
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.parquet_files import decode_files
from iowarden.sources.recordings import TraceTables, UploadedFiles, read_traces
from iowarden.sources.tables import read_parquet_stream, table_path
from iowarden.streaming.ingest import INGESTED_REQUESTS, ingest_arrivals
from tests.support import assert_same_rows, collect_rows, run_sql
from tests.test_parquet_files import ingested_file_rows


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_drop_or_duplicate_requests(spark, tiny_dir, tmp_path):
    source = TraceTables.at(spark, tiny_dir)
    output = IngestOutput(spark, str(tmp_path))
    traces = [inject_task_failures(trace) for trace in source.traces]
    ingest(
        replace(source, catalog=inject_task_failures(source.catalog), traces=traces),
        output,
    )
    assert_same_rows(output.requests(), run_sql(tiny_dir, INGESTED_REQUESTS_SQL))


def test_task_retries_do_not_drop_or_duplicate_decoded_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        recordings,
        "decode_files",
        lambda files: inject_task_failures(decode_files(files)),
    )
    output = IngestOutput(spark, str(tmp_path))
    ingest(UploadedFiles.at(spark, odd_dir), output, batches_per_commit=1)
    assert_same_rows(output.requests(), ingested_file_rows(odd_dir))


def test_streaming_ingest_discards_output_of_failed_tasks(spark, tiny_dir, tmp_path):
    recordings_stream = read_parquet_stream(
        spark, table_path(tiny_dir, "recordings"), "recordings"
    )
    traces = [inject_task_failures(trace) for trace in read_traces(spark, tiny_dir)]
    ingest_arrivals(
        recordings_stream, partial(list, traces), str(tmp_path)
    ).awaitTermination()
    ingested_df = INGESTED_REQUESTS.read(spark, str(tmp_path))
    assert_same_rows(ingested_df, run_sql(tiny_dir, APPROVED_REQUESTS_SQL))


def test_task_retries_do_not_change_auc(spark, tiny_dir):
    auc_df = exact_auc(
        inject_task_failures(read_valid_scores(spark, tiny_dir)), ["run_name"]
    )
    assert_same_rows(auc_df.drop("n_negative"), run_sql(tiny_dir, CURVE_AREAS_SQL))


def test_task_retries_do_not_change_gbt_model(spark, tiny_dir):
    train_df = filter_trainable_rows(read_feature_rows(spark, tiny_dir))
    learner = GBT.with_params(maxIter=2, maxDepth=2)
    baseline_model, retried_model = (
        training_set(df).fit(learner)
        for df in (train_df, inject_task_failures(train_df))
    )
    assert_same_rows(
        with_scores(train_df, retried_model),
        collect_rows(with_scores(train_df, baseline_model)),
    )
