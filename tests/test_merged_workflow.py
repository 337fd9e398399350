"""Tests that the workflow trains GBT on merged rows while its model and report count every request."""

from unittest.mock import Mock

from iowarden.functions.blocks import Block
from iowarden.operators import tree_models
from iowarden.operators.learners import GBT
from iowarden.plans.workflow import recordings_to_models
from iowarden.schema import LAPSE_COLUMNS, OVERLAP_COLUMNS
from iowarden.sources.recordings import TraceTables
from tests.test_large_fits import force_large_fit_path


def test_workflow_trains_on_merged_rows_and_preserves_row_counts(
    spark, monkeypatch, tmp_path
):
    recordings_df = spark.range(2).selectExpr(
        "id as recording_id",
        "if(id = 0, 'Benign', 'Ransomware') as class_folder",
        """'{"Victim Data": "Set 1"}' as metadata""",
        "timestamp_seconds(id) as arrived_at",
    )
    requests_df = spark.range(3_000, numPartitions=2).selectExpr(
        *(f"id % 2 as {name}" for name in ("recording_id", "label")),
        *(f"id as {name}" for name in ("ts", "offset_bytes")),
        *(
            f"1L as {name}"
            for name in ("op_code", "process_id", *OVERLAP_COLUMNS, *LAPSE_COLUMNS)
        ),
        *(f"'' as {name}" for name in ("process_name", "path_name")),
        "512 + id % 2 * 512 as size_bytes",
    )
    force_large_fit_path(monkeypatch, GBT)
    monkeypatch.setattr(
        tree_models,
        "sum_squares",
        sum_squares_spy := Mock(wraps=tree_models.sum_squares),
    )
    source = TraceTables(recordings_df, [requests_df])
    learner = GBT.with_params(maxIter=2, maxDepth=2)
    report = recordings_to_models(spark, source, str(tmp_path), [learner]).first()
    data, trees, _ = sum_squares_spy.call_args.args
    assert sum(len(Block(*fields).labels) for fields in data.blocks.collect()) < 200
    assert trees[0].sums[1].real == 3_000 - report.n_test
    assert (report.n_rows, report.tn + report.tp) == (3_000, report.n_test)
