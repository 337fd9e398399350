"""Tests for the training and hyperparameter search jobs, using small models."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from iowarden.operators.features import filter_trainable_rows
from iowarden.operators.learners import (
    FOREST,
    GBT,
    LOGISTIC,
    SVM,
    TREE,
    WEIGHTED_FOREST,
)
from iowarden.operators.sampling import with_side
from iowarden.operators.training import training_set, with_scores
from iowarden.plans import diagnostics
from iowarden.plans.training import (
    ExperimentConfig,
    read_test_scores,
    train_models,
    tune_models,
)
from iowarden.queries.inputs import read_feature_rows
from iowarden.schema import FEATURES, REDUCED_FEATURES
from iowarden.sources.stage_tables import read_training_table
from tests.support import assert_same_rows, reference_auc, collect_rows

SMALL_GBT = replace(
    GBT.with_params(maxDepth=2), grid={"maxIter": (1, 3), "stepSize": (0.1, 0.5)}
)
SMALL_FOREST = replace(
    FOREST.with_params(numTrees=3, maxDepth=3), grid={"numTrees": (2, 5)}
)
SMALL_TREE = replace(TREE.with_params(maxDepth=3), grid={"maxDepth": (1, 3)})


@pytest.fixture(scope="module")
def table(spark, tiny_dir):
    return read_feature_rows(spark, tiny_dir)


def test_report_scores_and_saved_model_are_consistent(spark, table, tmp_path):
    train_models(
        table, str(tmp_path), [SMALL_TREE], ExperimentConfig(features=REDUCED_FEATURES)
    )
    report = train_models(table, str(tmp_path), [SMALL_TREE]).first()
    assert spark.read.parquet(
        str(tmp_path / "reports" / "Decision_Tree")
    ).collect() == [report]

    model = PipelineModel.load(str(tmp_path / "Decision_Tree"))
    assert model.stages[0].getInputCols() == list(FEATURES)
    assert (report.total_nodes, report.depth) == (model.stages[-1].numNodes, 3)
    assert (report.params["maxDepth"], report.params["impurity"]) == ("3", "gini")

    scores_df = read_test_scores(spark, str(tmp_path)).drop("run_name")
    rescored_df = with_scores(ExperimentConfig().split(table)[1], model).select(
        *scores_df.columns
    )
    assert_same_rows(scores_df, collect_rows(rescored_df))
    scores_pdf = scores_df.toPandas()
    assert (report.n_rows, report.n_test) == (
        filter_trainable_rows(table).count(),
        len(scores_pdf),
    )
    assert report.auc_roc == pytest.approx(
        reference_auc(scores_pdf.label, scores_pdf.score)
    )
    assert report.tp == ((scores_pdf.label == 1) & (scores_pdf.prediction == 1)).sum()
    assert report.accuracy == pytest.approx(
        (scores_pdf.label == scores_pdf.prediction).mean()
    )


def test_holdout_labels_do_not_leak_into_tuning_or_training(spark, table, tmp_path):
    def run_tuning(df, name):
        report = tune_models(df, str(tmp_path / name), [SMALL_TREE]).first()
        return report, collect_rows(
            read_test_scores(spark, str(tmp_path / name)).drop("label")
        )

    flipped_label = F.when(F.col("side") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    report, scores = run_tuning(table, "original")
    flipped_report, flipped_scores = run_tuning(
        with_side(table).withColumn("label", flipped_label).drop("side"), "flip"
    )
    assert flipped_report.trials == report.trials
    assert flipped_report.auc_roc == pytest.approx(1 - report.auc_roc)
    assert_same_rows(flipped_scores, scores)


def test_model_is_independent_of_partitioning_parallelism_and_other_learners(
    spark, small_dir, tmp_path, monkeypatch
):
    def train_and_score_forest(df, other_learners, name):
        train_models(df, str(tmp_path / name), [SMALL_FOREST, *other_learners])
        return read_test_scores(spark, str(tmp_path / name)).where(
            f"run_name = '{FOREST.name}'"
        )

    features_df = read_feature_rows(spark, small_dir)
    expected = collect_rows(train_and_score_forest(features_df, [], "alone"))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    assert_same_rows(
        train_and_score_forest(features_df.repartition(5), [SMALL_TREE], "together"),
        expected,
    )


def test_duplicate_rows_are_preserved_and_spread_across_partitions(spark, table):
    duplicates_df = (
        filter_trainable_rows(table)
        .limit(1)
        .withColumn("copy", F.expr("explode(sequence(1, 30000))"))
    )
    vectors_df = training_set(duplicates_df.drop("copy")).vectors
    partition_sizes = [
        n for _, n in vectors_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000


def test_leakage_comparison_assembles_each_split_once(table, monkeypatch):
    training_set_spy = Mock(side_effect=training_set)
    monkeypatch.setattr(diagnostics, "training_set", training_set_spy)
    comparison_rows = diagnostics.run_leakage_comparison(table, SMALL_TREE).collect()
    assert training_set_spy.call_count == 2

    train_df, test_df = ExperimentConfig().split(table)
    model = training_set(train_df, REDUCED_FEATURES).fit(SMALL_TREE)
    scores_pdf = with_scores(test_df, model).toPandas()
    [reduced_result] = (
        row for row in comparison_rows if row[:2] == ("reduced17", "row")
    )
    assert reduced_result.auc_roc == pytest.approx(
        reference_auc(scores_pdf.label, scores_pdf.score)
    )


def test_search_sample_contains_only_train_rows(spark, table, tmp_path):
    report = tune_models(
        table, str(tmp_path), [SMALL_TREE], sample_fraction=0.3
    ).first()
    sample_df = read_training_table(spark, str(tmp_path / "search_sample"))
    train_df, _ = ExperimentConfig().split(table)
    assert sample_df.exceptAll(train_df).isEmpty()
    assert (
        report.n_searched
        == sample_df.count()
        == pytest.approx(0.3 * train_df.count(), rel=0.15)
    )
    assert report.n_rows - report.n_test == train_df.count()


@pytest.mark.parametrize("label", [0, 1])
def test_all_learners_handle_single_class_input(table, tmp_path, label):
    learners = [LOGISTIC, SVM.with_params(maxIter=5), TREE, WEIGHTED_FOREST]
    learners.append(GBT.with_params(maxIter=2))
    for report in train_models(
        table.where(f"label = {label}"), str(tmp_path), learners
    ).collect():
        assert report.auc_roc is None
        assert report.accuracy == 1


def test_single_class_fold_gets_chance_level_auc(table, tmp_path):
    report = tune_models(table.where("label = 0"), str(tmp_path), [SMALL_TREE]).first()
    assert [trial.fold_aucs for trial in report.trials] == [[0.5] * 3] * 2


def test_no_model_is_saved_for_empty_input(table, tmp_path):
    report = tune_models(table.limit(0), str(tmp_path), [SMALL_GBT]).first()
    assert (report.n_rows, report.tp, report.auc_roc, report.model_path) == (
        0,
        0,
        None,
        None,
    )
    assert not (tmp_path / "GBT").exists()
