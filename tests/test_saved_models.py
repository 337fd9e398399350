"""Tests that saved pipelines loaded as tables match MLlib's scores and model inspection output."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from iowarden.operators import scoring
from iowarden.operators.inspection import feature_importances, describe_trees
from iowarden.operators.learners import FOREST, GBT, LOGISTIC, SVM, TREE
from iowarden.operators.training import training_set, with_scores
from iowarden.queries import saved_models
from iowarden.queries.inputs import read_usable_rows
from iowarden.schema import REDUCED_FEATURES
from iowarden.sources import task_trees
from iowarden.sources.models import SavedModels, save_pipeline
from tests.support import assert_same_rows, read_rows, collect_rows
from tests.test_query_plans import get_final_plan


@pytest.fixture(scope="module")
def data(spark, tiny_dir):
    return training_set(read_usable_rows(spark, tiny_dir), REDUCED_FEATURES)


@pytest.mark.parametrize(
    "learner",
    [
        GBT.with_params(maxIter=3, maxDepth=3),
        FOREST.with_params(numTrees=4, maxDepth=4),
        TREE,
        replace(LOGISTIC, scaled=True),
        SVM.with_params(maxIter=5),
    ],
    ids=lambda learner: learner.name,
)
def test_loaded_pipeline_matches_fitted_pipeline(
    spark, tiny_dir, tmp_path, data, learner
):
    model = data.fit(learner)
    save_pipeline(spark, model, str(tmp_path / learner.folder_name))
    saved = SavedModels.at(spark, str(tmp_path))
    metadata = saved.models.first()
    assert metadata.model_name == learner.folder_name
    assert metadata.feature_names == list(REDUCED_FEATURES)

    features_df = read_usable_rows(spark, tiny_dir)
    assert not re.search(
        "Python|Arrow", get_final_plan(scoring.score_with_models(features_df, saved))
    )
    for variant in (saved, replace(saved, pipelines={})):
        actual_df = scoring.score_with_models(features_df, variant)
        actual_df = actual_df.select(
            "ts", F.coalesce("probability", "score").alias("score"), "prediction"
        )
        assert_same_rows(
            actual_df,
            collect_rows(with_scores(features_df, model).select(*actual_df.columns)),
        )

    importances = feature_importances(saved).orderBy("feature_index").collect()
    if learner.is_linear:
        assert not importances
        return
    classifier = model.stages[-1]
    expected = classifier.featureImportances.toArray()
    np.testing.assert_allclose(
        [row.importance for row in importances], expected, atol=1e-12
    )
    tree_sizes = (
        describe_trees(saved).orderBy("tree_no").select("n_nodes", "depth").collect()
    )
    assert tree_sizes == [
        (tree.numNodes, tree.depth)
        for tree in getattr(classifier, "trees", [classifier])
    ]


def test_feature_names_are_inferred_from_vector_size_without_assembler(
    spark, tiny_dir, tmp_path, data
):
    model_without_assembler = PipelineModel(
        data.fit(TREE.with_params(maxDepth=2)).stages[1:]
    )
    save_pipeline(spark, model_without_assembler, str(tmp_path))
    saved = SavedModels.at(spark, str(tmp_path))
    assert saved.models.first().feature_names == list(REDUCED_FEATURES)
    assert (
        scoring.score_with_models(read_usable_rows(spark, tiny_dir), saved)
        .first()
        .score
        >= 0
    )


def test_loading_from_path_without_models_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SavedModels.at(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query", [saved_models.score_saved_forests, saved_models.gbt_round_losses]
)
def test_result_is_unchanged_when_trees_exceed_broadcast_limit(
    spark, tiny_dir, monkeypatch, query
):
    expected = collect_rows(query(spark, tiny_dir))
    monkeypatch.setattr(task_trees, "NODES_PER_PASS", 10)
    assert_same_rows(query(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "query", [saved_models.evaluate_saved_models, saved_models.gbt_round_losses]
)
def test_result_is_unchanged_when_models_need_multiple_passes(
    spark, odd_dir, monkeypatch, query
):
    expected = collect_rows(query(spark, odd_dir))
    monkeypatch.setattr(task_trees, "MODELS_PER_PASS", 1)
    assert_same_rows(query(spark, odd_dir), expected)


def test_tree_listing_matches_recursive_traversal(spark, data_dir):
    def get_depth(nodes: list[dict], index: int) -> int:
        children = (nodes[index]["left_child"], nodes[index]["right_child"])
        return (
            0
            if -1 in children
            else 1 + max(get_depth(nodes, child) for child in children)
        )

    features_by_model = {
        row["model_id"]: row["feature_names"]
        for row in read_rows(data_dir, "saved_models")
    }
    trees = {
        (row["model_id"], row["tree_no"]): row
        for row in read_rows(data_dir, "model_trees")
    }
    for actual in saved_models.tree_listing(spark, data_dir).collect():
        tree = trees.pop((actual.model_id, actual.tree_no))
        nodes, features = tree["nodes"], [*features_by_model[actual.model_id], None]
        assert actual[2:6] == (
            tree["weight"],
            len(nodes),
            (len(nodes) + 1) // 2,
            get_depth(nodes, 0),
        )
        assert actual[6:8] == (
            features[nodes[0]["feature_index"]],
            nodes[0]["threshold"],
        )
        for node, rule in zip(nodes, actual.rules_text.splitlines(), strict=True):
            tokens = rule.split()
            if node["left_child"] < 0:
                assert float(tokens[-1]) == node["node_value"]
            else:
                assert tokens[3] == features[node["feature_index"]]
                assert float(tokens[5]) == node["threshold"]
    assert not trees
