"""Fit MLlib tree classifiers with ``operators.trees`` and return them as MLlib models."""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml import classification as ml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.functions.blocks import build_block
from iowarden.functions.histograms import NO_SPLIT_BIN, nodes_at
from iowarden.operators.binning import BinnedRows, assign_bins
from iowarden.operators.matrices import Scorer
from iowarden.operators.trees import (
    Tree,
    boost,
    weighted_class_counts,
    gini,
    grow_forest,
    grow_tree,
    sum_squares,
)
from iowarden.sources import storage
from iowarden.sources.tables import create_report_df

# These limits apply because trees are stored as full binary heaps and bin indices as bytes.
MAX_DEPTH = 14
MAX_BINS = 128

_MODEL_CLASSES = {
    ml.DecisionTreeClassifier: ml.DecisionTreeClassificationModel,
    ml.RandomForestClassifier: ml.RandomForestClassificationModel,
    ml.GBTClassifier: ml.GBTClassificationModel,
}
_SUPPORTED_PARAMS = {
    "maxDepth",
    "maxBins",
    "seed",
    "numTrees",
    "maxIter",
    "stepSize",
    "cacheNodeIds",
}


def can_fit_binned(classifier: ml.Classifier) -> bool:
    """Return whether ``fit_binned`` supports ``classifier`` and every parameter set on it."""
    explicit_params = {
        param.name for param in classifier.params if classifier.isSet(param)
    }
    return (
        type(classifier) in _MODEL_CLASSES
        and explicit_params <= _SUPPORTED_PARAMS
        and 1 <= classifier.getMaxDepth() <= MAX_DEPTH
        and 2 <= classifier.getMaxBins() <= MAX_BINS
        and all(
            classifier.getOrDefault(name) > 0
            for name in explicit_params & {"numTrees", "maxIter"}
        )
    )


def can_grow_together(classifiers: Sequence[ml.Classifier]) -> bool:
    """Return whether the classifiers can share one training run.

    Decision trees and forests may differ only in depth and number of trees, and boosted models
    only in number of rounds and step size.
    """
    first = classifiers[0]
    return all(
        type(clf) is type(first)
        and (clf.getSeed(), clf.getMaxBins()) == (first.getSeed(), first.getMaxBins())
        and not (isinstance(clf, ml.RandomForestClassifier) and clf.getNumTrees() == 1)
        and not (
            isinstance(clf, ml.GBTClassifier)
            and clf.getMaxDepth() != first.getMaxDepth()
        )
        for clf in classifiers
    )


def fit_binned(
    spark: SparkSession,
    classifiers: Sequence[ml.Classifier],
    data: BinnedRows,
    class_weights: np.ndarray,
) -> Iterator[Model]:
    """Fit one classifier, or several that satisfy ``can_grow_together``, and yield their models.

    Each model has a ``batch_scorer`` that computes its probabilities for a batch of rows.
    """
    for classifier, trees in zip(
        classifiers, _fit_trees(classifiers, data, class_weights)
    ):
        if isinstance(classifier, ml.GBTClassifier):
            sum_squares(data, trees, classifier.getMaxDepth())
        model = _to_mllib_model(spark, classifier, trees, data, class_weights)
        model.batch_scorer = _make_scorer(
            [classifier], [trees], data.thresholds, class_weights
        )
        yield model


def fit_binned_scorer(
    classifiers: Sequence[ml.Classifier], data: BinnedRows, class_weights: np.ndarray
) -> Scorer:
    """Return a scorer equivalent to the ``fit_binned`` models, without building MLlib models."""
    models = _fit_trees(classifiers, data, class_weights)
    return _make_scorer(classifiers, models, data.thresholds, class_weights)


def _make_scorer(
    classifiers: Sequence[ml.Classifier],
    models: Sequence[Sequence[Tree]],
    thresholds: Sequence[np.ndarray],
    class_weights: np.ndarray,
) -> Scorer:
    is_boosted = isinstance(classifiers[0], ml.GBTClassifier)
    depths = [clf.getMaxDepth() for clf in classifiers]
    node_scores_fn = (
        Tree.steps if is_boosted else partial(_votes, class_weights=class_weights)
    )
    traversal_tables = [
        [(tree.above(depth), node_scores_fn(tree)) for tree in trees]
        for depth, trees in zip(depths, models)
    ]
    prefixes = [
        _find_longest_prefix_model(traversal_tables, i)
        for i in range(len(traversal_tables))
    ]

    def score(values: np.ndarray) -> np.ndarray:
        block = build_block(assign_bins(values, thresholds))
        sums = np.zeros((len(traversal_tables), values.shape[1]))
        for model_sums, depth, trees, (prefix_idx, prefix_len) in zip(
            sums, depths, traversal_tables, prefixes
        ):
            model_sums[:] = sums[prefix_idx]
            for splits, node_scores in trees[prefix_len:]:
                model_sums += node_scores.take(nodes_at(block, splits, depth))
        if not is_boosted:
            return sums / [[len(trees)] for trees in traversal_tables]
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(2 * sums))

    return score


def _find_longest_prefix_model(
    traversal_tables: Sequence[Sequence[tuple]], model_idx: int
) -> tuple[int, int]:
    """Find the longest earlier model whose trees are a prefix of this model's trees.

    Return its index and tree count, or ``(model_idx, 0)`` if there is none.
    """
    longest = model_idx, 0
    for candidate_idx, trees in enumerate(traversal_tables[:model_idx]):
        if longest[1] < len(trees) <= len(traversal_tables[model_idx]) and all(
            all(map(np.array_equal, a, b))
            for a, b in zip(trees, traversal_tables[model_idx])
        ):
            longest = candidate_idx, len(trees)
    return longest


def load_model_from_tables(
    spark: SparkSession,
    model: type[Model],
    classifier: ml.Classifier,
    tables: Mapping[str, DataFrame],
    **sizes: int,
) -> Model:
    """Write ``tables`` to a temporary path in MLlib's persistence format and load the model."""
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    metadata = _metadata(
        spark, f"classification.{model.__name__}", classifier.uid, params, **sizes
    )
    with storage.scratch(spark, storage.make_temp_path(spark, "fitted-model")) as path:
        metadata_df = create_report_df(spark, [{"value": metadata}], "value string")
        metadata_df.coalesce(1).write.text(storage.join(path, "metadata"))
        for name, table in tables.items():
            table.write.parquet(storage.join(path, name))
        return model.load(path)


def _fit_trees(
    classifiers: Sequence[ml.Classifier], data: BinnedRows, class_weights: np.ndarray
) -> list[list[Tree]]:
    """Fit and return the trees of each classifier.

    A tree's random draws depend only on the seed and the tree index, and each level depends only
    on the levels above it. Smaller models are therefore obtained by truncating the largest one,
    with the same result as fitting them separately.
    """
    first = classifiers[0]
    depth = max(clf.getMaxDepth() for clf in classifiers)
    if isinstance(first, ml.GBTClassifier):
        step_sizes = sorted({clf.getStepSize() for clf in classifiers})
        n_rounds = max(clf.getMaxIter() for clf in classifiers)
        trees_by_step_size = dict(
            zip(step_sizes, boost(data, n_rounds, depth, step_sizes))
        )
        return [
            trees_by_step_size[clf.getStepSize()][: clf.getMaxIter()]
            for clf in classifiers
        ]
    if isinstance(first, ml.RandomForestClassifier):
        sizes = [clf.getNumTrees() for clf in classifiers]
        trees = grow_forest(data, max(sizes), depth, first.getSeed(), class_weights)
    else:
        sizes, trees = [1] * len(classifiers), [grow_tree(data, depth, class_weights)]
    return [
        [tree.cut_at(classifier.getMaxDepth()) for tree in trees[:size]]
        for classifier, size in zip(classifiers, sizes, strict=True)
    ]


def _votes(tree: Tree, class_weights: np.ndarray) -> np.ndarray:
    """Return each node's score; nodes below a leaf of the pruned tree inherit the leaf's score."""
    benign, ransomware = weighted_class_counts(tree.sums, class_weights)
    is_internal = _prune_redundant_splits(
        tree.splits.cut != NO_SPLIT_BIN, ransomware > benign
    )
    with np.errstate(invalid="ignore"):
        scores = ransomware / (benign + ransomware)
    for level in range(1, len(scores).bit_length() - 1):
        nodes = np.arange(1 << level, 2 << level)
        scores[nodes] = np.where(
            is_internal[nodes // 2], scores[nodes], scores[nodes // 2]
        )
    return scores


def _to_mllib_model(
    spark: SparkSession,
    classifier: ml.Classifier,
    trees: Sequence[Tree],
    data: BinnedRows,
    class_weights: np.ndarray,
) -> Model:
    sizes = {
        "numFeatures": len(data.thresholds),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    nodes_df = _build_nodes_df(spark, trees, data, class_weights)
    if isinstance(classifier, ml.DecisionTreeClassifier):
        tables = {"data": nodes_df.select("nodeData.*")}
    else:
        tables = {
            "treesMetadata": _build_tree_metadata_df(spark, trees, classifier),
            "data": nodes_df,
        }
    return load_model_from_tables(
        spark, _MODEL_CLASSES[type(classifier)], classifier, tables, **sizes
    )


def _metadata(
    spark: SparkSession, name: str, uid: str, params: dict, **sizes: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{name}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    header["timestamp"] = round(1000 * time.time())
    return json.dumps(header | {"paramMap": params, "defaultParamMap": {}} | sizes)


def _build_tree_metadata_df(
    spark: SparkSession, trees: Sequence[Tree], classifier: ml.Classifier
) -> DataFrame:
    class_name = "classification.DecisionTreeClassificationModel"
    if isinstance(classifier, ml.GBTClassifier):
        class_name = "regression.DecisionTreeRegressionModel"
    params = {
        key: classifier.getOrDefault(key) for key in ("maxDepth", "maxBins", "seed")
    }
    rows = [
        {
            "treeID": tree_id,
            "metadata": _metadata(
                spark, class_name, f"{classifier.uid}_{tree_id}", params
            ),
            "weights": tree.weight,
        }
        for tree_id, tree in enumerate(trees)
    ]
    return create_report_df(
        spark, rows, "treeID int, metadata string, weights double"
    ).coalesce(1)


def _build_nodes_df(
    spark: SparkSession,
    trees: Sequence[Tree],
    data: BinnedRows,
    class_weights: np.ndarray,
) -> DataFrame:
    thresholds = np.array(
        [np.pad(edges, (0, NO_SPLIT_BIN + 1 - len(edges))) for edges in data.thresholds]
    )
    tables = [
        _build_node_table(tree_id, tree, thresholds, class_weights)
        for tree_id, tree in enumerate(trees)
    ]
    split = F.struct(
        "featureIndex",
        F.expr("if(leftChild < 0, array(), array(threshold))").alias(
            "leftCategoriesOrThreshold"
        ),
        F.lit(-1).alias("numCategories"),
    )
    stat_columns = ("prediction", "impurity", "impurityStats", "rawCount", "gain")
    node = F.struct(
        "id", *stat_columns, "leftChild", "rightChild", split.alias("split")
    )
    return spark.createDataFrame(pa.concat_tables(tables)).select(
        "treeID", node.alias("nodeData")
    )


def _build_node_table(
    tree_id: int, tree: Tree, thresholds: np.ndarray, class_weights: np.ndarray
) -> pa.Table:
    counts = tree.sums.real
    with np.errstate(divide="ignore", invalid="ignore"):
        if tree.squares is None:
            stats = weighted_class_counts(tree.sums, class_weights)
            prediction, impurity = (stats[1] > stats[0]).astype(float), gini(*stats)
        else:
            stats, prediction = (
                counts,
                tree.sums.imag,
                tree.squares,
            ), tree.sums.imag / counts
            impurity = np.maximum(tree.squares / counts - prediction**2, 0)
    is_internal = _prune_redundant_splits(tree.splits.cut != NO_SPLIT_BIN, prediction)
    nodes = np.array(_preorder_nodes(is_internal.tolist(), 1))
    ids = np.full(2 * len(counts), -1, np.int32)
    ids[nodes] = np.arange(len(nodes))
    feature, split_bin = (values[nodes] for values in tree.splits)
    return pa.table(
        {
            "treeID": np.full(len(nodes), tree_id, np.int32),
            "id": ids[nodes],
            "prediction": prediction[nodes],
            "impurity": impurity[nodes],
            "impurityStats": np.stack(stats, axis=1)[nodes].tolist(),
            "rawCount": counts[nodes].astype(np.int64),
            "gain": np.where(is_internal[nodes], tree.gains[nodes], -1.0),
            "leftChild": ids[2 * nodes],
            "rightChild": ids[2 * nodes + 1],
            "featureIndex": np.where(is_internal[nodes], feature, -1).astype(np.int32),
            "threshold": thresholds[feature, split_bin],
        }
    )


def _prune_redundant_splits(
    is_internal: np.ndarray, prediction: np.ndarray
) -> np.ndarray:
    """Merge sibling leaves with the same prediction into their parent, as MLlib does."""
    for level in reversed(range(len(is_internal).bit_length() - 2)):
        left = np.arange(2 << level, 4 << level, 2)
        predictions_differ = prediction[left] != prediction[left + 1]
        is_internal[left // 2] &= (
            is_internal[left] | is_internal[left + 1] | predictions_differ
        )
    return is_internal


def _preorder_nodes(is_internal: list[bool], node: int) -> list[int]:
    if not is_internal[node]:
        return [node]
    return [
        node,
        *_preorder_nodes(is_internal, 2 * node),
        *_preorder_nodes(is_internal, 2 * node + 1),
    ]
