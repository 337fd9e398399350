"""Inspection of saved tree models: feature importances and tree structure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import divide_or_zero
from iowarden.sources.models import TREE_KINDS, SavedModels


def feature_importances(saved: SavedModels) -> DataFrame:
    """Return impurity-based importance, rank and model size per tree model and feature.

    Each split contributes its gain times its training row count. Forest trees are normalised so
    that they have equal weight. Boosted trees are not, because later trees matter less.
    """

    def sum_weighted_gain(_name: Column, index: Column) -> Column:
        splits = F.filter("nodes", lambda node: node["feature_index"] == index)
        return _total(
            F.transform(splits, lambda node: node["gain"] * node["row_count"])
        )

    normalizer = F.when(F.col("kind") == "gbt", 1.0).otherwise(_total(F.col("credits")))
    feature_gains_df = (
        saved.of_kind(*TREE_KINDS)
        .described_trees()
        .withColumns(
            {
                "credits": F.transform("feature_names", sum_weighted_gain),
                "n_nodes": F.size("nodes"),
            }
        )
        .withColumn("scale", normalizer)
        .select("*", F.posexplode("credits").alias("feature_index", "credit"))
        .withColumn("feature", F.get("feature_names", "feature_index"))
        .groupBy("model_id", "feature_index", "feature")
        .agg(
            F.sum(F.coalesce(F.try_divide("credit", "scale"), "credit")).alias(
                "credit"
            ),
            F.count("*").alias("n_trees"),
            F.sum("n_nodes").alias("total_nodes"),
        )
    )
    model_window = Window.partitionBy("model_id")
    rank_window = model_window.orderBy(F.desc("importance"), "feature_index")
    return (
        feature_gains_df.withColumn(
            "importance", divide_or_zero("credit", F.sum("credit").over(model_window))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .select(
            "model_id",
            "feature_index",
            "feature",
            "importance",
            "place",
            "n_trees",
            "total_nodes",
        )
    )


def describe_trees(saved: SavedModels) -> DataFrame:
    """Return each tree's size, depth, root split and decision rules as text."""
    root = F.col("nodes")[0]
    return saved.described_trees().select(
        "model_id",
        "tree_no",
        "weight",
        F.size("nodes").alias("n_nodes"),
        F.size(F.filter("nodes", lambda node: ~_is_split_node(node))).alias("n_leaves"),
        _tree_depth().alias("depth"),
        _feature_name(root).alias("root_feature"),
        root["threshold"].alias("root_threshold"),
        F.array_join(F.transform("nodes", _format_rule), "\n").alias("rules_text"),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _is_split_node(node: Column) -> Column:
    return node["left_child"] >= 0


def _feature_name(node: Column) -> Column:
    return F.get("feature_names", node["feature_index"])


def _format_rule(node: Column) -> Column:
    format_args = (
        _feature_name(node),
        node["threshold"],
        node["left_child"],
        node["right_child"],
    )
    split_rule = F.format_string("if %s <= %s then node %d else node %d", *format_args)
    rule = F.when(_is_split_node(node), split_rule).otherwise(
        F.format_string("value %s", node["node_value"])
    )
    return F.format_string("node %d: %s", node["node_no"], rule)


def _tree_depth() -> Column:
    """Compute tree depth by breadth-first traversal, since nodes may be stored in any order."""

    def visit_level(state: Column, _node: Column) -> Column:
        level_nodes = F.transform(
            state["level"], lambda node_no: F.get("nodes", node_no)
        )
        parents = F.filter(level_nodes, _is_split_node)
        children = F.transform(
            parents, lambda n: F.array(n["left_child"], n["right_child"])
        )
        n_levels = state["n_levels"] + (F.size(state["level"]) > 0).cast("int")
        return F.struct(F.flatten(children).alias("level"), n_levels.alias("n_levels"))

    initial_state = F.struct(
        F.array(F.lit(0)).alias("level"), F.lit(0).alias("n_levels")
    )
    return F.aggregate("nodes", initial_state, visit_level)["n_levels"] - 1
