"""Save and load classifiers as MLlib pipelines or in a common two-table format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml import classification as ml
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import divide_or_zero
from iowarden.schema import FEATURE_SETS, TABLE_SCHEMAS
from iowarden.sources import storage
from iowarden.sources.sinks import validate_overwrite_target
from iowarden.sources.tables import create_report_df, read_table, table_path

AVERAGED_KINDS = ("forest", "tree")
TREE_KINDS = ("gbt", *AVERAGED_KINDS)
LINEAR_KINDS = ("logistic", "svm")

_KIND_BY_MODEL_CLASS = {
    ml.GBTClassificationModel: "gbt",
    ml.RandomForestClassificationModel: "forest",
    ml.DecisionTreeClassificationModel: "tree",
    ml.LogisticRegressionModel: "logistic",
    ml.LinearSVCModel: "svm",
}


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model``, including its feature names, overwriting any existing model."""
    validate_overwrite_target(spark, path, ("metadata", "stages"))
    model.write().overwrite().save(path)


def unscaled_coefficients(model: PipelineModel) -> dict:
    """Return a linear model's ``coefficients`` and ``intercept`` in the original feature scale."""
    coefficients = model.stages[-1].coefficients.toArray()
    intercept = model.stages[-1].intercept
    for scaler in (
        stage for stage in model.stages if isinstance(stage, StandardScalerModel)
    ):
        if scaler.getWithStd():
            stddevs = scaler.std.toArray()
            coefficients = coefficients / np.where(stddevs > 0, stddevs, np.inf)
        if scaler.getWithMean():
            intercept -= float(coefficients @ scaler.mean.toArray())
    return {"coefficients": coefficients.tolist(), "intercept": intercept}


@dataclass(frozen=True)
class SavedModels:
    """Classifiers represented by the ``saved_models`` and ``model_trees`` tables.

    Models saved as MLlib pipelines are also kept in ``pipelines``, keyed by model ID, for scoring.
    """

    models: DataFrame
    trees: DataFrame
    pipelines: Mapping[int, PipelineModel] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SavedModels":
        """Load a directory containing the two tables, one MLlib pipeline, or multiple pipelines.

        Pipelines are assigned model IDs in name order, starting from 1.
        """
        if storage.exists(spark, table_path(location, "saved_models")):
            has_trees = storage.exists(spark, table_path(location, "model_trees"))
            trees = (
                read_table(spark, location, "model_trees")
                if has_trees
                else _empty_trees_df(spark)
            )
            return cls(read_table(spark, location, "saved_models"), trees)

        child_paths = (
            storage.join(location, name)
            for name in storage.list_entry_names(spark, location)
        )
        paths = [
            p for p in (location, *child_paths) if storage.exists(spark, f"{p}/stages")
        ]
        if not paths:
            raise FileNotFoundError(f"there are no saved models at {location}")
        pipelines = dict(enumerate(map(PipelineModel.load, paths), 1))
        model_rows, trees = zip(
            *(
                _pipeline_to_tables(spark, paths[n - 1], n, pipelines[n])
                for n in pipelines
            )
        )
        models_df = create_report_df(spark, model_rows, TABLE_SCHEMAS["saved_models"])
        return cls(models_df, reduce(DataFrame.unionByName, trees), pipelines)

    @classmethod
    def empty(cls, spark: SparkSession) -> "SavedModels":
        return cls(
            create_report_df(spark, [], TABLE_SCHEMAS["saved_models"]),
            _empty_trees_df(spark),
        )

    def as_tables(self) -> "SavedModels":
        """Return a copy that is scored from its tables instead of row by row with MLlib."""
        return replace(self, pipelines={})

    def of_kind(self, *kinds: str) -> "SavedModels":
        return replace(self, models=self.models.where(F.col("kind").isin(*kinds)))

    def newest(self) -> "SavedModels":
        """Select the most recently saved model, breaking ties by highest model ID."""
        sorted_df = self.models.orderBy(F.desc("saved_at"), F.desc("model_id"))
        return replace(self, models=sorted_df.limit(1))

    def described_trees(self) -> DataFrame:
        """Return the trees joined with their model's ``kind`` and ``feature_names``."""
        return self.trees.join(
            self.models.select("model_id", "kind", "feature_names"), "model_id"
        )


def _empty_trees_df(spark: SparkSession) -> DataFrame:
    return create_report_df(spark, [], TABLE_SCHEMAS["model_trees"])


def _pipeline_to_tables(
    spark: SparkSession, path: str, model_id: int, pipeline: PipelineModel
) -> tuple[dict, DataFrame]:
    """Convert a pipeline to its ``saved_models`` row and its ``model_trees`` rows."""
    stages = pipeline.stages
    kind = _KIND_BY_MODEL_CLASS[type(stages[-1])]
    model_row = {
        "model_id": model_id,
        "model_name": path.rstrip("/").rpartition("/")[2],
        "kind": kind,
        "feature_names": _get_feature_names(stages),
        "saved_at": storage.get_latest_modification_time(
            spark, storage.join(path, "metadata")
        ),
    }
    if kind in LINEAR_KINDS:
        return model_row | unscaled_coefficients(pipeline), _empty_trees_df(spark)

    # MLlib stores a stage's nodes as Parquet, so they can be grouped by tree entirely in Spark.
    last_stage_dir = f"{len(stages) - 1}_{stages[-1].uid}"
    nodes_df = spark.read.parquet(storage.join(path, "stages", last_stage_dir, "data"))
    if kind == "tree":
        nodes_df = nodes_df.withColumn("tree_no", F.lit(0))
        weights = [1.0]
    else:
        nodes_df = nodes_df.selectExpr("treeID as tree_no", "nodeData.*")
        weights = stages[-1].treeWeights
    trees_df = nodes_df.groupBy("tree_no").agg(
        F.sort_array(F.collect_list(_node_struct(kind))).alias("nodes")
    )
    return model_row, trees_df.select(
        (F.lit(model_id << 32) + F.col("tree_no")).alias("tree_id"),
        F.lit(model_id).cast("bigint").alias("model_id"),
        "tree_no",
        F.get(F.lit(list(weights)), "tree_no").alias("weight"),
        "nodes",
    )


def _get_feature_names(stages: Sequence) -> list[str]:
    """Return the assembler's input columns or, without one, match a feature set by feature count."""
    if isinstance(stages[0], VectorAssembler):
        return stages[0].getInputCols()
    for features in FEATURE_SETS.values():
        if len(features) == stages[-1].numFeatures:
            return list(features)
    raise ValueError(f"no known feature set has {stages[-1].numFeatures} features")


def _node_struct(kind: str) -> Column:
    is_split_node = F.col("leftChild") >= 0
    benign, ransomware = (F.col("impurityStats")[label] for label in (0, 1))
    node_value = (
        F.col("prediction")
        if kind == "gbt"
        else divide_or_zero(ransomware, benign + ransomware)
    )
    return F.struct(
        F.col("id").alias("node_no"),
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        F.col("split.featureIndex").alias("feature_index"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.when(is_split_node, F.col("gain")).alias("gain"),
        F.col("rawCount").alias("row_count"),
        node_value.alias("node_value"),
    )
