"""Split saved models into batches that fit in task memory and distribute their trees to tasks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from iowarden.functions.tree_walk import Tree
from iowarden.schema import FEATURES
from iowarden.sources import storage
from iowarden.sources.models import SavedModels
from iowarden.sources.sinks import save_table

# A batch's models are embedded in its query plan. Each extra batch takes another pass over the data.
MODELS_PER_PASS = 100
# About 50 MB. Only a single-model batch may exceed this, as MLlib would also load it in full.
NODES_PER_PASS = 1_000_000

# (model ID, tree index within the model, tree)
NumberedTree = tuple[int, int, Tree]

_ORDER = ("model_id", "tree_no")


class ModelBatch(NamedTuple):
    """Metadata for a batch of models that are applied in a single pass."""

    models: Sequence[Row]
    trees: DataFrame
    # Whether the trees of all batches combined are small enough to collect and broadcast.
    broadcasts: bool

    def share_trees(self) -> Callable[[], list[NumberedTree]]:
        """Distribute the trees and return a loader that each task calls once to build them in order."""
        spark = self.trees.sparkSession
        models_by_id = {model.model_id: model for model in self.models}
        trees_df = self.trees.where(F.col("model_id").isin(list(models_by_id)))
        trees_df = trees_df.select(*_ORDER, "weight", "nodes")
        if self.broadcasts:
            broadcast_trees = spark.sparkContext.broadcast(trees_df.toArrow())
            return lambda: _build_trees(broadcast_trees.value, models_by_id)
        temp_dir = storage.make_temp_path(spark, "pass")
        save_table(trees_df, storage.join(temp_dir, "trees"))
        filesystem = storage.get_arrow_filesystem(spark, temp_dir)
        return lambda: _build_trees(
            pq.read_table("trees", filesystem=filesystem), models_by_id
        )


def plan_model_batches(saved: SavedModels) -> list[ModelBatch]:
    """Split the models into batches by model and node count; always return at least one batch."""
    sizes_df = saved.trees.groupBy("model_id").agg(
        F.sum(F.size("nodes.node_no")).alias("n_nodes")
    )
    models_df = (
        saved.models.drop("saved_at")
        .join(sizes_df, "model_id", "left")
        .fillna(0, ["n_nodes"])
    )
    batches, batch_nodes, total_nodes = [[]], 0, 0
    for model in models_df.toLocalIterator():
        is_full = (
            len(batches[-1]) == MODELS_PER_PASS
            or batch_nodes + model.n_nodes > NODES_PER_PASS
        )
        if is_full and batches[-1]:
            batches, batch_nodes = [*batches, []], 0
        batches[-1].append(model)
        batch_nodes, total_nodes = (
            batch_nodes + model.n_nodes,
            total_nodes + model.n_nodes,
        )
    return [
        ModelBatch(models, saved.trees, total_nodes <= NODES_PER_PASS)
        for models in batches
    ]


def _build_trees(table: pa.Table, models: dict[int, Row]) -> list[NumberedTree]:
    table = table.sort_by([(name, "ascending") for name in _ORDER])
    trees = []
    for nodes, row in zip(table["nodes"], table.drop_columns(["nodes"]).to_pylist()):
        model = models[row["model_id"]]
        feature_indices = [FEATURES.index(name) for name in model.feature_names]
        weight = row["weight"] if model.kind == "gbt" else 1.0
        trees.append(
            (
                model.model_id,
                row["tree_no"],
                Tree(nodes.values, feature_indices, weight),
            )
        )
    return trees
