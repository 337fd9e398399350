"""Per-recording detection delays and feature attributions for the alarms of saved models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.functions.tree_walk import FeatureBatch
from iowarden.operators.scoring import score_with_models
from iowarden.schema import FEATURES
from iowarden.sources.models import SavedModels
from iowarden.sources.recordings import broadcast_if_small
from iowarden.sources.sinks import materialize
from iowarden.sources.task_trees import plan_model_batches


def compute_detection_delays(df: DataFrame, saved: SavedModels) -> DataFrame:
    """Compute the delay and writes before the first true positive per model and attacked recording.

    ``df`` holds the valid rows, of which only the attack rows are scored, in a single pass. An
    undetected attack has a null ``detected_ts``, and all of its writes are counted. Values that
    overflow 64 bits are null.
    """
    group_keys = ["model_id", "recording_id"]
    ts = F.col("ts")
    attacks = df.where(F.col("label") == 1)
    is_write = F.col("is_write") == 1
    detections = materialize(
        score_with_models(attacks, saved)
        .groupBy(*group_keys)
        .agg(
            F.min(ts).alias("attack_ts"),
            F.min(F.when(F.col("prediction") == 1, ts)).alias("detected_ts"),
        ),
        "detections",
    )
    is_write_before_detection = is_write & F.coalesce(
        ts < F.col("detected_ts"), F.lit(True)
    )
    return (
        attacks.join(broadcast_if_small(detections, detections.count()), "recording_id")
        .withColumn("delay_us", F.try_subtract("detected_ts", "attack_ts"))
        .groupBy(*group_keys, "attack_ts", "detected_ts", "delay_us")
        .agg(
            F.count_if(is_write_before_detection).alias("writes_before"),
            _sum_bytes_where(is_write_before_detection).alias("bytes_before"),
            _sum_bytes_where(is_write).alias("attack_bytes"),
        )
    )


def explain(df: DataFrame, saved: SavedModels) -> DataFrame:
    """Compute each feature's mean contribution to the latest GBT model's alarms, per recording.

    The change in value from a node to its child is attributed to the split feature, so the
    contributions sum to the mean margin minus ``base_margin``. Contributions are pre-aggregated
    within each task, so only partial sums are shuffled. Recordings with no alarms are omitted. The
    feature columns of ``df`` must not contain nulls.
    """
    [model_batch] = plan_model_batches(saved.of_kind("gbt").newest())
    load_trees = model_batch.share_trees()

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [tree for *_, tree in load_trees()]
        leaf_contribs = [tree.credits(len(FEATURES)) for tree in trees]
        for batch in batches:
            features = FeatureBatch(batch.columns[1:])
            leaves = [tree.leaf_numbers(features) for tree in trees]
            margins = sum(
                tree.leaf_outputs[leaf_ids] for tree, leaf_ids in zip(trees, leaves)
            )
            if not len(alarm_rows := np.flatnonzero(margins > 0)):
                continue
            row_contribs = sum(
                contribs[leaf_ids[alarm_rows]]
                for contribs, leaf_ids in zip(leaf_contribs, leaves)
            )
            recording_ids, group_indices = np.unique(
                batch["recording_id"].to_numpy()[alarm_rows], return_inverse=True
            )
            sums = np.stack(
                [np.bincount(group_indices, contribs) for contribs in row_contribs.T],
                axis=1,
            )
            yield pa.record_batch(
                {
                    "recording_id": recording_ids,
                    "n_alarms": np.bincount(group_indices),
                    "credits": list(sums),
                    "base_margin": np.full(
                        len(recording_ids), sum(tree.root_output for tree in trees)
                    ),
                }
            )

    schema = "recording_id bigint, n_alarms bigint, credits array<double>, base_margin double"
    exploded_contribs = F.explode(F.map_from_arrays(F.lit(list(FEATURES)), "credits"))
    model_features = [
        name for model in model_batch.models for name in model.feature_names
    ]
    return (
        df.select("recording_id", *FEATURES)
        .mapInArrow(sum_contributions, schema)
        .select(
            "recording_id",
            "n_alarms",
            "base_margin",
            exploded_contribs.alias("feature", "credit"),
        )
        .where(F.col("feature").isin(model_features))
        .groupBy("recording_id", "feature")
        .agg(
            F.sum("n_alarms").alias("n_alarms"),
            (F.sum("credit") / F.sum("n_alarms")).alias("mean_contribution"),
            F.max("base_margin").alias("base_margin"),
        )
    )


def _sum_bytes_where(condition: Column) -> Column:
    total = F.sum(F.when(condition, F.col("size_bytes").cast("decimal(28, 0)")))
    return F.zeroifnull(total).try_cast("bigint")
