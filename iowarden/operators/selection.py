"""Selection, ordering and batching of recordings for ingestion."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.functions import metadata
from iowarden.functions.arithmetic import floor_div
from iowarden.functions.metadata import APPROVED_SETS, CLASS_FOLDERS
from iowarden.operators.ordering import (
    find_range_boundaries,
    with_range_no,
    with_running_sums,
)

BATCH_SIZE = 50


class SelectionOptions(NamedTuple):
    """Options that control which recordings are selected and how they are batched."""

    victim_sets: tuple[str, ...] = APPROVED_SETS
    batch_size: int = BATCH_SIZE

    def with_options(
        self, victim_sets: Sequence[str] | None, batch_size: int | None
    ) -> Self:
        """Return a copy with any provided overrides applied."""
        resolved_sets = self.victim_sets if victim_sets is None else victim_sets
        return SelectionOptions(
            tuple(sorted(set(resolved_sets))), batch_size or self.batch_size
        )


def decide_approval(
    recordings_df: DataFrame,
    victim_sets: Sequence[str] = APPROVED_SETS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a ``decision`` per recording: 'approved' or the first matching rejection reason."""
    metadata_json = F.col("metadata")
    victim_data = F.col("victim_data")
    decision = (
        F.when(~F.col("class_folder").isin(*CLASS_FOLDERS), "other_folder")
        .when(victim_data.isin(*victim_sets), "approved")
        .when(victim_data.isNotNull(), "other_set")
        .when(metadata_json.isNull(), "no_metadata")
        .when(metadata.is_json_object(metadata_json), "no_victim_data")
        .otherwise("bad_json")
    )
    return recordings_df.withColumn(
        "victim_data", metadata.extract_victim_data(metadata_json)
    ).select(
        "recording_id", "class_folder", "victim_data", decision.alias("decision"), *keep
    )


def filter_approved(
    recordings_df: DataFrame, victim_sets: Sequence[str] = APPROVED_SETS
) -> DataFrame:
    """Keep recordings that ``decide_approval`` approves and drop ``metadata``. Supports streaming."""
    in_class_folder = F.col("class_folder").isin(*CLASS_FOLDERS)
    in_victim_set = metadata.extract_victim_data(F.col("metadata")).isin(*victim_sets)
    return recordings_df.where(in_class_folder & in_victim_set).drop("metadata")


def with_paths(recordings_df: DataFrame) -> DataFrame:
    """Add ``data_path`` and ``metadata_path``, using ``recording_id`` if ``folder_name`` is absent."""
    folder_name = F.col(
        "folder_name" if "folder_name" in recordings_df.columns else "recording_id"
    )
    path_parts = (F.col("class_folder"), folder_name.cast("string"))
    return recordings_df.withColumns(
        {
            "data_path": metadata.data_path(*path_parts),
            "metadata_path": metadata.metadata_path(*path_parts),
        }
    )


def assign_batches(
    recordings_df: DataFrame,
    batch_size: int = BATCH_SIZE,
    first_position: int = 0,
    first_batch: int = 0,
) -> DataFrame:
    """Add a consecutive ``list_position``, ordered by class folder and ID, and its ``batch_no``."""
    bucketed_df = with_range_no(
        recordings_df,
        "recording_id",
        find_range_boundaries(recordings_df, "recording_id"),
    )
    numbered_df = with_running_sums(
        bucketed_df.withColumn("count", F.lit(1)),
        ["count"],
        groups=[],
        sections=["class_folder", "range_no"],
        order=F.asc("recording_id"),
    )
    row_index = F.col("running_count") - 1
    return numbered_df.select(
        *recordings_df.columns,
        (row_index + first_position).alias("list_position"),
        (floor_div(row_index, batch_size) + first_batch).alias("batch_no"),
    )
