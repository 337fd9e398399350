"""Stage large input tables, partitioned by the commit that will ingest each row.

Input tables are unordered, so every commit would otherwise need a full scan. Instead they are
scanned once, one file group at a time, and each commit reads only its own partitions. Completed
groups are not reprocessed after a crash.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import floor_div
from iowarden.session import count_splits
from iowarden.sources import storage
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.recordings import (
    RecordingSource,
    TableSource,
    commits_for_tasks,
    join_recording_list,
)
from iowarden.sources.sinks import save_table
from iowarden.sources.tables import file_id_column, read_parquet


class _Plan(NamedTuple):
    """A staging plan: the first batch of each commit and the number of file groups per table."""

    commits: range
    n_groups: list[int]

    @classmethod
    def named(cls, name: str) -> "_Plan":
        start, stop, step, *n_groups = map(int, name.split("-"))
        return cls(range(start, stop, step), n_groups)

    @property
    def name(self) -> str:
        parts = (
            self.commits.start,
            self.commits.stop,
            self.commits.step,
            *self.n_groups,
        )
        return "-".join(map(str, parts))

    def covers(self, batches: range) -> bool:
        return self.commits.start <= batches.start and batches.stop <= self.commits.stop


@contextmanager
def staged_by_commit(
    source: RecordingSource, output: IngestOutput, pending: range, step: int
) -> Iterator[Callable[[range], RecordingSource]]:
    """Stage ``source`` and yield a function that returns the source for a commit's batches.

    Each commit covers ``step`` of the ``pending`` batches. Staging is skipped for directory sources
    and for tables that a single commit can read in one scan.
    """
    tables = source.tables if isinstance(source, TableSource) else []
    existing_plans = map(
        _Plan.named, storage.list_entry_names(output.spark, output.staging())
    )
    new_plan = _Plan(
        pending[::step], [_count_staging_groups(table) for table in tables]
    )
    plan = next(
        (candidate for candidate in existing_plans if candidate.covers(pending)),
        new_plan,
    )
    if not tables or len(plan.commits) == max(plan.n_groups) == 1:
        yield lambda batches: source
        return

    def get_commit_source(batches: range) -> RecordingSource:
        first_commit, last_commit = (
            (batches[i] - plan.commits.start) // plan.commits.step for i in (0, -1)
        )
        in_commit_range = F.col("commit_no").between(first_commit, last_commit)
        return source.with_tables(
            [df.where(in_commit_range).drop("commit_no") for df in staged_dfs]
        )

    with storage.scratch(
        output.spark, storage.join(output.staging(), plan.name)
    ) as staging_dir:
        staged_dfs = [
            _stage_table(
                table,
                n_groups,
                plan.commits,
                output,
                storage.join(staging_dir, str(index)),
            )
            for index, (table, n_groups) in enumerate(
                zip(tables, plan.n_groups, strict=True)
            )
        ]
        yield get_commit_source


def _count_staging_groups(df: DataFrame) -> int:
    if file_id_column(df) is None:
        return 1
    return commits_for_tasks(df.sparkSession, count_splits(df))


def _stage_table(
    df: DataFrame, n_groups: int, commits: range, output: IngestOutput, staging_dir: str
) -> DataFrame:
    commit_no = floor_div(F.col("batch_no") - commits.start, commits.step).alias(
        "commit_no"
    )
    manifest_df = output.listed(range(commits.start, commits.stop)).select(
        "recording_id", commit_no
    )
    for group in range(n_groups):
        path = storage.join(staging_dir, f"group={group}")
        if not storage.is_write_complete(output.spark, path):
            in_group = n_groups == 1 or F.pmod(file_id_column(df), n_groups) == group
            group_df = join_recording_list(
                df.where(F.lit(in_group)), manifest_df, ["recording_id"]
            )
            save_table(group_df.hint("rebalance", "commit_no"), path, ["commit_no"])
    schema = f"{df.schema.toDDL()}, group int, commit_no bigint"
    return read_parquet(output.spark, staging_dir, schema).drop("group")
