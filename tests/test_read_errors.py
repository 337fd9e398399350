"""Tests for ingest under storage timeouts and permission errors, including bytes read."""

import io
import sys
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import cloudpickle

from iowarden.plans.ingest import ingest
from iowarden.sources import retries
from iowarden.sources.folder_tree import FolderTreeSource
from iowarden.sources.ingest_output import IngestOutput
from tests.support import parquet_bytes
from tests.test_ingest_job import (
    APPROVED_METADATA,
    write_recording_dir,
    count_output_rows,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_ROWS = 60_000
LONG_FILE = parquet_bytes(
    {"Timestamp": range(N_ROWS), "Other": range(N_ROWS)}, row_group_size=9_000
)


@dataclass
class FlakyStore:
    """Fake filesystem that injects the per-path ``errors`` into each task's reads.

    JSON files fail immediately; other files fail only after three successful reads.
    """

    root: Path
    errors: dict[str, list[OSError]] = field(default_factory=dict)
    base_fs = None

    def get_file_info(self, paths_or_selector):
        return SubTreeFileSystem(str(self.root), LocalFileSystem()).get_file_info(
            paths_or_selector
        )

    def open_input_file(self, path: str) -> pa.NativeFile:
        errors = self.errors.get(path, [])
        log_path = self.root / f"{path}.reads"

        class FlakyStream(io.FileIO):
            def read(self, size: int = -1) -> bytes:
                is_past_initial_reads = (
                    log_path.exists() and len(log_path.read_text().split()) > 2
                )
                if errors and (is_past_initial_reads or path.endswith(".json")):
                    raise errors.pop()
                with log_path.open("a") as log_file:
                    print(size, file=log_file)
                return super().read(size)

        return pa.PythonFile(FlakyStream(self.root / path), "r")


@pytest.fixture
def store(tmp_path, monkeypatch) -> FlakyStore:
    for recording_id in (1, 2):
        write_recording_dir(
            tmp_path, f"Benign/{recording_id}", APPROVED_METADATA, LONG_FILE
        )
    flaky_store = FlakyStore(tmp_path)
    monkeypatch.setattr(FolderTreeSource, "_filesystem", flaky_store)
    monkeypatch.setattr(retries, "FIRST_PAUSE_SECONDS", 0)
    return flaky_store


@pytest.fixture
def output(spark, tmp_path) -> IngestOutput:
    return IngestOutput(spark, str(tmp_path / "output"))


def test_retries_preserve_all_rows_and_read_known_columns_once(spark, store, output):
    for path in ("Benign/1/recording_1.parquet", "Benign/2/recording_2_metadata.json"):
        store.errors[path] = [TimeoutError("slow down")] * 8 + [
            OSError("connection reset")
        ]
    ingest(FolderTreeSource(spark, str(store.root)), output)
    assert count_output_rows(output) == {(0, 1): N_ROWS, (0, 2): N_ROWS}
    assert output.quarantine().isEmpty()
    for log_path in store.root.glob("Benign/*/*.parquet.reads"):
        assert (
            0.45 < sum(map(int, log_path.read_text().split())) / len(LONG_FILE) < 0.65
        )


def test_exhausted_retries_fail_job_without_quarantining_file(spark, store, output):
    store.errors["Benign/1/recording_1.parquet"] = [TimeoutError("slow down")] * 10
    with pytest.raises(Exception, match="gave up after 10 attempts"):
        ingest(FolderTreeSource(spark, str(store.root)), output)
    assert output.first_pending_batch() == 0 and output.quarantine().isEmpty()
    store.errors.clear()
    ingest(FolderTreeSource(spark, str(store.root)), output)
    assert count_output_rows(output) == {(0, 1): N_ROWS, (0, 2): N_ROWS}


def test_files_with_permission_errors_are_reported_and_skipped(spark, store, output):
    for path in ("Benign/1/recording_1.parquet", "Benign/2/recording_2_metadata.json"):
        store.errors[path] = [PermissionError("not yours")]
    ingest(FolderTreeSource(spark, str(store.root)), output)
    assert count_output_rows(output) == {} and output.first_pending_batch() == 1
    assert output.quarantine().select("recording_id", "reason").collect() == [
        (1, "inaccessible")
    ]
    skipped_df = output.decisions.read().where("error like '%not yours%'")
    assert skipped_df.select("recording_id", "decision").collect() == [
        (2, "no_metadata")
    ]
