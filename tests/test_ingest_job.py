"""Tests for restarts, incremental loads and retries in the ingest job."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from iowarden.plans.ingest import (
    audit,
    ingest,
    prepare_manifest,
    retry_quarantined,
    write_batches,
)
from iowarden.session import get_shuffle_parallelism
from iowarden.sources import recordings, sinks, staging
from iowarden.sources.folder_tree import OPEN_COST_BYTES, FolderTreeSource
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.recordings import (
    TASK_WAVES_PER_COMMIT,
    TraceTables,
    UploadedFiles,
)
from iowarden.sources.stage_tables import read_requests
from tests.odd_tables import CANONICAL_FILE, PARTIALLY_CORRUPT_FILE, ZERO_ROW_FILE
from tests.support import (
    get_parquet_mtimes,
    parquet_bytes,
    recording,
    make_request,
    make_upload,
    write_rows,
    write_tables,
)

APPROVED_METADATA = b'{"Victim Data": "Set 1"}'
# Simulates a corrupt file in these tests.
INVALID_PARQUET_BYTES = b"not a table"


@pytest.fixture
def output(spark, tmp_path) -> IngestOutput:
    return IngestOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def source(spark, tmp_path) -> TraceTables:
    """Create a source of six recordings with two requests each."""
    ids = range(10, 70, 10)
    requests = [make_request(recording_id=recording_id) for recording_id in ids] * 2
    data_dir = write_tables(
        tmp_path / "in", recordings=map(recording, ids), trace_v1=requests
    )
    return TraceTables.at(spark, data_dir)


def count_output_rows(output: IngestOutput) -> dict[tuple[int, int], int]:
    """Return output row counts keyed by (batch_no, recording_id)."""
    counts = output.requests().groupBy("batch_no", "recording_id").count().collect()
    return {
        (batch_no, recording_id): n_rows for batch_no, recording_id, n_rows in counts
    }


def expected_row_counts(*ids: int) -> dict[tuple[int, int], int]:
    return {(index // 2, recording_id): 2 for index, recording_id in enumerate(ids)}


def filter_catalog(source: TraceTables, condition: str) -> TraceTables:
    return replace(source, catalog=source.catalog.where(condition))


def write_recording_dir(
    root: Path, folder: str, metadata: bytes | None, data: bytes | None
) -> None:
    path = root / folder
    path.mkdir(parents=True, exist_ok=True)
    for suffix, content in (("_metadata.json", metadata), (".parquet", data)):
        if content is not None:
            (path / f"recording_{path.name}{suffix}").write_bytes(content)


def test_restart_reprocesses_only_uncommitted_batches(source, output):
    requests_dir = Path(output.root, "requests")
    assert ingest(source, output, batch_size=2, max_batches=1) == range(1)
    committed_mtimes = get_parquet_mtimes(requests_dir)
    write_batches(source, output, range(1, 2))
    uncommitted_files = (
        get_parquet_mtimes(requests_dir).keys() - committed_mtimes.keys()
    )

    assert ingest(source, output, batches_per_commit=1) == range(1, 3)
    assert count_output_rows(output) == expected_row_counts(10, 20, 30, 40, 50, 60)
    assert committed_mtimes.items() <= get_parquet_mtimes(requests_dir).items()
    assert (
        uncommitted_files
        and not uncommitted_files & get_parquet_mtimes(requests_dir).keys()
    )
    assert not get_parquet_mtimes(Path(output.root, "staging"))

    final_mtimes = get_parquet_mtimes(Path(output.root))
    assert not ingest(source, output)
    assert get_parquet_mtimes(Path(output.root)) == final_mtimes


def test_failed_write_is_not_committed(source, output):
    failing_df = source.traces[0].where(
        "recording_id < 50 or raise_error('disk full') is null"
    )
    with pytest.raises(Exception, match="disk full"):
        ingest(replace(source, traces=[failing_df]), output, batch_size=2)
    assert output.first_pending_batch() == 0
    ingest(source, output)
    assert count_output_rows(output) == expected_row_counts(10, 20, 30, 40, 50, 60)


def test_uncommitted_batch_is_overwritten_even_when_rerun_is_empty(source, output):
    ingest(source, output, batch_size=2, max_batches=1)
    write_batches(source, output, range(1, 3))
    ingest(
        replace(source, traces=[source.traces[0].where("recording_id > 40")]), output
    )
    assert count_output_rows(output) == {(0, 10): 2, (0, 20): 2, (2, 50): 2, (2, 60): 2}


def test_saved_manifest_is_reused_without_reading_metadata(source, output):
    assert prepare_manifest(source.recordings, output, batch_size=4) == (6, 2)
    assert prepare_manifest(lambda: pytest.fail("read the metadata"), output) == (6, 2)


def test_changed_options_are_rejected_unless_manifest_is_refreshed(source, output):
    ingest(source, output, batch_size=4)
    for changed_options in (
        {"batch_size": 2},
        {"victim_sets": ["Set 3"], "add_new": True},
    ):
        with pytest.raises(ValueError, match="refresh to start over"):
            ingest(source, output, **changed_options)
    assert not ingest(source, output, batch_size=4, victim_sets=["Set 2", "Set 1"])
    assert ingest(source, output, batch_size=2, refresh=True) == range(3)
    assert count_output_rows(output) == expected_row_counts(10, 20, 30, 40, 50, 60)


def test_large_tables_are_scanned_once_across_commits_and_crashes(
    spark, source, output, tmp_path, monkeypatch
):
    def crash_ingest_after(n_calls: int, target: object, attr_name: str) -> None:
        remaining_calls = [getattr(target, attr_name)] * n_calls
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(target, attr_name, lambda *args: remaining_calls.pop()(*args))
            ingest(large_source, output, batch_size=1)

    trace_dir = tmp_path / "trace"
    ids = range(10, 70, 10)
    for part_no in range(6):
        rows = [make_request(recording_id=recording_id) for recording_id in ids]
        write_rows(trace_dir / f"part-{part_no}.parquet", "trace_v1", rows)
    large_source = replace(source, traces=[spark.read.parquet(str(trace_dir))])
    for module in (recordings, staging):
        monkeypatch.setattr(module, "commits_for_tasks", lambda *_: 6)

    crash_ingest_after(5, staging, "save_table")
    staged_mtimes = get_parquet_mtimes(Path(output.root, "staging"))
    crash_ingest_after(5, IngestOutput, "record_completed")
    assert (
        staged_mtimes.items()
        <= get_parquet_mtimes(Path(output.root, "staging")).items()
    )
    assert (
        output.first_pending_batch()
        == len(get_parquet_mtimes(Path(output.root, "progress")))
        == 5
    )

    for path in get_parquet_mtimes(trace_dir):
        path.write_bytes(INVALID_PARQUET_BYTES)
    assert ingest(large_source, output) == range(5, 6)
    assert count_output_rows(output) == {key: 6 for key in enumerate(ids)}


def test_empty_manifest_is_rebuilt(source, output):
    assert not ingest(filter_catalog(source, "false"), output)
    assert count_output_rows(output) == {}
    assert ingest(source, output) == range(1)


@pytest.mark.parametrize(
    "damaged, expected",
    [
        ("progress", expected_row_counts(10, 20, 30, 40, 50, 60)),
        ("manifest", expected_row_counts(20, 30)),
    ],
)
def test_corrupt_progress_or_manifest_triggers_full_reload(
    source, output, damaged, expected
):
    ingest(source, output, batch_size=2)
    for path in get_parquet_mtimes(Path(output.root, damaged)):
        path.write_bytes(INVALID_PARQUET_BYTES)
    assert (
        ingest(
            filter_catalog(source, "recording_id in (20, 30)"), output, batch_size=2
        ).start
        == 0
    )
    assert count_output_rows(output) == expected
    assert not ingest(source, output)


def test_new_recordings_are_appended_as_new_batches(source, output):
    ingest(filter_catalog(source, "recording_id in (20, 40, 60)"), output, batch_size=2)
    initial_mtimes = get_parquet_mtimes(Path(output.root, "requests"))
    assert not ingest(source, output, batch_size=2)

    assert ingest(source, output, batch_size=2, add_new=True) == range(2, 4)
    assert set(count_output_rows(output)) == {
        (0, 20),
        (0, 40),
        (1, 60),
        (2, 10),
        (2, 30),
        (3, 50),
    }
    assert initial_mtimes.items() <= get_parquet_mtimes(Path(output.root)).items()

    final_mtimes = get_parquet_mtimes(Path(output.root))
    assert not ingest(source, output, batch_size=2, add_new=True)
    assert get_parquet_mtimes(Path(output.root)) == final_mtimes


def test_output_respects_max_rows_per_file(source, output, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_ROWS_PER_FILE", 5)
    ingest(source, output)
    files = get_parquet_mtimes(Path(output.root, "requests"))
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [2, 5, 5]


def test_folder_tree_handles_missing_and_invalid_files(spark, tmp_path, output):
    root = tmp_path / "a tree"
    large_file = parquet_bytes({"Timestamp": range(5_000)}, row_group_size=700)
    write_recording_dir(root, "Benign/1", APPROVED_METADATA, INVALID_PARQUET_BYTES)
    write_recording_dir(root, "Benign/2", APPROVED_METADATA, None)
    write_recording_dir(root, "Benign/10", APPROVED_METADATA, large_file)
    write_recording_dir(root, "Benign/011", APPROVED_METADATA, CANONICAL_FILE)
    write_recording_dir(root, "Benign/notes", None, None)
    write_recording_dir(root, "Ransomware/3", APPROVED_METADATA, PARTIALLY_CORRUPT_FILE)
    write_recording_dir(root, "Ransomware/4", None, CANONICAL_FILE)
    write_recording_dir(root, "Ransomware/5", b"\xff\xfe", CANONICAL_FILE)
    write_recording_dir(
        root, "Ransomware/6", b'{"Victim Data": "Set 3"}', CANONICAL_FILE
    )
    write_recording_dir(root, "Ransomware/10", APPROVED_METADATA, CANONICAL_FILE)
    write_recording_dir(root, "Unsorted/7", APPROVED_METADATA, CANONICAL_FILE)
    tree_source = FolderTreeSource(spark, str(root), piece_bytes=8_000)

    assert ingest(tree_source, output, batch_size=2, batches_per_commit=2) == range(3)
    assert output.first_pending_batch() == 3
    assert count_output_rows(output) == {(1, 10): 5_000, (1, 11): 3, (2, 10): 3}
    assert (
        output.requests().where("op_code is null").select("ts").distinct().count()
        == 5_000
    )
    reasons = dict(output.quarantine().select("recording_id", "reason").collect())
    assert reasons == {1: "not_parquet", 2: "missing", 3: "corrupt"}

    write_recording_dir(root, "Benign/2", None, CANONICAL_FILE)
    assert retry_quarantined(tree_source, output) == 1
    assert count_output_rows(output)[0, 2] == 3
    assert read_requests(spark, output.root).count() == 5_009


def test_audit_reports_outcome_for_every_folder(spark, tmp_path, output):
    root = tmp_path / "tree"
    for recording_id, data in enumerate(
        [CANONICAL_FILE, ZERO_ROW_FILE, PARTIALLY_CORRUPT_FILE, None, None]
    ):
        write_recording_dir(root, f"Benign/{recording_id}", APPROVED_METADATA, data)
    (root / "Benign/4/recording_4.parquet").mkdir()
    (root / "Ransomware/5/recording_5_metadata.json").mkdir(parents=True)
    write_recording_dir(root, "Ransomware/6", b"\xff", CANONICAL_FILE)

    def collect_audit_outcomes(**options) -> list[tuple]:
        report_df = audit(
            FolderTreeSource(spark, str(root)), output, **options
        ).orderBy("recording_id")
        return report_df.selectExpr(
            "decision", "outcome", "n_rows", "error is not null"
        ).collect()

    assert collect_audit_outcomes(batch_size=2, max_batches=1)[2] == (
        "approved",
        "pending",
        0,
        False,
    )
    first_commit_mtimes = get_parquet_mtimes(Path(output.root, "files"))
    write_recording_dir(root, "Ransomware/6", APPROVED_METADATA, None)
    assert collect_audit_outcomes() == [
        ("approved", "ingested", 3, False),
        ("approved", "ingested", 0, False),
        ("approved", "quarantined", 0, True),
        ("approved", "no_file", 0, True),
        ("approved", "quarantined", 0, True),
        ("no_metadata", "skipped", 0, True),
        ("bad_json", "skipped", 0, True),
    ]
    assert collect_audit_outcomes(add_new=True)[6:] == [
        ("approved", "ingested", 3, False)
    ]
    assert (
        first_commit_mtimes.items()
        <= get_parquet_mtimes(Path(output.root, "files")).items()
    )


def test_inventory_replaces_directory_listing(spark, tmp_path, output):
    for folder in ("Benign/1", "Benign/2", "Other/3"):
        write_recording_dir(tmp_path, folder, APPROVED_METADATA, CANONICAL_FILE)
    paths = [
        "Benign/2/",
        "Benign/2/recording_2.parquet",
        "Benign/notes.txt",
        "Other/3/",
        None,
    ]
    inventory_df = spark.createDataFrame([[path] for path in paths], "path string")
    ingest(FolderTreeSource(spark, str(tmp_path), inventory=inventory_df), output)
    assert (
        count_output_rows(output) == {(0, 2): 3}
        and output.decisions.read().count() == 1
    )


def test_non_numeric_folder_names_are_supported(spark, tmp_path, output):
    for folder in ("Benign/office-a", "Benign/office-b", "Benign/5"):
        write_recording_dir(
            tmp_path / "tree", folder, APPROVED_METADATA, CANONICAL_FILE
        )
    ingest(FolderTreeSource(spark, str(tmp_path / "tree")), output)
    assert list(count_output_rows(output).values()) == [3, 3, 3]


def test_commit_frequency_scales_with_file_size(spark, tmp_path, output):
    for recording_id in range(4):
        write_recording_dir(
            tmp_path / "tree",
            f"Benign/{recording_id}",
            APPROVED_METADATA,
            CANONICAL_FILE,
        )
    tasks_per_commit = TASK_WAVES_PER_COMMIT * get_shuffle_parallelism(spark)
    bytes_per_commit = 3 * (len(CANONICAL_FILE) + OPEN_COST_BYTES)
    tree_source = FolderTreeSource(
        spark, str(tmp_path / "tree"), piece_bytes=bytes_per_commit // tasks_per_commit
    )
    assert ingest(tree_source, output, batch_size=1) == range(4)
    assert len(get_parquet_mtimes(Path(output.root, "progress"))) == 2
    assert count_output_rows(output) == {
        (recording_id, recording_id): 3 for recording_id in range(4)
    }


def test_missing_root_directory_raises(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        ingest(FolderTreeSource(spark, str(tmp_path / "mistyped")), output)


def test_retry_adds_recovered_rows_exactly_once(spark, tmp_path, output, monkeypatch):
    uploads = [
        *(
            make_upload(1, 1, CANONICAL_FILE),
            make_upload(2, 2, None),
            make_upload(3, 3, b""),
            make_upload(4, 4, b""),
        ),
        *(
            make_upload(5, 1, ZERO_ROW_FILE),
            make_upload(6, 2, CANONICAL_FILE),
            make_upload(7, 3, INVALID_PARQUET_BYTES),
        ),
        *(make_upload(8, 4, ZERO_ROW_FILE), make_upload(9, 3, CANONICAL_FILE)),
    ]
    tables = {"recordings": map(recording, range(1, 6)), "recording_files": uploads}
    latest_source = UploadedFiles.at(spark, write_tables(tmp_path / "in", **tables))
    initial_source, retry_source = (
        replace(
            latest_source, uploads=latest_source.uploads.where(f"upload_id <= {max_id}")
        )
        for max_id in (4, 8)
    )
    ingest(initial_source, output)
    initial_mtimes = get_parquet_mtimes(Path(output.root, "requests"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IngestOutput, "write_files", lambda *_, **__: 1 / 0)
        retry_quarantined(retry_source, output)
    assert retry_quarantined(retry_source, output) == 2
    assert count_output_rows(output) == {(0, 1): 3, (0, 2): 3}
    assert output.quarantine().select("recording_id", "upload_id").collect() == [(3, 7)]

    post_retry_mtimes = get_parquet_mtimes(Path(output.root))
    assert retry_quarantined(retry_source, output) == 0
    assert get_parquet_mtimes(Path(output.root)) == post_retry_mtimes

    assert retry_quarantined(latest_source, output) == 1
    assert count_output_rows(output) == {(0, 1): 3, (0, 2): 3, (0, 3): 3}
    assert output.quarantine().isEmpty()
    assert initial_mtimes.items() <= get_parquet_mtimes(Path(output.root)).items()
