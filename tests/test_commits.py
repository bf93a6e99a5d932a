"""Tests for concurrent writers, crashes during commit, and metrics collected during the write."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import make_pending_study
from tests.support import SimulatedCrash, collect_sorted_tuples, read_csv_output
from trialsync.operators.increment import sync_increment
from trialsync.plans.studies.sync import sync_studies
from trialsync.sources.tables import read_table
from trialsync.storage.drafts import Draft
from trialsync.storage.files import read_csv, write_csv
from trialsync.storage.folder import Folder
from trialsync.storage.sync_state import SyncState
from trialsync.storage.versioned import (
    AppendLog,
    CommitConflict,
    MergedTable,
    SnapshotTable,
)


def create_ids_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("id")
    )


def names(spark, *values):
    return create_ids_df(spark, *values).toDF("name")


def test_interleaved_appends_preserve_all_rows(spark, output):
    writer_a = AppendLog(spark, output)
    writer_b = AppendLog(spark, output)
    for writer, value in [(writer_a, 1), (writer_b, 2), (writer_a, 3)]:
        writer.append(create_ids_df(spark, value))
    assert collect_sorted_tuples(AppendLog(spark, output).read()) == [(1,), (2,), (3,)]


def test_concurrent_runs_log_each_entry_exactly_once(spark, output):
    def append_entries(entry_id):
        AppendLog(spark, output).append_new(create_ids_df(spark, None, 0, entry_id))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_entries, range(1, 5)))
    log_df = AppendLog(spark, output).read()
    assert collect_sorted_tuples(log_df, "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
    ]
    assert set(collect_sorted_tuples(log_df, "run_no")) == {(1,), (2,), (3,), (4,)}


def test_append_to_committed_version_raises_conflict(spark, output):
    log = AppendLog(spark, output)
    version = log.next_version()
    AppendLog(spark, output).append(create_ids_df(spark, 1))
    with pytest.raises(CommitConflict):
        log.append(create_ids_df(spark, 2), version)
    assert collect_sorted_tuples(log.read()) == [(1,)]
    assert [path.name for path in Path(output).iterdir()] == ["v00000001"]


def test_merge_does_not_overwrite_concurrent_commit(spark, output):
    writer_a, writer_b = (
        MergedTable(spark, output, lambda df: df.distinct()) for _ in range(2)
    )
    writer_a.merge(create_ids_df(spark, 1))
    writer_b.merge(create_ids_df(spark, 2))
    with pytest.raises(CommitConflict):
        writer_a.merge(create_ids_df(spark, 3), version=2)
    assert collect_sorted_tuples(writer_a.merge(create_ids_df(spark, 3))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(writer_b.merge(create_ids_df(spark, 4))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_stale_merge_preserves_compacted_rows(spark, output):
    writer_a, writer_b = (
        MergedTable(spark, output, lambda df: df.distinct()) for _ in range(2)
    )
    writer_a.merge(create_ids_df(spark, 1))
    for value in (2, 3, 4):
        writer_b.merge(create_ids_df(spark, value))
    assert Path(output, "whole", "v00000003").exists()
    with pytest.raises(CommitConflict):
        writer_a.merge(create_ids_df(spark, 5), version=2)
    assert collect_sorted_tuples(writer_a.merge(create_ids_df(spark, 5))) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_conflicting_update_retries_on_latest_snapshot(spark, output):
    concurrent_writes = [create_ids_df(spark, 1)]

    def update_with_conflict(current_df):
        if concurrent_writes:
            SnapshotTable(spark, output).replace(concurrent_writes.pop())
        return current_df.union(create_ids_df(spark, 2))

    assert collect_sorted_tuples(
        SnapshotTable(spark, output).update(update_with_conflict, "id int")
    ) == [(1,), (2,)]


def test_draft_stays_intact_after_losing_rename_race(spark, output, monkeypatch):
    with Draft(spark, f"{output}/x") as winner, Draft(spark, f"{output}/x") as loser:
        winner.create("name", "winner")
        loser.create("name", "loser")
        with monkeypatch.context() as patch:
            original_move = loser.move_to
            patch.setattr(
                loser,
                "move_to",
                lambda path: winner.claim(path) and original_move(path),
            )
            assert not loser.claim(f"{output}/x")
        assert loser.claim(f"{output}/y")
    assert [Path(output, name, "name").read_text() for name in "xy"] == [
        "winner",
        "loser",
    ]


def test_failed_overwrite_preserves_previous_snapshot(spark, output):
    write_csv(names(spark, "old"), output)
    with pytest.raises(PySparkException):
        write_csv(
            names(spark, "new").filter(F.assert_true(F.col("name") == "").isNull()),
            output,
        )
    assert read_csv_output(output) == (("name",), [{"name": "old"}])


@pytest.mark.parametrize(
    ("renames", "expected"), [(0, "second"), (1, "second"), (2, "third")]
)
def test_crash_during_swap_leaves_complete_snapshot(
    spark, output, monkeypatch, renames, expected
):
    for name in ("first", "second"):
        write_csv(names(spark, name), output)
    original_move = Folder.move_to
    completed_moves = []

    def crashing_move(folder, path):
        if len(completed_moves) < renames:
            completed_moves.append(original_move(folder, path))
        if len(completed_moves) == renames:
            raise SimulatedCrash
        return True

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", crashing_move)
        write_csv(names(spark, "third"), output)
    assert collect_sorted_tuples(read_csv(spark, output, ["name"])) == [(expected,)]
    write_csv(names(spark, "fourth"), output)
    assert collect_sorted_tuples(read_csv(spark, output, ["name"])) == [("fourth",)]


def test_study_sync_collects_metrics_in_single_scan(spark, source, output):
    source.add(
        "ctms_studies",
        [make_pending_study("A", "2025-01"), make_pending_study("B", "2025-02")],
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    studies_df = read_table(spark, source.path, "ctms_studies")
    studies_df = studies_df.mapInArrow(count_scanned_rows, studies_df.schema)
    state = SyncState(spark, f"{output}/state")
    _, run = sync_studies(studies_df, state, f"{output}/csv")
    assert (run.rows_saved, run.watermark_after, rows_scanned.value) == (
        2,
        "2025-02",
        2,
    )
    _, run = sync_studies(studies_df, state, f"{output}/csv")
    assert (run.status, len(read_csv_output(f"{output}/csv")[1])) == ("EMPTY", 2)
    assert sorted(path.name for path in Path(output).iterdir()) == ["csv", "state"]


def test_superseded_sync_does_not_overwrite_newer_export(
    spark, source, output, monkeypatch
):
    source.add("ctms_studies", [make_pending_study("A", "2025-01")])
    stale_df = read_table(spark, source.path, "ctms_studies")
    slow_state, fast_state = (SyncState(spark, f"{output}/state") for _ in range(2))
    stale_run = slow_state.begin()
    monkeypatch.setattr(slow_state, "begin", lambda: stale_run)

    source.add("ctms_studies", [make_pending_study("B", "2025-02")])
    sync_studies(
        read_table(spark, source.path, "ctms_studies"), fast_state, f"{output}/csv"
    )
    with pytest.raises(Exception) as exc_info:
        sync_studies(stale_df, slow_state, f"{output}/csv")
    assert (fast_state.watermark(), len(read_csv_output(f"{output}/csv")[1])) == (
        "2025-02",
        2,
    )
    assert exc_info.type is CommitConflict
    assert collect_sorted_tuples(fast_state.runs(), "attempt", "status") == [
        (1, "FAILED"),
        (2, "COMPLETED"),
    ]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_only_latest_attempt_can_export_or_complete_run(spark, output, n_rows):
    state = SyncState(spark, output)
    exports = []
    concurrent_attempts = []

    def select_with_conflict(_run):
        concurrent_attempts.append(state.begin())
        return names(spark, "2025").toDF("modified_date__v").limit(n_rows)

    with pytest.raises(CommitConflict):
        sync_increment(
            state, select_with_conflict, lambda _df, run: exports.append(run)
        )
    assert (exports, state.watermark(), state.next_run_no()) == ([], state.fallback, 1)
    state.require_newest(concurrent_attempts[0])
