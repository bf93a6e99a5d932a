"""Tests for sinks, versioned tables and sync state, including failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples, read_csv_output
from trialsync.session import (
    GROUP_ROWS_SETTING,
    get_group_rows_per_task,
    create_isolated_session,
    get_shuffle_partitions,
)
from trialsync.storage.files import read_csv, write_csv
from trialsync.storage.sync_state import SyncState
from trialsync.storage.versioned import AppendLog, MergedTable, SnapshotTable
from trialsync.storage.workspace import resolve_output_folder, get_shared_folder

EDGE_CASE_CELLS = [
    "",
    " a ",
    "a,b",
    '"',
    'a"\n"',
    "a\r\nb",
    "\r",
    "x\\",
    '\\"',
    "#",
    "text",
    "007",
    "NA",
    "😀",
]


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 0, "the job stops here").isNull())


@pytest.mark.parametrize("columns", [["text"], ["text", "Other Text"]])
def test_csv_round_trip_preserves_edge_case_values(spark, output, columns):
    rows = [(cell,) * len(columns) for cell in [None, *EDGE_CASE_CELLS]]
    write_csv(spark.createDataFrame(rows, columns), output)
    expected = sorted(
        ((cell,) * len(columns) for cell in ["", *EDGE_CASE_CELLS]), key=repr
    )
    assert collect_sorted_tuples(read_csv(spark, output, columns)) == expected
    assert (
        sorted((tuple(r.values()) for r in read_csv_output(output)[1]), key=repr)
        == expected
    )


def test_failed_write_leaves_snapshot_unchanged(spark, output):
    table = SnapshotTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(inject_failure(spark.range(5)))
    assert table.read().count() == 2
    table.replace(table.read().union(spark.range(1)))
    assert (table.read().count(), list(table.committed())) == (3, [1, 2])


def test_log_append_is_idempotent_per_version(spark, output):
    log = AppendLog(spark, output)
    assert log.read("id bigint").collect() == []
    for version in (0, 1, 1):
        log.append(spark.range(version, version + 1), version)
    assert collect_sorted_tuples(log.read()) == [(0,), (1,)]
    assert collect_sorted_tuples(log.read(before=1)) == [(0,)]


def test_long_log_is_compacted_and_listed_once(spark, output, monkeypatch):
    log = AppendLog(spark, output)
    file_counts = []
    listings = []
    original_find = log.folder.find
    monkeypatch.setattr(
        log.folder, "find", lambda glob: listings.append(glob) or original_find(glob)
    )
    for version in sorted([*range(70), 8, 64]):
        log.append(spark.range(version, version + 1, numPartitions=1), version)
        file_counts.append(len(log.read("id bigint").inputFiles()))
    assert max(file_counts) <= 15 and file_counts[-1] == 7 and len(listings) == 1
    for before in (7, 8, 9, 63, 70):
        assert sorted(
            collect_sorted_tuples(AppendLog(spark, output).read(before=before))
        ) == [*zip(range(before))]


def test_merged_table_is_rewritten_only_for_large_batches(spark, output):
    table = MergedTable(
        spark, output, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )

    def make_batch(size):
        return spark.range(size).withColumn("n", F.lit(1).cast("bigint"))

    for version, size in [(0, 20_000), (1, 2), (1, 2), (2, 20_000), (3, 1), (3, 1)]:
        merged_df = table.merge(make_batch(size), version)
    assert collect_sorted_tuples(merged_df.filter("id < 3")) == [(0, 4), (1, 3), (2, 2)]
    assert sorted(p.name[-1] for p in Path(output, "whole").iterdir()) == ["0", "3"]
    assert collect_sorted_tuples(table.read(before=2, keys=spark.range(1, 3))) == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(PySparkException):
        table.merge(inject_failure(make_batch(5)))
    assert table.read().agg(F.sum("n")).first()[0] == 40_003


@pytest.mark.parametrize("damage", [b"", b"[1]", b'{"watermark": 5}', b"\xff"])
def test_corrupt_watermark_falls_back_to_default(spark, output, damage):
    state = SyncState(spark, output, "fallback")
    assert state.watermark() == "fallback"
    state.store_watermark(state.begin(), "stored")
    assert state.watermark() == "stored"
    # Simulate a corrupt watermark file.
    Path(output, "watermarks", "00000002.json").write_bytes(damage)
    run = state.begin()
    assert (run.run_no, run.watermark_before) == (3, "fallback")


def test_run_cannot_commit_watermark_twice(spark, output):
    state = SyncState(spark, output)
    first_run = state.begin()
    concurrent_run = state.begin()
    state.store_watermark(first_run, "a")
    with pytest.raises(FileExistsError):
        state.store_watermark(concurrent_run, "b")


def test_isolated_session_inherits_config_without_leaking_overrides(spark, configure):
    configure({GROUP_ROWS_SETTING: "7"})
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (get_group_rows_per_task(session), get_shuffle_partitions(session)) == (7, 3)
    assert get_shuffle_partitions(spark) != 3


def session_without_checkpoints(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_folder_has_default_only_in_local_mode():
    checkpoint_dirs = []
    assert [
        get_shared_folder(session_without_checkpoints("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints("yarn", checkpoint_dirs))


def test_default_output_paths_are_unique_and_under_shared_folder(spark):
    first_path = resolve_output_folder(spark, None)
    second_path = resolve_output_folder(spark, None)
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))
