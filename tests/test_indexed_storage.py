"""Tests that clustered tables and bucketed lookups reduce I/O and shuffles with identical results."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import T0
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    stop,
    collect_sorted_tuples,
)
from trialsync.plans.persons.indexed_sync import person_sync_indexed
from trialsync.plans.templates.stored_lookups import (
    ValidationLookups,
    template_validate_stored,
)
from trialsync.sources.tables import read_table
from trialsync.specs import load_sql
from trialsync.storage.clustered import ClusteredTable
from trialsync.storage.versioned import CommitConflict

ROW_SCHEMA = "id bigint, value int"


def test_upserts_match_dict_and_keep_files_bounded_and_disjoint(
    spark, output, as_if_large
):
    table, expected, rng = ClusteredTable(spark, output, "id", 20), {}, random.Random(5)
    for value, keys in enumerate(
        [[], range(0, 300, 3), rng.sample(range(-40, 340), 90), []]
    ):
        table.upsert(spark.createDataFrame([(key, value) for key in keys], ROW_SCHEMA))
        expected |= dict.fromkeys(keys, value)
    assert sorted(collect_sorted_tuples(table.read(ROW_SCHEMA))) == sorted(
        expected.items()
    )
    matched_rows = collect_sorted_tuples(
        table.read(ROW_SCHEMA, keys=spark.range(-50, 350, 7))
    )
    assert sorted(matched_rows) == [
        (key, expected[key]) for key in range(-50, 350, 7) if key in expected
    ]
    assert table.read(ROW_SCHEMA, before=3).count() == 100
    files = table.index().orderBy("first_key").collect()
    assert all(10 <= file.row_count <= 20 for file in files)
    assert all(left.last_key < right.first_key for left, right in pairwise(files))


@pytest.mark.parametrize("history", [500, 5000])
def test_small_upsert_rewrites_two_files_regardless_of_table_size(
    spark, output, history
):
    table = ClusteredTable(spark, output, "id", 100)
    table.upsert(spark.range(history).withColumn("value", F.lit(0)))
    updates_df = spark.createDataFrame([(7, 1), (8, 1), (333, 1)], ROW_SCHEMA)
    assert len(table.read(ROW_SCHEMA, keys=updates_df.select("id")).inputFiles()) == 2
    files_before = set(collect_sorted_tuples(table.index(), "file"))
    table.upsert(updates_df)
    assert len(files_before) == history // 100
    assert len(set(collect_sorted_tuples(table.index(), "file")) - files_before) == 2
    assert tuple(table.read(ROW_SCHEMA).agg(F.count("*"), F.sum("value")).first()) == (
        history,
        3,
    )


def test_conflicting_upsert_leaves_table_unchanged(spark, output):
    slow_writer, fast_writer = (ClusteredTable(spark, output, "id") for _ in range(2))
    version = slow_writer.next_version()
    fast_writer.upsert(spark.createDataFrame([(1, 1)], ROW_SCHEMA))
    with pytest.raises(CommitConflict):
        slow_writer.upsert(spark.createDataFrame([(2, 2)], ROW_SCHEMA), version)
    assert collect_sorted_tuples(slow_writer.read(ROW_SCHEMA)) == [(1, 1)]


def test_sync_exports_each_current_assignment_once_despite_crash(
    spark, generated, output, monkeypatch
):
    def run_sync(**options):
        template_df = person_sync_indexed(
            spark, generated.path, output, rows_per_file=999, **options
        )
        return collect_dicts(template_df)

    initial_rows = run_sync(landed_before="2025-06-01")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ClusteredTable, "upsert", stop)
        run_sync()
    incremental_rows = run_sync(store_directories=True)
    latest_by_id = {row["id"]: row for row in initial_rows + incremental_rows}
    expected = generated.sql(load_sql("person_import_template"))
    assert initial_rows and incremental_rows and run_sync() == []
    assert_same_rows([latest_by_id[row["id"]] for row in expected], expected)


def test_bucketed_lookups_are_not_shuffled_before_join(
    spark, generated, output, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookups = ValidationLookups(spark, generated.path, output)
    lookups.check(read_table(spark, generated.path, "import_rows")).explain()
    nodes = [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]
    scan_indices = [
        index for index, node in enumerate(nodes) if "Bucketed: true" in node
    ]
    assert len(scan_indices) == 2
    for index in scan_indices:
        preceding_nodes = (
            node for node in reversed(nodes[:index]) if re.search("Exchange|Join", node)
        )
        assert next(preceding_nodes).startswith("SortMergeJoin")
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lookup_is_rebuilt_only_when_source_table_changes(spark, source, output):
    def run_validation():
        codes = collect_sorted_tuples(
            template_validate_stored(spark, source.path, output), "code"
        )
        return codes, [
            set(Path(output, "lookups", n).iterdir()) for n in ("roster", "study_sites")
        ]

    source.add(
        "site_list_rows", [{"line_id": 1, "list_kind": "study_sites", "name__v": "S"}]
    )
    row = {
        "row_id": 1,
        "upload_id": 1,
        "uploaded_at": T0,
        "study": "S",
        "user_name": "u",
    }
    source.add("import_rows", [row])
    first_codes, first_files = run_validation()
    source.add(
        "user_accounts",
        [{"account_id": 1, "source_system": "cdms", "user_name__v": " u"}],
    )
    codes, files = run_validation()
    assert (first_codes, codes) == ([("OK",)], [("CDMS",)])
    assert files[0] != first_files[0] and files[1] == first_files[1]
