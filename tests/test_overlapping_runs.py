"""Tests for concurrent runs and mid-run input changes. Studies, users and faults are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from tests.support import collect_sorted_tuples, read_csv_output
from tests.test_delivery import make_import_row, study_list
from tests.test_import_order import (
    replay_access_journal,
    make_recording_cdms,
    query_merged_access,
    make_pace,
)
from trialsync.plans.creation.delivery import Delivery
from trialsync.plans.creation.outbox import Outbox
from trialsync.plans.creation.requests import read_requests
from trialsync.plans.creation.send_order import send_in_order
from trialsync.plans.persons import indexed_sync
from trialsync.plans.templates import stored_lookups
from trialsync.rules import SPONSOR
from trialsync.sources.tables import read_table
from trialsync.specs import load_sql
from trialsync.storage.drafts import Draft
from trialsync.storage.versioned import CommitConflict


def inject_before_first_call(monkeypatch, target, name, callback):
    """Patch a function so that ``callback`` runs once, just before its first call."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        callback()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def test_concurrent_runs_record_each_import_row_once(
    spark, source, output, monkeypatch
):
    def enqueue_rows(max_row_id):
        imports_df = read_table(spark, source.path, "import_rows")
        Outbox(spark, output).add_import_rows(
            imports_df.filter(f"row_id <= {max_row_id}")
        )

    source.add("import_rows", [make_import_row(1, 7, "S"), make_import_row(2, 7, "S")])
    inject_before_first_call(monkeypatch, Draft, "claim", partial(enqueue_rows, 1))
    enqueue_rows(2)
    assert collect_sorted_tuples(Outbox(spark, output).calls(), "row_ids") == [
        ([1],),
        ([2],),
    ]


def test_concurrent_runs_record_each_study_once(spark, source, output, monkeypatch):
    source.add("csv_files", [study_list(1, "A", "B")])
    requests_df = read_requests(spark, source.path, SPONSOR)
    registry_df = read_table(spark, source.path, "cdms_studies")
    first_request_df = requests_df.filter("study_master_name = 'A'")
    concurrent_run = partial(
        Outbox(spark, output).add_studies, first_request_df, registry_df
    )
    inject_before_first_call(monkeypatch, Draft, "claim", concurrent_run)
    assert Outbox(spark, output).add_studies(requests_df, registry_df).isEmpty()
    assert collect_sorted_tuples(
        Outbox(spark, output).calls(), "study_master_name", "call_kind"
    ) == [(name, kind) for name in "AB" for kind in ("create", "verify")]


def test_retried_late_import_does_not_revert_newer_import(
    spark, source, output, tmp_path
):
    def send(*upload_ids, **faults):
        overrides = (
            {"user_name": "u", "study_role": f"r{n}", "site_access": f"s{n}"}
            for n in upload_ids
        )
        source.add(
            "import_rows",
            [
                make_import_row(n, n, "S", **fields)
                for n, fields in zip(upload_ids, overrides)
            ],
        )
        imports_df = read_table(spark, source.path, "import_rows")
        send_in_order(
            imports_df,
            Delivery(spark, output),
            make_recording_cdms(journal, **faults),
            make_pace(),
        )

    journal = tmp_path / "journal"
    send(2)
    send(1, 3, s1=(503, ""))
    send()
    assert (
        replay_access_journal(journal)
        == query_merged_access(source)
        == {("u", "S"): ("s1,s2,s3", "r3", "")}
    )


def test_account_added_during_lookup_build_is_included(
    spark, source, output, monkeypatch
):
    original_stamp = stored_lookups.table_stamp
    late_users = ["late"]

    def add_account_then_stamp(spark, folder, table):
        if table == "user_accounts" and late_users:
            account = {
                "account_id": 1,
                "source_system": "cdms",
                "user_name__v": late_users.pop(),
            }
            source.add(table, [account])
        return original_stamp(spark, folder, table)

    monkeypatch.setattr(stored_lookups, "table_stamp", add_account_then_stamp)
    for _ in range(2):
        lookups = stored_lookups.ValidationLookups(spark, source.path, output)
    assert collect_sorted_tuples(lookups.roster.read(), "user_name") == [("late",)]


def test_person_sync_commit_conflict_loses_no_exported_rows(
    spark, generated, output, monkeypatch
):
    sync = partial(indexed_sync.person_sync_indexed, spark, generated.path, output)
    inject_before_first_call(monkeypatch, indexed_sync, "write_csv", sync)
    with pytest.raises(CommitConflict):
        sync(landed_before="2025-06-01")
    sync()
    _, rows = read_csv_output(f"{output}/template_csv/run_no=1")
    for run_dir in Path(output, "template_csv").glob("run_no=[2-9]"):
        rows += read_csv_output(run_dir)[1]
    expected = generated.sql(load_sql("person_import_template"))
    exported = {(row["User Name"], row["Site Access"]) for row in rows}
    assert (
        expected
        and not {(row["user_name"], row["site_access"]) for row in expected} - exported
    )
