"""Tests for person job outputs and the state persisted between runs. All people are fictional."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    Source,
    SimulatedCrash,
    stop,
    collect_sorted_tuples,
    read_csv_output,
    read_json_output,
    read_parquet_output,
)
from tests.awkward import ACTIVE, make_page
from trialsync.operators.paged_sync import read_watermarks
from trialsync.plans.persons import onboarding
from trialsync.plans.persons.history import person_feed_merge
from trialsync.plans.persons.onboarding import person_onboarding
from trialsync.plans.persons.oversight import site_investigator_gaps
from trialsync.plans.persons.polling import (
    person_sync_daily_polls,
    person_sync_lookback,
    person_sync_missed_changes,
)
from trialsync.plans.persons.template import (
    person_import_template,
    person_template_from_pages,
)
from trialsync.rules import FIRST_WATERMARK, TEMPLATE_HEADERS
from trialsync.storage.sync_state import SyncState
from trialsync.storage.versioned import AppendLog


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def iso_timestamp(day_offset):
    return f"{day(day_offset).isoformat(timespec='milliseconds')}Z"


def make_change(change_id, assignment_id, modified=0, landed=0, **fields):
    return {
        "change_id": change_id,
        "id": assignment_id,
        "email__clin": f"{assignment_id}@site.example",
        "person_type__c": "external",
        "team_role__v": "lead",
        "study__clin": "study",
        "site__clin": "site",
        "study_country__clin": "country",
        "previous_study_state__c": "active__c",
        "modified_date__v": iso_timestamp(modified),
        "landed_at": day(landed),
        **fields,
    }


@pytest.fixture
def trial(source):
    names = {
        "external": "Site Staff",
        "lead": "Principal Investigator",
        "country": "Freedonia",
    }
    source.add(
        "ref_names",
        [
            {"id": key, "ref_kind": "any", "name__v": name}
            for key, name in names.items()
        ],
    )
    source.add("ctms_studies", [{"id": "study", "name__v": "S-1"}])
    source.add("cdms_studies", [{"id": "twin", "name__v": "S-1 ", "status__v": ACTIVE}])
    site = {"name__v": "North", "status__v": ACTIVE}
    source.add(
        "sites",
        [
            {"id": "site", "source_system": "ctms", "study__v": "study", **site},
            {"id": "twin site", "source_system": "cdms", "study__v": "twin", **site},
        ],
    )
    return source


def test_person_sync_exports_changes_incrementally(spark, trial, output):
    trial.add("study_persons", [make_change(1, "a", 1), make_change(2, "b", 2)])
    person_import_template(spark, trial.path, output)
    assert person_import_template(spark, trial.path, output).isEmpty()
    header, records = read_csv_output(f"{output}/template_csv")
    assert header == TEMPLATE_HEADERS and len(records) == 2
    assert SyncState(spark, f"{output}/state").watermark() == iso_timestamp(2)

    superseded = [make_change(4, "b", 9), make_change(5, "b", 1)]
    trial.add("study_persons", [make_change(3, "a", 3), *superseded])
    options = {
        "role_map": {"Principal Investigator": "Lead"},
        "constants": {"language": "de"},
    }
    person_import_template(spark, trial.path, output, keep_country=True, **options)
    (record,) = read_csv_output(f"{output}/template_csv")[1]
    actual = [
        record[name]
        for name in ("Email", "Study Role", "Language", "Locale", "Country Access")
    ]
    assert actual == ["a@site.example", "Lead", "de", "en_GB", "Freedonia"]


def test_populates_person_template_from_api_pages(spark, source, output):
    record = {
        "email__clin": " a ",
        "site__clinr.name__v": "N, E",
        "modified_date__v": iso_timestamp(1),
    }
    source.add("api_pages", [make_page(1, 1, feed="person_changes", data=[record])])
    person_template_from_pages(spark, source.path, output)
    header, (row,) = read_csv_output(f"{output}/template_csv")
    assert header == TEMPLATE_HEADERS
    actual = [row[name] for name in ("User Name", "Site Access", "Status")]
    assert actual == [" a ", "N, E", "Active"]
    actual = collect_sorted_tuples(read_watermarks(spark, f"{output}/watermarks"))
    assert actual == [(1, "person_changes", iso_timestamp(1))]


def test_onboarding_writes_payloads_and_failures_before_committing_watermark(
    spark, trial, output, monkeypatch
):
    trial.add(
        "study_persons", [make_change(n, name, n) for n, name in enumerate("dcba")]
    )
    account = {
        "account_id": 1,
        "source_system": "cdms",
        "user_name__v": "b@site.example",
    }
    trial.add("user_accounts", [account])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(onboarding, "write_table", stop)
        person_onboarding(spark, trial.path, output, batch_size=2)

    result_df = person_onboarding(spark, trial.path, output, batch_size=2)
    assert collect_sorted_tuples(result_df, "id", "batch_no") == [
        ("a", 1),
        ("b", None),
        ("c", 1),
        ("d", 2),
    ]
    payloads = read_json_output(f"{output}/payloads")
    actual = sorted([user["Email"][0] for user in p["users"]] for p in payloads)
    assert actual == [["a", "c"], ["d"]]
    assert all(tuple(p["users"][0]) == TEMPLATE_HEADERS for p in payloads)
    actual = [
        (r["id"], r["code"]) for r in read_parquet_output(f"{output}/failing_rows")
    ]
    assert actual == [("b", "CDMS")]
    assert SyncState(spark, f"{output}/state").watermark() == iso_timestamp(3)


def build_out_of_order_feed():
    rng = random.Random(0)
    arrival_days = sorted(rng.randrange(40) for _ in range(150))
    delays = (-1, 0, 0, 1, 2, 7, 8, 9, 20)
    return [
        make_change(n, f"p{n % 9}", arrival - rng.choice(delays), arrival)
        for n, arrival in enumerate(arrival_days)
    ]


def simulate_daily_polling(changes, should_ingest):
    watermark, ingested = FIRST_WATERMARK, {}
    for poll_time in sorted({row["landed_at"] for row in changes}):
        pending_rows = [
            row
            for row in changes
            if row["landed_at"] <= poll_time and row["change_id"] not in ingested
        ]
        new_rows = [
            row
            for row in pending_rows
            if should_ingest(
                *map(datetime.fromisoformat, (row["modified_date__v"], watermark))
            )
        ]
        ingested |= {row["change_id"]: poll_time.date() for row in new_rows}
        watermark = max([watermark, *(row["modified_date__v"] for row in new_rows)])
    return ingested, watermark


def test_strict_polling_matches_simulated_ingested_and_missed_changes(
    spark, source, output
):
    changes = build_out_of_order_feed()
    source.add("study_persons", changes + changes[:20])
    ingested, watermark = simulate_daily_polling(
        changes, lambda modified, watermark: modified > watermark
    )
    for _ in range(2):
        person_sync_daily_polls(spark, source.path, output)
    written_rows = read_parquet_output(f"{output}/taken_changes")
    assert sorted(
        (row["change_id"], row["poll_date"]) for row in written_rows
    ) == sorted(ingested.items())
    assert SyncState(spark, f"{output}/state").watermark() == watermark
    missed_ids = {
        row.change_id
        for row in person_sync_missed_changes(spark, source.path).collect()
    }
    assert missed_ids == set(range(150)) - set(ingested)


def test_lookback_emits_changes_exactly_once_across_reruns_and_crashes(
    spark, source, output, monkeypatch
):
    changes = build_out_of_order_feed()
    source.add("study_persons", [row for row in changes if row["landed_at"] < day(20)])
    person_sync_lookback(spark, source.path, output)
    source.add("study_persons", changes)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SyncState, "store_watermark", stop)
        person_sync_lookback(spark, source.path, output)
    person_sync_lookback(spark, source.path, output)
    assert person_sync_lookback(spark, source.path, output).isEmpty()

    ingested, watermark = simulate_daily_polling(
        changes, lambda modified, watermark: modified >= watermark - timedelta(7)
    )
    written_df = AppendLog(spark, f"{output}/taken_changes").read()
    assert collect_sorted_tuples(written_df, "change_id", "poll_date") == sorted(
        ingested.items(), key=repr
    )
    assert SyncState(spark, f"{output}/state").watermark() == watermark


def test_zero_lookback_recovers_only_watermark_ties(spark, source):
    versions = [(5, 5), (5, 6), (4, 6), (7, 7)]
    source.add(
        "study_persons",
        [make_change(n, "a", *times) for n, times in enumerate(versions)],
    )
    ingested_df = person_sync_lookback(spark, source.path, lookback_days=0)
    assert collect_sorted_tuples(ingested_df, "change_id", "recovered") == [
        (0, False),
        (1, True),
        (3, False),
    ]


def test_merge_is_idempotent_and_order_independent(spark, tmp_path, output):
    newer = Source.empty(tmp_path / "newer")
    older = Source.empty(tmp_path / "older")
    newer.add("study_persons", [make_change(2, "a", landed=5, site__clin=None)])
    older.add("study_persons", [make_change(1, "a", modified=9, landed=3)] * 2)
    for batch in (newer, older, newer, older):
        merged_df = person_feed_merge(spark, batch.path, output)
    assert collect_sorted_tuples(
        merged_df, "change_id", "site__clin", "first_landed_at"
    ) == [(2, None, day(3))]


def test_site_coverage_counts_only_valid_date_ranges(spark, trial):
    date_ranges = [
        ("2023-05-01", "2024-01-10"),
        ("2024-01-11", "2024-01-31"),
        ("2024-01-15", "2024-01-16"),
        ("2024-02-30", None),
        ("2024-06-01", "2024-05-01"),
        ("2024-12-31", "soon"),
    ]
    dates = (
        {"start_date__clin": start, "end_date__clin": end} for start, end in date_ranges
    )
    trial.add(
        "study_persons",
        [make_change(n, str(n), **fields) for n, fields in enumerate(dates)],
    )
    gaps_df = site_investigator_gaps(spark, trial.path, year=2024)
    assert collect_sorted_tuples(gaps_df) == [
        ("site", date(2024, 2, 1), date(2024, 12, 30), 334)
    ]
