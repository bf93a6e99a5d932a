"""Tests for import ordering and rollout guarantees. Studies and users are synthetic."""

import csv
import io
import json
import random
import time
from types import SimpleNamespace

import pytest

from tests import brute_force
from tests.awkward import SESSION_EXPIRED_BODY, T0, make_pending_study
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    read_parquet_output,
)
from tests.test_delivery import JOB_OPTIONS, make_fake_cdms, make_import_row, study_list
from trialsync.operators import dependencies
from trialsync.operators.dependencies import assign_waves
from trialsync.operators.running import GroupOrder
from trialsync.plans.creation import rollout
from trialsync.plans.creation.delivery import Delivery
from trialsync.plans.creation.send_order import send_in_order
from trialsync.plans.creation.sending import RateLimits, classify_response
from trialsync.plans.templates.reconcile import user_import_reconcile
from trialsync.session import GROUP_ROWS_SETTING
from trialsync.sources.remote import NotSent, Response
from trialsync.sources.tables import read_table
from trialsync.specs import load_sql
from trialsync.storage.versioned import AppendLog


def make_pace(connections=4, calls_per_commit=1000):
    return RateLimits(10_000, connections, 0, calls_per_commit / 10_000)


def make_recording_cdms(journal, **faults):
    """Wrap ``make_fake_cdms`` to append accepted request bodies to a file in arrival order."""
    connect = make_fake_cdms(**faults)

    def call(path, body, headers):
        time.sleep(random.random() / 200)
        response = connect().call(path, body, headers)
        if body and "echo" in (response.body or ""):
            with open(journal, "a") as journal_file:
                journal_file.write(json.dumps(body) + "\n")
        return response

    journal.touch()
    return lambda *_: SimpleNamespace(call=call)


def read_journal(journal):
    return [json.loads(line) for line in journal.read_text().splitlines()]


def replay_access_journal(journal):
    """Rebuild the CDMS state: sites accumulate, while role and access come from the last import."""
    state = {}
    for user in (
        user
        for body in read_journal(journal)
        for user in json.loads(body).get("users", [])
    ):
        sites = state.get((user["User Name"], user["Study"]), [set()])[0] | {
            user["Site Access"]
        }
        state[user["User Name"], user["Study"]] = (
            sites,
            user["Study Role"],
            user["Study Access"],
        )
    return {
        key: (",".join(sorted(sites - {""})), *rest)
        for key, (sites, *rest) in state.items()
    }


def query_merged_access(source):
    return {
        (r["user_name"], r["study"]): (
            r["site_access"],
            r["study_role"],
            r["study_access"],
        )
        for r in source.sql(load_sql("user_access_append_merge"))
    }


@pytest.fixture
def journal(tmp_path):
    return tmp_path / "journal"


@pytest.fixture
def send(spark, source, output):
    def send_imports(connect, rate_limits, batch_size=500):
        imports_df = read_table(spark, source.path, "import_rows")
        return collect_dicts(
            send_in_order(
                imports_df, Delivery(spark, output), connect, rate_limits, batch_size
            )
        )

    return send_imports


@pytest.mark.parametrize(("connections", "calls_per_commit"), [(1, 4), (4, 1000)])
def test_latest_upload_determines_final_access(
    source, send, journal, connections, calls_per_commit
):
    access = ["Enabled"] * 7 + ["Disabled"]
    overrides = [
        dict(user_name="u", study_access=access[n], title=f"{n}") for n in range(8)
    ]
    rows = [make_import_row(n, n, "S", **overrides[n]) for n in range(8)]
    source.add("import_rows", rows)
    plan = send(make_recording_cdms(journal), make_pace(connections, calls_per_commit))
    assert sorted((row["upload_id"], row["wave"]) for row in plan) == [
        (n, n + 1) for n in range(8)
    ]
    assert [
        json.loads(body)["users"][0]["Title"] for body in read_journal(journal)
    ] == [*"01234567"]
    assert replay_access_journal(journal) == {("u", "S"): ("", "", "Disabled")}


@pytest.mark.parametrize(("connections", "calls_per_commit"), [(3, 12), (8, 1000)])
def test_retries_and_restarts_converge_to_merged_access(
    source, send, journal, connections, calls_per_commit
):
    rng = random.Random(connections)
    overrides = (
        dict(
            user_name=f"u{rng.randrange(40)}",
            study_role=f"role{n}.",
            site_access=f"s{n % 7}",
        )
        for n in range(90)
    )
    rows = [
        make_import_row(n - 5, n // 3, rng.choice("AB"), **fields)
        for n, fields in enumerate(overrides)
    ]
    source.add("import_rows", rows)
    faults = {
        "role3.": (503, ""),
        "role20.": (200, "<html>"),
        "role70.": (401, SESSION_EXPIRED_BODY),
    }
    for run_faults in (faults, {}):
        plan = send(
            make_recording_cdms(journal, **run_faults),
            make_pace(connections, calls_per_commit),
            2,
        )
        assert_same_rows(plan, brute_force.import_waves(source, 2))
    assert len(read_journal(journal)) == len(plan)
    assert replay_access_journal(journal) == query_merged_access(source)


def assign_waves_reference(key_accesses):
    waves, last_position = {}, {}
    for position, key in sorted(set(key_accesses)):
        waves[position] = max(
            waves.get(position, 1), waves.get(last_position.get(key), 0) + 1
        )
        last_position[key] = position
    return sorted((item for item in waves.items() if item[1] > 1), key=repr)


def test_waves_match_reference_across_blocks_with_hot_key(spark, configure):
    configure({GROUP_ROWS_SETTING: "60"})
    rng = random.Random(3)
    key_accesses = [
        (n // 2, rng.choice([0, *rng.choices(range(60), k=2)])) for n in range(600)
    ]
    waves_df = assign_waves(
        spark.createDataFrame(key_accesses, "position long, key long"), ["key"]
    )
    assert collect_sorted_tuples(
        waves_df, "position", "wave"
    ) == assign_waves_reference(key_accesses)


def test_long_dependency_chain_needs_few_materializations(
    spark, configure, monkeypatch
):
    configure({GROUP_ROWS_SETTING: "100"})
    calls, materialize = [], dependencies.materialize
    monkeypatch.setattr(
        dependencies, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    chain = [(n, n + offset) for n in range(3000) for offset in (0, 1)]
    waves_df = assign_waves(
        spark.createDataFrame(chain, "position long, key long"), ["key"]
    )
    assert (
        collect_sorted_tuples(waves_df, "position", "wave")
        == assign_waves_reference(chain)
        and len(calls) < 20
    )


# The malformed response bodies are synthetic.
@pytest.mark.parametrize(
    ("response", "outcome"),
    [
        (Response(200, "{}"), "DELIVERED"),
        (Response(200, "<html>"), "UNCONFIRMED"),
        (Response(200, SESSION_EXPIRED_BODY[:-5]), "UNCONFIRMED"),
        (Response(202, "{}"), "UNCONFIRMED"),
        (Response(200, '{"errors": []}'), "REFUSED"),
        (Response(None, None), "RETRY"),
        (NotSent(None, None), "NOT_SENT"),
    ],
)
def test_only_complete_response_confirms_delivery(response, outcome):
    assert classify_response(response) == outcome


@pytest.fixture
def roll_out(spark, source, output, journal, monkeypatch):
    """Provide a function that runs the rollout once and maps each item to its outcome."""
    site_rows = [
        {"line_id": n, "list_kind": "study_sites", "name__v": s}
        for n, s in enumerate("NK")
    ]
    source.add("site_list_rows", site_rows)

    def run_rollout(faults, **options):
        monkeypatch.setattr(
            rollout, "HttpClient", make_recording_cdms(journal, **faults)
        )
        report_df = rollout.cdms_rollout(
            spark, source.path, output, **JOB_OPTIONS, **options
        )
        return {row.item: row.outcome for row in report_df.collect()}

    return run_rollout


def test_held_upload_is_sent_after_verification_without_reverting_newer_imports(
    spark, source, output, journal, roll_out
):
    source.add("csv_files", [study_list(1, "N", "refused")])
    source.add("ctms_studies", [make_pending_study("N", "2025")])
    source.add(
        "import_rows",
        [
            make_import_row(1, 1, " N"),
            make_import_row(2, 1, "K", user_name="u", study_access="Enabled"),
            make_import_row(3, 2, "K", user_name="u", study_access="Disabled"),
            make_import_row(4, 3, "K"),
            make_import_row(5, 3, "unknown"),
            make_import_row(6, 4, "K"),
        ],
    )
    faults = {"name=N": (200, "<html>"), "refused": (422, ""), "user6": (503, "")}
    expected = {"refused": "Creation request failed", "2": "SENT", "4": "SENT"}
    assert roll_out(faults) == expected | {"N": "Created but not found", "1": "HELD"}
    assert roll_out({}) == expected | {"N": "VERIFIED", "1": "SENT"}
    assert (
        len(read_journal(journal)) == 3
        and replay_access_journal(journal)["u", "K"][2] == "Disabled"
    )
    failures_df = AppendLog(spark, f"{output}/failure_log").read()
    assert collect_sorted_tuples(failures_df, "study_master_name", "run_no") == [
        ("N", 1),
        ("refused", 1),
    ]
    assert collect_sorted_tuples(
        read_table(spark, output, "import_calls"), "upload_id", "http_status"
    ) == [
        (1, 200),
        (2, 200),
        (4, 503),
    ]


def test_expired_session_leaves_remaining_rollout_pending(source, journal, roll_out):
    source.add("ctms_studies", [make_pending_study("N", "2025")])
    source.add("import_rows", [make_import_row(1, 1, "N"), make_import_row(2, 2, "K")])
    first_outcomes = roll_out(
        {"name=N": (200, SESSION_EXPIRED_BODY)}, imports_as_csv=True
    )
    assert first_outcomes == {"N": "PENDING", "1": "HELD", "2": "PENDING"}
    assert roll_out({}, imports_as_csv=True) == {
        "N": "VERIFIED",
        "1": "SENT",
        "2": "SENT",
    }
    _creation_body, *csv_bodies = read_journal(journal)
    users = [
        row["User Name"]
        for body in csv_bodies
        for row in csv.DictReader(io.StringIO(body))
    ]
    assert sorted(users) == ["user1", "user2"]


def test_only_large_eligible_uploads_are_sampled_for_range_boundaries(
    source, journal, roll_out, configure, monkeypatch
):
    configure({GROUP_ROWS_SETTING: "8"})
    source.add("csv_files", [study_list(1, "N")])
    uploads = {1: "K" * 20, None: "K" * 20, 2: "KK", 3: "N" * 20, 4: "K" * 19 + "?"}
    upload_studies = [
        (upload_id, study)
        for upload_id, studies in uploads.items()
        for study in studies
    ]
    rows = [
        make_import_row(n, upload_id, study)
        for n, (upload_id, study) in enumerate(upload_studies)
    ]
    rows += [rows[0], rows[40]]
    source.add("import_rows", rows)
    sampled, build_order = [], GroupOrder.of

    def spy_build_order(df, group_cols, order_col):
        order = build_order(df, group_cols, order_col)
        if group_cols == ["upload_id"]:
            sampled.append(({row.upload_id for row in df.collect()}, len(order.cuts)))
        return order

    monkeypatch.setattr(GroupOrder, "of", spy_build_order)
    sent = dict.fromkeys(["1", None, "2"], "SENT")
    held = {"N": "Created but not found", "3": "HELD"}
    assert roll_out({"name=N": (200, "<html>")}) == sent | held
    batches = [json.loads(body)["users"] for body in read_journal(journal)[1:]]
    rows.sort(key=lambda row: row["row_id"])
    assert sorted([user["User Name"] for user in users] for users in batches) == sorted(
        [row["user_name"] for row in rows if row["upload_id"] == upload_id]
        for upload_id in (1, None, 2)
    )
    assert sampled == [({1, None}, 2)]


def test_reconcile_matches_each_row_to_its_result_in_latest_usable_response(
    spark, source, output
):
    success = {"responseStatus": "SUCCESS"}
    failure = {"errors": [{"type": "FIRST"}, {"type": "SECOND"}]}
    responses = [
        (1, 500, ""),
        (1, 200, json.dumps({"users": [failure, success]})),
        (1, 200, SESSION_EXPIRED_BODY),
        (2, 200, json.dumps({"users": [success]})),
        (3, 200, json.dumps({"errors": [], "users": [success, success]})),
        (5, 202, json.dumps({"users": ["no object"]})),
        (9, 200, "{}"),
    ]
    calls = [
        dict(
            call_id=n,
            upload_id=1,
            batch_no=batch_no,
            http_status=status,
            body=body,
            called_at=T0,
        )
        for n, (batch_no, status, body) in enumerate(responses)
    ]
    source.add("import_calls", calls * 2)
    source.add("import_rows", [make_import_row(n * 3, 1, " S ") for n in range(9)])
    for _ in range(2):
        outcomes_df = user_import_reconcile(spark, source.path, output, batch_size=2)
    assert [tuple(row[3:]) for row in outcomes_df.orderBy("row_id").collect()] == [
        (1, "REFUSED", "FIRST"),
        (1, "IMPORTED", None),
        *[(3, "UNCONFIRMED", None)] * 2,
        *[(4, "FAILED", None)] * 2,
        *[(None, "PENDING", None)] * 2,
        (5, "REFUSED", None),
    ]
    failures_df = AppendLog(spark, f"{output}/failure_log").read()
    assert sorted(collect_sorted_tuples(failures_df, "row_id", "run_no")) == [
        (0, 1),
        (12, 1),
        (15, 1),
        (24, 1),
    ]
    remaining = read_parquet_output(f"{output}/rows_to_import")
    assert len(remaining) == 8 and {(r["study"], r["title"]) for r in remaining} == {
        (" S ", None)
    }
