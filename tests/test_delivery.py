"""Tests for delivery using fake HTTP clients. All studies and users are synthetic."""

import csv
import io
import json
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest

from tests.awkward import (
    SESSION_EXPIRED_BODY,
    QUOTED_TEXT,
    T0,
    make_csv_file,
    make_pending_study,
)
from tests.support import collect_sorted_tuples
from trialsync.plans.creation import delivery, provisioning
from trialsync.plans.creation.delivery import Delivery, RateLimits, deliver_source
from trialsync.plans.creation.onboarding import study_onboarding
from trialsync.rules import TEMPLATE_HEADERS
from trialsync.sources.remote import Response
from trialsync.sources.tables import read_table

FAST_PACE = RateLimits(1000, connections=1, verify_after_seconds=0)
JOB_OPTIONS = dict(
    base_url="", session_file="", calls_per_second=1000, verify_after_seconds=0
)


def make_fake_cdms(**overrides):
    """Return a client factory that echoes requests unless they contain a key in `overrides`."""

    def call(path, body, headers):
        for substring, response in overrides.items():
            if substring in (body or path):
                return Response(*response)
        return Response(
            200, json.dumps({"study_masters": [{}], "echo": body or path, **headers})
        )

    return lambda *_: SimpleNamespace(call=call)


def study_list(file_id, *names):
    records = "".join(f"{name},,g\n" for name in names)
    return make_csv_file(
        file_id, "study_list", f"name__v,external_id__v,global_id__sys\n{records}"
    )


def make_import_row(row_id, upload_id, study, **cells):
    row = {"row_id": row_id, "upload_id": upload_id, "uploaded_at": T0, "study": study}
    return {**row, "user_name": f"user{row_id}", **cells}


@pytest.fixture
def run(spark, source, output):
    """Provide a job runner returning (call kind, study name or item number, outcome, attempts)."""

    def run_delivery(connect, rate_limits=FAST_PACE):
        job = Delivery(spark, output)
        report_df = deliver_source(
            spark, source.path, job, partial(job.send, connect, rate_limits)
        )
        rows = report_df.orderBy("source_id", "item_no", "call_kind").collect()
        return [
            (
                row.call_kind,
                row.study_master_name or row.item_no,
                row.outcome,
                row.attempts,
            )
            for row in rows
        ]

    return run_delivery


def read_delivered_imports(spark, output):
    responses_df = Delivery(spark, output).answers().orderBy("call_id")
    delivered = responses_df.filter(
        "call_kind = 'import' AND outcome = 'DELIVERED'"
    ).collect()
    return [json.loads(row.body) for row in delivered]


@pytest.mark.parametrize(
    "expiry",
    [(401, SESSION_EXPIRED_BODY), (401, "<html>"), (200, SESSION_EXPIRED_BODY)],
)
def test_expired_session_stops_run_and_next_run_resumes(source, run, expiry):
    source.add("csv_files", [study_list(1, "taken", "second", "third")])
    source.add("import_rows", [make_import_row(1, 9, "other")])
    assert [row[2:] for row in run(make_fake_cdms(taken=(409, ""), second=expiry))] == [
        *[("REFUSED", 1)] * 2,
        ("SESSION_EXPIRED", 1),
        *[("WAITING", 0)] * 4,
    ]
    assert [row[2:] for row in run(make_fake_cdms())] == [
        *[("REFUSED", 1)] * 2,
        ("DELIVERED", 2),
        *[("DELIVERED", 1)] * 4,
    ]


def test_study_creation_is_deduplicated_by_name_across_runs(source, run):
    source.add("cdms_studies", [{"id": "1", "name__v": "known"}])
    source.add("csv_files", [study_list(2, "new", "known", "new")])
    run(make_fake_cdms())
    source.add("csv_files", [study_list(1, "new")])
    assert run(make_fake_cdms()) == [
        ("create", "new", "SAME_NAME", 0),
        ("create", "new", "DELIVERED", 1),
        ("verify", "new", "DELIVERED", 1),
        ("create", "known", "REGISTERED", 0),
        ("create", "new", "SAME_NAME", 0),
    ]


def test_import_waits_for_study_creation(source, run):
    source.add("csv_files", [study_list(1, "busy")])
    source.add(
        "import_rows", [make_import_row(1, 8, " busy"), make_import_row(2, 9, "other")]
    )
    assert run(make_fake_cdms(busy=(429, ""))) == [
        ("create", "busy", "RETRY", 1),
        ("verify", "busy", "WAITING", 0),
        ("import", 1, "WAITING", 0),
        ("import", 2, "DELIVERED", 1),
    ]
    assert [row[2:] for row in run(make_fake_cdms())] == [
        ("DELIVERED", 2),
        *[("DELIVERED", 1)] * 3,
    ]


def test_late_row_is_sent_once_without_changing_earlier_calls(
    spark, source, output, run
):
    source.add("import_rows", [make_import_row(2, 9, "S"), make_import_row(3, 9, "S")])
    run(make_fake_cdms(user2=(None, None)))
    source.add("import_rows", [make_import_row(1, 9, "S")])
    run(make_fake_cdms())
    source.add("import_rows", [make_import_row(4, 9, "S")])
    assert [row[1::2] for row in run(make_fake_cdms())] == [(1, 1), (2, 2), (4, 1)]
    bodies = [
        json.loads(call["echo"]) for call in read_delivered_imports(spark, output)
    ]
    assert [[user["User Name"] for user in body["users"]] for body in bodies] == [
        ["user1"],
        ["user2", "user3"],
        ["user4"],
    ]


def test_short_waves_respect_rate_limit_and_send_studies_before_users(
    spark, source, output, run
):
    source.add("csv_files", [study_list(1, *"ABCD")])
    source.add("import_rows", [make_import_row(1, 9, "A")])
    run(
        make_fake_cdms(),
        RateLimits(
            calls_per_second=10, connections=2, verify_after_seconds=0, wave_seconds=0.3
        ),
    )
    calls = Delivery(spark, output).answers().orderBy("call_id").collect()
    assert [call.call_kind for call in calls] == ["create", "verify"] * 4 + ["import"]
    delays = [
        lookup.called_at - creation.called_at
        for creation, lookup in zip(calls[::2], calls[1::2])
    ]
    assert min(delays) > timedelta(seconds=0.19)


def test_delivered_calls_are_published_for_reconciliation(
    spark, source, output, monkeypatch
):
    source.add("csv_files", [study_list(1, "A & B")])
    monkeypatch.setattr(delivery, "HttpClient", make_fake_cdms())
    outcomes = collect_sorted_tuples(
        delivery.cdms_delivery(spark, source.path, output, **JOB_OPTIONS), "outcome"
    )
    assert outcomes == [("DELIVERED",)] * 2
    calls = collect_sorted_tuples(
        read_table(spark, output, "create_calls"), "file_id", "call_kind", "body"
    )
    assert [call[:2] for call in calls] == [(1, "create"), (1, "verify")]
    create_body, verify_path = (json.loads(body)["echo"] for *_, body in calls)
    assert json.loads(create_body)["study_master_name"] == "A & B"
    assert verify_path == "/study_masters?study_master_name=A+%26+B"


def test_provisioning_sends_upstream_job_outputs(
    spark, source, output, tmp_path, monkeypatch
):
    source.add("csv_files", [study_list(1, "listed", "lost", "refused", "busy")])
    source.add("ctms_studies", [make_pending_study("synced", "2025")])
    source.add(
        "site_list_rows", [{"line_id": 1, "list_kind": "study_sites", "name__v": "S"}]
    )
    rows = [(1, 7, "S"), (2, 8, "S"), (3, 8, "unknown"), (4, 9, "S")]
    source.add(
        "import_rows", [make_import_row(*row, company=QUOTED_TEXT) for row in rows]
    )
    study_onboarding(spark, source.path, f"{tmp_path}/onboarding")
    (tmp_path / "payloads.txt").write_text('{"users": [{"Study": "synced"}]}\n' * 2)
    overrides = {
        "lost": (200, "{}"),
        "refused": (422, ""),
        "busy": (503, ""),
        "user4": (422, ""),
    }
    monkeypatch.setattr(provisioning, "HttpClient", make_fake_cdms(**overrides))
    for _ in range(2):
        report_df = provisioning.cdms_provisioning(
            spark,
            source.path,
            output,
            request_folders=[f"{tmp_path}/onboarding/requests"],
            payload_folders=[f"{tmp_path}/payloads.txt"],
            imports_as_csv=True,
            **JOB_OPTIONS,
        )
    assert collect_sorted_tuples(
        report_df, "study_master_name", "upload_id", "outcome", "attempts"
    ) == [
        ("busy", None, "WAITING", 2),
        ("listed", None, "VERIFIED", 2),
        ("lost", None, "CREATED_NOT_FOUND", 2),
        ("refused", None, "REQUEST_FAILED", 2),
        ("synced", None, "VERIFIED", 2),
        (None, 7, "IMPORTED", 1),
        (None, 8, "INVALID", 0),
        (None, 9, "REFUSED", 1),
        (None, None, "IMPORTED", 1),
    ]
    bodies_by_type = {
        call["Content-Type"]: call["echo"]
        for call in read_delivered_imports(spark, output)
    }
    (record,) = csv.DictReader(io.StringIO(bodies_by_type["text/csv"], newline=""))
    assert tuple(record) == TEMPLATE_HEADERS
    assert (record["User Name"], record["Company"], record["Status"]) == (
        "user1",
        QUOTED_TEXT,
        "",
    )


def test_delivery_rejects_speculative_execution():
    with pytest.raises(RuntimeError, match="spark.speculation"):
        Delivery(SimpleNamespace(conf={"spark.speculation": "true"}), "unused")
