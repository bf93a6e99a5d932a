"""Tests for the outputs of the study creation jobs."""

import pytest

from tests.awkward import SESSION_EXPIRED_BODY, T0, make_csv_file, make_pending_study
from tests.support import collect_sorted_tuples, read_json_output, read_parquet_output
from trialsync.plans.creation.onboarding import study_onboarding
from trialsync.plans.creation.reconcile import (
    study_create_reconcile,
    study_create_resume,
)
from trialsync.plans.creation.requests import study_create_requests
from trialsync.storage.versioned import AppendLog

STUDY_LIST_CSV = "name__v,external_id__v,global_id__sys\nA, 007 ,g\nB,NA,g\nC,1,\n"


def make_create_call(call_id, study_name, http_status, body="{}"):
    call = {"call_id": call_id, "file_id": 1, "call_kind": "create", "called_at": T0}
    return call | {
        "study_master_name": study_name,
        "http_status": http_status,
        "body": body,
    }


def read_failure_log(spark, output):
    return collect_sorted_tuples(
        AppendLog(spark, f"{output}/failure_log").read(),
        "run_no",
        "study_master_name",
        "reason",
    )


@pytest.fixture
def lists(source):
    contents = [STUDY_LIST_CSV, None, "name__v,status__v\nD,x", '"name__v']
    source.add(
        "csv_files",
        [
            make_csv_file(n, "study_list", content)
            for n, content in enumerate(contents, start=1)
        ],
    )
    return source


def test_writes_requests_rejects_and_skipped_files(spark, lists, output):
    study_create_requests(spark, lists.path, output, organization="Acme")
    assert read_json_output(f"{output}/requests") == [
        {"study_master_name": "A", "organization_name": "Acme", "external_id": "007"},
        {"study_master_name": "B", "organization_name": "Acme", "external_id": ""},
    ]
    assert read_failure_log(spark, output) == [(1, "C", "Missing name or external_id")]
    assert {
        row["file_id"]: row["problem"]
        for row in read_parquet_output(f"{output}/skipped_files")
    } == {
        2: "MISSING",
        3: "MISSING_COLUMNS: external_id__v,global_id__sys",
        4: "OPEN_QUOTE",
    }


def test_strict_mode_requires_status_column(spark, lists):
    assert study_create_requests(spark, lists.path, strict=True).isEmpty()


def test_failure_log_retains_history_without_duplicates(spark, lists, output):
    lists.add("create_calls", [make_create_call(1, "A", 500)])
    for _ in range(2):
        study_create_reconcile(spark, lists.path, output)
    lists.add(
        "create_calls",
        [
            make_create_call(2, "A", 200),
            make_create_call(3, "B", 401, SESSION_EXPIRED_BODY),
        ],
    )
    study_create_reconcile(spark, lists.path, output)
    assert read_failure_log(spark, output) == [
        (1, "A", "Creation request failed"),
        (1, "C", "Missing name or external_id"),
        (3, "A", "Created but not found"),
    ]


def test_resume_removes_submitted_studies_from_pending_requests(spark, lists, output):
    def resume_and_get_pending_names():
        study_create_resume(spark, lists.path, output)
        return sorted(
            body["study_master_name"]
            for body in read_json_output(f"{output}/waiting_requests")
        )

    assert resume_and_get_pending_names() == ["A", "B"]
    lists.add(
        "create_calls",
        [
            make_create_call(1, "A", 200),
            make_create_call(2, "B", 401, SESSION_EXPIRED_BODY),
        ],
    )
    assert resume_and_get_pending_names() == ["B"]
    assert not AppendLog(spark, f"{output}/failure_log").committed()


def test_onboarding_requests_each_new_name_once(spark, source, output):
    names_by_id = {"1": "New ", "2": "New", "3": "Known", "4": None}
    source.add(
        "ctms_studies",
        [
            make_pending_study(study_id, "2025", name__v=names_by_id[study_id])
            for study_id in names_by_id
        ],
    )
    source.add("cdms_studies", [{"id": "x", "name__v": "Known"}])
    for _ in range(2):
        study_onboarding(spark, source.path, output, organization="Acme")
    assert read_json_output(f"{output}/requests") == [
        {"study_master_name": "New", "organization_name": "Acme", "external_id": ""}
    ]
    skip_reasons = {
        row["id"]: row["decision"]
        for row in read_parquet_output(f"{output}/not_requested")
    }
    assert skip_reasons == {"2": "SAME_NAME", "3": "REGISTERED", "4": "REJECT"}


def test_onboarding_deduplicates_requests_by_name_across_runs(spark, source, output):
    source.add("ctms_studies", [make_pending_study("2", "2024", name__v="New")])
    study_onboarding(spark, source.path, output)
    source.add("ctms_studies", [make_pending_study("1", "2025", name__v="New")])
    second_run_df = study_onboarding(spark, source.path, output)
    assert collect_sorted_tuples(second_run_df, "id", "decision") == [
        ("1", "REQUESTED_BEFORE")
    ]
    assert len(read_json_output(f"{output}/requests")) == 1
