"""Business rule tests for reports and streams, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.awkward import (
    ACTIVE,
    SESSION_EXPIRED_BODY,
    T0,
    make_page,
    make_pending_study,
)
from trialsync.catalog import JOBS

RUNNING = "active_state__v"
ENDED = "inactive_state__v"
INVESTIGATOR = "CDMS Principal Investigator"
COORDINATOR = "CDMS Clinical Research Coordinator"
STUDY_FOUND_BODY = '{"study_masters": [{}, {}]}'


@pytest.fixture
def expect(spark, source):
    """Assert that a job returns exactly the expected rows for the given columns, in any order."""

    def assert_job_output(job_name, columns, *expected_rows):
        actual_rows = (
            JOBS[job_name](spark, source.path).select(*columns.split()).collect()
        )
        assert sorted(map(tuple, actual_rows), key=repr) == sorted(
            expected_rows, key=repr
        )

    return assert_job_output


def table(columns, *rows, **constants):
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def timestamp_at_second(offset):
    return datetime(2025, 3, 1, 8) + timedelta(seconds=offset)


def add_log(source, *runs, connector_id=1, first=0):
    """Add sync log lines one second apart, starting run n at line ``first + 10 * n``."""
    for run_index, messages in enumerate(runs):
        lines = [
            (line_id, f"{timestamp_at_second(line_id)},000 [INFO] {message}")
            for line_id, message in enumerate(
                ["Sync started.", *messages], first + 10 * run_index
            )
        ]
        source.add(
            "sync_log", table("line_id log_line", *lines, connector_id=connector_id)
        )


def test_sync_run_audit(source, expect):
    saved_messages = ["Saved 2 studies to a.csv", "Saved 13 studies to a.csv"]
    add_log(
        source,
        [
            *saved_messages,
            "Watermark stored: A",
            "Watermark stored: B",
            "Sync completed.",
        ],
        [
            "State store unavailable: x",
            saved_messages[1],
            "State store write failed: x",
            "Sync completed.",
        ],
        ["Nothing retrieved."],
        ["sync completed."],
        ["Session expired.", "Nothing retrieved."],
        ["API error 500", "Sync completed."],
    )
    ignored_lines = [
        (-1, f"{timestamp_at_second(0)},000 [INFO] Sync completed."),
        (32, "2025-02-30 08:00:00,000 [INFO] Sync completed."),
        (33, f"{timestamp_at_second(33)},000 [DEBUG] Sync completed."),
        (34, None),
    ]
    source.add("sync_log", table("line_id log_line", *ignored_lines, connector_id=1))
    add_log(source, ["Network error: x"], connector_id=2, first=25)
    expect(
        "sync_run_audit",
        "start_line_id started_at duration_ms rows_saved watermark store_failures status",
        (0, timestamp_at_second(0), 5000, 13, "B", 0, "COMPLETED"),
        (10, timestamp_at_second(10), 4000, 13, None, 2, "COMPLETED"),
        (20, timestamp_at_second(20), 1000, 0, None, 0, "EMPTY"),
        (25, timestamp_at_second(25), 1000, 0, None, 0, "FAILED"),
        (30, timestamp_at_second(30), 1000, 0, None, 0, "UNFINISHED"),
        (40, timestamp_at_second(40), 2000, 0, None, 0, "FAILED"),
        (50, timestamp_at_second(50), 2000, 0, None, 0, "PARTIAL"),
    )


def test_state_store_outages(source, expect):
    outage_run = ["State store unavailable: x", "Saved 13 studies to a.csv"]
    add_log(source, outage_run, outage_run, [], outage_run)
    add_log(source, [], connector_id=2, first=5)
    expect(
        "state_store_outages",
        "start_line_id connector_id started_at run_count rows_saved recovered_at",
        (0, 1, timestamp_at_second(0), 2, 26, timestamp_at_second(20)),
        (30, 1, timestamp_at_second(30), 1, 13, None),
    )


def test_watermark_anomalies(source, expect):
    partial_run = ["API error 500", "Sync completed."]
    commits = [f"Watermark stored: {year}" for year in (1999, 2025, 2024, 2026)]
    runs = [
        commits[:1],
        [commits[1], *partial_run],
        [commits[1], *partial_run],
        [],
        commits[2:3],
        commits[3:],
    ]
    add_log(source, *runs)
    expect(
        "watermark_anomalies",
        "start_line_id previous_watermark watermark finding",
        (0, "2000-01-01T00:00:00.000Z", "1999", "MOVED_BACK"),
        (10, "1999", "2025", "ADVANCED_ON_PARTIAL"),
        (40, "2025", "2024", "MOVED_BACK"),
    )


def test_organization_portfolio(source, expect):
    studies = [
        make_pending_study(
            "1", None, ["Acme", " Acme\xa0", None, " "], status__v=ACTIVE
        ),
        make_pending_study(
            "2", None, ["Acme", "acme", "TESHMARIND Ltd"], status__v="Active__v"
        ),
        make_pending_study("3", None, None),
    ]
    source.add("ctms_studies", studies)
    expect(
        "organization_portfolio",
        "organization study_count active_study_count sole_partner_count is_irt_partner",
        ("Acme", 2, 1, 1, False),
        ("acme", 1, 0, 0, False),
        ("TESHMARIND Ltd", 1, 0, 0, True),
    )


def test_stream_study_sync(source, expect):
    ineligible_values = {
        "external_id__v": "",
        "connect_to_vault_cdms__v": None,
        "state__v": ENDED,
        "milestone_master_set__v": "other",
    }
    source.add(
        "ctms_studies",
        [make_pending_study(k, None, **{k: v}) for k, v in ineligible_values.items()],
    )
    studies = [
        ("1", None, ["Teshmarind"]),
        ("2", "1999", ["Acme"]),
        ("3", "2025", ["Acme", None]),
    ]
    source.add("ctms_studies", [make_pending_study(*study) for study in studies])
    expect(
        "stream_study_sync",
        "id global_id__sys modified_date__v study_class",
        ("1", "G-1", None, "IRT study"),
        ("2", "G-2", "1999", "Non IRT study"),
        ("3", "G-3", "2025", ""),
    )


def add_calls(source, *calls):
    """Add each call to ``create_calls`` twice to exercise deduplication."""
    columns = "call_id call_kind study_master_name http_status body called_at"
    rows = [
        (n, *call[:-1], timestamp_at_second(call[-1])) for n, call in enumerate(calls)
    ]
    source.add("create_calls", table(columns, *rows, *rows, file_id=1))


def test_registry_lookup_results(source, expect):
    responses = [
        (200, STUDY_FOUND_BODY),
        (200, SESSION_EXPIRED_BODY),
        (None, None),
        (401, SESSION_EXPIRED_BODY),
        (401, STUDY_FOUND_BODY),
        (200, "{"),
    ]
    lookups = [
        ("verify", name, *response, 0) for name, response in zip("ABCDEF", responses)
    ]
    add_calls(source, *lookups, ("create", "A", 200, STUDY_FOUND_BODY, 0))
    source.add("cdms_studies", table("id name__v", ("1", "A "), ("2", "B"), ("3", "B")))
    expect(
        "registry_lookup_results",
        "call_id lookup_error match_count found in_registry",
        (0, None, 2, True, False),
        (1, None, 0, False, True),
        (2, "NETWORK_ERROR", 0, False, False),
        (3, "SESSION_EXPIRED", 0, False, False),
        (4, "HTTP 401", 0, False, False),
        (5, "BAD_BODY", 0, False, False),
    )


def test_study_provisioning_status(source, expect):
    names = {"1": " A", "2": "B", "3": "C", "4": "D", "5": "D", "6": None}
    source.add(
        "ctms_studies", [make_pending_study(n, None, name__v=names[n]) for n in names]
    )
    source.add(
        "ctms_studies", [make_pending_study("7", None, name__v="A", global_id__sys=" ")]
    )
    source.add("cdms_studies", table("id name__v", ("1", "A"), ("2", "B ")))
    attempts = [
        ("C", 500, "", 9),
        ("C", 200, "", 1),
        ("D", 200, "", 2),
        ("D", None, None, 3),
    ]
    add_calls(
        source,
        *(("create", *call) for call in attempts),
        ("verify", "B", 200, STUDY_FOUND_BODY, 4),
    )
    expect(
        "study_provisioning_status",
        "id study create_attempts last_attempt_at stage",
        ("1", "A", 0, None, "REGISTERED"),
        ("2", "B", 0, None, "NOT_SENT"),
        ("3", "C", 2, timestamp_at_second(9), "CREATED_NOT_FOUND"),
        ("4", "D", 2, timestamp_at_second(3), "REQUEST_FAILED"),
        ("5", "D", 2, timestamp_at_second(3), "REQUEST_FAILED"),
        ("6", "", 0, None, "INVALID"),
        ("7", "A", 0, None, "INVALID"),
    )


def test_stream_create_verify_match(source, expect):
    add_calls(
        source,
        *[("create", "A", 500, "", 0), ("create", "A", 200, "", 30)],
        *[("verify", "A", 200, STUDY_FOUND_BODY, 60), ("verify", "A", 200, "{}", 40)],
        *[("create", "B", 200, "", 1), ("verify", "B", 200, STUDY_FOUND_BODY, 0)],
        ("verify", "B", 200, STUDY_FOUND_BODY, 62),
        *[("create", "C", 200, "", 0), ("verify", "C", 401, SESSION_EXPIRED_BODY, 0)],
        *[
            ("create", "D", 200, "", 0),
            ("create", "D", 409, "", 0),
            ("verify", "D", 200, "{}", 5),
        ],
    )
    expect(
        "stream_create_verify_match",
        "call_id verify_call_id outcome",
        (0, 2, "VERIFIED"),
        (1, 2, "VERIFIED"),
        (4, None, "UNCONFIRMED"),
        (7, 8, "SESSION_EXPIRED"),
        (9, 11, "Created but not found"),
        (10, 11, "Creation request failed"),
    )


def add_changes(source, *changes):
    """Add reference data, then land the assignment changes (given oldest first) twice in reverse."""
    roles = [
        ("nurse", "Study Nurse"),
        ("pi", "Subinvestigator"),
        ("padded", "Study Nurse "),
    ]
    other_refs = [("external", "External"), ("internal", "Internal"), ("de", "Germany")]
    source.add("ref_names", table("id name__v", *roles, ref_kind="team_role"))
    source.add("ref_names", table("id name__v", *other_refs, ref_kind="person_type"))
    source.add(
        "ctms_studies",
        table("id name__v", ("S", " One"), ("T", "Two"), status__v=ACTIVE),
    )
    sites = [("a", "S", "North"), ("b", "S", " East, 2"), ("c", "T", "South")]
    source.add("sites", table("id study__v name__v", *sites, source_system="ctms"))
    defaults = {
        "email__clin": "Ann@site.example",
        "person_type__c": "external",
        "team_role__v": "nurse",
        "study_country__clin": "de",
        "study__clin": "S",
        "site__clin": "a",
        "state__v": RUNNING,
        "previous_study_state__c": "active__c",
        "landed_at": T0,
    }
    rows = [
        defaults | {"change_id": n, "id": key, "modified_date__v": f"202{n}"} | fields
        for n, (key, fields) in enumerate(changes)
    ]
    source.add("study_persons", rows[::-1] * 2)


STAFF_CHANGES = [
    ("1", {"site__clin": "nowhere", "modified_date__v": None}),
    ("1", {"start_date__clin": "soon"}),
    ("2", {"team_role__v": "pi", "email__clin": None}),
    ("2", {"person_type__c": "internal"}),
    ("3", {"team_role__v": "padded"}),
    ("4", {"person_type__c": None}),
    ("5", {"previous_study_state__c": "closed__c"}),
]


def test_person_extract(source, expect):
    add_changes(
        source, *STAFF_CHANGES, ("6", {"modified_date__v": "2000-01-01T00:00:00.000Z"})
    )
    expect(
        "person_extract",
        "id person_type__cr_name__v team_role__vr_name__v study__clinr_name__v "
        "study__clinr_status__v study_country__clinr_name__v site__clinr_name__v start_date__clin",
        ("1", "External", "Study Nurse", " One", ACTIVE, "Germany", "North", "soon"),
    )


def test_stream_person_template(source, expect):
    add_changes(source, *STAFF_CHANGES)
    expect(
        "stream_person_template",
        "change_id user_name activation_date study site_access study_role",
        (0, "Ann@site.example", "", " One", "", COORDINATOR),
        (1, "Ann@site.example", "soon", " One", "North", COORDINATOR),
        (2, "", "", " One", "North", INVESTIGATOR),
    )


def test_stream_study_staffing(source, expect):
    changes = [
        ("1", {"study__clin": "left"}),
        ("1", {}),
        ("2", {}),
        ("3", {"site__clin": None}),
    ]
    add_changes(source, *changes, ("4", {"state__v": ENDED, "site__clin": "b"}))
    expect(
        "stream_study_staffing",
        "study__clin assignment_count active_assignments staffed_sites",
        ("S", 4, 3, 1),
    )


def test_person_site_access_rollup(source, expect):
    add_changes(
        source,
        *[("1", {}), ("2", {"email__clin": " ANN@site.example"})],
        ("3", {"site__clin": "b", "team_role__v": "pi"}),
        *[("4", {"study__clin": "T", "site__clin": None}), ("5", {"email__clin": " "})],
    )
    expect(
        "person_site_access_rollup",
        "user_name study assignment_count site_count site_access study_role unsafe_site_name",
        ("ann@site.example", "One", 3, 2, "East, 2,North", None, True),
        ("ann@site.example", "Two", 1, 0, "", COORDINATOR, False),
    )


def test_person_assignment_history(source, expect):
    undated = {"site__clin": None, "modified_date__v": None}
    versions = [{}, {"study__clin": "T"}, undated, {"site__clin": None}, {}]
    add_changes(source, *(("1", fields) for fields in versions))
    expect(
        "person_assignment_history",
        "period_no site__clin valid_from valid_to versions is_current",
        (1, "a", "2020", None, 2, False),
        (2, None, None, "2024", 2, False),
        (3, "a", "2024", None, 1, True),
    )


def test_access_revocation_candidates(source, expect):
    add_changes(
        source,
        *[
            ("1", {}),
            ("1", {"state__v": ENDED}),
            ("2", {"end_date__clin": "2025-12-31"}),
        ],
        ("3", {"study__clin": "T", "state__v": ENDED}),
        ("4", {"study__clin": "T", "end_date__clin": "2026-01-01"}),
        ("5", {"study__clin": "U", "end_date__clin": "2025-02-30"}),
        ("6", {"study__clin": "V", "state__v": ENDED}),
        ("7", {"email__clin": "bo@site.example", "state__v": ENDED}),
    )
    accounts = [(1, "cdms", " ANN@site.example"), (2, "cdms", "ann@site.example")]
    columns = "account_id source_system user_name__v"
    source.add(
        "user_accounts", table(columns, *accounts, (3, "ctms", "bo@site.example"))
    )
    expect(
        "access_revocation_candidates",
        "user_name study__clin assignment_count last_end_date",
        ("ann@site.example", "S", 2, date(2025, 12, 31)),
        ("ann@site.example", "V", 1, None),
    )


def test_person_reference_check(source, expect):
    add_changes(
        source,
        *[("1", {"site__clin": None}), ("1", {"team_role__v": "de"})],
        ("2", {"site__clin": "c", "person_type__c": "External"}),
        ("3", {"site__clin": "c", "study__clin": None}),
    )
    expect(
        "person_reference_check",
        "id field_name field_value problem",
        ("2", "site__clin", "c", "OTHER_STUDY"),
        ("2", "person_type__c", "External", "UNKNOWN"),
        ("3", "study__clin", None, "NULL"),
    )


def test_role_mapping_coverage(source, expect):
    add_changes(
        source,
        *[("1", {"team_role__v": "pi"}), ("1", {}), ("3", {"team_role__v": "padded"})],
        ("2", {"email__clin": "ann@site.example ", "study__clin": "T"}),
        ("4", {"team_role__v": "nowhere", "email__clin": " ", "study__clin": None}),
    )
    expect(
        "role_mapping_coverage",
        "team_role study_role assignment_count person_count study_count assignment_share",
        ("Study Nurse", COORDINATOR, 2, 1, 2, 0.5),
        ("Study Nurse ", "", 1, 1, 1, 0.25),
        ("", "", 1, 0, 0, 0.25),
    )


def add_grants(source):
    rows = [
        (1, 1, "Ann", "S", "b, A,A", "nurse"),
        (2, 1, " ann", "S ", "A,B", "pi"),
        (3, 2, "Ann", "S", "C,A", None),
        (4, 1, "Bo", "S", None, "pi"),
        (5, 1, "Bo", "S", " , ", " pi"),
        *[(6, 1, " ", "S", "A", "pi"), (7, 1, None, "S", "A", "pi")],
    ]
    columns = "row_id upload_id user_name study site_access study_role"
    source.add(
        "import_rows", table(columns, *rows, uploaded_at=T0, country_access="FR ,DE")
    )


def test_template_duplicate_grants(source, expect):
    add_grants(source)
    expect(
        "template_duplicate_grants",
        "upload_id user_name study site row_count first_row_id last_row_id role_conflict",
        (1, "ann", "S", "A", 2, 1, 2, True),
        (1, "bo", "S", "", 2, 4, 5, False),
    )


def test_user_access_append_merge(source, expect):
    add_grants(source)
    expect(
        "user_access_append_merge",
        "user_name study site_access country_access study_role last_row_id",
        ("Ann", "S", "A,C,b", "DE,FR", "", 3),
        ("ann", "S", "A,B", "DE,FR", "pi", 2),
        ("Bo", "S", "", "DE,FR", " pi", 5),
    )


def test_active_study_lists(source, expect):
    studies = [("1", " a\n", ACTIVE), ("2", " a\n", ACTIVE), ("3", "b", "Active__v")]
    source.add(
        "ctms_studies", table("id name__v status__v", *studies, ("4", "c", None))
    )
    source.add("cdms_studies", table("id name__v status__v", ("1", None, ACTIVE)))
    expect(
        "active_study_lists",
        "source_system name__v",
        *[("ctms", " a\n")] * 2,
        ("cdms", ""),
    )


def test_active_site_lists(source, expect):
    sites = [
        ("1", "ctms", 'é, "x"'),
        ("2", "cdms", None),
        ("3", "cdms", ""),
        ("4", "other", "y"),
    ]
    source.add("sites", table("id source_system name__v", *sites, status__v=ACTIVE))
    source.add("sites", table("id source_system name__v", ("5", "ctms", "z")))
    expect(
        "active_site_lists",
        "source_system name__v",
        ("ctms", 'é, "x"'),
        *[("cdms", "")] * 2,
    )


def test_site_list_reconcile(source, expect):
    source.add(
        "ctms_studies", table("id name__v", ("1", "S "), ("2", "T"), status__v=ACTIVE)
    )
    source.add(
        "cdms_studies",
        table("id name__v status__v", ("2", "S", ACTIVE), ("1", "T", None)),
    )
    active_sites = [("ctms", "1", name) for name in ("both ", "closed", "closed", " ")]
    active_sites += [
        ("cdms", "2", "both"),
        ("cdms", "2", "Both"),
        ("ctms", "2", "of T"),
    ]
    source.add(
        "sites",
        table("source_system study__v name__v", *active_sites, status__v=ACTIVE),
    )
    source.add(
        "sites", table("source_system study__v name__v", ("cdms", "2", "closed"))
    )
    expect(
        "site_list_reconcile",
        "study site active_in other_side",
        ("S", "closed", "ctms", "INACTIVE"),
        ("S", "Both", "cdms", "ABSENT"),
    )


def test_user_roster_presence(source, expect):
    accounts = [
        ("cdms", "ann ", "A@x"),
        ("cdms", "ann", " a@x"),
        ("ctms", "ann", "b@x"),
    ]
    accounts += [("ctms", "Ann", " "), ("cdms", None, None), ("other", "bo", "c@x")]
    source.add(
        "user_accounts", table("source_system user_name__v user_email__v", *accounts)
    )
    expect(
        "user_roster_presence",
        "user_name cdms_accounts ctms_accounts presence distinct_emails",
        ("ann", 2, 1, "BOTH", 2),
        ("Ann", 0, 1, "CTMS", 0),
        ("", 1, 0, "CDMS", 0),
    )


def test_list_snapshot_diff(source, expect):
    def make_snapshot(extract_id, *names, **fields):
        data = [{"user_name__v": name, "name__v": str(extract_id)} for name in names]
        return make_page(
            extract_id, extract_id, feed="cdms_user_list", data=data, **fields
        )

    incomplete = make_snapshot(2, link="/lost")
    other_connector = make_snapshot(3, "x", connector_id=2)
    source.add(
        "api_pages",
        [
            make_snapshot(1, *"ab"),
            incomplete,
            other_connector,
            make_snapshot(4, " a", "B", None, ""),
        ],
    )
    expect(
        "list_snapshot_diff",
        "connector_id extract_id entry_name previous_extract_id change_kind",
        (1, 4, "B", 1, "ADDED"),
        (1, 4, "b", 1, "REMOVED"),
    )


def add_pages(source):
    pages = [
        make_page(
            1,
            1,
            link="/lost",
            data=[{"a.b": 1.5, "n": None}, {"a.b": "1"}, 7],
            users=[{"u": 1}],
        ),
        make_page(2, 2, users=[{"a.b": []}, {}], fetched_at=timestamp_at_second(0)),
        make_page(3, 3, body='{"errors": [], "data": [{"e": 1}]}'),
        make_page(4, 4, body=SESSION_EXPIRED_BODY, http_status=401, feed="other"),
    ]
    source.add("api_pages", pages)


def test_feed_schema_drift(source, expect):
    add_pages(source)
    expect(
        "feed_schema_drift",
        "feed field_name present_records null_records absent_records json_types first_seen",
        (
            "study_changes",
            "a.b",
            3,
            0,
            1,
            "array,number,string",
            timestamp_at_second(0),
        ),
        ("study_changes", "n", 1, 1, 3, "", T0),
    )


def test_stream_page_health(source, expect):
    add_pages(source)
    expect(
        "stream_page_health",
        "feed fetch_date page_count failed_pages expired_pages record_count",
        ("study_changes", T0.date(), 2, 1, 0, 3),
        ("study_changes", date(2025, 3, 1), 1, 0, 0, 2),
        ("other", T0.date(), 1, 1, 1, 0),
    )
