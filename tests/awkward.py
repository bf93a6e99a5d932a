"""Small edge-case tables. All names, addresses and malformed texts are synthetic test data.

The smallest generated tables are skewed so that one hot key holds a third of the rows, and nulls
are injected at random into nullable columns. Hand-written edge cases are then appended.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count, cycle, product

# Falls in the daylight saving time gap in New York.
T0 = datetime(2025, 3, 9, 2, 30)
ACTIVE = "active__v"

NON_NULLABLE_COLUMNS = {
    "study_persons": {"change_id", "id", "landed_at"},
    "ctms_studies": {"id"},
    "cdms_studies": {"id"},
    "sites": {"id", "source_system"},
    "ref_names": {"id", "ref_kind", "name__v"},
    "user_accounts": {"account_id", "source_system"},
    "site_list_rows": {"line_id", "list_kind"},
    "import_rows": {"row_id", "upload_id", "uploaded_at"},
    "csv_files": {"file_id", "file_kind", "file_name", "uploaded_at"},
    "create_calls": {
        "call_id",
        "call_kind",
        "called_at",
        "file_id",
        "study_master_name",
    },
    "api_pages": {
        "connector_id",
        "extract_id",
        "feed",
        "fetched_at",
        "page_id",
        "page_path",
    },
    "sync_log": {"connector_id", "line_id"},
    "import_calls": {"batch_no", "call_id", "called_at", "upload_id"},
}

SKEWED_KEY_COLUMNS = {
    "study_persons": ("id", "study__clin", "site__clin", "email__clin"),
    "sites": ("study__v",),
    "user_accounts": ("user_email__v",),
    "sync_log": ("connector_id",),
}

SESSION_EXPIRED_BODY = json.dumps(
    {"errors": [{"type": "OTHER"}, {"type": "INVALID_SESSION_ID"}]}
)

LITERAL_CELLS = [
    "{'data': [{'name__v': 'A'}, {'name__v': ' B '}, {'name__v': 'A'}, {'name__v': ' '}]}",
    """{'data': [{'name__v': "O'Hara"}, {'name__v': 'say "hi"'}, {'name__v': 'x, y'}]}""",
    """{'data': [{'name__v': "{'name__v': 'inner'}"}, {'name__v': 'A'}]}""",
    r"{'data': ({'name__v': '\xa0A'}, {'name__v': 'tab\tbed'}, {'name__v': 'back\\slash'},)}",
    '{"ok": True, "none": None, "data": [{}, {"id": 1}, {"name__v": "A"}]}',
    "{'responseDetails': {'size': 007}, 'data': [{'name__v': 'A'}]}",
    "{'data': [{'name__v': 'A'}, {'name__v': None}, {'name__v': 'B'}]}",
    "{'data': [{'name__v': 'A'}, 'B']}",
    "{'data': [{'name__v': 5}]}",
    "{'data': [{'name__v': 'A'}], 'data': [{'name__v': 'B'}]}",
    "{'data': [{'name__v': 'line\nbreak'}]}",
    "{'data': [{'name__v': 'A'}",
    "{'data': {'name__v': 'A'}}",
    "{'data': None}",
    "[{'name__v': 'A'}]",
    "{'data': [{'name__v': str(1)}]}",
    "{[]: 1}",
    "[" * 5000,
    "see the tracker",
    "",
    None,
    repr({"data": [{"name__v": f"S{n}"} for n in range(3000)]}),
]

LISTED_STUDIES = [f"K{n}" for n in range(1, len(LITERAL_CELLS) + 1)]
LONG_NAME = "A very long study name, of far more than thirty-two characters"
QUOTED_TEXT = 'a "b",\r\n\\ c\r'
TIMES = [
    "2025-03-09T02:30:00.000Z",
    "2000-01-01T00:00:00.000Z",
    "2025-02-30T00:00:00.000Z",
    "",
]

CSV_BODIES = [
    "\n{0},K1,A\n",
    '\r\n\r\n"{0}","K1","A, B"\r\n\r\n"two\r\nlines","K1",""\r\n',
    '\n"say ""hi""",back\\slash\\,"tail"end\n007, NA,Na\nNA,"N/A",null',
    '\nin"side,K1\n""\n \n,,\nlone\rreturn',
    "\n{0},K1,A,surplus\n",
    '\n{0},K1,"a,b,c,d"\n"never closed',
    '\n{0},K1,"closed?""',
    '\n{0},K1,"' + "long, " * 20000 + '"\n',
    "\n",
    "",
]

SITE_CELLS = [
    None,
    " A ,B,, ,A\u3000",
    "X, X,X,A",
    "O'Hara, it's,say \"no\",both ' and \",back\\slash",
    "A,\ttab,new\nline,\xa0nbsp,\u3000wide,\x01\x7f\u200b,\U000e0001,é😀",
]


def make_page(
    page_id, extract_id, path="/query", link=None, feed="study_changes", **fields
):
    """Build a successful API page for connector 1, with ``data`` and ``users`` in its body."""
    body = {name: fields.pop(name) for name in ("data", "users") if name in fields}
    if link is not None:
        body["responseDetails"] = {"next_page": link}
    return {
        "page_id": page_id,
        "extract_id": extract_id,
        "connector_id": 1,
        "feed": feed,
        "page_path": path,
        "http_status": 200,
        "body": json.dumps(body),
        "fetched_at": T0,
        **fields,
    }


def make_pending_study(study_id, modified, organizations=("Acme",), **fields):
    """Build a CTMS study that is pending creation in CDMS."""
    data = (
        None if organizations is None else [{"name__v": name} for name in organizations]
    )
    return {
        "id": study_id,
        "name__v": study_id,
        "global_id__sys": f"G-{study_id}",
        "state__v": "active_state__v",
        "connect_to_vault_cdms__v": False,
        "milestone_master_set__v": "OOW000000000201",
        "organization_names": {"data": data},
        "modified_date__v": modified,
        **fields,
    }


def make_csv_file(file_id, kind, content):
    name = f"{file_id}.csv"
    return dict(
        file_id=file_id, file_kind=kind, file_name=name, content=content, uploaded_at=T0
    )


def _build_api_pages(ids):
    edge_case_bodies = [
        '{"errors": null}',
        '{"errors": [], "data": [{}]}',
        "{} trailing",
        "{}{}",
        '{"a": 1}, {"b": 2}',
        "[{}]",
        "null",
        "7",
        "{'data': []}",
        '{"data": [',
        ' \n{"data": {"id": "X"}, "responseDetails": 5}\n',
        '{"data": [1, null, "x", [], {"id": "X", "name__v": "mixed"}, {}]}',
        "<html>" + "é😀" * 300,
        "",
        None,
    ]
    rows = [make_page(next(ids), next(ids), body=body) for body in edge_case_bodies]
    rows += [
        make_page(next(ids), next(ids), http_status=status, body=body)
        for status in (200, 401, 500, None)
        for body in (
            SESSION_EXPIRED_BODY,
            SESSION_EXPIRED_BODY[:-1],
            '{"errors": [{"message": "INVALID_SESSION_ID"}]}',
        )
    ]
    key = "organization__vr.name__v"
    studies = [
        {
            "id": "X",
            "modified_date__v": date,
            "organization_names": {"data": organizations},
        }
        for date in ("2025-01-01T00:00:00.000Z", None)
        for organizations in (
            [{key: "TESHMARIND"}, {}],
            [{key: "a"}, {key: None}],
            [{}],
            None,
        )
    ]
    rows.append(
        make_page(next(ids), next(ids), data=[*studies, {"id": ""}, {"extra": [1.5]}])
    )

    for last_link in ("", "/missing", "/p3", "/query", "/bad"):
        extract_id, paths = next(ids), ["/query", *(f"/p{n}" for n in range(1, 21))]
        pages = [
            make_page(
                next(ids),
                extract_id,
                path,
                link,
                "cdms_site_list",
                data=[{"name__v": path + link}],
            )
            for path, link in reversed(list(zip(paths, [*paths[1:], last_link])))
        ]
        rows += [*pages, {**pages[5], "page_id": next(ids)}]
        if last_link == "/bad":
            rows.append(
                make_page(
                    next(ids),
                    extract_id,
                    "/bad",
                    feed="cdms_site_list",
                    http_status=502,
                )
            )
    rows.append(make_page(next(ids), next(ids), feed="cdms_site_list", data=[]))
    rows += [
        make_page(
            next(ids),
            next(ids),
            feed=feed,
            data=[{"name__v": f" N{n % 3}", "modified_date__v": day}],
        )
        for n, day in enumerate(f"2025-01-{n * 7 % 28 + 1:02d}" for n in range(20))
        for feed in ("ctms_study_list", "person_changes")
    ]
    return rows


def _build_create_calls(ids):
    found_body = '{"study_masters": [{}, 1]}'
    calls = [
        (kind, seconds, 200, found_body)
        for kind in ("verify", "create")
        for seconds in (-0.000001, 0, 59.5, 60, 60.000001, 119.5, 120, 300)
    ]
    calls += [
        ("create", 500, 401, SESSION_EXPIRED_BODY),
        ("create", 700, 500, None),
        ("verify", 760, 200, "{}"),
    ]
    calls += [
        ("create", 900, 200, "{}"),
        ("verify", 960.000001, 200, found_body),
        ("other", 901, 200, ""),
    ]
    return [
        {
            "call_id": next(ids),
            "file_id": 1,
            "study_master_name": "K1",
            "call_kind": kind,
            "called_at": T0 + timedelta(seconds=seconds + offset),
            "http_status": status,
            "body": body,
        }
        for offset in (0, 5017.25)
        for kind, seconds, status, body in reversed(calls)
    ]


def _log(ids):
    lines = [
        "2025-03-09 01:59:59,000 [INFO] Saved 9 studies to before the start",
        "2025-03-09 01:59:59,999 [INFO] Sync started.",
        "2025-02-30 00:00:00,000 [INFO] Sync started.",
        "2025-03-09 02:30:00,000 [DEBUG] Sync started.",
        "2025-03-09 02:30:00,000 [INFO] Sync started. ",
        "2025-03-09 02:30:00,000 [INFO] Saved 3 studies to a.csv",
        "2025-03-09 02:30:00,000 [INFO] Saved 004 studies to [b] .csv",
        "2025-03-09 02:30:00,000 [INFO] Saved many studies to c.csv",
        "2025-03-09 02:30:00,000 [INFO] Watermark stored: ",
        "2025-03-09 03:30:00,001 [ERROR] State store unavailable: x",
        "2025-03-09 04:00:00,000 [INFO] Sync started.",
        "2025-03-09 04:00:00,000 [INFO] Sync started.",
        "2025-03-09 03:00:00,000 [INFO] Sync completed.",
    ]
    return [
        {"line_id": next(ids), "connector_id": -1, "log_line": line} for line in lines
    ]


def _build_ctms_studies():
    organizations = [
        None,
        [],
        [""],
        ["", ""],
        ["null"],
        ["[]"],
        ["teshmarind", None],
        [" a", "a"],
    ]
    rows = [
        make_pending_study(f"E{n}", TIMES[0], names, protocol_title__clin=QUOTED_TEXT)
        for n, names in enumerate(organizations)
    ]
    rows.append(make_pending_study("at the fallback", TIMES[1]))
    rows.append(make_pending_study("empty external id", TIMES[0], external_id__v=""))
    return rows


def _build_cdms_studies():
    names = ["K1", "k1", " K1", "K2", LONG_NAME, "", "name__v", "a\r\nb", "#"]
    return [
        {"id": f"C{n}", "name__v": name, "status__v": ACTIVE}
        for n, name in enumerate(names)
    ]


def _build_sites():
    base_site = {"source_system": "cdms", "study__v": "C0", "status__v": ACTIVE}
    # The last two names sort differently by code point than by UTF-16 code unit.
    names = ["A", "A", None, "😀", "\uffee"]
    rows = [
        {**base_site, "id": f"W{n}", "name__v": name} for n, name in enumerate(names)
    ]
    return [*rows, {**base_site, "id": "foreign", "source_system": "x", "name__v": "B"}]


def _build_site_list(ids):
    lines = [("K12", LITERAL_CELLS[0]), *zip(LISTED_STUDIES, LITERAL_CELLS)]
    return [
        {"line_id": next(ids), "list_kind": kind, "name__v": f"{name}\t", column: cell}
        for name, cell in lines
        for kind, column in (
            ("study_sites", "sites__vr"),
            ("site_studies", "study__vr"),
        )
    ]


def _build_import_rows(ids):
    def make_row(upload_id, user_name, study, site_access=None):
        cells = {"user_name": user_name, "study": study, "site_access": site_access}
        return {"row_id": next(ids), "upload_id": upload_id, "uploaded_at": T0, **cells}

    studies = [
        *LISTED_STUDIES,
        "A",
        "B",
        None,
        "K",
        "K1😀",
        LONG_NAME[1:-1],
        LONG_NAME + "xyz",
    ]
    invalid_upload = [
        make_row(-1, "new %s", study, sites)
        for study in studies
        for sites in SITE_CELLS
    ]
    users = [QUOTED_TEXT, " 007 ", "NA", *(f"user {n}" for n in range(30))]
    return invalid_upload + [make_row(-2, user, "K1") for user in users]


def _build_csv_files(ids):
    headers = [
        ("template", '\ufeff"User Name",Study,Site Access'),
        ("template", "\n\nStudy,Study,user name"),
        ("study_list", "name__v,global_id__sys,external_id__v"),
    ]
    files = [
        (kind, header + body.format("new"))
        for kind, header in headers
        for body in CSV_BODIES
    ]
    files += [("template", text) for text in (None, "", "\ufeff\r\n", "User Name")]
    files.append(("notes", "User Name\nx"))
    return [make_csv_file(next(ids), kind, content) for kind, content in files]


def _build_renamed_accounts(ids):
    linked_accounts = [
        {"user_name__v": f"c{n}", "user_email__v": f"C{n + 1} "} for n in range(60)
    ]
    systems = cycle(["ctms", "cdms", "x"])
    return [
        {"account_id": next(ids), "source_system": next(systems), **account}
        for account in linked_accounts
    ]


def _build_investigators(ids):
    dates = [
        "2025-02-30",
        "2025-3-1",
        "2025-03-01\n",
        "2024-01-01",
        "2025-06-30",
        "2026-01-01",
    ]
    return [
        {
            "change_id": next(ids),
            "id": f"Q{start}{end}",
            "team_role__v": "TR0000",
            "site__clin": "W0",
            "start_date__clin": start,
            "end_date__clin": end,
            "modified_date__v": modified,
            "landed_at": T0,
        }
        for (start, end), modified in zip(
            product([*dates, None], repeat=2), cycle(TIMES)
        )
    ]


def _build_edge_case_rows():
    ids = count(2**40, 2**33)
    return {
        "api_pages": _build_api_pages(ids),
        "create_calls": _build_create_calls(ids),
        "sync_log": _log(ids),
        "ctms_studies": _build_ctms_studies(),
        "cdms_studies": _build_cdms_studies(),
        "sites": _build_sites(),
        "site_list_rows": _build_site_list(ids),
        "import_rows": _build_import_rows(ids),
        "csv_files": _build_csv_files(ids),
        "user_accounts": _build_renamed_accounts(ids),
        "study_persons": _build_investigators(ids),
    }


def tables(generated):
    """Return the rows of each raw table, with skew, nulls, duplicates and edge cases injected."""
    rng = random.Random(1)
    edge_rows = _build_edge_case_rows()
    tables = {}
    for table, non_nullable in NON_NULLABLE_COLUMNS.items():
        rows = list(
            {next(iter(row.values())): row for row in generated.rows(table)}.values()
        )
        hot_row = dict(rows[len(rows) // 2])
        for row in rows:
            for column in row:
                if column in SKEWED_KEY_COLUMNS.get(table, ()) and rng.random() < 1 / 3:
                    row[column] = hot_row[column]
                elif column not in non_nullable and rng.random() < 0.03:
                    row[column] = None
        rows += edge_rows.get(table, [])
        if table in ("study_persons", "create_calls"):
            rows += rng.sample(rows, 30) + [rows[0]] * 40
        tables[table] = rng.sample(rows, len(rows))
    return tables
