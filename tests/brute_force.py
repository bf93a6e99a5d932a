"""Row-by-row reference implementations of jobs that SQL cannot express, named after those jobs."""

import ast
import json
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np
import regex

from tests.support import select_columns
from trialsync.rules import TEMPLATE_COLUMNS
from trialsync.specs import load_sql

MISSING = (
    "|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|NaN|nan|-NaN|-nan"
    "|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
).split("|")
FINDING_COLUMNS = (
    "upload_id",
    "row_no",
    "user_name",
    "study",
    "code",
    "message",
    "released",
)


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def group_rows_by_key(rows, key, order):
    sorted_rows = sorted(rows, key=itemgetter(key, order))
    return {
        value: list(group) for value, group in groupby(sorted_rows, itemgetter(key))
    }


def parse_csv(content):
    """Parse CSV character by character into (header, record dicts), or None if unparseable."""
    lines, cells, cell, state = [], [], [], "line start"
    text = (content or "").removeprefix("\ufeff") + "\n"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            cell += char if char != '"' else ""
        elif char == '"' and state != "plain":
            cell += char if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            cells, cell, state = [*cells, "".join(cell)], [], "cell start"
        elif char == "\n":
            lines += [[*cells, "".join(cell)]] if state != "line start" else []
            cells, cell, state = [], [], "line start"
        elif text[pos : pos + 2] != "\r\n" or pos == len(text) - 2:
            cell += char
            state = "plain"
    if (
        state == "quoted"
        or not lines
        or any(len(line) > len(lines[0]) for line in lines)
    ):
        return None
    header, records = lines[0], []
    for line in lines[1:]:
        values = ["" if cell in MISSING else cell for cell in line] + [""] * len(header)
        records.append(
            defaultdict(str, {name: values[header.index(name)] for name in header})
        )
    return header, records


def parse_files(source, kind):
    files = (file for file in source.rows("csv_files") if file["file_kind"] == kind)
    return [(file, parse_csv(file["content"])) for file in files]


def parse_cell_names(cell):
    """Return the names parsed from a Python literal string, and whether it parsed completely."""
    names = []
    try:
        data = ast.literal_eval(cell)["data"]
        for element in data if isinstance(data, (list, tuple)) else None:
            names.append(trim("" + element.get("name__v", "")))
    except Exception:
        return {name for name in names if name}, False
    return {name for name in names if name}, True


def study_site_lookup(source):
    latest_by_study = {}
    for line in sorted(source.rows("site_list_rows"), key=itemgetter("line_id")):
        if line["list_kind"] == "study_sites" and trim(line["name__v"]):
            latest_by_study[trim(line["name__v"])] = line
    rows = []
    for study, line in latest_by_study.items():
        names, fully_parsed = parse_cell_names(line["sites__vr"])
        sites = names if names and fully_parsed else [""]
        rows += [
            {"study": study, "site": site, "line_id": line["line_id"]} for site in sites
        ]
    return rows


def build_listed_lookup(source):
    sites_by_study = defaultdict(set)
    for row in study_site_lookup(source):
        sites_by_study[row["study"]].add(row["site"])
    return dict(sites_by_study)


def build_inverted_lookup(source):
    sites_by_study = defaultdict(set)
    for line in source.rows("site_list_rows"):
        if line["list_kind"] == "site_studies":
            for study in parse_cell_names(line["study__vr"])[0]:
                sites_by_study[study].add(trim(line["name__v"]))
    return dict(sites_by_study)


def active(source, table):
    rows = (
        row for row in source.rows(table) if row.get("source_system", "cdms") == "cdms"
    )
    return [row for row in rows if row["status__v"] == "active__v"]


def make_row_validator(source, lookup=None):
    """Build a validator that returns all errors for a row.

    Without a lookup, studies and sites are checked independently against the global lists.
    """
    logins = {
        (a["source_system"], trim(a["user_name__v"]))
        for a in source.rows("user_accounts")
    }
    all_sites = {trim(site["name__v"]) for site in active(source, "sites")}
    all_studies = {
        "",
        *(trim(study["name__v"]) for study in active(source, "cdms_studies")),
    }

    def validate_row(row_no, user, study, site_access):
        user, study, errors = trim(user), trim(study), []
        if study not in (all_studies if lookup is None else lookup):
            errors.append(
                (1, "STUDY", f"Study '{study}' does not exist for user '{user}'.")
            )
        allowed_sites = all_sites if lookup is None else lookup.get(study, ())
        sites = trim(site_access).split(",")
        if invalid_sites := [
            site for site in sites if trim(site) and trim(site) not in allowed_sites
        ]:
            scope = "" if lookup is None else f"study '{study}' and "
            errors.append(
                (
                    2,
                    "SITE",
                    f"Site(s) {invalid_sites} do not exist for {scope}user '{user}'.",
                )
            )
        systems = [name for name in ("CDMS", "CTMS") if (name.lower(), user) in logins]
        if systems:
            system_label = systems[0] if len(systems) == 1 else "BOTH CDMS and CTMS"
            errors.append(
                (
                    3,
                    system_label[:4],
                    f"User '{user}' already exists in {system_label}.",
                )
            )
        return [
            {"check_no": check_no, "code": code, "message": f"Row {row_no}: {text}"}
            for check_no, code, text in errors
        ]

    return validate_row


def validate(source, lookup, user_column="user_name"):
    validate_row = make_row_validator(source, lookup)
    result = []
    for rows in group_rows_by_key(
        source.rows("import_rows"), "upload_id", "row_id"
    ).values():
        validated_rows = []
        for row_no, row in enumerate(rows, start=2):
            errors = validate_row(
                row_no, row[user_column], row["study"], row["site_access"]
            )
            finding = errors[0] if errors else {"code": "OK", "message": None}
            output_fields = {
                "user_name": trim(row[user_column]),
                "study": trim(row["study"]),
            }
            row_key = {"upload_id": row["upload_id"], "row_no": row_no}
            validated_rows.append(
                {**row_key, **output_fields, **finding, "errors": errors, "cells": row}
            )
        released = not any(row["errors"] for row in validated_rows)
        result += [{**row, "released": released} for row in validated_rows]
    return result


def template_validate(source):
    return select_columns(
        validate(source, build_listed_lookup(source)), *FINDING_COLUMNS
    )


def template_validate_last_name(source):
    rows = select_columns(
        validate(source, build_listed_lookup(source), "last_name"), *FINDING_COLUMNS
    )
    return [{"user_key": row.pop("user_name"), **row} for row in rows]


def template_validate_inverted(source):
    return select_columns(
        validate(source, build_inverted_lookup(source)), *FINDING_COLUMNS
    )


def template_validate_global(source):
    return select_columns(validate(source, None), *FINDING_COLUMNS)


def template_validate_all_errors(source):
    error_counts, result = Counter(), []
    for row in validate(source, None):
        for error in row["errors"]:
            error_counts[row["upload_id"]] += 1
            row_key = {"upload_id": row["upload_id"], "row_no": row["row_no"]}
            result.append(
                {**row_key, **error, "error_no": error_counts[row["upload_id"]]}
            )
    return result


def _count_errors(rows):
    code_counts = Counter(row["code"] for row in rows)
    return {
        "row_count": len(rows),
        "study_errors": code_counts["STUDY"],
        "site_errors": code_counts["SITE"],
        "user_errors": code_counts["BOTH"] + code_counts["CDMS"] + code_counts["CTMS"],
    }


def validation_error_summary(source):
    return [
        {
            "study": study,
            **_count_errors(rows),
            "upload_count": len({row["upload_id"] for row in rows}),
            "released_rows": sum(row["released"] for row in rows),
            "held_rows": sum(not row["errors"] and not row["released"] for row in rows),
            "error_rate": sum(bool(row["errors"]) for row in rows) / len(rows),
        }
        for study, rows in group_rows_by_key(
            validate(source, build_listed_lookup(source)), "study", "row_no"
        ).items()
    ]


def stream_template_gate(source):
    uploads = group_rows_by_key(
        validate(source, build_listed_lookup(source)), "upload_id", "row_no"
    )
    return [
        {
            "upload_id": upload_id,
            **_count_errors(rows),
            "first_error_row_id": next(
                (r["cells"]["row_id"] for r in rows if r["errors"]), None
            ),
            "released": rows[0]["released"],
        }
        for upload_id, rows in uploads.items()
    ]


def user_import_csv_handoff(source):
    return [
        {
            "upload_id": row["upload_id"],
            "row_no": row["row_no"],
            **{name: row["cells"][name] or "" for name in TEMPLATE_COLUMNS},
        }
        for row in validate(source, build_listed_lookup(source))
        if row["released"]
    ]


def payload_batches(source, size):
    result = []
    for upload_id, rows in group_rows_by_key(
        source.rows("import_rows"), "upload_id", "row_id"
    ).items():
        for batch_no, start in enumerate(range(0, len(rows), size), start=1):
            batch = rows[start : start + size]
            users = [
                {h: row[name] or "" for name, h in TEMPLATE_COLUMNS.items()}
                for row in batch
            ]
            payload = {"append_site_country_access": True, "users": users}
            result.append(
                {
                    "upload_id": upload_id,
                    "batch_no": batch_no,
                    "user_count": len(batch),
                    "first_row_id": batch[0]["row_id"],
                    "last_row_id": batch[-1]["row_id"],
                    "payload": json.dumps(payload),
                }
            )
    return result


def csv_header_check(source):
    expected_headers = {
        "study_list": (["external_id__v", "global_id__sys", "name__v"], ["status__v"]),
        "template": (["User Name"], ["Site Access", "Study"]),
    }
    result = []
    for kind, header_groups in expected_headers.items():
        for file, parsed in parse_files(source, kind):
            verdict = "MISSING" if file["content"] is None else "UNREADABLE"
            missing_required = missing_optional = record_count = None
            if parsed:
                missing_required, missing_optional = (
                    ",".join(h for h in headers if h not in parsed[0])
                    for headers in header_groups
                )
                record_count = len(parsed[1])
                verdict = (
                    "MISSING_COLUMNS"
                    if missing_required
                    else "OK" if record_count else "EMPTY"
                )
            result.append(
                {
                    "file_id": file["file_id"],
                    "file_kind": kind,
                    "verdict": verdict,
                    "missing_required": missing_required,
                    "missing_optional": missing_optional,
                    "record_count": record_count,
                    "passes_strict": verdict == "OK" and not missing_optional,
                }
            )
    return result


def parse_template_records(source):
    return [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            **{name: record[header] for name, header in TEMPLATE_COLUMNS.items()},
        }
        for file, parsed in parse_files(source, "template")
        if parsed
        for row_no, record in enumerate(parsed[1], start=2)
    ]


def csv_template_ingest(source):
    output_columns = (
        "user_name",
        "last_name",
        "company",
        "federated_id",
        "study",
        "site_access",
    )
    return select_columns(
        parse_template_records(source), "file_id", "row_no", *output_columns
    )


def template_file_validate(source):
    validate_row = make_row_validator(source, build_listed_lookup(source))
    result = []
    for file, parsed in parse_files(source, "template"):
        has_user_column = parsed and "User Name" in parsed[0]
        records = parsed[1] if has_user_column else []
        messages = [
            error["message"]
            for row_no, record in enumerate(records, start=2)
            for error in validate_row(
                row_no, record["User Name"], record["Study"], record["Site Access"]
            )[:1]
        ]
        file_error = "NO_USER_COLUMN" if parsed else "UNREADABLE"
        result.append(
            {
                "file_id": file["file_id"],
                "verdict": (
                    ("REJECTED" if messages else "PASSED")
                    if has_user_column
                    else file_error
                ),
                "record_count": len(records),
                "error_count": len(messages),
                "error_report": "\n".join(messages),
            }
        )
    return result


def site_lookup_staleness(source):
    lookup = build_listed_lookup(source)
    listed_pairs = {
        (study, site) for study, sites in lookup.items() for site in sites if site
    }
    study_names = {
        study["id"]: trim(study["name__v"]) for study in active(source, "cdms_studies")
    }
    active_pairs = (
        (study_names.get(s["study__v"]), trim(s["name__v"]))
        for s in active(source, "sites")
    )
    return [
        {
            "study": study,
            "site": site,
            "finding": "STALE" if (study, site) in listed_pairs else "UNLISTED",
            "study_listed": study in lookup,
        }
        for study, site in listed_pairs ^ set(filter(all, active_pairs))
    ]


def study_create_requests(source):
    result = []
    for file, parsed in parse_files(source, "study_list"):
        if parsed and {"name__v", "external_id__v", "global_id__sys"} <= set(parsed[0]):
            for row_no, record in enumerate(parsed[1], start=1):
                valid = trim(record["name__v"]) and trim(record["global_id__sys"])
                result.append(
                    {
                        "file_id": file["file_id"],
                        "row_no": row_no,
                        "study_master_name": trim(record["name__v"]),
                        "external_id": trim(record["external_id__v"]),
                        "organization_name": "Example Sponsor" if valid else None,
                        "decision": "REQUEST" if valid else "REJECT",
                        "reason": None if valid else "Missing name or external_id",
                    }
                )
    return result


def study_create_reconcile(source):
    existing_studies = {study["name__v"] for study in source.rows("cdms_studies")}
    calls_by_request = defaultdict(list)
    for call in sorted(source.sql(load_sql("parsed_calls")), key=itemgetter("call_id")):
        calls_by_request[call["file_id"], call["study_master_name"]].append(call)
    result = []
    for request in study_create_requests(source):
        request_calls = calls_by_request[
            request["file_id"], request["study_master_name"]
        ]
        create_calls = [call for call in request_calls if call["call_kind"] == "create"]
        reason = request["reason"]
        if reason:
            outcome = "REJECTED"
        elif not create_calls or request_calls[-1]["session_expired"]:
            outcome = "NOT_ATTEMPTED"
        elif request["study_master_name"] in existing_studies:
            outcome = "VERIFIED"
        else:
            accepted = create_calls[-1]["http_status"] == 200
            outcome = "FAILED"
            reason = "Created but not found" if accepted else "Creation request failed"
        result.append({**request, "outcome": outcome, "reason": reason})
    return select_columns(
        result,
        "file_id",
        "row_no",
        "study_master_name",
        "external_id",
        "outcome",
        "reason",
    )


def study_create_resume(source):
    existing_studies = {study["name__v"] for study in source.rows("cdms_studies")}
    pending_by_study = defaultdict(list)
    for row in sorted(
        study_create_reconcile(source), key=itemgetter("file_id", "row_no")
    ):
        if (
            row["outcome"] == "NOT_ATTEMPTED"
            and row["study_master_name"] not in existing_studies
        ):
            pending_by_study[row["study_master_name"]].append(row)
    first_requests = [
        {**rows[0], "waiting_requests": len(rows)} for rows in pending_by_study.values()
    ]
    return select_columns(
        first_requests,
        "study_master_name",
        "file_id",
        "row_no",
        "external_id",
        "waiting_requests",
    )


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_edits:
        return len(a) + len(b) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def unknown_study_suggestions(source):
    known_studies = {
        trim(study["name__v"]) for study in active(source, "cdms_studies")
    } - {""}
    result = []
    for study, row_count in Counter(
        trim(row["study"]) for row in source.rows("import_rows")
    ).items():
        if study and study not in known_studies:
            for distance in range(3):
                if candidates := [
                    n
                    for n in known_studies
                    if is_within_edit_distance(study.lower(), n.lower(), distance)
                ]:
                    break
            result.append(
                {
                    "study": study,
                    "row_count": row_count,
                    "suggestion": min(candidates, default=None),
                    "distance": distance if candidates else None,
                    "candidate_count": len(candidates),
                }
            )
    return result


def account_identity_clusters(source):
    accounts = {row["account_id"]: row for row in source.rows("user_accounts")}
    match_keys = {
        account_id: {
            trim(row[name]).lower() for name in ("user_name__v", "user_email__v")
        }
        - {""}
        for account_id, row in accounts.items()
    }
    unvisited, result = set(accounts), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                other
                for other in unvisited
                if not match_keys[member].isdisjoint(match_keys[other])
            }
            unvisited -= neighbors
            cluster.extend(neighbors)
        summary = {
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "system_count": len(
                {accounts[member]["source_system"] for member in cluster}
            ),
        }
        result += [{"account_id": member, **summary} for member in cluster]
    return result


def sync_duration_model(source):
    runs = [
        run
        for run in source.sql(load_sql("sync_run_audit"))
        if run["status"] == "COMPLETED"
    ]
    design_matrix = np.array(
        [[1, run["rows_saved"], run["store_failures"]] for run in runs], float
    )
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, [run["duration_ms"] for run in runs])[0]
    )
    runs = select_columns(
        runs, "start_line_id", "duration_ms", "rows_saved", "store_failures"
    )
    return [{**run, "expected_ms": value} for run, value in zip(runs, fitted.tolist())]


def template_validate_stored(source):
    return template_validate(source)


def document(response):
    """Parse the response body as a dict, or return None if it is not a single valid JSON object."""
    try:
        parsed = json.loads(response["body"], parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def group_pages_by_extract(source):
    """Group pages by extract in ingestion order, adding ``good``, ``link`` and ``records``."""
    extracts = defaultdict(list)
    for page in sorted(source.rows("api_pages"), key=itemgetter("page_id")):
        body = document(page)
        is_valid = (
            page["http_status"] == 200 and body is not None and "errors" not in body
        )
        body = body if is_valid else {}
        details = body.get("responseDetails")
        next_page = details.get("next_page") if isinstance(details, dict) else None
        arrays = [
            body[key] for key in ("data", "users") if isinstance(body.get(key), list)
        ]
        key = page["connector_id"], page["feed"], page["extract_id"]
        extracts[key].append(
            {**page, "good": is_valid, "link": next_page, "records": [*arrays, []][0]}
        )
    return extracts


def is_complete(pages):
    expected_paths = {"/query", *(page["link"] for page in pages if page["link"])}
    return all(page["good"] for page in pages) and expected_paths <= {
        p["page_path"] for p in pages
    }


def get_complete_extract_records(source):
    """Return (page, record_no, record) for each JSON object in a complete extract."""
    return [
        (page, record_no, record)
        for pages in filter(is_complete, group_pages_by_extract(source).values())
        for page in pages
        for record_no, record in enumerate(page["records"], start=1)
        if isinstance(record, dict)
    ]


def stream_extract_release(source):
    result = []
    for (connector_id, feed, extract_id), pages in group_pages_by_extract(
        source
    ).items():
        prefixes = (pages[:size] for size in range(1, len(pages) + 1))
        released_pages = next(filter(is_complete, prefixes), [])
        state = "OPEN" if all(page["good"] for page in pages) else "FAILED"
        result.append(
            {
                "connector_id": connector_id,
                "feed": feed,
                "extract_id": extract_id,
                "extract_state": (
                    "RELEASED"
                    if is_complete(pages)
                    else "WITHDRAWN" if released_pages else state
                ),
                "release_page_id": (
                    released_pages[-1]["page_id"] if released_pages else None
                ),
                "released_records": sum(
                    len(page["records"]) for page in released_pages
                ),
                "later_pages": (
                    len(pages) - len(released_pages) if released_pages else 0
                ),
            }
        )
    return result


def import_waves(source, size):
    result, last_batch_by_pair = [], {}
    for batch in sorted(payload_batches(source, size), key=itemgetter("first_row_id")):
        users = json.loads(batch["payload"])["users"]
        pairs = set(
            filter(
                all, ((trim(user["User Name"]), trim(user["Study"])) for user in users)
            )
        )
        predecessors = {
            last_batch_by_pair[pair] for pair in pairs if pair in last_batch_by_pair
        }
        wave = 1 + max((result[index]["wave"] for index in predecessors), default=0)
        last_batch_by_pair |= dict.fromkeys(pairs, len(result))
        (output_fields,) = select_columns(
            [batch], "upload_id", "batch_no", "user_count", "first_row_id"
        )
        result.append(
            {**output_fields, "predecessor_count": len(predecessors), "wave": wave}
        )
    return result
