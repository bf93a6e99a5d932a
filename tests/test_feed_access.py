"""Tests for feed schema inference, query pushdown and streaming extract ingestion.

All records, including the malformed ones, are synthetic.
"""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace
from urllib.parse import parse_qs

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.awkward import T0, make_page, make_pending_study
from tests.support import (
    arrow_schema,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    read_csv_output,
    read_parquet_output,
)
from tests.test_streams import delete_last_commit
from trialsync.plans.pages import export
from trialsync.plans.pages.export import feed_export_all_fields, latest_snapshot_path
from trialsync.plans.studies.remote_query import query_studies, remote_studies
from trialsync.sources.remote import Response
from trialsync.storage.versioned import AppendLog
from trialsync.streaming.extracts import stream_extract_release


def is_integer(value):
    return type(value) is int and -(2**63) <= value < 2**63


TYPE_CHECKS = {
    "boolean": lambda value: type(value) is bool,
    "integer": is_integer,
    "number": lambda value: type(value) in (int, float),
    "nested": lambda value: type(value) in (dict, list),
}


def build_expected_cells(source):
    """Map each (page ID, record number, field) to its expected (feed, type, text, parsed JSON)."""
    records = brute_force.get_complete_extract_records(source)
    values = defaultdict(lambda: defaultdict(list))
    for page, _, record in records:
        for name, value in record.items():
            values[page["feed"]][name] += [] if value is None else [value]
    types = {
        (feed, name): next(
            (
                t
                for t in TYPE_CHECKS
                if field_values and all(map(TYPE_CHECKS[t], field_values))
            ),
            "string",
        )
        for feed in values
        for name, field_values in values[feed].items()
    }
    cells = {}
    for page, record_no, record in records:
        for name in values[page["feed"]]:
            value = record.get(name)
            field_type = types[page["feed"], name]
            text = None
            if (
                type(value) in (str, bool)
                or is_integer(value)
                and field_type != "number"
            ):
                text = value if type(value) is str else json.dumps(value)
                value = None
            cells[page["page_id"], record_no, name] = (
                page["feed"],
                field_type,
                text,
                value,
            )
    return cells


def collect_exported_cells(spark, source, output=None):
    rows = feed_export_all_fields(spark, source.path, output).collect()
    cells = {
        tuple(row[:3]): (*row[3:6], json.loads(row.cell_json or "null")) for row in rows
    }
    assert len(cells) == len(rows)
    return cells


def test_export_matches_python_reference(spark, any_source):
    assert collect_exported_cells(spark, any_source) == build_expected_cells(any_source)


def test_export_preserves_unusual_keys_and_mixed_type_values(spark, source, output):
    records = [
        {
            "a": 1,
            "A": True,
            "a.b": 1.0,
            "mixed": "1.5",
            "page_id": "own",
            "`": [1],
            "long": 2**70,
        },
        {
            "a": -(2**63),
            "a.b": 2,
            "mixed": 1.5,
            "": None,
            "`": {"x": [None, 'é"\n']},
            "long": 0.5,
        },
        {"mixed": {"k": 1}, "long": 2**53 + 1, "exponent": 1e300},
        {"mixed": 7},
        "no record",
        {},
    ]
    source.add(
        "api_pages",
        [
            make_page(1, 1, feed="a/b", data=records),
            make_page(2, 2, feed="", users=[{}]),
        ],
    )
    source.add(
        "api_pages", [make_page(3, 3, feed="a/b", link="/lost", data=[{"unseen": 1}])]
    )
    assert collect_exported_cells(spark, source, output) == build_expected_cells(source)
    snapshot = latest_snapshot_path(spark, output, "a/b")
    schema = pq.read_table(f"{snapshot}/table").schema
    types = [
        str(schema.field(name).type)
        for name in ("a", "A", "a.b", "page_id", "_page_id")
    ]
    assert types == ["int64", "bool", "double", "string", "int64"]
    _, csv_rows = read_csv_output(f"{snapshot}/csv")
    assert [json.loads(row["`"]) for row in csv_rows[:2]] == [
        record["`"] for record in records[:2]
    ]
    assert [
        row["reason"] for row in read_parquet_output(f"{output}/incomplete_extracts")
    ] == ["MISSING_PAGES"]


def test_failure_between_table_and_csv_writes_keeps_previous_snapshot(
    spark, source, output, monkeypatch
):
    source.add("api_pages", [make_page(1, 1, data=[{"old": 1}])])
    feed_export_all_fields(spark, source.path, output)
    source.add("api_pages", [make_page(2, 2, data=[{"new": 1}])])
    monkeypatch.setattr(export, "write_csv_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        feed_export_all_fields(spark, source.path, output)
    snapshot = latest_snapshot_path(spark, output, "study_changes")
    assert (
        len(read_parquet_output(f"{snapshot}/table"))
        == len(read_csv_output(f"{snapshot}/csv")[1])
        == 1
    )


@pytest.fixture
def ask(spark, output):
    """Query two fake sources that return one study per page. Source 2's second page is malformed."""
    studies = [
        make_pending_study("A", "2025", status__v="x"),
        make_pending_study("O'B", "2025"),
        make_pending_study("old", "2023", status__v="y"),
        make_pending_study("linked", "2025", external_id__v="", status__v="y"),
        make_pending_study(
            "unknown", "2025", connect_to_vault_cdms__v=None, status__v="Y"
        ),
    ]
    table = pa.Table.from_pylist(studies, arrow_schema("ctms_studies"))

    def connect(request):
        remaining_rows = []

        def call(path, body, _headers):
            if body:
                (query,) = parse_qs(body)["q"]
                sql = query.replace("!= null", "NOTNULL").replace("= null", "ISNULL")
                with duckdb.connect() as conn:
                    result = conn.register("study__v", table).sql(sql)
                    remaining_rows.extend(
                        dict(zip(result.columns, row)) for row in result.fetchall()
                    )
            elif request["extract_id"] == 2:
                return Response(200, '{"data": [')
            pagination = {
                "next_page": f"/{len(remaining_rows)}" if remaining_rows else None
            }
            data = [remaining_rows.pop()] if remaining_rows else []
            return Response(
                200, json.dumps({"data": data, "responseDetails": pagination})
            )

        return SimpleNamespace(call=call)

    def run_query(**options):
        sources_df = spark.createDataFrame(
            [(1, 1), (1, 2)], "connector_id long, extract_id long"
        )
        remote = replace(remote_studies(), connect=connect)
        rows = query_studies(remote, sources_df, output, **options).collect()
        return sorted(row.id for row in rows), {row.query_text for row in rows}

    return run_query


def test_predicates_are_pushed_down_and_failed_source_returns_no_rows(ask, output):
    ids, (query,) = ask(watermark="2024")
    assert ids == ask(watermark="2024", push_down=False)[0] == ["A", "O'B"]
    assert query.startswith(
        "SELECT id, name__v, global_id__sys, modified_date__v FROM study__v "
    )
    assert (
        "connect_to_vault_cdms__v = false AND state__v = 'active_state__v' AND (mile"
        in query
    )
    assert query.endswith(") AND external_id__v = null AND modified_date__v > '2024'")
    (failure,) = read_parquet_output(f"{output}/incomplete_extracts")
    assert (failure["extract_id"], failure["reason"]) == (2, "BAD_BODY")


@pytest.mark.parametrize(
    ("conditions", "where", "ids", "fetched"),
    [
        ({"name__v": ["O'B", "old"]}, "true", ["O'B", "old"], "id, name__v"),
        ({"status__v": ["y"]}, "true", ["linked", "old"], "id"),
        ({}, "status__v != 'y'", ["A", "unknown"], "id, status__v"),
        ({}, "upper(status__v) = 'X' OR id > 'p'", ["A", "unknown"], "id, status__v"),
    ],
)
def test_predicates_that_cannot_be_pushed_down_are_still_applied(
    ask, conditions, where, ids, fetched
):
    actual_ids, (query,) = ask(
        watermark="2000", fields=["id"], conditions=conditions, where=where
    )
    assert actual_ids == ids and query.startswith(f"SELECT {fetched} FROM")


def test_late_page_releases_stalled_extract_once(spark, source, output):
    def ingest_pages(*pages):
        source.add("api_pages", pages)
        return stream_extract_release(spark, source.path, output, timeout_seconds=60)

    def read_log(name, *columns):
        return collect_sorted_tuples(
            AppendLog(spark, f"{output}/{name}").read(), "extract_id", *columns
        )

    after_timeout = T0 + timedelta(minutes=2)
    ingest_pages(
        make_page(1, 1, link="/2", data=[{"n": 1}]), make_page(2, 2, users=[{"n": 2}])
    )
    assert read_log("alerts") == []
    ingest_pages(
        make_page(3, 3, link="/2", fetched_at=after_timeout),
        make_page(4, 4, http_status=500),
    )
    assert read_log("alerts", "alert") == [(1, "STALLED"), (4, "FAILED")]
    ingest_pages(
        make_page(5, 1, "/2", data=[{"n": 5}], fetched_at=T0 - timedelta(days=9))
    )
    delete_last_commit(output)
    extracts_df = ingest_pages(
        make_page(6, 1, "/2", data=[{"n": 6}]), make_page(7, 2, link="/never")
    )

    assert_same_rows(
        collect_dicts(extracts_df), brute_force.stream_extract_release(source)
    )
    assert read_log("alerts", "alert") == [
        (1, "STALLED"),
        (2, "WITHDRAWN"),
        (4, "FAILED"),
    ]
    records = read_log("released_records", "record")
    record_numbers = [
        (extract_id, json.loads(record_json)["n"])
        for extract_id, record_json in records
    ]
    assert record_numbers == [(1, 1), (1, 5), (2, 2)]
