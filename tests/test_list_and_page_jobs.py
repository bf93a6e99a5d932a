"""Tests for the output of the list export and page validation jobs."""

import ast
import json

import pytest

from tests.awkward import make_page
from tests.support import (
    Source,
    collect_sorted_tuples,
    read_csv_output,
    read_parquet_output,
)
from trialsync.catalog import JOBS
from trialsync.operators.paged_sync import read_watermarks
from trialsync.plans.lists.exports import study_site_list_export, user_list_export
from trialsync.plans.lists.from_pages import reference_lists_from_pages, users_by_study
from trialsync.plans.pages.feeds import feed_watermarks
from trialsync.plans.pages.triage import page_chain_walk, page_triage
from trialsync.plans.studies.from_pages import study_sync_from_pages
from trialsync.sources import pages


def test_repeated_export_overwrites_list(spark, awkward_source, output):
    first_export = collect_sorted_tuples(
        user_list_export(spark, awkward_source.path, output)
    )
    assert (
        collect_sorted_tuples(user_list_export(spark, awkward_source.path, output))
        == first_export
    )
    header, records = read_csv_output(f"{output}/cdms_user_list")
    assert header == ("user_name__v", "user_email__v")
    assert len(records) == sum(system == "cdms" for system, *_ in first_export)


def test_nested_sites_round_trip_through_csv(spark, awkward_source, output):
    study_site_list_export(spark, awkward_source.path, output)
    parquet_rows = [
        (row["name__v"] or "", row["sites__vr"])
        for row in read_parquet_output(f"{output}/study_sites")
    ]
    records = read_csv_output(f"{output}/study_sites_csv")[1]
    for parse in (json.loads, ast.literal_eval):
        csv_rows = [
            (record["name__v"], parse(record["sites__vr"])) for record in records
        ]
        assert sorted(csv_rows, key=repr) == sorted(parquet_rows, key=repr)


def test_only_newer_complete_extract_replaces_stored_list(spark, tmp_path, output):
    def make_list_page(page_id, connector_id, name, **fields):
        data = (
            [{"name__v": name, "sites__vr": {"data": [{"name__v": "North"}]}}]
            if name
            else []
        )
        return make_page(
            page_id,
            page_id,
            feed="cdms_study_site_list",
            connector_id=connector_id,
            data=data,
            **fields,
        )

    first_source = Source.empty(tmp_path / "first")
    second_source = Source.empty(tmp_path / "second")
    first_source.add(
        "api_pages", [make_list_page(10 + n, n, "stored") for n in (1, 2, 3, 4)]
    )
    second_source.add(
        "api_pages",
        [
            make_list_page(21, 1, "newer"),
            make_list_page(22, 2, "cut", link="/x"),
            make_list_page(3, 3, "older"),
            make_list_page(24, 4, ""),
        ],
    )
    reference_lists_from_pages(spark, first_source.path, output)
    lists_df = reference_lists_from_pages(spark, second_source.path, output)
    assert collect_sorted_tuples(
        lists_df, "connector_id", "entry_name", "site_count"
    ) == [
        (1, "newer", 1),
        (2, "stored", 1),
        (3, "stored", 1),
    ]


def test_study_filter_is_optional(spark, source, output):
    users = [
        {"user_name__v": name, "study_name": study} for name, study in zip("abc", "XXY")
    ]
    source.add("api_pages", [make_page(1, 1, feed="cdms_study_users", users=users)])
    actual = collect_sorted_tuples(
        users_by_study(spark, source.path, output, study=""), "study_filter"
    )
    assert actual == [("",)] * 3
    users_by_study(spark, source.path, output, study="Y")
    assert len(read_csv_output(f"{output}/all_users_csv")[1]) == 3
    assert [
        r["user_name__v"] for r in read_csv_output(f"{output}/study_users_csv")[1]
    ] == ["c"]
    users_by_study(spark, source.path, output, study="")
    assert read_csv_output(f"{output}/study_users_csv")[1] == []


def test_faulty_pages_retain_full_body(spark, source, output):
    source.add("api_pages", [make_page(1, 1), make_page(2, 2, body="x" * 999)])
    page_triage(spark, source.path, output)
    actual = [
        (r["page_id"], len(r["body"]))
        for r in read_parquet_output(f"{output}/faulty_pages")
    ]
    assert actual == [(2, 999)]


def test_records_of_usable_pages_are_numbered_in_pagination_order(
    spark, source, output
):
    source.add(
        "api_pages",
        [
            make_page(1, 1, "/2", "/lost", data=[{"n": 3}]),
            make_page(2, 1, link="/2", data=[{"n": 1}, {"n": 2}]),
            make_page(3, 2, link="/2", data=[{"n": 0}]),
            make_page(4, 2, "/2", http_status=None),
        ],
    )
    page_chain_walk(spark, source.path, output)
    records = read_parquet_output(f"{output}/records")
    actual = sorted(
        (r["record_position"], json.loads(r["record"])["n"]) for r in records
    )
    assert actual == [(1, 1), (2, 2), (3, 3)]


def test_current_watermark_matches_last_history_entry(spark, source, output):
    def make_changes_page(page_id, month, **fields):
        return make_page(
            page_id, page_id, data=[{"modified_date__v": f"2025-0{month}"}], **fields
        )

    source.add(
        "api_pages",
        [
            make_changes_page(1, 2),
            make_changes_page(2, 1),
            make_changes_page(3, 3, link="/lost"),
        ],
    )
    feed_watermarks(spark, source.path, output)
    assert len(read_parquet_output(f"{output}/watermark_history")) == 3
    actual = collect_sorted_tuples(read_watermarks(spark, f"{output}/watermarks"))
    assert actual == [(1, "study_changes", "2025-02")]


def test_body_is_well_formed_iff_it_is_one_complete_json_object(spark, source):
    # The malformed response bodies are synthetic.
    expected_by_body = {
        '{"x":1,"x":2,"data":[1]}': ("OK", 1),
        '\n {"data":[],"data":[[],{"a":1,"a":2},null]} ': ("OK", 3),
        '{"x":1,"x":2,"data":7,"errors":null}': ("API_ERROR", 0),
        '{"errors":[{"type":"A","type":"B"}]}': ("API_ERROR", 0),
        '{"x":1,"x":2,"data":[1]} junk': ("BAD_BODY", 0),
        '[{"x":1,"x":2}]': ("BAD_BODY", 0),
        '"{}"': ("BAD_BODY", 0),
        '{"data":[{"id":"6"}]}], "closed": true} junk': ("BAD_BODY", 0),
        '{"data":[]}], "other": [{}': ("BAD_BODY", 0),
    }
    source.add(
        "api_pages",
        [make_page(n, n, body=body) for n, body in enumerate(expected_by_body)],
    )
    actual = collect_sorted_tuples(
        page_triage(spark, source.path), "page_id", "page_status", "record_count"
    )
    assert [row[1:] for row in actual] == list(expected_by_body.values())


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("study_sync_from_pages", "name__v"),
        ("study_sync_with_salvage", "name__v"),
        ("study_sync_skip_processed", "name__v"),
        ("reference_lists_from_pages", "entry_name"),
    ],
)
def test_job_parses_once_and_exports_every_object_of_complete_extract(
    spark, source, monkeypatch, name, column
):
    records = (
        '{"id":"1","name__v":"a","connect_to_vault_cdms__v":"false","sites__vr":5}, 7'
    )
    body = f'{{"x":1,"x":2,"data":[{records},{{"id":"2","name__v":"b"}}]}}'
    feeds = ("study_changes", "cdms_study_list")
    source.add(
        "api_pages",
        [make_page(n, n, feed=feed, body=body) for n, feed in enumerate(feeds)],
    )
    parse_calls, parse = [], pages.parse_responses
    monkeypatch.setattr(
        pages, "parse_responses", lambda *args: parse_calls.append(args) or parse(*args)
    )
    assert collect_sorted_tuples(JOBS[name](spark, source.path), column) == [
        ("a",),
        ("b",),
    ]
    assert len(parse_calls) == 1


def test_parses_stringified_organizations(spark, source):
    nested = {"data": [{"organization__vr.name__v": "Teshmarind's"}], "more": None}
    values = [nested, repr(nested), json.dumps(nested), "{'data': [", "7", None]
    source.add(
        "api_pages",
        [make_page(1, 1, data=[{"organization_names": value} for value in values])],
    )
    studies_df = study_sync_from_pages(spark, source.path, printed_organizations=True)
    actual = [
        study_class
        for _, study_class in collect_sorted_tuples(
            studies_df, "record_no", "study_class"
        )
    ]
    assert actual == ["IRT study"] * 3 + [""] * 3
