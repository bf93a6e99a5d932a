"""Tests for the extract release stream: query plan, alerts and edge cases. Pages are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.awkward import T0, make_page
from tests.support import collect_sorted_tuples
from tests.test_streams import delete_last_commit
from trialsync.storage.versioned import AppendLog
from trialsync.streaming.extracts import stream_extract_release


def timestamp_after(seconds):
    return T0 + timedelta(seconds=seconds)


@pytest.fixture
def land(spark, source, output, configure):
    configure({"spark.sql.shuffle.partitions": "2"})

    def ingest_pages(*pages, **options):
        source.add("api_pages", pages)
        return stream_extract_release(
            spark, source.path, output, timeout_seconds=60, **options
        )

    return ingest_pages


@pytest.fixture
def alerts(spark, output):
    columns = ("extract_id", "alert", "page_count")
    return lambda: collect_sorted_tuples(
        AppendLog(spark, f"{output}/alerts").read(), *columns
    )


@pytest.fixture
def records(spark, output):
    def read_record_numbers():
        rows = collect_sorted_tuples(
            AppendLog(spark, f"{output}/released_records").read(), "record"
        )
        return [json.loads(record_json)["n"] for (record_json,) in rows]

    return read_record_numbers


def test_aggregation_is_the_only_stateful_operator(spark, land, output):
    assert not land().collect()
    operators_df = spark.read.format("state-metadata").load(
        str(Path(output, "checkpoint"))
    )
    assert collect_sorted_tuples(operators_df, "operatorName") == [("stateStoreSave",)]


def test_stall_alert_fires_once_per_idle_period_despite_batch_replay(
    land, alerts, output
):
    land(
        make_page(1, 1, link="/2"),
        make_page(2, 2, link="/2", fetched_at=timestamp_after(60)),
    )
    assert alerts() == []
    land(make_page(3, 3, fetched_at=timestamp_after(61)))
    delete_last_commit(output)
    land(make_page(4, 1, "/2", link="/3"))
    assert alerts() == [(1, "STALLED", 1), (1, "STALLED", 2)]
    land(make_page(5, 2, "/2", fetched_at=timestamp_after(999)))
    assert alerts() == [(1, "STALLED", 1), (1, "STALLED", 2)]


def test_withdrawn_then_rereleased_extract_is_written_once(land, records, output):
    land(make_page(5, 1, data=[{"n": 5}]))
    delete_last_commit(output)
    assert collect_sorted_tuples(
        land(make_page(1, 1, link="/2", data=[{"n": 1}])), "extract_state"
    ) == [("OPEN",)]
    extracts_df = land(
        make_page(6, 1, "/2", data=[{"n": 6}]), make_page(7, 2, data=[{"n": 7}])
    )
    assert collect_sorted_tuples(
        extracts_df, "release_page_id", "released_records"
    ) == [(6, 3), (7, 1)]
    delete_last_commit(output)
    land()
    assert records() == [5, 7]


def test_handles_null_keys_null_strings_and_duplicate_pages(land, alerts, records):
    duplicate_page = make_page(1, 1, data=[{"n": 1}])
    null_feed = {"feed": None}
    land(
        duplicate_page,
        duplicate_page,
        make_page(2, None, link="/2") | null_feed,
        make_page(3, 3) | {"body": None},
    )
    extracts_df = land(
        make_page(4, None, "/2") | null_feed,
        make_page(5, 3),
        make_page(6, 4) | {"page_path": None},
    )
    assert collect_sorted_tuples(
        extracts_df, "extract_id", "extract_state", "release_page_id", "later_pages"
    ) == [
        (1, "RELEASED", 1, 1),
        (3, "FAILED", None, 0),
        (4, "OPEN", None, 0),
        (None, "RELEASED", 4, 0),
    ]
    assert alerts() == [(3, "FAILED", 1)] and records() == [1, 1]
