"""Test the study jobs' outputs and the state they persist between runs."""

import pytest

from tests.awkward import make_page, make_pending_study
from tests.support import (
    Source,
    SimulatedCrash,
    stop,
    collect_sorted_tuples,
    read_csv_output,
    read_parquet_output,
)
from trialsync.operators.paged_sync import read_watermarks
from trialsync.plans.studies import sync
from trialsync.plans.studies.from_pages import (
    study_pages_upsert,
    study_sync_from_pages,
    study_sync_skip_processed,
    study_sync_with_salvage,
)
from trialsync.plans.studies.sync import read_retained_exports, study_sync
from trialsync.rules import FIRST_WATERMARK
from trialsync.sources.schemas import STUDY_FIELDS
from trialsync.storage.sync_state import SyncState
from trialsync.storage.versioned import AppendLog

JAN, FEB, MAR = (f"2025-0{month}-01T00:00:00.000Z" for month in (1, 2, 3))


def test_sync_exports_only_changed_studies(spark, source, output):
    source.add(
        "ctms_studies",
        [make_pending_study("A", JAN, ["Vendor One"]), make_pending_study("B", FEB)],
    )
    first_run_df = study_sync(spark, source.path, output, irt_partners=["VENDOR"])
    assert collect_sorted_tuples(first_run_df, "id", "new_watermark") == [
        ("A", FEB),
        ("B", FEB),
    ]

    assert study_sync(spark, source.path, output).isEmpty()
    header, records = read_csv_output(f"{output}/studies_csv")
    assert header == STUDY_FIELDS and len(header) == 19
    class_by_id = {r["id"]: r["organization_names"] for r in records}
    assert class_by_id == {"A": "IRT study", "B": "Non IRT study"}

    source.add(
        "ctms_studies", [make_pending_study("tied", FEB), make_pending_study("C", MAR)]
    )
    study_sync(spark, source.path, output)
    assert [record["id"] for record in read_csv_output(f"{output}/studies_csv")[1]] == [
        "C"
    ]
    runs_df = (
        SyncState(spark, f"{output}/state").runs().filter("finished_at >= started_at")
    )
    assert collect_sorted_tuples(
        runs_df, "run_no", "status", "rows_saved", "watermark_after"
    ) == [
        (1, "COMPLETED", 2, FEB),
        (2, "EMPTY", 0, FEB),
        (3, "COMPLETED", 1, MAR),
    ]


def test_catch_ties_exports_late_study_at_watermark_once(spark, source, output):
    def run_sync():
        return collect_sorted_tuples(
            study_sync(spark, source.path, output, catch_ties=True), "id"
        )

    source.add("ctms_studies", [make_pending_study("A", FEB)])
    assert run_sync() == [("A",)]
    source.add(
        "ctms_studies",
        [make_pending_study("tied", FEB), make_pending_study("late", JAN)],
    )
    assert run_sync() == [("tied",)]
    assert run_sync() == []


def test_watermark_filter_is_pushed_down(spark, source, capsys):
    study_sync(spark, source.path, fallback=FEB).explain("formatted")
    assert f"GreaterThan(modified_date__v,{FEB})" in capsys.readouterr().out


def test_failed_export_does_not_advance_watermark(spark, source, output, monkeypatch):
    source.add("ctms_studies", [make_pending_study("A", JAN)])
    monkeypatch.setattr(sync, "write_csv", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        study_sync(spark, source.path, output)
    state = SyncState(spark, f"{output}/state")
    assert state.watermark() == FIRST_WATERMARK
    assert collect_sorted_tuples(state.runs(), "status") == [("FAILED",)]


def test_restarted_run_overwrites_its_own_export(spark, source, output, monkeypatch):
    source.add("ctms_studies", [make_pending_study("A", JAN)])
    study_sync(spark, source.path, output, keep_exports=True)
    source.add("ctms_studies", [make_pending_study("B", FEB)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SyncState, "store_watermark", stop)
        study_sync(spark, source.path, output, keep_exports=True)
    state = SyncState(spark, f"{output}/state")
    assert collect_sorted_tuples(
        read_retained_exports(state, f"{output}/studies_csv"), "id"
    ) == [("A",)]

    source.add("ctms_studies", [make_pending_study("C", MAR)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SyncState, "finish", stop)
        study_sync(spark, source.path, output, keep_exports=True)
    assert study_sync(spark, source.path, output, keep_exports=True).isEmpty()
    exports_df = read_retained_exports(state, f"{output}/studies_csv")
    assert collect_sorted_tuples(
        exports_df, "id", "run_no", "watermark_before", "watermark_after"
    ) == [
        ("A", 1, FIRST_WATERMARK, JAN),
        ("B", 2, JAN, MAR),
        ("C", 2, JAN, MAR),
    ]
    assert (2, 1, "UNFINISHED") in collect_sorted_tuples(
        state.runs(), "run_no", "attempt", "status"
    )


@pytest.mark.parametrize(
    ("job", "ids"), [(study_sync_from_pages, "ABD"), (study_sync_with_salvage, "ABCD")]
)
def test_partial_extract_is_quarantined_without_advancing_watermark(
    spark, source, output, job, ids
):
    source.add(
        "api_pages",
        [
            make_page(
                1,
                1,
                link="/2",
                data=[{"id": "A", "modified_date__v": FEB, "new_field": 1}],
            ),
            make_page(2, 1, "/2", data=[{"id": "B", "modified_date__v": JAN}]),
            make_page(3, 2, link="/lost", data=[{"id": "C", "modified_date__v": MAR}]),
            make_page(4, 3, http_status=500),
            make_page(5, 4, "/2"),
            make_page(
                6, 5, connector_id=2, data=[{"id": "D", "modified_date__v": JAN}]
            ),
        ],
    )
    job(spark, source.path, output)
    header, records = read_csv_output(f"{output}/studies_csv")
    assert header == STUDY_FIELDS and sorted(r["id"] for r in records) == list(ids)
    reasons = {
        r["extract_id"]: r["reason"]
        for r in read_parquet_output(f"{output}/incomplete_extracts")
    }
    assert reasons == {2: "MISSING_PAGES", 3: "FAILED_PAGES", 4: "NO_FIRST_PAGE"}
    watermarks_df = read_watermarks(spark, f"{output}/watermarks")
    assert collect_sorted_tuples(watermarks_df, "connector_id", "watermark") == [
        (1, FEB),
        (2, JAN),
    ]


def test_skip_processed_emits_each_study_exactly_once(
    spark, source, output, monkeypatch
):
    source.add("api_pages", [make_page(1, 1, data=[{"id": "A"}, {"id": "A"}])])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendLog, "append", stop)
        study_sync_skip_processed(spark, source.path, output)

    def run_sync():
        return collect_sorted_tuples(
            study_sync_skip_processed(spark, source.path, output),
            "id",
            "skipped_records",
        )

    assert run_sync() == [("A", 1)]
    assert run_sync() == []
    source.add("api_pages", [make_page(2, 2, data=[{"id": "A"}, {"id": "a"}])])
    assert run_sync() == [("a", 0)]
    assert sorted(row["id"] for row in read_parquet_output(f"{output}/handed_on")) == [
        "A",
        "a",
    ]


def test_upsert_does_not_overwrite_newer_study_with_older(spark, tmp_path, output):
    newer_source = Source.empty(tmp_path / "newer")
    older_source = Source.empty(tmp_path / "older")
    newer_source.add(
        "api_pages", [make_page(1, 1, data=[{"id": "A", "modified_date__v": FEB}])]
    )
    old_records = [
        {"id": study_id, "name__v": "old", "modified_date__v": JAN} for study_id in "AB"
    ]
    older_source.add("api_pages", [make_page(2, 2, data=old_records)])
    for load_source in (newer_source, older_source, older_source):
        studies_df = study_pages_upsert(spark, load_source.path, output, loads=1)
    assert collect_sorted_tuples(studies_df, "id", "name__v", "page_id") == [
        ("A", None, 1),
        ("B", "old", 2),
    ]
