"""Test the outputs of the template validation and user import jobs."""

import json
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    select_columns,
    collect_sorted_tuples,
    read_csv_output,
    read_json_output,
    read_parquet_output,
)
from trialsync.plans.templates.files import csv_template_ingest, template_file_validate
from trialsync.plans.templates.imports import (
    user_access_append_merge,
    user_import_csv_handoff,
    user_import_payloads,
)
from trialsync.plans.templates.ingest import csv_folder_ingest
from trialsync.plans.templates.validate import (
    template_validate,
    template_validate_inverted,
)
from trialsync.rules import TEMPLATE_COLUMNS, TEMPLATE_HEADERS
from trialsync.specs import load_sql


@pytest.mark.parametrize("release_valid_rows", [False, True])
def test_validation_writes_ordered_errors_and_unchanged_rows(
    spark, awkward_source, output, release_valid_rows
):
    template_validate(
        spark, awkward_source.path, output, release_valid_rows=release_valid_rows
    )
    rows = brute_force.validate(
        awkward_source, brute_force.build_listed_lookup(awkward_source)
    )
    errors = [row for row in rows if row["errors"]]
    assert read_parquet_output(f"{output}/errors") == select_columns(
        errors, "upload_id", "row_no", "code", "message"
    )
    released = [
        r["cells"]
        for r in rows
        if r["released"] or release_valid_rows and not r["errors"]
    ]
    assert_same_rows(read_parquet_output(f"{output}/released_rows"), released)


def test_inverted_lookup_is_written_as_study_site_pairs(spark, awkward_source, output):
    template_validate_inverted(spark, awkward_source.path, output)
    lookup = brute_force.build_inverted_lookup(awkward_source)
    pairs = [
        {"study": study, "site": site}
        for study, sites in lookup.items()
        for site in sites
    ]
    assert_same_rows(read_parquet_output(f"{output}/study_site_lookup"), pairs)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (csv_template_ingest, "template_rows"),
        (template_file_validate, "passed_records"),
    ],
)
def test_quarantines_unreadable_files_and_preserves_records(
    spark, awkward_source, output, job, table
):
    job(spark, awkward_source.path, output)
    verdicts = {
        r["file_id"]: r["verdict"]
        for r in brute_force.template_file_validate(awkward_source)
    }
    quarantined = read_parquet_output(f"{output}/unreadable_files")
    assert sorted(r["file_id"] for r in quarantined) == sorted(
        f for f in verdicts if verdicts[f] == "UNREADABLE"
    )
    assert {row["reason"] for row in quarantined} == {
        "MISSING",
        "NO_HEADER",
        "OPEN_QUOTE",
        "WIDE_RECORD",
    }
    records = brute_force.parse_template_records(awkward_source)
    if job is template_file_validate:
        records = [
            record for record in records if verdicts[record["file_id"]] == "PASSED"
        ]
    assert_same_rows(read_parquet_output(f"{output}/{table}"), records)


def test_writes_one_csv_per_released_upload_regardless_of_size(
    spark, awkward_source, output, as_if_large, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "4"})
    expected = brute_force.user_import_csv_handoff(awkward_source)
    uploads = brute_force.group_rows_by_key(expected, "upload_id", "row_no")
    assert max(map(len, uploads.values())) > 8
    for _ in range(2):
        user_import_csv_handoff(spark, awkward_source.path, output)
        for upload_id, rows in uploads.items():
            header, records = read_csv_output(
                f"{output}/uploads_csv/upload_id={upload_id}"
            )
            assert header == TEMPLATE_HEADERS
            assert records == [
                {h: row[name] for name, h in TEMPLATE_COLUMNS.items()} for row in rows
            ]
        assert len(list(Path(output).rglob("*.csv"))) == len(uploads)


@pytest.mark.parametrize("batch_size", [7, 500])
def test_payloads_contain_each_row_once_in_order(spark, any_source, output, batch_size):
    batches = collect_dicts(
        user_import_payloads(spark, any_source.path, output, batch_size=batch_size)
    )
    expected = brute_force.payload_batches(any_source, batch_size)
    assert_same_rows(
        [b | {"payload": json.dumps(json.loads(b["payload"]))} for b in batches],
        expected,
    )
    written_payloads = map(json.dumps, read_json_output(f"{output}/payloads"))
    assert sorted(written_payloads) == sorted(batch["payload"] for batch in expected)


def test_empty_input_writes_no_payloads(spark, source, output):
    user_import_payloads(spark, source.path, output)
    assert read_json_output(output) == []


def test_user_access_merge_is_idempotent(spark, awkward_source, output):
    for loads in (3, 1):
        access_df = user_access_append_merge(
            spark, awkward_source.path, output, loads=loads
        )
    assert_same_rows(
        collect_dicts(access_df),
        awkward_source.sql(load_sql("user_access_append_merge")),
    )


def test_ingested_csv_folder_can_be_validated(spark, tmp_path, output):
    # The users and studies are synthetic test data.
    files = {
        "template/good.csv": "User Name,Study,Site Access\nann,S-1,North\n",
        "template/bad.csv": 'Study,User Name,Site Access\r\nS-1,bob,\r\nS-1,cy,"North, South"\r\n',
        "template/cut.csv": 'User Name\n"ann',
        "study_sites/list.csv": "name__v,sites__vr\nS-1,{}\nS-1,{'data': [{'name__v': 'North'}]}\n",
        "cdms_users/users.csv": "user_name__v\n bob\n",
    }
    for name, text in files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode())
    report_df = csv_folder_ingest(spark, str(tmp_path / "drop"), output)
    defects = collect_sorted_tuples(
        report_df.dropna(subset="defect"), "file_name", "defect"
    )
    assert defects == [("cut.csv", "OPEN_QUOTE")]
    assert collect_sorted_tuples(
        template_validate(spark, output), "user_name", "message", "released"
    ) == [
        ("ann", None, True),
        ("bob", "Row 2: User 'bob' already exists in CDMS.", False),
        (
            "cy",
            "Row 3: Site(s) [' South'] do not exist for study 'S-1' and user 'cy'.",
            False,
        ),
    ]
