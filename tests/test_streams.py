"""Test streaming jobs on shuffled, multi-batch input, including batch replay after a restart."""

from pathlib import Path

import pytest

from tests import awkward, brute_force
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from trialsync.catalog import JOBS
from trialsync.specs import has_sql, load_sql
from trialsync.storage import versioned
from trialsync.storage.versioned import AppendLog
from trialsync.streaming import runner

STREAMED_TABLES = {
    "stream_study_sync": "ctms_studies",
    "stream_person_template": "study_persons",
    "stream_study_staffing": "study_persons",
    "stream_template_gate": "import_rows",
    "stream_create_verify_match": "create_calls",
    "stream_page_health": "api_pages",
    "stream_extract_release": "api_pages",
}


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_batches_and_restarts_do_not_change_the_result(
    spark, awkward_source, source, output, name, table
):
    for static_table in set(awkward.NON_NULLABLE_COLUMNS) - {table}:
        source.add(static_table, awkward_source.rows(static_table))
    rows, job = awkward_source.rows(table), JOBS[name]

    source.add(table, rows[0::3])
    job(spark, source.path, output)
    source.add(table, rows[1::3])
    job(spark, source.path, output)
    delete_last_commit(output)
    source.add(table, rows[2::3])
    job(spark, source.path, output, files_per_batch=1)

    written_files = set(Path(output).rglob("*.parquet"))
    result = collect_dicts(job(spark, source.path, output))
    assert set(Path(output).rglob("*.parquet")) == written_files
    if has_sql(name):
        assert_same_rows(result, awkward_source.sql(load_sql(name)))
    else:
        assert_same_rows(result, getattr(brute_force, name)(awkward_source))
    if name == "stream_template_gate":
        error_count = sum(
            row["code"] != "OK" for row in brute_force.template_validate(awkward_source)
        )
        assert AppendLog(spark, f"{output}/errors").read().count() == error_count


def test_staffing_batch_input_file_count_stays_bounded(
    spark, source, output, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    assignment = {
        "study__clin": "S",
        "state__v": "active_state__v",
        "landed_at": awkward.T0,
    }
    for n in range(40):
        change = {"change_id": n, "id": str(n % 10), "site__clin": str(n % 3)}
        source.add("study_persons", [assignment | change])
    file_counts, original_read = [], versioned._read

    def spy_read(*args):
        df = original_read(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(versioned, "_read", spy_read)
    staffing_df = JOBS["stream_study_staffing"](
        spark, source.path, output, files_per_batch=1
    )
    assert collect_sorted_tuples(staffing_df) == [("S", 10, 10, 3)]
    assert len(file_counts) > 40 and max(file_counts) <= 4


def test_page_health_does_not_modify_shared_session_config(spark, source, monkeypatch):
    observed_partitions = []
    original_start = runner.DataStreamWriter.start

    def spy_start(writer):
        observed_partitions.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_start(writer)

    monkeypatch.setattr(runner.DataStreamWriter, "start", spy_start)
    JOBS["stream_page_health"](spark, source.path)
    assert observed_partitions == [spark.conf.get("spark.sql.shuffle.partitions")]
