"""Tests for CSV files split across tasks. All inputs, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import make_csv_file
from tests.brute_force import parse_csv
from tests.support import collect_sorted_tuples, read_parquet_output
from trialsync.plans.templates.files import csv_template_ingest, template_folder_load
from trialsync.session import CSV_RANGE_SETTING
from trialsync.sources.csv_files import (
    explode_file_records,
    parse_files,
    parse_ranges,
    summarise_files,
)
from trialsync.sources.csv_ranges import read_ranges

DEFECTS = {
    None: "MISSING",
    "\n\r\n\n\n": "NO_HEADER",
    'a,b\n1,2\n"open\n3,4\n5,6\n': "OPEN_QUOTE",
    'a,b\n1,2\n"x\n\n",2,"\n3"\n1,2\n': "WIDE_RECORD",
    '\ufeff"c\n\nd",a,b\n\n\ufeff1,"\n""\n",in"side\n\ufeff"x,2\n': None,
}


def generate_csv_contents(count):
    rng = random.Random(7)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x",
        "é😀",
        "\ufeff",
        '"\n"',
    ]
    bodies = (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)
    )
    return [f"a,b,c,d\n{body}" for body in bodies]


def expected_records(contents):
    records = []
    for file_key, content in contents.items():
        _, rows = parse_csv(content) or (None, [])
        numbered_rows = [
            (file_key, record_no, row["a"], row["b"])
            for record_no, row in enumerate(rows, 1)
        ]
        records += numbered_rows or [(file_key, None, "", "")]
    return sorted(records, key=repr)


def collect_parsed_records(parsed_df, key_column):
    records_df = explode_file_records(
        parsed_df.withColumn("name", F.col(key_column)), {"a": "a", "b": "b"}, "name"
    )
    return collect_sorted_tuples(records_df.fillna(""), "name", "record_no", "a", "b")


@pytest.mark.parametrize("size", [1, 5, 14, 1000])
def test_records_numbering_and_defects_are_independent_of_range_size(
    spark, configure, size
):
    configure({CSV_RANGE_SETTING: str(size)})
    contents = dict(enumerate([*DEFECTS, *generate_csv_contents(400)]))
    parsed_df = parse_files(
        spark.createDataFrame(contents.items(), "file_id long, content string")
    )
    assert collect_parsed_records(parsed_df, "file_id") == expected_records(contents)
    defects = dict(
        collect_sorted_tuples(summarise_files(parsed_df), "file_id", "defect")
    )
    assert [defects[file_id] for file_id in range(len(DEFECTS))] == list(
        DEFECTS.values()
    )
    assert {n for n in defects if defects[n]} == {
        n for n in contents if not parse_csv(contents[n])
    }


@pytest.mark.parametrize("size", [3, 20])
def test_parses_byte_ranges_that_split_multibyte_characters(
    spark, configure, tmp_path, size
):
    configure({CSV_RANGE_SETTING: str(size)})
    contents = {
        f"list {n}%.csv": text
        for n, text in enumerate([*DEFECTS, *generate_csv_contents(25)])
        if n
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    parsed_df = parse_ranges(read_ranges(spark, str(tmp_path)))
    assert collect_parsed_records(parsed_df, "file_name") == expected_records(contents)


def build_large_template(n_rows):
    buffer = io.StringIO()
    rows = ((f"user{n}", f'line\n"{n}"\n') for n in range(n_rows))
    csv.writer(buffer).writerows([("User Name", "Company"), *rows])
    return buffer.getvalue()


def test_large_file_is_scanned_once_and_split_across_partitions(spark, configure):
    configure({CSV_RANGE_SETTING: "4096"})
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    files_df = spark.createDataFrame(
        [(1, build_large_template(5000))], "file_id long, content string"
    )
    records_df = explode_file_records(
        parse_files(files_df.mapInArrow(count_scanned_rows, files_df.schema)),
        {"u": "User Name"},
    )
    rows = records_df.select(
        "record_no", "u", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted((row.record_no, row.u) for row in rows) == [
        (n + 1, f"user{n}") for n in range(5000)
    ]
    assert len({row.task for row in rows}) >= 4 and rows_scanned.value == 1


def test_folder_load_matches_table_ingest(spark, configure, source, tmp_path, output):
    configure({CSV_RANGE_SETTING: "512"})
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "users.csv").write_bytes(build_large_template(300).encode())
    (landing_dir / "broken.csv").write_text('User Name\n"open\n' + "more\n" * 500)
    source.add("csv_files", [make_csv_file(1, "template", build_large_template(300))])
    columns = ("row_no", "user_name", "company")
    loaded_df = template_folder_load(spark, str(landing_dir), output)
    assert collect_sorted_tuples(loaded_df, *columns) == collect_sorted_tuples(
        csv_template_ingest(spark, source.path), *columns
    )
    (unreadable_file,) = read_parquet_output(f"{output}/unreadable_files")
    assert (unreadable_file["file_name"], unreadable_file["reason"]) == (
        "broken.csv",
        "OPEN_QUOTE",
    )
