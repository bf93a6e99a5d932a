"""Tests for column expressions on edge-case strings. All malformed inputs are synthetic."""

import random
import sys
from datetime import date, datetime

import pytest
import regex
from pyspark.sql import functions as F

from tests import awkward, brute_force
from trialsync.functions.literals import nested_names
from trialsync.functions.names import surname_key
from trialsync.functions.studies import study_class
from trialsync.functions.template import study_role, build_template_columns
from trialsync.functions.text import WHITE_SPACE, printed_list, tidy, normalise_names
from trialsync.functions.times import strict_date, strict_time
from trialsync.sources.csv_files import explode_file_records, parse_files
from trialsync.sources.responses import parse_responses


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[0] for row in df.orderBy("n").select(column_fn(F.col("value"))).collect()
    ]


def generate_random_texts(alphabet, count, max_length):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", all_chars))


def test_tidy_trims_only_leading_and_trailing_whitespace(spark):
    texts = [None, *generate_random_texts(WHITE_SPACE + "ab\u200b😀" * 5, 300, 6)]
    assert evaluate(spark, tidy, texts) == [brute_force.trim(text) for text in texts]


def test_printed_list_matches_python_repr(spark):
    texts = generate_random_texts(
        "a '\"\\%\t\n\r\0\x7f\x85\xa0\xadé \ufeff😀\U000e0001", 600, 5
    )
    lists = [[], *(texts[n : n + 3] for n in range(0, 600, 3))]
    assert evaluate(spark, printed_list, lists, "array<string>") == [
        repr(x) for x in lists
    ]


def test_strict_parsers_return_null_for_invalid_dates_and_timestamps(
    spark, as_if_large
):
    dates = [
        "2024-02-29",
        "2025-02-29",
        "2025-3-01",
        "2025-03-01 ",
        "2025-03-01\n",
        "",
        None,
    ]
    assert evaluate(spark, strict_date, dates) == [date(2024, 2, 29)] + [None] * 6
    timestamps = [
        f"2025-03-09T{time_part}"
        for time_part in ("02:30:00.125Z", "24:00:00.000Z", "02:30:00Z")
    ]
    assert evaluate(spark, strict_time, timestamps) == [
        datetime(2025, 3, 9, 2, 30, 0, 125000),
        None,
        None,
    ]


def test_study_class(spark):
    cases = [
        (None, ""),
        ([], ""),
        (["\xa0"], ""),
        (["null"], ""),
        (["[]"], ""),
        (["Teshmarind", None], ""),
        (["", ""], "Non IRT study"),
        (["Quorvane  Allocation Systems LLC"], "Non IRT study"),
        (["Acme", "the TESHMARIND group"], "IRT study"),
    ]
    names, expected = zip(*cases)
    assert evaluate(spark, study_class, names, "array<string>") == list(expected)


def test_study_role_requires_exact_match(spark):
    roles = ["Study Nurse", "study nurse", "Study Nurse ", None]
    assert evaluate(spark, study_role, roles) == [
        "CDMS Clinical Research Coordinator",
        "",
        "",
        "",
    ]


def test_rejects_unknown_template_constant(spark):
    with pytest.raises(ValueError, match="langauge"):
        build_template_columns({"langauge": "de"})


def test_surname_variants_normalise_to_same_key(spark):
    spellings = [
        "Kovalenko",
        "van Kowalenko",
        "Коваленко",
        "Cøvällénko",
        "d.kovalenko12",
    ]
    assert (
        evaluate(spark, surname_key, [*spellings, "12", None])
        == ["kovalenko"] * 5 + [None] * 2
    )


def test_nested_names_matches_python_literal_parsing(spark):
    names = generate_random_texts("a '\"\\{}:,\xa0\n", 400, 5)
    literals = [
        repr({"data": [{"name__v": x} for x in names[n : n + 2]]}) for n in range(400)
    ]
    cells = [*awkward.LITERAL_CELLS, *literals, *(cell[:-3] for cell in literals[:20])]

    def parse_cell(cell):
        return F.struct(
            normalise_names(nested_names(cell)["names"]), nested_names(cell)["intact"]
        )

    actual = [
        (set(parsed_names), intact)
        for parsed_names, intact in evaluate(spark, parse_cell, cells)
    ]
    assert actual == [brute_force.parse_cell_names(cell) for cell in cells]


def test_nested_names_does_not_execute_cell_contents(spark, tmp_path):
    marker = tmp_path / "marker"
    cell = f"{{'data': [{{'name__v': open({str(marker)!r}, 'w').name}}]}}"
    assert evaluate(spark, nested_names, [cell]) == [([], False)]
    assert not marker.exists()


def test_csv_parsing_matches_reference_parser_on_random_input(spark):
    tokens = ["a", "b", "NA", ",", '"', '"', "\n", "\n", "\r\n", "\r", "\\", " ", "😀"]
    texts = [
        "b,a,c\n" + text for text in generate_random_texts(tokens, 1500, 14)
    ] + generate_random_texts(tokens, 500, 9)
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_id int, content string"
    )
    records_df = explode_file_records(
        parse_files(files_df), {"a": "a", "b": "b"}, "defect"
    )
    actual = {}
    for row in records_df.orderBy("file_id", "record_no").collect():
        actual.setdefault(row.file_id, None if row.defect else [])
        if row.record_no:
            actual[row.file_id].append((row.a, row.b))
    parsed = map(brute_force.parse_csv, texts)
    assert list(actual.values()) == [
        p and [(r["a"], r["b"]) for r in p[1]] for p in parsed
    ]


def test_parse_responses_keeps_last_value_for_duplicate_json_key(spark):
    responses_df = spark.createDataFrame(
        [(200, '{"a": "1", "a": "2"}')], "http_status int, body string"
    )
    assert parse_responses(responses_df, "a string").select(
        "fault", "response.a"
    ).first() == (None, "2")
