"""Tests for the physical query plans of report jobs."""

import inspect
import re

import pytest

from trialsync.catalog import JOBS

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, generated, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, generated.path), capsys)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan


def test_incremental_extract_pushes_down_filter_and_prunes_columns(
    spark, generated, capsys
):
    plan = get_query_plan(
        JOBS["person_extract"](spark, generated.path, modified_after="2025-12"), capsys
    )
    assert "GreaterThan(modified_date__v,2025-12)" in plan
    assert "ReadSchema: struct<change_id:bigint,id:string>" in plan


def test_page_body_is_parsed_once(spark, generated, capsys):
    plan = get_query_plan(JOBS["extract_completeness"](spark, generated.path), capsys)
    # The fallback parsers are conditional and run only on bodies that the typed parser rejects.
    typed_parser_pattern = r"from_json\(StructField\(\w+,ArrayType\(StructType\(StructField\(errors,Variant"
    assert len(re.findall(typed_parser_pattern, plan)) == 1
