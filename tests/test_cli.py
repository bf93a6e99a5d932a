"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.awkward import make_pending_study
from tests.support import read_csv_output, read_parquet_output
from trialsync.catalog import JOBS
from trialsync.cli import build_parser, main


@pytest.mark.parametrize("name", ["--help", *JOBS])
def test_help_prints_usage_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "usage: trialsync" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    path_args = ["--source", "a", "--output", "b"]
    options = ["--role-map", '{"Nurse": "Helper"}', "--batch-size", "7"]
    parsed = build_parser().parse_args(["person_onboarding", *path_args, *options])
    assert (parsed.role_map, parsed.batch_size) == ({"Nurse": "Helper"}, 7)
    parsed = build_parser().parse_args(
        ["stream_page_health", *path_args, "--files-per-batch", "2"]
    )
    assert parsed.files_per_batch == 2


def test_cli_runs_job_and_report(spark, source, output):
    source.add("ctms_studies", [make_pending_study("A", "2025", ["Vendor"])])
    path_args = ["--source", source.path, "--output", output]
    main(
        [
            "study_sync",
            *path_args,
            "--irt-partners",
            "vendor",
            "other",
            "--keep-exports",
        ]
    )
    (record,) = read_csv_output(f"{output}/studies_csv/run_no=1")[1]
    assert record["organization_names"] == "IRT study"
    main(["study_list_reconcile", *path_args])
    (finding,) = read_parquet_output(f"{output}/results/study_list_reconcile")
    assert finding["finding"] == "CTMS_ONLY"


def test_skip_result_omits_result_output(spark, source, output):
    main(
        [
            "active_study_lists",
            "--source",
            source.path,
            "--output",
            output,
            "--skip-result",
        ]
    )
    assert {path.name for path in Path(output).iterdir()} == {
        "cdms_study_list",
        "ctms_study_list",
    }
