import pytest

from tests.llm.support import read_parquet_rows
from tests.support import read_parquet_output
from trialsync.cli import main
from trialsync.llm.jobs import JOBS


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"], JOBS)
    assert "--source" in capsys.readouterr().out


def test_job_runs_from_cli(spark, corpus, output):
    path_args = ["--source", str(corpus), "--output", output]
    main(["url_verdicts", *path_args, "--max-bad-rate", "0.001"], JOBS)
    rows = read_parquet_output(f"{output}/results/url_verdicts")
    assert len(rows) == len(read_parquet_rows(corpus, "pages"))
    assert {row["verdict"] for row in rows if not row["rule"]} == {"block"}
