"""The command line: ``trialsync JOB --source FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import get_origin

from pyspark.sql import DataFrame

from trialsync.catalog import JOBS
from trialsync.session import build_session
from trialsync.storage.files import write_table
from trialsync.storage.workspace import scratch_space

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """One subcommand per job, with an option for each of the job's keyword parameters."""
    parser = argparse.ArgumentParser(
        prog="trialsync", description="Run a job or a report."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        text = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(name, help=text.splitlines()[0], description=text)
        command.add_argument(
            "--source", required=True, help="the folder of the raw tables"
        )
        command.add_argument(
            "--output", required=True, help="the folder for results and state"
        )
        if _writes_itself(job):
            skip = "write only the job's own outputs, not the rows that it returns"
            command.add_argument("--skip-result", action="store_true", help=skip)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_option(parameter)
                )
    return parser


def _option(parameter: inspect.Parameter) -> dict:
    kind = get_origin(parameter.annotation) or parameter.annotation
    if parameter.default is parameter.empty:
        option = {"required": True}
    else:
        option = {"default": parameter.default, "help": "default: %(default)s"}
    if kind is bool:
        return option | {"action": argparse.BooleanOptionalAction}
    if kind is Mapping:
        return option | {"type": json.loads, "metavar": "JSON"}
    if kind is Sequence:
        return option | {"nargs": "*", "metavar": "TEXT"}
    numbers = {int: int, int | None: int, float: float}
    return option | {"type": numbers.get(parameter.annotation, str)}


def _writes_itself(job: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(job).parameters


def main(arguments: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job or a report, and store the rows that it returns in ``<output>/results``."""
    options = vars(build_parser(jobs).parse_args(arguments))
    name = options.pop("job")
    skip_result = options.pop("skip_result", False)
    job = jobs[name]
    result_path = f"{options['output']}/results/{name}"
    if not _writes_itself(job):
        del options["output"]
    with scratch_space():
        result = job(build_session(f"trialsync {name}"), **options)
        if not skip_result:
            print(f"{write_table(result, result_path).count()} rows in {result_path}")
