"""Compare each deterministic job with its SQL or brute-force reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import LARGE_INPUT_CONF, Source, assert_same_rows, collect_dicts
from trialsync.catalog import JOBS
from trialsync.specs import has_sql, load_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(brute_force, name)]
OFFLINE_JOBS = [
    name
    for name, job in JOBS.items()
    if "base_url" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def sources(generated, awkward_source, tmp_path_factory):
    empty_source = Source.empty(tmp_path_factory.mktemp("empty"))
    return {"generated": generated, "awkward": awkward_source, "empty": empty_source}


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    """Run the selected tests' jobs in a thread pool, since a single job leaves cores idle."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(key, value)

    def run_job(dataset, name):
        return collect_dicts(
            JOBS[name](
                large_input_session if dataset == "awkward" else spark,
                sources[dataset].path,
            )
        )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_reference(runs, sources, tables, name):
    expected = sources[tables].sql(load_sql(name))
    assert expected
    assert_same_rows(runs[tables, name].result(), expected)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force_reference(runs, sources, tables, name):
    expected = getattr(brute_force, name)(sources[tables])
    assert expected
    assert_same_rows(runs[tables, name].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", OFFLINE_JOBS)
def test_empty_input_returns_empty_result(runs, tables, name):
    assert runs[tables, name].result() == []
