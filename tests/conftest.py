"""Shared SparkSession and source data fixtures for the job tests."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import LARGE_INPUT_CONF, Source
from trialsync.session import create_spark_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_spark_session("trialsync tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_CONF)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(spark, data_dir):
    return Source(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(spark, data_dir, tmp_path_factory):
    source = Source(tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward.tables(Source(data_dir / "sf0.001")).items():
        source.add(name, rows)
    return source


@pytest.fixture(params=["generated", "awkward"])
def any_source(request):
    """Provide the generated tables, then the edge-case tables with the large-input Spark config."""
    if request.param == "generated":
        return request.getfixturevalue("generated")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_source")


@pytest.fixture
def source(spark, tmp_path):
    """Create a source directory of empty tables for the test to populate."""
    return Source.empty(tmp_path / "source")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
