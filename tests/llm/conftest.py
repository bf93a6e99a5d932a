"""Fixture for the generated corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    return data_dir / "sf0.01"
