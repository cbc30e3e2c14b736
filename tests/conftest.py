"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from metricworks.session import build_session, overridden
from metricworks.sources.outputs import JobOutput
from tests.awkward_tables import write_edge_case_tables
from tests.settings import LARGE_SCALE_SETTINGS, TEST_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    session = build_session("metricworks tests", TEST_SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=600, seed=1)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Return a directory of empty tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0, seed=0)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths (salted joins and partitioned sorts) on small tables."""
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and the large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def out(spark, tmp_path):
    """Return a ``JobOutput`` for an empty output directory."""
    return JobOutput(spark, str(tmp_path / "out"))
