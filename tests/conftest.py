"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample snapshots."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heliovane.sources.lake import Lake
from tests.awkward import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("heliovane-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to a realistic snapshot. Set ``TEST_SNAPSHOT`` to use another from the same directory."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SNAPSHOT", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small snapshot of edge-case rows. Set ``TEST_SEED`` to generate different rows."""
    return write_edge_case_snapshot(
        tmp_path_factory.mktemp("awkward"), int(os.environ.get("TEST_SEED", "1"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a snapshot in which every table is empty."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))
