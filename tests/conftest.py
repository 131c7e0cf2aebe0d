"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from finishline.session import build_session
from finishline.sources.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a large UTC offset and DST, neither of which should affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of the smallest sample dataset (about 100 training users)."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Directory of a sample dataset large enough to train a model (about 1,000 users)."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of synthetic tables with many ties, duplicates, boundary values and missing values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every table."""
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def workspace(spark, tmp_path):
    """An empty workspace."""
    return Workspace.open(spark, tmp_path / "work")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
