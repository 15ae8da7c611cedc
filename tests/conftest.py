"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from hirelake.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Path to a warehouse of realistic sample data with 34,000 hires."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd(odd_rows, tmp_path_factory):
    """Path to a small warehouse of mostly edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(odd_rows, tmp_path_factory):
    """Path to a warehouse with empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in odd_rows}
    )


@pytest.fixture
def output(tmp_path):
    """Temporary path for a job's output."""
    return str(tmp_path / "output")
