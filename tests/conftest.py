"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from floodgauge.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.comparison import SqlTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On a local disk, the default checkpoint file manager spawns several processes per file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to three weeks of traffic data, enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def large_sql(large_dir) -> SqlTables:
    return SqlTables(large_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
