from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from feedweir.queries.inputs import daily_feed
from feedweir.session import build_session
from tests import odd_tables
from tests.helpers import TABLES


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR, without added odd rows",
    )


def sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*, 2]", settings)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return the input directory: sf0.001 plus the edge cases in ``odd_tables``, unless ``--tables`` is set."""
    samples_dir = sample_data_dir()
    if subdir := request.config.getoption("--tables", None):
        return str(samples_dir / subdir)
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.extend(samples_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def feed(spark):
    return daily_feed(spark)
