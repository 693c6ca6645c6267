"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epitally.session import build_session
from epitally.sources.inputs import SCHEMAS
from tests.awkward_rows import make_edge_case_rows
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session that retries a failed task once and uses a time zone far from UTC."""
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    sample_path = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    edge_case_rows = make_edge_case_rows()
    tables = {}
    for name in SCHEMAS:
        sample_rows = pq.read_table(sample_path / f"{name}.parquet").to_pylist()
        tables[name] = [
            tuple(row.values()) for row in sample_rows
        ] + edge_case_rows.get(name, [])
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)
