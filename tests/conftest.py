"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sitelab.session import local_session
from sitelab.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = local_session(
        app_name="sitelab-tests",
        extra={
            "spark.sql.warehouse.dir": str(root / "spark-warehouse"),
            "spark.checkpoint.dir": str(root / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small raw tables (lists of dicts, missing columns NULL) and return their folder."""

    def write(**tables: list[dict]) -> str:
        folder = tmp_path / "tables"
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            cols = [f.name for f in schema.fields]
            data = [tuple(r.get(c) for c in cols) for r in rows]
            spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write
