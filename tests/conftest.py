"""Shared fixtures: one local Spark session, the test tables and DuckDB.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import duck_views


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kiln-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("kiln-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    """The sf0.01 tables."""
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="kiln-case-")
