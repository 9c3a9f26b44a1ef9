from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (set by the environment)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salescope-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("salescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    alt = os.path.join(data_dir(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd-rows table copy next to the test data")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="salescope-run-")
