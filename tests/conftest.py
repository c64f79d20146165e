"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes
from the ``TEST_DATA_DIR`` environment variable; tests that read tables are
skipped when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tripweave-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripweave-ckpt-"))
    yield session
    session.stop()


def _data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = _data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """The smallest scale of the test tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="tripweave-test-")
