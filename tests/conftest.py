"""Shared Spark session and test-data locations.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ballotline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ballotline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", work)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
