"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.exam_rows import clean, table_rows


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hearth-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("hearth-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="hearth-run-")


@pytest.fixture(scope="session")
def deliveries(small_dir):
    return table_rows(small_dir, "heart_exams")


@pytest.fixture(scope="session")
def exams(deliveries):
    """One cleaned row for each exam."""
    return {r["exam_id"]: clean(r) for r in deliveries}


@pytest.fixture(scope="session")
def graded(exams):
    return {k: r for k, r in exams.items() if r["num"] is not None}
