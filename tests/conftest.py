"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kerbside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _key(value):
    if isinstance(value, float):
        return ("f", "nan" if math.isnan(value) else round(value, 3))
    return ("v", repr(value))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_bag(got, expected) -> bool:
    """Rows equal as multisets, floats compared with a relative tolerance of 1e-9."""
    g = sorted((tuple(r) for r in got), key=lambda r: [_key(v) for v in r])
    e = sorted((tuple(r) for r in expected), key=lambda r: [_key(v) for v in r])
    if len(g) != len(e):
        return False
    return all(_close(x, y) for x, y in zip(g, e))


def first_difference(got, expected):
    g = sorted((tuple(r) for r in got), key=lambda r: [_key(v) for v in r])
    e = sorted((tuple(r) for r in expected), key=lambda r: [_key(v) for v in r])
    for x, y in zip(g, e):
        if not _close(x, y):
            return x, y
    return None
