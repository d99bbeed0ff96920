"""Queries over a handful of landed lines whose results are written out by hand.

The table is a folder of several part files, as a large one is stored.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.plans import queries
from kerbside.streaming import queries as streaming
from tests.conftest import same_bag
from tests.fixtures import CLEAN_LINES, DIRTY_LINES

REASONS = {"malformed": 5, "no_features": 1, "no_parameter": 1, "bad_timestamp": 2, "bad_value": 3}
BY_NODE = [("n1", "temperature", 3), ("n2", "temperature", 3), ("n1", "field_z", 2), ("n1", "Temperature", 1), (None, "p", 7), (None, "7", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("small"))
    start = dt.datetime(2024, 1, 4)
    rows = [(i, "made-up.jsonl", start + dt.timedelta(minutes=i), line) for i, line in enumerate(CLEAN_LINES + DIRTY_LINES, 1)]
    table = spark.createDataFrame(rows, "line_id long, file string, received_at timestamp, line string")
    table.repartition(3).write.parquet(f"{out}/sensor_lines.parquet")
    return out


@pytest.mark.parametrize("query", [queries.node_parameter_counts, streaming.streaming_node_parameter_counts])
def test_node_parameter_counts(spark, folder, query):
    assert same_bag(query(spark, folder).collect(), BY_NODE)


@pytest.mark.parametrize("query", [queries.rejects_by_reason, streaming.streaming_rejects_by_reason])
def test_rejects_by_reason(spark, folder, query):
    assert dict(map(tuple, query(spark, folder).collect())) == REASONS


def test_node_location_labels(spark, folder):
    got = dict(map(tuple, queries.node_location_labels(spark, folder).collect()))
    assert got == {"n1,(41.5,-87.5),g1": 3, "n2,(41.75,-87.25),g2": 3}


def test_feature_key_counts(spark, folder):
    got = dict(map(tuple, queries.feature_key_counts(spark, folder).collect()))
    assert got == {"parameter": 18, "value_hrf": 17, "node_id": 10, "unit": 1}


def test_record_preview(spark, folder):
    rows = queries.record_preview(spark, folder).selectExpr(
        "rank", "line_id", "unix_millis(ts)", "latitude", "longitude", "geohash", "parameter", "node_id", "value").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 1704067200000, 41.5, -87.5, "g1", "temperature", "n1", 100.0),
        (2, 2, 1704067200001, 41.5, -87.5, "g1", "temperature", "n1", 10.0)]


def test_streaming_range_aggregate(spark, folder):
    rows = streaming.streaming_range_aggregate(spark, folder, "temperature", "2024-01-01", "2024-01-03").collect()
    assert [tuple(r) for r in rows] == [("temperature", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 3, 10.0, 30.0, 20.0)]
