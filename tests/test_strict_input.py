"""Lines, dates and zones that look usable and are not; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.functions.dates import normalise_date
from kerbside.operators.readings import feature_entries, typed_readings
from kerbside.operators.requests import answer_requests, validate_requests
from kerbside.sources.records import parse_records
from kerbside.streaming import queries as streaming
from tests.conftest import same_bag

GOOD = '{"timestamp":1704067200000,"latitude":41.5,"longitude":-87,"geohash":"dp3","features":{"node_id":"n","parameter":"temperature","value_hrf":1.5}}'
BAD = [GOOD + x for x in ("]", "] x", "],[", ",{}]", ",{}", ',{"_end":"0"}', ',{"_end":"0"}]', " x", GOOD)] + [
    "null", "", " ", "5", "[]", "[" + GOOD + "]", "﻿" + GOOD, '{"features":"{\\"parameter\\":\\"temperature\\"}"}', '{"features":5}', '{"features":[]}']
FINE = [GOOD, f" {GOOD}\r", '{"_end":"x"}', '{"features":null}', "{}", '{"features":{}}']


@pytest.mark.parametrize("options", [{}, {"keep_entries": True}, {"exact_numbers": True}])
def test_only_whole_objects_are_usable(spark, options):
    lines = spark.createDataFrame(list(enumerate(BAD + FINE)), "line_id long, line string")
    got = {r.line_id: (r.malformed, r.features_present) for r in parse_records(lines, **options).collect()}
    assert [BAD[i] for i in range(len(BAD)) if not got[i][0]] == []
    assert [got[len(BAD) + i] for i in range(len(FINE))] == [(False, True)] * 2 + [(False, False)] * 3 + [(False, True)]


def test_quoted_coordinates_and_padded_times_are_not_numbers(spark):
    quoted = GOOD.replace("41.5", '"41.5"').replace("1704067200000", '"1704067200000\\n"')
    lines = spark.createDataFrame([(1, GOOD), (2, quoted)], "line_id long, line string")
    good, bad = typed_readings(lines).orderBy("line_id").collect()
    assert (good.latitude, good.longitude, good.geohash, good.node_id, good.value) == (41.5, -87.0, "dp3", "n", 1.5)
    assert (bad.latitude, bad.longitude, bad.ts) == (None, -87.0, None)
    assert {(r.feature, r.feature_value) for r in feature_entries(lines.where("line_id = 1")).collect()} == {
        ("node_id", "n"), ("parameter", "temperature"), ("value_hrf", "1.5")}


def test_dates_end_with_the_day_and_start_in_year_one(spark):
    rows = [(i, "t", d, "2024-03-01", "avg", None) for i, d in enumerate(("2024-01-01", "2024-01-01\n", "0000-01-01", "0001-01-01"))]
    requests = spark.createDataFrame(rows, "request_id long, parameter string, start_date string, end_date string, fn string, tz string")
    assert [r.status for r in validate_requests(requests).orderBy("request_id").collect()] == ["ok", "bad_start", "bad_start", "ok"]
    for text in ("2024-01-01\n", "0000-01-01"):
        with pytest.raises(ValueError):
            normalise_date(text)


def test_odd_requests_leave_the_others_alone(spark):
    readings = spark.createDataFrame([(dt.datetime(2024, 1, 2, 5), "t", 4.0), (dt.datetime(1890, 1, 2), "t", 1.0)], "ts timestamp, parameter string, value double")
    rows = [(1, "t", "2024-01-01", "2024-01-03", "avg", None), (2, "t", "2024-01-01", "2024-01-03", "avg", "localtime"),
            (3, "t", "1880-01-01", "2024-01-03", "min", "Europe/Amsterdam"), (4, "t", "2024-01-01", "2024-01-03", "avg", "Factory")]
    requests = spark.createDataFrame(rows, "request_id long, parameter string, start_date string, end_date string, fn string, tz string")
    got = {r.request_id: (r.n, r.value) for r in answer_requests(readings, requests).collect()}
    assert got == {1: (1, 4.0), 3: (2, 1.0)}
    assert answer_requests(readings, requests.where("request_id = 2")).collect() == []


@pytest.mark.parametrize("name", ["parameter_counts", "ingest_readings", "rejects_by_reason", "node_parameter_counts", "range_aggregate"])
def test_streams_read_folders_of_part_files(spark, data_root, scratch_dir, name):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/sensor_lines.parquet").repartition(3).write.parquet(f"{scratch_dir}/sensor_lines.parquet")
    query = getattr(streaming, f"streaming_{name}")
    whole = query(spark, source).collect()
    assert whole and same_bag(query(spark, scratch_dir).collect(), whole)
