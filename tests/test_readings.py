"""Golden cases for parsing, typing, rejects and the reading aggregates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.operators import aggregates as agg
from kerbside.operators import filters, readings
from kerbside.sources.records import parse_records
from tests.fixtures import CLEAN_LINES, DIRTY_LINES, ODD_LINES


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_id long, line string")


@pytest.fixture(scope="module")
def clean(spark):
    return readings.typed_readings(lines_df(spark, CLEAN_LINES))


@pytest.fixture(scope="module")
def dirty(spark):
    return lines_df(spark, DIRTY_LINES)


def test_parameter_counts_are_exact_and_byte_ordered(clean):
    rows = agg.parameter_counts(clean).orderBy("parameter").collect()
    assert [(r["parameter"], r["n"]) for r in rows] == [("Temperature", 1), ("field_z", 2), ("temperature", 6)]


@pytest.mark.parametrize(
    "fn, expected", [("min", 10.0), ("max", 30.0), ("avg", 20.0)]
)
def test_range_aggregate_ends_are_exclusive(clean, fn, expected):
    rows = agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "temperature", fn).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["start_date"], r["end_date"], r["parameter"], r["fn"], r["value"]) == (
        dt.date(2024, 1, 1), dt.date(2024, 1, 3), "temperature", fn, expected)


@pytest.mark.parametrize("fn, expected", [("min", -50.0), ("max", 30.0), ("avg", 0.0)])
def test_range_aggregate_midnight_in_another_zone(clean, fn, expected):
    rows = agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "temperature", fn, "America/Chicago").collect()
    assert [r["value"] for r in rows] == [expected]


def test_range_aggregate_true_maximum_and_quoted_numbers(clean):
    assert agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "field_z", "max").first()["value"] == -2.0
    assert agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "Temperature", "avg").first()["value"] == 7.5


def test_range_aggregate_gives_no_row_when_nothing_matches(clean):
    assert agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "humidity", "avg").count() == 0
    assert agg.range_aggregate(clean, "2024-01-02", "2024-01-02", "temperature", "avg").count() == 0


@pytest.mark.parametrize("start", ["2024-1-1", "2023-12-32", "2024-01-01"])
def test_dates_are_padded_and_roll_over(clean, start):
    r = agg.range_aggregate(clean, start, "2024-01-03", "temperature", "avg").first()
    assert r["start_date"] == dt.date(2024, 1, 1)
    assert r["value"] == 20.0


@pytest.mark.parametrize(
    "start, fn", [("2024-01-01", "sum"), ("2024-01-01", "MAX"), ("2024-01-01", " avg"), ("2024-01-01x", "avg"), ("", "avg")]
)
def test_bad_arguments_raise_before_reading(clean, start, fn):
    with pytest.raises(ValueError):
        agg.range_aggregate(clean, start, "2024-01-03", "temperature", fn)


def test_bad_zone_raises(clean):
    with pytest.raises(ValueError):
        agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "temperature", "avg", "Mars/Olympus")


def test_outlier_report_keeps_duplicates_and_strict_bounds(clean):
    rows = filters.outlier_report(clean, "temperature", 10, 30).orderBy("value").collect()
    assert [(r["node_id"], r["latitude"], r["geohash"], r["value"]) for r in rows] == [
        ("n2", 41.75, "g2", -50.0), ("n1", 41.5, "g1", 100.0), ("n1", 41.5, "g1", 100.0)]


def test_outlier_report_with_inverted_bounds_keeps_every_number(clean):
    assert filters.outlier_report(clean, "temperature", 30, 10).count() == 6


def test_outlier_bounds_must_be_numbers(clean):
    with pytest.raises(ValueError):
        filters.outlier_report(clean, "temperature", "low", 10)


def test_feature_entries_list_unknown_keys(spark):
    assert readings.feature_entries(lines_df(spark, CLEAN_LINES)).count() == 28


def test_reject_reasons_in_order(dirty):
    _, rejected = readings.split_rejects(dirty)
    got = {r["line_id"]: r["reason"] for r in rejected.collect()}
    assert got == {
        1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 14: "malformed",
        5: "no_features", 6: "no_parameter", 7: "bad_timestamp", 8: "bad_timestamp",
        9: "bad_value", 10: "bad_value", 11: "bad_value",
    }


def test_kept_and_rejected_add_up(dirty):
    kept, rejected = readings.split_rejects(dirty)
    assert sorted(r["line_id"] for r in kept.collect()) == [12, 13, 15]
    assert kept.count() + rejected.count() == len(DIRTY_LINES)


def test_counts_keep_bad_timestamps_and_values(dirty):
    rows = agg.parameter_counts(readings.typed_readings(dirty)).collect()
    assert {r["parameter"]: r["n"] for r in rows} == {"7": 1, "p": 7}


def test_aggregates_ignore_nan_and_repeated_key_takes_last(dirty):
    rows = readings.typed_readings(dirty)
    stats = {fn: agg.range_aggregate(rows, "2024-01-01", "2024-01-03", "p", fn).first()["value"] for fn in agg.FUNCTIONS}
    assert stats == {"min": 2.0, "max": 60.0, "avg": 31.0}


def test_outlier_report_needs_no_timestamp(dirty):
    from kerbside.functions.labels import location_label

    report = filters.outlier_report(readings.typed_readings(dirty), "p", 0, 10)
    labelled = report.select(location_label(F.col("node_id"), F.col("latitude"), F.col("longitude"), F.col("geohash")).alias("label"), "value")
    assert sorted((r["label"], r["value"]) for r in labelled.collect()) == [
        (",(42.0,null),null", 60.0), (",(null,null),null", 50.0)]


def test_odd_lines(spark):
    parsed = {r["line_id"]: r for r in parse_records(lines_df(spark, ODD_LINES), exact_numbers=True).collect()}
    assert parsed[1]["malformed"]  # byte-order mark
    assert parsed[2]["malformed"]  # single quotes
    assert parsed[3]["malformed"]  # bare NaN
    assert not parsed[4]["malformed"] and parsed[4]["value_hrf"] == " 1.5e1 "
    assert not parsed[5]["malformed"] and parsed[5]["timestamp"] is None and parsed[5]["parameter"] is None
    assert parsed[6]["parameter"] == "temp" and parsed[6]["value_hrf"] == "Infinity"
    assert not parsed[7]["malformed"] and parsed[7]["features_present"] is False
    assert parsed[8]["timestamp"] == "1.704153600E+12" and parsed[8]["value_hrf"] == "0.00042"
    assert parsed[9]["malformed"]  # a JSON null, not an object
    assert parsed[10]["malformed"]  # a second object after the first
    typed = {r["line_id"]: r for r in readings.typed_readings(lines_df(spark, ODD_LINES)).collect()}
    assert typed[4]["value"] == 15.0
    assert typed[6]["value"] == float("inf")
    assert typed[8]["ts"] is None and typed[8]["value"] == 0.00042


def test_exported_records_typing(spark):
    schema = ("timestamp bigint, latitude double, longitude double, geohash string, "
              "features struct<node_id:string,parameter:string,value_hrf:string>")
    rows = [
        (1704067200000, 1.0, 2.0, "g", ("n", "p", " 2.5 ")),
        (None, None, None, None, None),
        (9223372036854775807, None, None, None, ("n", None, "NA")),
        (1704067200, None, None, None, ("n", "p", "-Infinity")),
        (1704067200000, None, None, None, ("n", "p", "1.5d")),
    ]
    df = readings.records_to_readings(spark.createDataFrame(rows, schema)).collect()
    assert df[0]["value"] == 2.5 and df[0]["ts"] is not None
    assert df[1]["parameter"] is None and df[1]["value"] is None
    assert df[2]["ts"] is None and df[2]["value"] is None
    assert df[3]["ts"].year == 1970 and df[3]["value"] == float("-inf")
    assert df[4]["value"] is None


def test_results_do_not_depend_on_session_zone(spark, clean):
    before = agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "temperature", "avg").first()["value"]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = agg.range_aggregate(clean, "2024-01-01", "2024-01-03", "temperature", "avg").first()["value"]
        days = agg.daily_summary(clean).where(F.col("parameter") == "temperature").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == 20.0
    assert sorted((r["day"], r["n"]) for r in days) == [
        (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 2), (dt.date(2024, 1, 3), 2)]
