"""Batched range requests against a brute-force answer, in zones with unusual offsets."""

from __future__ import annotations

import datetime as dt
import zoneinfo

import pytest

from kerbside.operators import requests
from tests.conftest import same_bag, first_difference


def brute_force(readings, reqs):
    out = []
    for rid, parameter, start, end, fn, tz in reqs:
        zone = zoneinfo.ZoneInfo(tz or "UTC")
        lo = dt.datetime(start.year, start.month, start.day, tzinfo=zone)
        hi = dt.datetime(end.year, end.month, end.day, tzinfo=zone)
        vals = [v for ts, p, v in readings if p == parameter and lo < ts < hi]
        if vals:
            value = min(vals) if fn == "min" else max(vals) if fn == "max" else sum(vals) / len(vals)
            out.append((rid, parameter, fn, start, end, len(vals), value))
    return out


def test_requests_match_brute_force(spark):
    utc = dt.timezone.utc
    base = dt.datetime(1970, 1, 1, tzinfo=utc)
    # Made-up readings around midnights of several zones, including exact midnights.
    readings = []
    midnights = [dt.datetime(2024, 3, d, tzinfo=zoneinfo.ZoneInfo(z)) for d in (10, 11, 12)
                 for z in ("UTC", "Asia/Kathmandu", "America/St_Johns", "Africa/Monrovia")]
    midnights += [dt.datetime(1971, 6, d, tzinfo=zoneinfo.ZoneInfo("Africa/Monrovia")) for d in (1, 2)]
    k = 0
    for m in midnights:
        for offset_ms in (-1, 0, 1, 999, 1000, 60_000, -3_600_000):
            ts = m.astimezone(utc) + dt.timedelta(milliseconds=offset_ms)
            for p in ("a", "b"):
                k += 1
                readings.append((ts, p, float((k * 37) % 101) - 50.0))
    reqs = []
    rid = 0
    for z in ("UTC", "Asia/Kathmandu", "America/St_Johns", "Africa/Monrovia", None):
        for s, e in ((dt.date(2024, 3, 10), dt.date(2024, 3, 11)), (dt.date(2024, 3, 10), dt.date(2024, 3, 12)),
                     (dt.date(2024, 3, 11), dt.date(2024, 3, 13)), (dt.date(1971, 6, 1), dt.date(1971, 6, 2))):
            for fn in ("min", "max", "avg"):
                rid += 1
                reqs.append((rid, "a" if rid % 2 else "b", s, e, fn, z))
    rdf = spark.createDataFrame(
        [(ts, p, v) for ts, p, v in readings], "ts timestamp, parameter string, value double"
    )
    qdf = spark.createDataFrame(
        [(i, p, s.isoformat(), e.isoformat(), fn, z) for i, p, s, e, fn, z in reqs],
        "request_id long, parameter string, start_date string, end_date string, fn string, tz string",
    )
    got = requests.answer_requests(rdf, qdf).collect()
    expected = brute_force(readings, reqs)
    assert len(expected) > 20
    assert same_bag(got, expected), first_difference(got, expected)


def test_request_validation_statuses(spark):
    rows = [
        (1, None, "2024-01-01", "2024-01-02", "avg", None),
        (2, "p", "2024-01-01x", "2024-01-02", "avg", None),
        (3, "p", "2024-01-01", "", "avg", None),
        (4, "p", "2024-01-01", "2024-01-02", "MAX", None),
        (5, "p", "2024-01-01", "2024-01-02", "avg", "Mars/Olympus"),
        (6, "p", "2024-01-05", "2024-01-05", "avg", "UTC"),
        (7, "p", "2024-2-30", "2024-01-32", "min", "Europe/Berlin"),
        (8, "p", "2024-01-32", "2024-2-30", "max", "Europe/Berlin"),
    ]
    df = spark.createDataFrame(rows, "request_id long, parameter string, start_date string, end_date string, fn string, tz string")
    got = {r["request_id"]: r for r in requests.validate_requests(df).collect()}
    assert [got[i]["status"] for i in range(1, 9)] == [
        "no_parameter", "bad_start", "bad_end", "bad_fn", "bad_zone", "empty_range", "empty_range", "ok"]
    assert got[8]["start_date"] == dt.date(2024, 2, 1) and got[8]["end_date"] == dt.date(2024, 3, 1)
    assert got[1]["zone"] == "UTC" and got[2]["start_date"] is None
