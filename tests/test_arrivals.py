"""Arrival lag, redelivery and node clock checks against plain Python over the same lines.

Small hand-built landings hold each odd case (seconds stamps, stamps ahead of arrival, far
past stamps, repeated junk and blank lines, missing nodes); the landed lines of the test
tables are then compared in full with a Python count that reads them with the JSON rules of
``tests.test_json_lines``.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.operators import arrivals
from kerbside.plans import queries
from tests.conftest import first_difference, same_bag
from tests.test_json_lines import millis, read_line, text

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
MS0 = 1704067200000


def _line(ms, parameter="temperature", node="0200aa00bb01", value="20.5"):
    feats = []
    if parameter is not None:
        feats.append(f'"parameter":"{parameter}"')
    if node is not None:
        feats.append(f'"node_id":"{node}"')
    feats.append(f'"value_hrf":"{value}"')
    stamp = "" if ms is None else f'"timestamp":{ms},'
    return "{" + stamp + '"features":{' + ",".join(feats) + "}}"


# Invented landings for the tests: one row per odd case.
SMALL = [
    (1, "a", T0 + dt.timedelta(seconds=30), _line(MS0)),
    (2, "b", T0 + dt.timedelta(hours=1), _line(MS0 + 2 * 3600_000)),
    (3, "a", T0 + dt.timedelta(seconds=60), _line(MS0 // 1000)),
    (4, "a", T0, _line(MS0 - 61 * 86_400_000)),
    (5, "c", T0 + dt.timedelta(days=2), _line(MS0)),
    (6, "a", T0, "{"),
    (7, "b", T0 + dt.timedelta(seconds=5), "{"),
    (8, "a", T0, _line(MS0, parameter=None)),
    (9, "a", T0 + dt.timedelta(seconds=1), '{"timestamp":"1704067200000","features":{"parameter":"humidity","value_hrf":1}}'),
    (10, "b", T0, ""),
    (11, "b", T0 + dt.timedelta(seconds=2), ""),
    (12, "c", T0 + dt.timedelta(seconds=2), ""),
    (13, "c", T0 + dt.timedelta(seconds=9), _line("1.7e12")),
    (14, "c", T0 + dt.timedelta(seconds=9), _line(MS0 + 5, node="0200aa00bb02")),
]

# A stamp near the lower edge of the representable range; its day has no Python date.
EDGE = (15, "c", T0 + dt.timedelta(seconds=9), _line(-9_222_000_000_000_000, node="0200aa00bb02"))


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "line_id bigint, file string, received_at timestamp, line string")


def _lags(rows):
    """``(line_id, parameter, node, day, lag_seconds, stamp_ms, received_ms)`` per timed reading."""
    out = []
    for line_id, _file, received_at, line in rows:
        doc = read_line(line)
        if doc is None or not isinstance(doc.get("features"), dict):
            continue
        parameter = text(doc["features"].get("parameter"))
        ms = millis(text(doc.get("timestamp")))
        if parameter is None or ms is None:
            continue
        received_ms = int(received_at.timestamp() * 1_000_000) // 1000
        received_us = round(received_at.timestamp() * 1_000_000)
        lag = (received_us - ms * 1000) / 1e6
        try:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
        except OverflowError:
            day = None
        out.append((line_id, parameter, text(doc["features"].get("node_id")), day, lag, ms, received_ms))
    return out


def expected_clock_faults(rows, ahead=60.0, window=86_400.0, far=30 * 86_400.0):
    per = defaultdict(lambda: [0, 0, 0, 0, None])
    for _id, _p, node, _day, lag, ms, received_ms in _lags(rows):
        if node is None:
            continue
        acc = per[node]
        acc[0] += 1
        if 0 <= ms < arrivals.SECONDS_STAMP_LIMIT and abs(ms * 1000 - received_ms) <= window * 1000:
            acc[1] += 1
        elif lag < -ahead:
            acc[2] += 1
        elif lag > far:
            acc[3] += 1
        if lag < 0:
            acc[4] = -lag if acc[4] is None else max(acc[4], -lag)
    out = []
    for node, (n, secs, ahead_n, far_n, lead) in per.items():
        faults = secs + ahead_n + far_n
        out.append((node, n, secs, ahead_n, far_n, faults, faults / n, lead))
    return out


def expected_redelivered(rows):
    per = defaultdict(list)
    for line_id, _file, received_at, line in rows:
        per[line].append((received_at, line_id))
    out = []
    for line, copies in per.items():
        if len(copies) > 1:
            first, last = min(copies), max(copies)
            out.append((line, len(copies), first[1], first[0], last[1], last[0], (last[0] - first[0]).total_seconds()))
    return out


def _utc(rows):
    return [tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def test_small_clock_faults(spark, small):
    edge = spark.createDataFrame([EDGE], small.schema)
    got = arrivals.node_clock_faults(small.unionByName(edge)).collect()
    expected = expected_clock_faults(SMALL + [EDGE])
    assert same_bag(got, expected), first_difference(got, expected)
    by_node = {r["node_id"]: r for r in got}
    assert by_node["0200aa00bb01"]["n_seconds_stamps"] == 1
    assert by_node["0200aa00bb01"]["n_ahead"] == 1
    assert by_node["0200aa00bb01"]["n_far_past"] == 1
    assert by_node["0200aa00bb01"]["max_ahead_seconds"] == pytest.approx(3600.0)
    # The stamp near the lower edge of the range is far past, not an overflow.
    assert by_node["0200aa00bb02"]["n_far_past"] == 1


def test_small_redelivered(spark, small):
    got = _utc(arrivals.redelivered_lines(small).collect())
    expected = expected_redelivered(SMALL)
    assert same_bag(got, expected), first_difference(got, expected)
    copies = {r[0]: r[1] for r in got}
    assert copies == {_line(MS0): 2, "{": 2, "": 3}


def test_small_lag_summary(spark, small):
    got = {(r["parameter"], r["day"]): r for r in arrivals.arrival_lag_summary(small).collect()}
    temp = got[("temperature", dt.date(2024, 1, 1))]
    # Lines 1, 2, 5 and 14 are stamped that day; the copy landed two days later is beyond a day.
    assert (temp["n"], temp["n_early"], temp["n_late"], temp["n_beyond_lateness"]) == (4, 1, 1, 1)
    assert temp["min_lag_seconds"] == pytest.approx(-3600.0)
    assert temp["max_lag_seconds"] == pytest.approx(2 * 86_400.0)
    assert got[("humidity", dt.date(2024, 1, 1))]["n"] == 1
    assert ("temperature", dt.date(1970, 1, 20)) in got


@pytest.fixture(scope="module")
def landed(spark, sf001):
    df = queries.landed_rows(spark, sf001)
    return df, [(r["line_id"], r["file"], r["received_at"].replace(tzinfo=UTC), r["line"]) for r in df.collect()]


def test_clock_faults_match_python(spark, landed):
    df, rows = landed
    got = arrivals.node_clock_faults(df).collect()
    expected = expected_clock_faults(rows)
    assert same_bag(got, expected), first_difference(got, expected)
    assert sum(r["n_faults"] for r in got) > 0


def test_redelivered_match_python(spark, landed):
    df, rows = landed
    got = _utc(arrivals.redelivered_lines(df).collect())
    expected = expected_redelivered(rows)
    assert same_bag(got, expected), first_difference(got, expected)


def test_lag_summary_matches_python(spark, landed):
    df, rows = landed
    groups = defaultdict(list)
    for _id, parameter, _node, day, lag, _ms, _rms in _lags(rows):
        groups[(parameter, day)].append(lag)
    got = {(r["parameter"], r["day"]): r for r in arrivals.arrival_lag_summary(df).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        r = got[key]
        n = len(lags)
        assert r["n"] == n
        assert r["n_early"] == sum(x < 0 for x in lags)
        assert r["n_late"] == sum(x > 3600 for x in lags)
        assert r["n_beyond_lateness"] == sum(x > 86_400 for x in lags)
        assert r["min_lag_seconds"] == pytest.approx(min(lags))
        assert r["max_lag_seconds"] == pytest.approx(max(lags))
        # Each quantile is one of the group's lags with a rank within 1/accuracy of the target.
        for q, column in ((0.5, "median_lag_seconds"), (0.95, "p95_lag_seconds")):
            v = r[column]
            assert any(x == pytest.approx(v) for x in lags)
            slack = n / 10_000 + 1
            assert sum(x < v - 1e-6 for x in lags) <= q * n + slack
            assert sum(x <= v + 1e-6 for x in lags) >= q * n - slack


def expected_silent_days(rows):
    days = defaultdict(set)
    for _id, _file, received_at, line in rows:
        doc = read_line(line)
        if doc is None:
            continue
        node = text((doc.get("features") or {}).get("node_id"))
        if node is not None:
            days[node].add(received_at.astimezone(UTC).date())
    out = []
    for node, ds in days.items():
        ordered = sorted(ds)
        gaps = [(b - a).days - 1 for a, b in zip(ordered, ordered[1:])]
        span = (ordered[-1] - ordered[0]).days + 1
        out.append((node, ordered[0], ordered[-1], len(ordered), span - len(ordered),
                    sum(g > 0 for g in gaps), max(gaps, default=0)))
    return out


def test_small_silent_days(spark, small):
    later = spark.createDataFrame(
        [(20, "d", T0 + dt.timedelta(days=5, hours=23), _line(MS0 + 5 * 86_400_000, value="NA")),
         (21, "d", T0 + dt.timedelta(days=9), '{"features":{"node_id":"0200aa00bb02"}}')],
        small.schema,
    )
    got = arrivals.node_silent_days(small.unionByName(later)).collect()
    expected = expected_silent_days(SMALL + [tuple(r) for r in later.collect()])
    assert same_bag(got, expected), first_difference(got, expected)
    by_node = {r["node_id"]: r for r in got}
    # Landed on days 1, 3 and 6: three active days, three silent ones in two gaps.
    assert (by_node["0200aa00bb01"]["active_days"], by_node["0200aa00bb01"]["silent_days"]) == (3, 3)
    assert (by_node["0200aa00bb01"]["gaps"], by_node["0200aa00bb01"]["longest_gap_days"]) == (2, 2)


def test_silent_days_match_python(spark, landed):
    df, rows = landed
    got = arrivals.node_silent_days(df).collect()
    expected = expected_silent_days(rows)
    assert same_bag(got, expected), first_difference(got, expected)


_TEXTS = ["", " ", "{", _line(MS0), _line(MS0, node="0200aa00bb02"), _line(MS0 + 1), '{"features":{"node_id":"0200aa00bb03"}}']


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 86_399), st.sampled_from(_TEXTS)), max_size=25))
def test_silent_days_and_redelivery_properties(spark, landings):
    # Generated landings: a day offset and second of day for each of a few line texts.
    rows = [
        (i, "f", T0 + dt.timedelta(days=d, seconds=s), line) for i, (d, s, line) in enumerate(landings)
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file string, received_at timestamp, line string")
    got = arrivals.node_silent_days(df).collect()
    expected = expected_silent_days(rows)
    assert same_bag(got, expected), first_difference(got, expected)
    got = _utc(arrivals.redelivered_lines(df).collect())
    expected = expected_redelivered(rows)
    assert same_bag(got, expected), first_difference(got, expected)
