"""Time-series operators, outlier episodes and file keywords against plain Python on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kerbside.operators import rules, series
from kerbside.operators.words import file_keywords
from tests.conftest import same_bag

START = dt.datetime(2024, 1, 5)
HOUR = dt.timedelta(hours=1)
SCHEMA = "line_id long, ts timestamp, geohash string, parameter string, node_id string, value double"


def made_up(seed: int, n: int) -> list[tuple]:
    """Readings on a coarse time grid, so equal instants and exact distances occur; some are unusable."""
    rng = random.Random(seed)
    return [(i, rng.choice([None] + [START + rng.randint(0, 200) * HOUR] * 20), rng.choice([None, "dp3wm1", "dp3wx9", "dp9", "dp"]),
             rng.choice(["concentration", "temperature", "humidity", "Temperature", None]), rng.choice([None, "n1", "n1", "n2", "n3"]),
             rng.choice([None, float("nan"), float("inf")] + [round(rng.uniform(-50, 50), 2) for _ in range(15)])) for i in range(n)]


@pytest.fixture(scope="module")
def rows():
    edge = START + 500 * HOUR
    return made_up(11, 600) + [
        (1000, edge, "dp3w", "temperature", "n9", 1.0), (1001, edge, "dp3w", "temperature", "n9", 2.0),
        (1002, edge, "dp3w", "concentration", "n9", 5.0), (1003, edge + 8 * HOUR, "dp3w", "concentration", "n9", 9.0),
        (1004, edge + 100 * HOUR, "dp3w", "concentration", "n9", 7.0), (1005, edge + 99 * HOUR, "dp3w", "concentration", "n8", 7.0)]


@pytest.fixture(scope="module")
def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(rows, finite=True):
    return [r for r in rows if r[1] is not None and r[5] is not None and not math.isnan(r[5]) and not (finite and math.isinf(r[5]))]


def mean(values):
    return math.fsum(values) / len(values)


def test_latest_temperature(readings, rows):
    good = usable(rows, finite=False)
    expected = []
    for i, ts, _, p, node, value in good:
        if p == "concentration":
            known = [(t[1], -t[0], t[5]) for t in good if t[3] == "temperature" and node is not None and t[4] == node and t[1] <= ts]
            last = max(known, default=(None, None, None))
            expected.append((i, node, ts, value, last[2], last[0]))
    assert same_bag(series.with_latest(readings, "concentration", "temperature").collect(), expected)
    by_id = {r[0]: r for r in expected}
    assert by_id[1002][4] == 1.0 and by_id[1004][5] == START + 500 * HOUR and by_id[1005][4] is None


def test_peak_of_running_means(readings, rows):
    groups = defaultdict(list)
    for _, ts, _, p, node, value in usable(rows):
        if p is not None and node is not None:
            groups[node, p].append((ts, value))
    days = defaultdict(list)
    for key, values in groups.items():
        for ts, _ in values:
            days[(*key, ts.date())].append(mean([v for t, v in values if ts - 8 * HOUR < t <= ts]))
    expected = [(*key, len(m), max(m)) for key, m in days.items()]
    assert same_bag(series.daily_peak_means(readings).collect(), expected)


def test_filled_days(readings, rows):
    start, end = START.date(), dt.date(2024, 2, 10)
    groups = defaultdict(lambda: defaultdict(list))
    for _, ts, _, p, node, value in usable(rows):
        if p is not None and node is not None and START < ts < dt.datetime(2024, 2, 10):
            groups[node, p][ts.date()].append(value)
    expected = []
    for key, days in groups.items():
        for at in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(at)
            a, b = max(d for d in days if d <= day), min(d for d in days if d >= day)
            value = mean(days[a]) if a == b else mean(days[a]) + (mean(days[b]) - mean(days[a])) * (day - a).days / (b - a).days
            expected.append((*key, day, len(days.get(day, ())), value))
    assert any(r[3] == 0 for r in expected)
    assert same_bag(series.filled_daily_series(readings, start, end).collect(), expected)


def test_offsets_from_neighbours(readings, rows):
    groups = defaultdict(list)
    for _, ts, place, p, node, value in usable(rows):
        if None not in (place, p, node):
            groups[p, place[:4], ts.date(), node].append(value)
    means = {k: mean(v) for k, v in groups.items()}
    offsets = defaultdict(list)
    for (p, area, day, node), own in means.items():
        others = [m for k, m in means.items() if k[:3] == (p, area, day) and k[3] != node]
        if others:
            offsets[node, p].append(own - mean(others))
    expected = [(*k, len(v), mean(v), mean([abs(x) for x in v])) for k, v in offsets.items()]
    assert same_bag(series.neighbour_offsets(readings).collect(), expected)


def test_rank_correlations(spark, readings, rows):
    def ranks(values):
        return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]

    def expected(rows):
        hours = defaultdict(lambda: defaultdict(list))
        for _, ts, _, p, _, value in usable(rows):
            if p is not None:
                hours[p][ts.replace(minute=0)].append(value)
        for p, q in combinations(sorted(hours), 2):
            common = sorted(set(hours[p]) & set(hours[q]))
            if len(common) >= 3:
                a, b = (ranks([round(mean(hours[x][h]), 9) for h in common]) for x in (p, q))
                over = [math.sqrt(sum((x - mean(s)) ** 2 for x in s)) for s in (a, b)]
                yield p, q, len(common), sum((x - mean(a)) * (y - mean(b)) for x, y in zip(a, b)) / over[0] / over[1] if all(over) else None

    assert same_bag(series.rank_correlations(readings).collect(), list(expected(rows)))
    flat = [(i, START + i // 2 * HOUR, None, "ab"[i % 2], None, 3.0 if i % 2 else float(i // 4)) for i in range(12)]
    assert same_bag(series.rank_correlations(spark.createDataFrame(flat, SCHEMA)).collect(), [("a", "b", 6, None)])
    assert series.rank_correlations(spark.createDataFrame(flat[:4], SCHEMA)).collect() == []


def test_outlier_episodes(spark, readings, rows):
    bounds = [(1, "temperature", "-20", "20"), (2, "temperature", "0", "0"), (3, "concentration", "5.5", "8"), (4, "humidity", "x", "1"), (5, None, "1", "2")]
    table = spark.createDataFrame(bounds, "rule_id long, parameter string, low string, high string")
    expected = []
    for rule, parameter, low, high in bounds[:3]:
        hits = defaultdict(list)
        for _, ts, _, p, node, value in usable(rows, finite=False):
            if p == parameter and node is not None and (value < float(low) or value > float(high)):
                hits[node].append((ts, value))
        for node, found in hits.items():
            episodes = []
            for ts, value in sorted(found):
                if not episodes or ts - episodes[-1][-1][0] > 24 * HOUR:
                    episodes.append([])
                episodes[-1].append((ts, value))
            expected += [(rule, node, e[0][0], e[-1][0], parameter, len(e), min(v for _, v in e), max(v for _, v in e)) for e in episodes]
    assert same_bag(rules.outlier_episodes(readings, table).collect(), expected)


def test_an_episode_joins_at_exactly_one_day(spark):
    day, moment = 24 * HOUR, dt.timedelta(microseconds=1)
    at = [START + HOUR, START + HOUR + day, START + HOUR + 2 * day + moment]
    df = spark.createDataFrame([(i, t, None, "p", "n", 9.0) for i, t in enumerate(at)], SCHEMA)
    rule = spark.createDataFrame([(1, "p", "0", "1")], "rule_id long, parameter string, low string, high string")
    assert sorted((r.started_at, r.ended_at) for r in rules.outlier_episodes(df, rule).collect()) == [(at[0], at[1]), (at[2], at[2])]


def test_keywords(spark):
    rng = random.Random(4)
    lines = [(f"f{rng.randint(0, 5)}", " ".join(rng.choice(["the", "a,", "Zoo", "zoo", "é"] + [f"w{i}" for i in range(40)]) for _ in range(12))) for _ in range(80)]
    lines += [(f"f{i}", "the") for i in range(6)] + [("empty", " ")]
    counts = defaultdict(Counter)
    for file, line in lines:
        counts[file].update(line.split())
    expected = []
    for file, own in counts.items():
        scored = [(-round(n * math.log(7 / sum(w in c for c in counts.values())), 6), w.encode(), n) for w, n in own.items()]
        expected += [(file, i, w.decode(), n, -s) for i, (s, w, n) in enumerate(sorted(x for x in scored if x[0] < 0)[:10], 1)]
    df = spark.createDataFrame(lines, "file string, line string")
    assert same_bag(file_keywords(df).collect(), expected)
    assert file_keywords(df.where("file = 'f1'")).collect() == []


def test_no_readings(spark, readings):
    none = readings.where("false")
    assert series.with_latest(none, "a", "b").collect() == [] and series.daily_peak_means(none).collect() == []
    assert series.filled_daily_series(none, START.date(), START.date()).collect() == [] and series.neighbour_offsets(none).collect() == []
