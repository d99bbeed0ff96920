"""Connected components against union by repeated relabelling."""

from __future__ import annotations

import random

import pytest

from kerbside.llm import components as module
from kerbside.llm.components import components


def test_components_match_plain_python(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(1, 30)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(80)] + [(7, 7), (500, 500)]
    low = {n: n for e in edges for n in e}
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    got = dict(components(spark.createDataFrame([*edges, (None, 4), *edges[:9]], "a long, b long")).collect())
    assert got == {n: c for n, c in low.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.fixture()
def many_tasks(spark):
    """As on a large table: small partitions stay apart, so no task sees all edges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_components_over_many_tasks(spark, many_tasks):
    rng = random.Random(5)
    path = rng.sample(range(1000, 2000), 150)
    edges = [*zip(path, path[1:]), *((i, i + 1) for i in range(3000, 3100)), *((9000, i) for i in range(5000, 5200))]
    edges += [(rng.randrange(6000, 6300), rng.randrange(6000, 6300)) for _ in range(150)]
    rng.shuffle(edges)
    low = {n: n for e in edges for n in e}
    while any(low[a] != low[b] for a, b in edges):
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    got = components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()
    assert sorted(map(tuple, got)) == sorted((n, c) for n, c in low.items() if any(n in e and e[0] != e[1] for e in edges))


def test_stars_are_written_once(spark, many_tasks, monkeypatch):
    written = []
    monkeypatch.setattr(module, "stored", lambda df, purpose, stored=module.stored: written.append(purpose) or stored(df, purpose))
    stars = spark.range(400).selectExpr("id + 10 as a", "id % 4 as b")
    assert components(stars).count() == 404
    assert len(written) == 1
