"""Mixing to target weights, against brute force over subsets and a plain water-filling loop."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm.mixing import cyclic_weights, fill_budget, knapsack, mix_sources, mixed_documents, word_count


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 3), min_size=1, max_size=4), st.integers(0, 120))
def test_knapsack_comes_as_near_as_any_subset(counted, budget):
    sizes, counts = np.array(list(counted)), np.array(list(counted.values()))
    take = knapsack(sizes, counts, budget)
    assert (take >= 0).all() and (take <= counts).all()
    best = min(abs(budget - int(np.dot(sizes, n))) for n in product(*[range(c + 1) for c in counts]))
    assert abs(budget - int(np.dot(sizes, take))) == best


def test_large_budget_is_met_with_every_size_in_proportion():
    sizes, counts = np.arange(1, 500), np.full(499, 100)
    budget = int(np.dot(sizes, counts)) // 2
    take = fill_budget(sizes, counts, budget, window=5_000)
    assert np.dot(sizes, take) == budget
    assert (take <= counts).all() and take[200:].min() > 30


def expected_targets(sizes: dict, weights: dict, most: int) -> dict:
    goal, open_ = {s: 0.0 for s in sizes}, set(sizes)
    left = sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        goal.update({s: most * sizes[s] if s in over else share[s] for s in open_})
        if not over:
            break
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return goal


def test_sources_come_near_their_targets(spark):
    rows = [(i, s, "w " * (1 + i * 7 % 23)) for s, n in (("b", 300), ("a", 3), (None, 80), ("", 40)) for i in range(n)]
    rows += [(5, "b", None), (6, "b", ""), (7, "b", " \t\n"), (7, "b", " \t\n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, cyclic_weights(docs), word_count("text"))
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    goal = expected_targets(sizes, {"": 5, "a": 2, "b": 1, None: 5}, 3)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(goal[s])
        assert abs(sum(r.taken for r in own) - goal[s]) <= 1
        assert all(r.taken == r.copies * r.size <= 3 * r.size for r in own)
    again = mix_sources(docs.repartition(7), cyclic_weights(docs), word_count("text")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixed_documents(mixed).count() == sum(r.copies for r in got)
    assert mixed_documents(mixed).columns == docs.columns


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x y", 9, 9)], "doc_id long, source string, text string, bucket int, taken int")
    row = mix_sources(docs, cyclic_weights(docs), word_count("text")).first()
    assert (row.bucket, row.taken, row["size"]) == (9, 2, 2)
    assert mix_sources(docs.where("false"), cyclic_weights(docs), word_count("text")).collect() == []


def test_source_without_weight_is_not_taken(spark):
    docs = spark.createDataFrame([(1, "a", 4), (2, "b", 4)], "doc_id long, source string, n long")
    mixed = mix_sources(docs, spark.createDataFrame([("a", 1)], "source string, weight int"), F.col("n"))
    assert {r.source: r.taken for r in mixed.collect()} == {"a": 8, "b": 0}
