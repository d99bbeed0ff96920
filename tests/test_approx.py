"""Approximate queries checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kerbside.functions.numbers import usable_value
from kerbside.plans import queries


def test_vocabulary_estimate_within_five_percent(spark, sf001):
    est = queries.approx_vocabulary_size(spark, sf001).first()
    exact = queries.vocabulary_size(spark, sf001).first()
    assert est["n_tokens"] == exact["n_tokens"]
    assert abs(est["n_words_est"] - exact["n_words"]) <= 0.05 * exact["n_words"]


def test_nodes_per_parameter_estimate_within_five_percent(spark, sf001):
    rows = queries.line_readings(spark, sf001).where(F.col("parameter").isNotNull() & F.col("node_id").isNotNull())
    exact = {r["parameter"]: (r["n"], r["d"]) for r in rows.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("node_id").alias("d")).collect()}
    est = {r["parameter"]: r for r in queries.approx_nodes_per_parameter(spark, sf001).collect()}
    assert set(est) == set(exact)
    for p, (n, d) in exact.items():
        assert est[p]["n_lines"] == n
        assert abs(est[p]["n_nodes_est"] - d) <= 0.05 * d


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    values = {}
    usable = queries.record_readings(spark, sf001).where(F.col("parameter").isNotNull() & usable_value(F.col("value")))
    for r in usable.select("parameter", "value").collect():
        values.setdefault(r["parameter"], []).append(r["value"])
    for row in queries.approx_value_quantiles(spark, sf001).collect():
        vals = sorted(values[row["parameter"]])
        n = len(vals)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (row["parameter"], q, got)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (row["parameter"], q, got)


def test_top_words_thresholds(spark, sf001):
    counts = {r["word"]: r["n"] for r in queries.word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in queries.approx_top_words(spark, sf001).collect()}
    for w, n in counts.items():
        if n >= 0.005 * total:
            assert w in got
    for w, n_est in got.items():
        assert counts[w] >= 0.0025 * total
        assert abs(n_est - counts[w]) <= 0.0005 * total
