"""Approximate aggregates with stated error bounds, in bounded memory per task.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a relative standard
  deviation of 1%, so a 5% error is five standard deviations away.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  10,000: each returned value is a real value whose rank is within n/10,000 of the target.
* Frequent words use two passes: Spark's frequent-items sketch (``freqItems``, a
  Misra-Gries summary with 1/support counters per task) proposes every word above the lower
  threshold, and a second pass counts only those candidates exactly, joining against a
  candidate list whose size is at most 1/support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import usable_value

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_words(occurrences: DataFrame) -> DataFrame:
    """One row: ``n_words_est`` (estimated distinct words) and exact ``n_tokens``."""
    return occurrences.agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("n_words_est"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_nodes_per_parameter(readings: DataFrame) -> DataFrame:
    """Per parameter: exact rows with a node, and the estimated number of distinct nodes."""
    with_node = readings.where(F.col("parameter").isNotNull() & F.col("node_id").isNotNull())
    return with_node.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("node_id", DISTINCT_RSD).cast("double").alias("n_nodes_est"),
    )


def approx_value_quantiles(readings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Per parameter: exact count of usable values and their approximate p50, p95 and p99."""
    usable = readings.where(F.col("parameter").isNotNull() & usable_value(F.col("value")))
    grouped = usable.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return grouped.select("parameter", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_words(occurrences: DataFrame, report_share: float = 0.005, floor_share: float = 0.0025) -> DataFrame:
    """``(word, n_est)`` for every word holding at least ``report_share`` of all occurrences.

    No word below ``floor_share`` is reported. Candidates come from a frequent-items sketch
    with support ``floor_share``; their counts are then exact, so ``n_est`` has no error.
    The second pass counts the candidates and all other occurrences together (the others
    under one NULL key, partially aggregated in each task), so the total comes from the same
    scan; the threshold is applied over the at most ``1 / floor_share + 1`` grouped rows.
    """
    candidates = occurrences.freqItems(["word"], floor_share).select(
        F.explode("word_freqItems").alias("word"), F.lit(True).alias("_candidate")
    )
    # The sketch keeps at most 1 / floor_share items, so the candidate list is small by construction.
    tagged = occurrences.join(F.broadcast(candidates), "word", "left").select(
        F.when(F.col("_candidate"), F.col("word")).alias("word")
    )
    grouped = tagged.groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    total = F.sum("n_est").over(Window.partitionBy())
    counted = grouped.withColumn("_total", total)
    return counted.where(F.col("word").isNotNull() & (F.col("n_est") >= F.lit(report_share) * F.col("_total"))).select(
        "word", "n_est"
    )
