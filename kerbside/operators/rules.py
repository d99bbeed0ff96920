"""User-given outlier rules: validation, the combined report, and per-rule summaries.

Rules are a small user-maintained table. It is joined to the readings on the exact
parameter text with the out-of-range test as the join condition. Spark knows the table's size,
so it sends a small one to every task, and the large readings side is not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import parse_double, usable_value

RULE_STATUSES = ("no_parameter", "bad_low", "bad_high", "ok")


def validate_rules(rules: DataFrame) -> DataFrame:
    """``(rule_id, parameter, low_value, high_value, status)`` for every rule.

    Bounds are read as numbers after trimming white space (exponent form and infinities
    accepted), otherwise NULL. The status is the first of ``no_parameter``, ``bad_low``
    (NULL or NaN), ``bad_high`` and ``ok``; inverted or equal bounds are ``ok``.
    """
    low = parse_double(F.col("low"))
    high = parse_double(F.col("high"))
    typed = rules.select("rule_id", "parameter", low.alias("low_value"), high.alias("high_value"))
    status = (
        F.when(F.col("parameter").isNull(), "no_parameter")
        .when(F.col("low_value").isNull() | F.isnan("low_value"), "bad_low")
        .when(F.col("high_value").isNull() | F.isnan("high_value"), "bad_high")
        .otherwise("ok")
    )
    return typed.withColumn("status", status)


def valid_rules(rules: DataFrame) -> DataFrame:
    """The rules that can be applied, with numeric bounds."""
    return validate_rules(rules).where(F.col("status") == "ok").drop("status")


def _checked(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Usable readings paired with every valid rule for their parameter."""
    usable = readings.where(usable_value(F.col("value")))
    r = valid_rules(rules).withColumnRenamed("parameter", "rule_parameter")
    return usable.join(r, usable["parameter"] == r["rule_parameter"])


def _outliers(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings strictly outside the bounds of a valid rule, with the rule."""
    usable = readings.where(usable_value(F.col("value")))
    r = valid_rules(rules).withColumnRenamed("parameter", "rule_parameter")
    cond = (usable["parameter"] == r["rule_parameter"]) & (
        (usable["value"] < r["low_value"]) | (usable["value"] > r["high_value"])
    )
    return usable.join(r, cond)


def outlier_report_by_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per valid rule and reading strictly outside the rule's bounds."""
    return _outliers(readings, rules).select(
        "rule_id",
        "parameter",
        F.coalesce(F.col("node_id"), F.lit("")).alias("node_id"),
        "latitude",
        "longitude",
        "geohash",
        "value",
    )


def outlier_rule_summary(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per valid rule: readings checked, outliers found and their share; rules catching nothing included."""
    checked = _checked(readings, rules)
    out = (checked["value"] < checked["low_value"]) | (checked["value"] > checked["high_value"])
    per_rule = checked.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if(out).alias("n_outliers")
    )
    every_rule = valid_rules(rules).select("rule_id", "parameter")
    joined = every_rule.join(per_rule, "rule_id", "left")
    n_checked = F.coalesce(F.col("n_checked"), F.lit(0).cast("bigint"))
    n_outliers = F.coalesce(F.col("n_outliers"), F.lit(0).cast("bigint"))
    return joined.select(
        "rule_id",
        "parameter",
        n_checked.alias("n_checked"),
        n_outliers.alias("n_outliers"),
        F.when(n_checked > 0, n_outliers / n_checked).alias("share"),
    )


def outlier_counts_by_node(report: DataFrame) -> DataFrame:
    """Per rule and node: outliers and their min and max value, from :func:`outlier_report_by_rules`."""
    return report.groupBy("rule_id", "node_id", "parameter").agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select("rule_id", "node_id", "parameter", "n_outliers", "min_value", "max_value")


def outlier_episodes(readings: DataFrame, rules: DataFrame, hours: int = 24) -> DataFrame:
    """Each node's outliers for a rule as episodes: a new one begins after more than ``hours`` hours without any.

    ``(rule_id, node_id, started_at, ended_at, parameter, n, min_value, max_value)``. Readings in range don't
    end an episode. Readings without a node or an instant are left out.

    Outliers within one span of ``hours`` hours always belong together, so they are summed up per
    span first; only these sums are put in order.
    """
    width = hours * 3_600_000_000
    hits = _outliers(readings.where(F.col("node_id").isNotNull() & F.col("ts").isNotNull()), rules)
    hits = hits.select("rule_id", "node_id", "parameter", "value", F.unix_micros("ts").alias("at"))
    measures = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
                F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")]
    key = ("rule_id", "node_id", "parameter")
    spans = hits.select(*key, F.floor(F.col("at") / F.lit(width)).alias("span"), F.col("at").alias("first"), F.col("at").alias("last"),
                        F.lit(1).alias("n"), F.col("value").alias("min_value"), F.col("value").alias("max_value")).groupBy(*key, "span").agg(*measures)
    order = Window.partitionBy(*key).orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > width, F.lit(True)).cast("int")
    episodes = spans.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(order)).groupBy(*key, "episode").agg(*measures)
    return episodes.select("rule_id", "node_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                           "parameter", "n", "min_value", "max_value")
