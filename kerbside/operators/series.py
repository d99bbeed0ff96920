"""Readings as time series: the latest value of another quantity, running and daily means, and how series compare.

All operators take typed readings. A busy node may hold a large share of them, so its readings
are split by day or summed up by instant, hour or day before anything needs them in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import midnight_literal, utc_day
from kerbside.functions.numbers import usable_value

_MICROS_PER_HOUR = 3_600_000_000


def _finite(value: Column) -> Column:
    return usable_value(value) & (F.abs(value) != float("inf"))


def with_latest(readings: DataFrame, parameter: str, other: str) -> DataFrame:
    """Each reading of ``parameter`` with the latest value of ``other`` that its node had measured by then.

    Takes ``(line_id, node_id, ts, parameter, value)`` and returns ``(line_id, node_id, ts, value)``
    with the other value and its instant, named ``<other>`` and ``<other>_ts``. A value measured at the
    very same instant counts; among several at the latest instant, that of the smallest ``line_id``.
    Both columns are null where there is none and where the node is null. Readings without an
    instant or a usable value are left out.

    Within a day, one pass in time order carries the latest value on. What earlier days leave is carried from
    day to day on one row per node and day, so no task needs all readings of a node.
    """
    rows = readings.where(F.col("ts").isNotNull() & usable_value(F.col("value")) & F.col("parameter").isin(parameter, other)).select(
        "line_id", "node_id", "ts", "value", (F.col("parameter") == parameter).alias("wanted"), utc_day(F.col("ts")).alias("day"))
    found = F.when(~F.col("wanted"), F.struct("ts", (-F.col("line_id")).alias("order"), "value"))
    rows = rows.withColumn("found", found)
    known = rows.where(F.col("node_id").isNotNull())
    days = known.groupBy("node_id", "day").agg(F.max("found").alias("last"))
    earlier = Window.partitionBy("node_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("node_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("node_id", "day").orderBy("ts", "wanted", F.col("line_id").desc()).rowsBetween(Window.unboundedPreceding, 0)
    carried = known.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("wanted")
    latest = F.coalesce("found", "before")
    joined = carried.join(days, ["node_id", "day"]).withColumn("found", latest)
    return joined.unionByName(rows.where("wanted and node_id is null"), allowMissingColumns=True).select(
        "line_id", "node_id", "ts", "value", F.col("found.value").alias(other), F.col("found.ts").alias(f"{other}_ts"))


def daily_peak_means(readings: DataFrame, hours: int = 8) -> DataFrame:
    """``(node_id, parameter, day, n, peak_mean)``: the highest mean over ``hours`` hours (at most 24) of each UTC day.

    Every reading has the mean of those at its instant and less than ``hours`` hours before, which may
    reach into the day before. Only readings with a node, a parameter, an instant and a finite value count.

    Readings of one instant are summed up first. Those that the next day looks back on are
    handed to it as well, so each day of a series is a group of its own.
    """
    rows = readings.where(F.col("node_id").isNotNull() & F.col("parameter").isNotNull() & F.col("ts").isNotNull() & _finite(F.col("value")))
    instants = rows.groupBy("node_id", "parameter", "ts").agg(F.sum("value").alias("total"), F.count("*").alias("n")).select(
        "*", utc_day(F.col("ts")).alias("own"), F.unix_micros("ts").alias("at"))
    reach = hours * _MICROS_PER_HOUR
    ahead = utc_day(F.timestamp_micros(F.col("at") + reach - 1))
    dealt = instants.withColumn("day", F.explode(F.array_distinct(F.array("own", ahead))))
    recent = Window.partitionBy("node_id", "parameter", "day").orderBy("at").rangeBetween(1 - reach, 0)
    means = dealt.withColumn("mean", F.sum("total").over(recent) / F.sum("n").over(recent)).where("own = day")
    return means.groupBy("node_id", "parameter", "day").agg(F.sum("n").alias("n"), F.max("mean").alias("peak_mean"))


def filled_daily_series(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(node_id, parameter, day, n, value)`` for every UTC day from a series' first to its last.

    ``value`` is the mean of the day's ``n`` readings. A day without readings lies on the straight
    line between its nearest neighbours that have some. Only finite values strictly
    between the midnights of ``start`` and ``end`` count, with a node and a parameter.
    """
    within = (F.col("ts") > midnight_literal(start, "UTC")) & (F.col("ts") < midnight_literal(end, "UTC"))
    rows = readings.where(F.col("node_id").isNotNull() & F.col("parameter").isNotNull() & within & _finite(F.col("value")))
    days = rows.groupBy("node_id", "parameter", utc_day(F.col("ts")).alias("day")).agg(F.count("*").alias("n"), F.avg("value").alias("value"))
    order = Window.partitionBy("node_id", "parameter").orderBy("day")
    following = days.select("*", F.lead("value").over(order).alias("next"), F.coalesce(
        F.date_diff(F.lead("day").over(order), "day"), F.lit(1)).alias("gap"))
    filled = following.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    first, share = F.col("step") == 0, F.col("step") / F.col("gap")
    return filled.select(
        "node_id", "parameter", F.date_add("day", F.col("step")).alias("day"), F.when(first, F.col("n")).otherwise(0).alias("n"),
        F.when(first, F.col("value")).otherwise(F.col("value") * (1 - share) + F.col("next") * share).alias("value"))


def neighbour_offsets(readings: DataFrame, area: int = 4) -> DataFrame:
    """``(node_id, parameter, n_offsets, mean_offset, mean_abs_offset)``: how far nodes lie from others nearby.

    Nodes whose geohash has the same first ``area`` characters are neighbours. A node's mean of a
    UTC day is compared with the mean of its neighbours' means of that day, each weighing the same. Days
    without neighbours have no offset, and nodes without offsets no row. Readings need a node, a
    parameter, an instant, a geohash and a finite value.

    The others' mean comes from the area's sum without the node's own share, so nodes are never paired.
    """
    needed = [F.col(c).isNotNull() for c in ("node_id", "parameter", "ts", "geohash")]
    rows = readings.where(needed[0] & needed[1] & needed[2] & needed[3] & _finite(F.col("value")))
    means = rows.groupBy("node_id", "parameter", F.substring("geohash", 1, area).alias("area"), utc_day(F.col("ts")).alias("day")).agg(
        F.avg("value").alias("mean"))
    nearby = Window.partitionBy("parameter", "area", "day")
    others = F.count("*").over(nearby) - 1
    offsets = means.select("node_id", "parameter", "mean", others.alias("others"), F.sum("mean").over(nearby).alias("total")).where(
        "others > 0").withColumn("offset", F.col("mean") - (F.col("total") - F.col("mean")) / F.col("others"))
    return offsets.groupBy("node_id", "parameter").agg(
        F.count("*").alias("n_offsets"), F.avg("offset").alias("mean_offset"), F.avg(F.abs("offset")).alias("mean_abs_offset"))


def rank_correlations(readings: DataFrame, least_hours: int = 3) -> DataFrame:
    """``(parameter_a, parameter_b, n_hours, correlation)``: Spearman's correlation of hourly means, each pair once.

    Means are over all nodes and a UTC hour, rounded to nine decimals. Two parameters are
    ranked among the hours that both have, equal means sharing their average rank. Pairs with fewer than
    ``least_hours`` such hours have no row; a parameter that never changes gives null.

    Readings shrink to one row per parameter and hour before parameters are paired.
    """
    rows = readings.where(F.col("parameter").isNotNull() & F.col("ts").isNotNull() & _finite(F.col("value")))
    hour = F.floor(F.unix_micros("ts") / F.lit(_MICROS_PER_HOUR)).alias("hour")
    means = rows.groupBy("parameter", hour).agg(F.round(F.avg("value"), 9).alias("mean"))
    side = lambda s: means.select("hour", F.col("parameter").alias(f"parameter_{s}"), F.col("mean").alias(f"mean_{s}"))
    pairs = side("a").join(side("b"), "hour").where("parameter_a < parameter_b")
    key = ("parameter_a", "parameter_b")

    def place(s: str) -> Column:
        equal = F.count("*").over(Window.partitionBy(*key, f"mean_{s}"))
        return (F.rank().over(Window.partitionBy(*key).orderBy(f"mean_{s}")) + (equal - 1) / 2).alias(s)

    n, a, b = F.count("*"), F.col("a"), F.col("b")
    spread = lambda x, y: n * F.sum(x * y) - F.sum(x) * F.sum(y)
    return pairs.select(*key, place("a"), place("b")).groupBy(*key).agg(
        n.alias("n_hours"), F.try_divide(spread(a, b), F.sqrt(spread(a, a)) * F.sqrt(spread(b, b))).alias("correlation")).where(F.col("n_hours") >= least_hours)
