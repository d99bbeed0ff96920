"""Grouped aggregates over readings.

All of these group by ``parameter`` (or a few low-cardinality keys), so Spark aggregates
each task's rows first and shuffles one partial row per key and task: a parameter holding a
third of all readings costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import utc_day
from kerbside.functions.numbers import usable_value
from kerbside.operators.filters import date_bounds, filter_parameter, in_date_range

FUNCTIONS = ("min", "max", "avg")


def check_function(fn: str) -> str:
    """The aggregate function name; exactly ``min``, ``max`` or ``avg``, else ``ValueError``."""
    if fn not in FUNCTIONS:
        raise ValueError(f"aggregate function must be one of {FUNCTIONS}, not {fn!r}")
    return fn


def _aggregate(fn: str, value: Column) -> Column:
    return {"min": F.min, "max": F.max, "avg": F.avg}[fn](value)


def parameter_counts(readings: DataFrame) -> DataFrame:
    """``(parameter, n)``: rows per exact parameter text, usable timestamp and value or not."""
    return readings.where(F.col("parameter").isNotNull()).groupBy("parameter").agg(F.count(F.lit(1)).alias("n"))


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with a parameter and a value that is neither NULL nor NaN."""
    return readings.where(F.col("parameter").isNotNull() & usable_value(F.col("value")))


def aggregate_values(readings: DataFrame, fn: str) -> DataFrame:
    """``(parameter, value)``: the min, max or mean of each parameter's usable values."""
    check_function(fn)
    return usable_readings(readings).groupBy("parameter").agg(_aggregate(fn, F.col("value")).alias("value"))


def value_stats(readings: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus ``n``, ``min_value``, ``max_value`` and ``avg_value`` of usable values."""
    v = F.col("value")
    return usable_readings(readings).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("avg_value"),
    )


def range_aggregates(
    readings: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    parameter: str,
    fns: tuple[str, ...] = FUNCTIONS,
    tz: str | None = "UTC",
    with_count: bool = False,
) -> DataFrame:
    """One parameter's min, max and mean over all nodes strictly between two local midnights.

    Returns ``(start_date, end_date, parameter, fn, value)``, plus ``n`` with ``with_count``:
    one row per function in ``fns`` when any usable reading matches, none otherwise. All
    functions come from one pass over the readings. The arguments are checked on the driver
    before any data is read.
    """
    for fn in fns:
        check_function(fn)
    start_day, end_day, zone = date_bounds(start, end, tz)
    matched = filter_parameter(readings, parameter).where(
        in_date_range(F.col("ts"), start_day, end_day, zone) & usable_value(F.col("value"))
    )
    v = F.col("value")
    grouped = matched.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("avg")
    )
    per_fn = F.array(*[F.struct(F.lit(fn).alias("fn"), F.col(fn).alias("value")) for fn in fns])
    return grouped.select(
        F.lit(start_day).alias("start_date"),
        F.lit(end_day).alias("end_date"),
        "parameter",
        "n",
        F.inline(per_fn),
    ).select("start_date", "end_date", "parameter", "fn", *(["n"] if with_count else []), "value")


def range_aggregate(
    readings: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    parameter: str,
    fn: str,
    tz: str | None = "UTC",
    with_count: bool = False,
) -> DataFrame:
    """The date-range aggregate for a single function: one row, or none when nothing matches."""
    return range_aggregates(readings, start, end, parameter, (fn,), tz, with_count)


def range_summary(readings: DataFrame, start: str | _dt.date, end: str | _dt.date, tz: str | None = "UTC") -> DataFrame:
    """Count, min, max and mean of every parameter strictly between two midnights, in one pass."""
    start_day, end_day, zone = date_bounds(start, end, tz)
    in_range = readings.where(in_date_range(F.col("ts"), start_day, end_day, zone))
    return value_stats(in_range, ["parameter"])


def parameter_summary(readings: DataFrame) -> DataFrame:
    """Per parameter: records, usable values, their min, max and mean, and distinct nodes."""
    v = F.col("value")
    usable = usable_value(v)
    return readings.where(F.col("parameter").isNotNull()).groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(usable).alias("n_values"),
        F.min(F.when(usable, v)).alias("min_value"),
        F.max(F.when(usable, v)).alias("max_value"),
        F.avg(F.when(usable, v)).alias("avg_value"),
        F.count_distinct(F.col("node_id")).alias("n_nodes"),
    )


def sensor_catalog(rows: DataFrame) -> DataFrame:
    """Per parameter and the ``subsystem``, ``sensor`` and ``uom`` reporting it.

    Columns: the four keys, ``n_records``, ``n_values`` (usable values), ``n_nodes``
    (distinct non-NULL nodes), ``min_value``, ``max_value``, ``first_ts`` and ``last_ts``.
    Rows without a parameter are left out; a NULL subsystem, sensor or unit is its own group.
    """
    v = F.col("value")
    usable = usable_value(v)
    keys = ["parameter", "subsystem", "sensor", "uom"]
    return rows.where(F.col("parameter").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(usable).alias("n_values"),
        F.count_distinct(F.col("node_id")).alias("n_nodes"),
        F.min(F.when(usable, v)).alias("min_value"),
        F.max(F.when(usable, v)).alias("max_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


RECORD_FIELDS = (
    "timestamp", "latitude", "longitude", "geohash",
    "node_id", "subsystem", "sensor", "parameter", "value_raw", "value_hrf", "uom",
)


def repeated_records(records: DataFrame) -> DataFrame:
    """Each exported record that occurs more than once, flattened, with its number of ``copies``.

    Records are compared on every field, top level and ``features``; NULLs compare equal, so
    a record missing the same fields twice is a repeat. Each task counts its own rows per
    record before the shuffle, so a record repeated very often moves one partial row per task.
    """
    flat = records.select(
        "timestamp", "latitude", "longitude", "geohash",
        *[F.col(f"features.{name}").alias(name) for name in RECORD_FIELDS[4:]],
    )
    counted = flat.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per parameter and UTC calendar day of ``ts``: count, min, max and mean of usable values."""
    dated = readings.where(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts")))
    return value_stats(dated, ["parameter", "day"])


def nodes_per_parameter(readings: DataFrame) -> DataFrame:
    """Per parameter: rows with a node and the exact number of distinct nodes among them."""
    with_node = readings.where(F.col("parameter").isNotNull() & F.col("node_id").isNotNull())
    return with_node.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("node_id").alias("n_nodes"),
    )


def node_parameter_counts(readings: DataFrame) -> DataFrame:
    """``(node_id, parameter, n)``; NULL nodes form their own group."""
    return (
        readings.where(F.col("parameter").isNotNull())
        .groupBy("node_id", "parameter")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def node_locations(readings: DataFrame) -> DataFrame:
    """Each node's distinct places with reading count and first and last timestamp."""
    return (
        readings.where(F.col("node_id").isNotNull())
        .groupBy("node_id", "latitude", "longitude", "geohash")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


# Parameter texts that differ only by case, accents or runs of white space name one quantity.
SPELLING_COLLATION = "UNICODE_CI_AI"


def spelling_key(parameter: Column) -> Column:
    """``parameter`` with white space runs made one space and trimmed, compared without case or accents."""
    return F.collate(F.trim(F.regexp_replace(parameter, r"\s+", " ")), SPELLING_COLLATION)


def parameter_spellings(readings: DataFrame) -> DataFrame:
    """Every parameter text with the spelling it is a variant of, to find readings split by typos.

    Columns: ``canonical`` (the variant with most readings, ties to the smallest text),
    ``spelling``, ``n`` (readings with that exact text), ``canonical_n`` (readings over all
    variants), ``n_spellings`` and ``share`` (``n / canonical_n``). The readings are counted
    per exact text first, so the variants are grouped over the small table of distinct texts.
    """
    counts = parameter_counts(readings).withColumnRenamed("parameter", "spelling")
    keyed = counts.withColumn("_key", spelling_key(F.col("spelling")))
    per_key = keyed.groupBy("_key").agg(
        F.min_by(F.col("spelling"), F.struct(-F.col("n"), F.col("spelling"))).alias("canonical"),
        F.sum("n").alias("canonical_n"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    joined = keyed.join(per_key, "_key")
    return joined.select(
        "canonical",
        "spelling",
        "n",
        "canonical_n",
        "n_spellings",
        (F.col("n") / F.col("canonical_n")).alias("share"),
    )
