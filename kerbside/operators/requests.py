"""Date-range aggregate requests: validation and answering a whole batch at once.

Answering each request with its own filter would scan the readings once per request, and
joining requests to readings on the parameter would pair every reading with every request
for it. Instead the readings are summarised once into a dyadic time index: per parameter, cell
``k`` (a fixed width of ``c`` seconds) and level ``L``, the count, min, max and sum of the
readings in the block of ``2^L`` cells holding ``k``. Any range of whole cells splits into at
most two blocks per level, so each request joins at most ``2 * (levels + 1)`` index rows per
kind on an equality key. The index grows with the time span and the number of parameters,
not with the number of readings, and the request side grows with the number of requests.

A request's cell width is the largest of 1 day, 1 hour, 30, 15 or 1 minute, or 1 second that
divides its bounds (midnights in today's zones fall on quarter hours). Each width that occurs has
an index of its own, over the parameters and the time that its requests ask for, so an unusual
request never makes the others' index finer or longer. One small aggregate over the requests
finds the widths, spans and numbers of levels first.

Ranges are open at both ends, so a reading exactly at a midnight must never count. Readings
exactly on a cell boundary (``P`` cells) and readings strictly inside a cell (``O`` cells)
are indexed apart: the range ``(lo, hi)`` in cells is ``O`` cells ``lo .. hi-1`` plus ``P``
cells ``lo+1 .. hi-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbside.functions.dates import date_column, known_zones, midnight
from kerbside.functions.numbers import usable_value
from kerbside.operators.aggregates import FUNCTIONS

CELL_SECONDS = (86_400, 3_600, 1_800, 900, 60, 1)

REQUEST_STATUSES = ("no_parameter", "bad_start", "bad_end", "bad_fn", "bad_zone", "empty_range", "ok")


def validate_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, parameter, fn, start_date, end_date, zone, status)`` for every request.

    Dates are normalised (unpadded fields allowed, days and months roll over) or NULL when
    invalid; ``zone`` is ``tz`` or UTC. ``status`` is the first of ``no_parameter``,
    ``bad_start``, ``bad_end``, ``bad_fn`` (not exactly min, max or avg), ``bad_zone`` (not a
    zone of the tz database), ``empty_range`` (start not before end) and ``ok``.
    """
    start = date_column(F.col("start_date"))
    end = date_column(F.col("end_date"))
    zone = F.coalesce(F.col("tz"), F.lit("UTC"))
    typed = requests.select(
        "request_id", "parameter", "fn", start.alias("start_date"), end.alias("end_date"), zone.alias("zone")
    )
    status = (
        F.when(F.col("parameter").isNull(), "no_parameter")
        .when(F.col("start_date").isNull(), "bad_start")
        .when(F.col("end_date").isNull(), "bad_end")
        .when(~F.coalesce(F.col("fn").isin(*FUNCTIONS), F.lit(False)), "bad_fn")
        .when(~F.col("zone").isin(*known_zones(requests.sparkSession)), "bad_zone")
        .when(F.col("start_date") >= F.col("end_date"), "empty_range")
        .otherwise("ok")
    )
    return typed.withColumn("status", status)


def _block_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("total").alias("total")
    )


def time_index(readings: DataFrame, cell_seconds: int, levels: int) -> DataFrame:
    """Dyadic index ``(parameter, kind, level, block, n, lo, hi, total)`` of usable readings."""
    usable = readings.where(
        F.col("parameter").isNotNull() & F.col("ts").isNotNull() & usable_value(F.col("value"))
    )
    millis = F.unix_millis(F.col("ts"))
    width = F.lit(cell_seconds * 1000)
    rem = F.pmod(millis, width)
    base = usable.select(
        "parameter",
        F.when(rem == 0, F.lit("P")).otherwise(F.lit("O")).alias("kind"),
        ((millis - rem) / width).cast("bigint").alias("cell"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("value").alias("lo"),
        F.col("value").alias("hi"),
        F.col("value").alias("total"),
    )
    cells = _block_stats(base, ["parameter", "kind", "cell"])
    levelled = cells.select(
        "parameter",
        "kind",
        F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"),
        "cell",
        "n",
        "lo",
        "hi",
        "total",
    ).withColumn("block", _shr(F.col("cell"), F.col("level")))
    return _block_stats(levelled, ["parameter", "kind", "level", "block"])


def _shr(x: Column, level: Column) -> Column:
    """``x`` shifted right by a per-row number of bits: floor division by ``2^level``."""
    return F.call_function("shiftright", x, level)


def _ceil_shift(x: Column, level: Column) -> Column:
    return -_shr(-x, level)


def request_bounds(valid: DataFrame) -> DataFrame:
    """Valid requests with ``lo`` and ``hi``: their start and end midnights in epoch seconds."""
    return valid.withColumn("lo", F.unix_seconds(midnight(F.col("start_date"), F.col("zone")))).withColumn(
        "hi", F.unix_seconds(midnight(F.col("end_date"), F.col("zone")))
    )


def index_shapes(bounds: DataFrame) -> list[Row]:
    """``(cell, low, high, span)`` for each cell width in ``bounds``: first and last bound, and longest request."""
    return bounds.groupBy("cell").agg(F.min("lo").alias("low"), F.max("hi").alias("high"), F.max(F.col("hi") - F.col("lo")).alias("span")).collect()


def cell_width() -> Column:
    """The largest cell width that divides both bounds of a request."""
    fits = [F.when((F.pmod("lo", F.lit(c)) == 0) & (F.pmod("hi", F.lit(c)) == 0), F.lit(c)) for c in CELL_SECONDS]
    return F.coalesce(*fits)


def request_blocks(bounds: DataFrame, cell_seconds: int, levels: int) -> DataFrame:
    """The index blocks that exactly cover each request's open range, per kind."""
    lo = F.col("lo") / F.lit(cell_seconds)
    hi = F.col("hi") / F.lit(cell_seconds)
    lo, hi = lo.cast("bigint"), hi.cast("bigint")
    spans = bounds.select(
        "request_id",
        "parameter",
        F.inline(
            F.array(
                F.struct(F.lit("O").alias("kind"), lo.alias("a"), (hi - 1).alias("b")),
                F.struct(F.lit("P").alias("kind"), (lo + 1).alias("a"), (hi - 1).alias("b")),
            )
        ),
    ).where(F.col("a") <= F.col("b"))
    level = F.col("level")
    a, b = F.col("a"), F.col("b")
    per_level = spans.select(
        "request_id", "parameter", "kind", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    ).select(
        "request_id",
        "parameter",
        "kind",
        "level",
        _ceil_shift(a, level).alias("k_lo"),
        (_shr(b + 1, level) - 1).alias("k_hi"),
        _ceil_shift(a, level + 1).alias("p_lo"),
        (_shr(b + 1, level + 1) - 1).alias("p_hi"),
    )
    blocks = per_level.where(F.col("k_lo") <= F.col("k_hi")).select(
        "request_id",
        "parameter",
        "kind",
        "level",
        "p_lo",
        "p_hi",
        F.explode(F.array_distinct(F.array("k_lo", "k_hi"))).alias("block"),
    )
    parent = F.shiftright(F.col("block"), 1)
    covered_by_parent = (F.col("level") < levels) & (parent >= F.col("p_lo")) & (parent <= F.col("p_hi"))
    return blocks.where(~covered_by_parent).select("request_id", "parameter", "kind", "level", "block")


def answer_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, parameter, fn, start_date, end_date, n, value)`` for each ok request with data.

    Runs one small aggregate over the requests first, to size the indexes.
    """
    checked = validate_requests(requests).where(F.col("status") == "ok")
    bounds = request_bounds(checked).withColumn("cell", cell_width())
    matched = None
    for shape in index_shapes(bounds):
        own = bounds.where(F.col("cell") == shape.cell)
        levels = max(1, (int(shape.span) // shape.cell).bit_length() + 1)
        asked = readings.where((F.col("ts") > F.timestamp_seconds(F.lit(shape.low))) & (F.col("ts") < F.timestamp_seconds(F.lit(shape.high))))
        asked = asked.join(own.select("parameter").distinct(), "parameter", "left_semi")
        found = request_blocks(own, shape.cell, levels).join(
            time_index(asked, shape.cell, levels), ["parameter", "kind", "level", "block"])
        matched = found if matched is None else matched.union(found)
    if matched is None:
        matched = request_blocks(bounds, 1, 1).join(time_index(readings, 1, 1), ["parameter", "kind", "level", "block"])
    per_request = _block_stats(matched, ["request_id"])
    answered = checked.join(per_request, "request_id")
    value = (
        F.when(F.col("fn") == "min", F.col("lo"))
        .when(F.col("fn") == "max", F.col("hi"))
        .otherwise(F.col("total") / F.col("n"))
    )
    return answered.select("request_id", "parameter", "fn", "start_date", "end_date", "n", value.alias("value"))
