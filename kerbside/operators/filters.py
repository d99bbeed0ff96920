"""Row filters over readings, and the outlier report.

None of these shuffles: each is a predicate (pushed into the Parquet scan where the input
allows) followed by a projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import check_zone, midnight_literal, normalise_date
from kerbside.functions.numbers import usable_value


def filter_parameter(readings: DataFrame, parameter: str) -> DataFrame:
    """Readings whose ``parameter`` equals ``parameter`` exactly (case, spaces and accents count)."""
    return readings.where(F.col("parameter") == F.lit(parameter))


def date_bounds(start: str | _dt.date, end: str | _dt.date, tz: str | None = "UTC") -> tuple[_dt.date, _dt.date, str]:
    """Normalised start and end dates and the zone; ``ValueError`` for a bad date or zone."""
    start_day = start if isinstance(start, _dt.date) else normalise_date(start)
    end_day = end if isinstance(end, _dt.date) else normalise_date(end)
    return start_day, end_day, check_zone(tz)


def in_date_range(ts: Column, start: _dt.date, end: _dt.date, zone: str) -> Column:
    """``start 00:00 < ts < end 00:00`` in ``zone``: both ends exclusive, NULL never kept."""
    return (ts > midnight_literal(start, zone)) & (ts < midnight_literal(end, zone))


def filter_date_range(readings: DataFrame, start: str | _dt.date, end: str | _dt.date, tz: str | None = "UTC") -> DataFrame:
    """Readings strictly between midnight of ``start`` and midnight of ``end`` in ``tz``.

    A reading exactly at either midnight is dropped and the whole of day ``end`` is left
    out; ``start`` not before ``end`` gives no rows.
    """
    start_day, end_day, zone = date_bounds(start, end, tz)
    return readings.where(in_date_range(F.col("ts"), start_day, end_day, zone))


def check_bound(bound: float | str) -> float:
    """A numeric outlier bound; ``ValueError`` for anything that is not a number."""
    if isinstance(bound, bool):
        raise ValueError(f"not a numeric bound: {bound!r}")
    if isinstance(bound, (int, float)):
        value = float(bound)
    else:
        try:
            value = float(str(bound).strip())
        except ValueError as exc:
            raise ValueError(f"not a numeric bound: {bound!r}") from exc
    if value != value:
        raise ValueError(f"not a numeric bound: {bound!r}")
    return value


def out_of_range(value: Column, low: Column | float, high: Column | float) -> Column:
    """Strictly below ``low`` or strictly above ``high``; NaN and NULL are never out of range."""
    lo = F.lit(low) if isinstance(low, (int, float)) else low
    hi = F.lit(high) if isinstance(high, (int, float)) else high
    return usable_value(value) & ((value < lo) | (value > hi))


def filter_out_of_range(readings: DataFrame, low: float | str, high: float | str) -> DataFrame:
    """Readings whose value lies strictly outside ``[low, high]``; infinities are kept.

    If ``low > high`` every value that is a number is kept.
    """
    return readings.where(out_of_range(F.col("value"), check_bound(low), check_bound(high)))


def outlier_report(
    readings: DataFrame, parameter: str, low: float | str, high: float | str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every out-of-range reading of ``parameter`` with the node and place that produced it.

    The bounds are the user's, never estimated. Repeated readings stay repeated and there is
    no time filter. ``node_id`` is empty when NULL. ``keep`` columns lead the result.
    """
    lo, hi = check_bound(low), check_bound(high)
    hits = filter_parameter(readings, parameter).where(out_of_range(F.col("value"), lo, hi))
    return hits.select(
        *keep,
        F.coalesce(F.col("node_id"), F.lit("")).alias("node_id"),
        "latitude",
        "longitude",
        "geohash",
        "value",
    )


def labelled_outlier_report(
    readings: DataFrame, parameter: str, low: float | str, high: float | str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``keep`` columns, ``label`` (``node,(latitude,longitude),geohash``) and ``value`` of each outlier."""
    from kerbside.functions.labels import location_label

    report = outlier_report(readings, parameter, low, high, keep)
    label = location_label(F.col("node_id"), F.col("latitude"), F.col("longitude"), F.col("geohash"))
    return report.select(*keep, label.alias("label"), "value")
