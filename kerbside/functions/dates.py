"""Calendar-date arguments and local midnights.

A date argument is a 4-digit year, a 1- or 2-digit month and a 1- or 2-digit day joined by
hyphens with nothing before or after. Days and months out of range roll over the way a
lenient calendar does: ``2024-02-30`` is ``2024-03-01`` and ``2024-01-32`` is
``2024-02-01``. Midnight is taken in an explicit zone, never the session's or the JVM's.
"""

from __future__ import annotations

import datetime as _dt
import re
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DATE_RE = re.compile("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
DATE_TEXT = rf"^{_DATE_RE.pattern}\z"
UTC_NAMES = ("UTC",)


def _add_months(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def normalise_date(text: str) -> _dt.date:
    """The calendar date a date argument stands for; ``ValueError`` when it is not one."""
    match = _DATE_RE.fullmatch(text) if isinstance(text, str) else None
    if match is None:
        raise ValueError(f"not a date of the form yyyy-M-d: {text!r}")
    year, month, day = (int(g) for g in match.groups())
    try:
        first = _add_months(_dt.date(year, 1, 1), month - 1)
        return first + _dt.timedelta(days=day - 1)
    except (ValueError, OverflowError) as exc:
        raise ValueError(f"date out of range: {text!r}") from exc


def date_column(text: Column) -> Column:
    """Normalised DATE from a date text column; NULL when the text is not a valid date. Years start at 1."""
    year = F.regexp_extract(text, DATE_TEXT, 1).try_cast("int")
    month = F.regexp_extract(text, DATE_TEXT, 2).try_cast("int")
    day = F.regexp_extract(text, DATE_TEXT, 3).try_cast("int")
    first = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    return F.when(text.rlike(DATE_TEXT) & (year > 0), F.date_add(first, day - 1))


def known_zones(spark: SparkSession) -> list[str]:
    """Names of the zones of the tz database that the cluster's Java knows as well.

    A few names in Python's list, such as ``localtime``, mean nothing to Spark and would fail a query.
    """
    java = spark.sparkContext._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(",")
    return sorted((zoneinfo.available_timezones() | set(UTC_NAMES)) & set(names))


def check_zone(zone: str | None) -> str:
    """The zone to use for midnights (UTC when none is given); ``ValueError`` if unknown."""
    if zone is None:
        return "UTC"
    if zone not in zoneinfo.available_timezones() and zone not in UTC_NAMES:
        raise ValueError(f"unknown time zone: {zone!r}")
    return zone


def midnight(day: Column, zone: Column | str) -> Column:
    """The instant of 00:00 on ``day`` in ``zone``, whatever the session time zone."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), zone_col
    )


def midnight_literal(day: _dt.date, zone: str) -> Column:
    """The instant of 00:00 on a driver-side date in ``zone``, as a timestamp literal."""
    local = _dt.datetime(day.year, day.month, day.day, tzinfo=zoneinfo.ZoneInfo(zone))
    micros = int(local.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def midnight_millis(day: _dt.date, zone: str) -> int:
    """Epoch milliseconds of 00:00 on ``day`` in ``zone``."""
    local = _dt.datetime(day.year, day.month, day.day, tzinfo=zoneinfo.ZoneInfo(zone))
    return int(local.timestamp()) * 1000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
