"""Text renderings used by the reports.

Doubles print the way the JVM prints them: shortest round-trip digits, at least one digit
after the point, and exponent form from 10^7 up or below 10^-3 (``42.0``, ``1.0E7``,
``1.0E-4``). Spark's ``format_string`` and string cast both follow that rule, and print NULL
as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_label(node_id: Column, latitude: Column, longitude: Column, geohash: Column) -> Column:
    """``node,(latitude,longitude),geohash``; a NULL node prints empty, other NULLs as ``null``."""
    return F.format_string(
        "%s,(%s,%s),%s", F.coalesce(node_id, F.lit("")), latitude, longitude, geohash
    )


def double_text(value: Column) -> Column:
    """A double as the JVM prints it (``20.0``, ``1.0E7``); NULL prints as ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def aggregate_label(start_date: Column, end_date: Column, parameter: Column, fn: Column, trailing_space: bool) -> Column:
    """``Start Date: S End Date: E Parameter: P Aggregate function: F Value:`` label.

    The tuple style of the report ends the label with a space; the tab style does not.
    """
    text = F.format_string(
        "Start Date: %s End Date: %s Parameter: %s Aggregate function: %s Value:",
        F.date_format(start_date, "yyyy-MM-dd"),
        F.date_format(end_date, "yyyy-MM-dd"),
        parameter,
        fn,
    )
    return F.concat(text, F.lit(" ")) if trailing_space else text
