"""Strict text-to-number and epoch-to-instant conversions.

Spark's own casts are lenient (they accept ``1.5d``, hexadecimal floats and ``inf``), and a
plain cast fails the whole job under ANSI mode. These helpers gate each conversion with a
regular expression first, so only the documented forms convert and anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent form, or the words NaN / Infinity, with optional surrounding white space.
NUMERIC_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*\z"
# An integer written with digits only and an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_double(text: Column) -> Column:
    """Double from a numeric text; NULL for anything else (``NA``, empty, words, NULL)."""
    body = F.regexp_extract(text, NUMERIC_TEXT, 1)
    return F.when(text.rlike(NUMERIC_TEXT), body.try_cast("double"))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """UTC instant from epoch milliseconds; NULL when the value does not fit a timestamp."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def epoch_millis_text_to_timestamp(text: Column) -> Column:
    """UTC instant from a text of digits holding epoch milliseconds.

    Fractions, exponent form and any other text give NULL; seconds are not repaired.
    """
    return F.when(
        text.rlike(INTEGER_TEXT),
        epoch_millis_to_timestamp(text.try_cast("bigint")),
    )


def usable_value(value: Column) -> Column:
    """True when a measurement can be aggregated: neither NULL nor NaN. Infinities stay."""
    return value.isNotNull() & ~F.isnan(value)
