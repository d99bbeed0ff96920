"""Analysis-ready readings from landed lines: no redelivered lines, repaired clocks, united parameter spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbside.functions.numbers import usable_value
from kerbside.operators import readings

ERROR_CODE = -9999.0


def plain_spelling(text: str) -> str:
    """``text`` without accents, in lower case, and without white space at its ends."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return bare.lower().strip()


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_spelling)


def spellings(rows: DataFrame) -> DataFrame:
    """``(parameter, plain)``: the plain spelling of each exact parameter text that has one.

    Spark has no canonical decomposition, so this runs in Python, once per distinct text.
    """
    return rows.where(F.col("parameter").isNotNull()).select("parameter").distinct().withColumn("plain", _plain("parameter")).where("plain <> ''")


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Usable readings of ``(line_id, received_at, line)``, once per exact line text, with seconds taken as such.

    Of equal texts, the earliest arrival stays, and the smallest ``line_id`` among equals. Readings without a
    parameter, an instant or a usable value are dropped, and so is the sensors' error code. Texts are
    told apart by their SHA-256, so the long ones need not be moved.
    """
    keep = ("line_id", "received_at", "text")
    typed = readings.typed_readings(lines.withColumn("text", F.sha2("line", 256)), keep=keep)
    millis = F.unix_millis("ts")
    repaired = F.when((millis >= 10 ** 9) & (millis < 10 ** 10), F.timestamp_seconds(millis)).otherwise(F.col("ts"))
    good = typed.where(F.col("parameter").isNotNull() & F.col("ts").isNotNull() & usable_value(F.col("value")) & (F.col("value") != ERROR_CODE))
    columns = ("line_id", *readings.READING_COLUMNS)
    first = F.min_by(F.struct(*columns), F.struct("received_at", "line_id")).alias("row")
    return good.withColumn("ts", repaired).groupBy("text").agg(first).select("row.*")


def with_plain_parameters(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with the spellings of ``names`` as their parameters; rows without one are dropped."""
    return rows.join(names, "parameter").withColumn("parameter", F.col("plain")).select(rows.columns)
