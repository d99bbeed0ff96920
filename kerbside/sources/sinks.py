"""Text sinks for reports.

``write_tab_text`` writes ``key<TAB>value`` lines and ``write_tuple_text`` writes
``(key,value)`` lines, with no header and no quoting. Both fail when the output folder
already exists. Sorted reports are written from a globally sorted DataFrame, so reading the
part files in name order gives the lines in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.labels import double_text


def _text(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col


def tab_lines(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``line`` rows of ``key<TAB>value``; doubles print as the JVM prints them."""
    k, v = _text(key), _text(value)
    return df.select(F.concat(F.coalesce(k.cast("string"), F.lit("null")), F.lit("\t"), _value_text(df, v)).alias("line"))


def tuple_lines(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``line`` rows of ``(key,value)``; nothing inside ``key`` is quoted."""
    k, v = _text(key), _text(value)
    return df.select(
        F.concat(F.lit("("), F.coalesce(k.cast("string"), F.lit("null")), F.lit(","), _value_text(df, v), F.lit(")")).alias("line")
    )


def _value_text(df: DataFrame, value: Column) -> Column:
    return double_text(value)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` rows as text to a new folder; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_tab_text(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """Write ``key<TAB>value`` lines in the DataFrame's order to a new folder."""
    write_lines(tab_lines(df, key, value), path)


def write_tuple_text(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """Write ``(key,value)`` lines to a new folder."""
    write_lines(tuple_lines(df, key, value), path)
