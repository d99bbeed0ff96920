"""Typed readings, from landed JSON lines or from exported nested records.

A reading has seven columns: ``ts`` (UTC instant), ``latitude``, ``longitude``, ``geohash``,
``parameter``, ``node_id`` and ``value``. A field that cannot be used becomes NULL and the
row stays: whether a row is usable depends on the job, so rows are only set aside by
:func:`split_rejects` with the fields that job requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import (
    epoch_millis_text_to_timestamp,
    epoch_millis_to_timestamp,
    parse_double,
)
from kerbside.sources.records import parse_records

READING_COLUMNS = ("ts", "latitude", "longitude", "geohash", "parameter", "node_id", "value")

REASONS = ("malformed", "no_features", "no_parameter", "bad_timestamp", "bad_value")


def _typed_columns() -> list[Column]:
    return [
        epoch_millis_text_to_timestamp(F.col("timestamp")).alias("ts"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("geohash"),
        F.col("parameter"),
        F.col("node_id"),
        parse_double(F.col("value_hrf")).alias("value"),
    ]


def to_readings(records: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the well-formed records from :func:`parse_records`.

    ``ts`` comes from epoch milliseconds given as an integer or a text of digits; exponent
    form, fractions, other text or an instant out of range give NULL. Coordinates must be
    numbers. ``value`` accepts a number or a numeric text (white space around it, exponent
    form, ``NaN`` and ``Infinity`` allowed). Malformed lines give no row.
    """
    return records.where(~F.col("malformed")).select(*keep, *_typed_columns())


def typed_readings(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse raw ``line`` rows and type them; one reading per line that is a JSON object."""
    return to_readings(parse_records(lines), keep)


def records_to_readings(records: DataFrame) -> DataFrame:
    """Typed readings from exported nested records (``timestamp`` in epoch ms, ``features`` struct).

    One row per record, repeats included. ``value`` is ``features.value_hrf`` read as a
    number after trimming white space; NULL ``features`` gives NULL feature columns.
    """
    return records.select(*_record_columns())


def records_to_sensor_readings(records: DataFrame) -> DataFrame:
    """Typed readings of exported records plus the ``subsystem``, ``sensor`` and ``uom`` that sent them."""
    return records.select(
        *_record_columns(),
        F.col("features.subsystem").alias("subsystem"),
        F.col("features.sensor").alias("sensor"),
        F.col("features.uom").alias("uom"),
    )


def _record_columns() -> list[Column]:
    return [
        epoch_millis_to_timestamp(F.col("timestamp")).alias("ts"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("geohash"),
        F.col("features.parameter").alias("parameter"),
        F.col("features.node_id").alias("node_id"),
        parse_double(F.col("features.value_hrf")).alias("value"),
    ]


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def reject_reason(require: tuple[str, ...] = ("parameter", "ts", "value")) -> Column:
    """First reason a parsed line cannot be used, over the columns of :func:`parse_records`.

    Reasons, in order: ``malformed``, ``no_features``, then for the required columns
    ``no_parameter``, ``bad_timestamp`` and ``bad_value`` (NULL or NaN). NULL when usable.
    """
    checks = [
        ("malformed", F.col("malformed")),
        ("no_features", ~F.col("features_present")),
    ]
    if "parameter" in require:
        checks.append(("no_parameter", F.col("parameter").isNull()))
    if "ts" in require:
        checks.append(("bad_timestamp", epoch_millis_text_to_timestamp(F.col("timestamp")).isNull()))
    if "value" in require:
        value = parse_double(F.col("value_hrf"))
        checks.append(("bad_value", value.isNull() | F.isnan(value)))
    return _first_reason(checks)


def landing_outcomes(
    lines: DataFrame, require: tuple[str, ...] = ("parameter", "ts", "value"), keep: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """One row per input line from a single parse: ``keep``, the typed reading, ``reason`` and ``line``.

    ``reason`` is the first reason the line cannot be used (NULL when it can); the typed
    columns are NULL for rejected lines and ``line`` is kept only for them, so the row of a
    usable line does not carry its raw text.
    """
    parsed = parse_records(lines).withColumn("reason", reject_reason(require))
    ok = F.col("reason").isNull()
    typed = [F.when(ok, c).alias(name) for c, name in zip(_typed_columns(), READING_COLUMNS)]
    return parsed.select(*keep, *typed, "reason", F.when(~ok, F.col("line")).alias("line"))


def outcome_tables(outcomes: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """The usable readings and the rejected lines of :func:`landing_outcomes` rows."""
    kept = outcomes.where(F.col("reason").isNull()).select(*keep, *READING_COLUMNS)
    rejected = outcomes.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return kept, rejected


def split_rejects(
    lines: DataFrame, require: tuple[str, ...] = ("parameter", "ts", "value"), keep: tuple[str, ...] = ("line_id",)
) -> tuple[DataFrame, DataFrame]:
    """Readings a job can use, and the rejected lines with the first reason that applies.

    Every input line lands in exactly one of the two results. The rejects keep ``keep``,
    ``line`` and ``reason``. Each result parses the lines itself; a job writing both should
    materialise :func:`landing_outcomes` once and split that with :func:`outcome_tables`.
    """
    return outcome_tables(landing_outcomes(lines, require, keep), keep)


def record_reject_reason(require: tuple[str, ...] = ("parameter", "ts", "value")) -> Column:
    """First reason an exported nested record cannot be used; NULL when usable."""
    checks = [("no_features", F.col("features").isNull())]
    if "parameter" in require:
        checks.append(("no_parameter", F.col("features.parameter").isNull()))
    if "ts" in require:
        checks.append(("bad_timestamp", epoch_millis_to_timestamp(F.col("timestamp")).isNull()))
    if "value" in require:
        value = parse_double(F.col("features.value_hrf"))
        checks.append(("bad_value", value.isNull() | F.isnan(value)))
    return _first_reason(checks)


def reason_counts(reasons: DataFrame) -> DataFrame:
    """``(reason, n)``: one row per reason that occurs among rows with a non-NULL ``reason``."""
    return reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def line_outcome_counts(lines: DataFrame, require: tuple[str, ...] = ("parameter", "ts", "value")) -> DataFrame:
    """``(reason, n)`` over raw lines: each first reject reason that occurs, and ``kept`` for usable lines.

    The counts add up to the number of lines.
    """
    parsed = parse_records(lines.select("line")).select(reject_reason(require).alias("reason"))
    outcome = parsed.select(F.coalesce(F.col("reason"), F.lit("kept")).alias("reason"))
    return outcome.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def feature_entries(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per distinct key of each line's ``features`` object: ``feature``, ``feature_value``.

    A key given twice is listed once with its last value. Values are text: strings without
    quotes, numbers as written, ``true``/``false``, nested objects and arrays as compact
    JSON, JSON null as NULL. Lines whose ``features`` is missing, null or not an object give
    no rows.
    """
    from kerbside.functions.json_fields import as_written, dedupe_entries

    parsed = parse_records(lines, keep_entries=True).where(F.col("features_present"))
    exploded = parsed.select(*keep, "line", F.inline(dedupe_entries(F.col("feature_entries"))))
    return exploded.select(
        *keep,
        F.col("key").alias("feature"),
        as_written(F.col("value"), F.col("line"), F.col("key")).alias("feature_value"),
    )


def preview(readings: DataFrame, n: int = 2, order_by: tuple[str, ...] = ("ts", "line_id")) -> DataFrame:
    """The first ``n`` readings with a timestamp in ``order_by`` order, with ``rank`` 1..n.

    A top-n sort: each task keeps its own n best rows and only those are merged.
    """
    first = readings.where(F.col(order_by[0]).isNotNull()).orderBy(*order_by).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select("rank", *[c for c in first.columns])
