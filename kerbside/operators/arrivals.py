"""How landed sensor lines arrive: lateness, redelivery and broken node clocks.

These operators watch the landing itself rather than the measurements. They take the landed
rows ``(line_id, file, received_at, line)`` and compare each reading's own timestamp with
the moment its line landed. Every result is a grouped aggregate with partial aggregation
before the shuffle, so a parameter, day, node or line text holding a large share of the
rows adds one partial row per task to the exchange, never all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import utc_day
from kerbside.operators.readings import typed_readings
from kerbside.plans.checkpoints import scratch_path

# An epoch-millisecond stamp below this lies before 1973-03-03: a clock writing seconds.
SECONDS_STAMP_LIMIT = 100_000_000_000


def arrival_lags(lines: DataFrame) -> DataFrame:
    """``(line_id, file, received_at, ts, parameter, node_id, lag_seconds)`` per timed reading.

    One row for each landed line that is a JSON object with a parameter and a usable
    timestamp; ``lag_seconds`` is arrival minus reading time, negative for a reading that
    landed before its own timestamp. Each landed copy of a redelivered line counts.
    """
    lags = lags_of(landed_readings(lines, keep=("line_id", "file", "received_at")))
    return lags.select("line_id", "file", "received_at", "ts", "parameter", "node_id", "lag_seconds")


def landed_readings(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "received_at")) -> DataFrame:
    """Typed readings of the landed lines that are JSON objects, keeping ``keep`` columns."""
    return typed_readings(lines.select(*dict.fromkeys((*keep, "line"))), keep=keep)


def lags_of(typed: DataFrame) -> DataFrame:
    """Timed readings (parameter and timestamp present) of typed landed readings, with ``lag_seconds``."""
    timed = typed.where(F.col("parameter").isNotNull() & F.col("ts").isNotNull())
    # In doubles: a stamp near the edge of the representable range must not overflow.
    lag = (F.unix_micros(F.col("received_at")).cast("double") - F.unix_micros(F.col("ts")).cast("double")) / F.lit(1_000_000.0)
    return timed.withColumn("lag_seconds", lag)


def arrival_lag_summary(
    lines: DataFrame, late_seconds: float = 3_600.0, lateness_seconds: float = 86_400.0, accuracy: int = 10_000
) -> DataFrame:
    """Per parameter and UTC day of the reading: how late its readings landed.

    Columns: ``parameter``, ``day``, ``n``, ``n_early`` (landed before their timestamp),
    ``n_late`` (more than ``late_seconds`` after it), ``n_beyond_lateness`` (more than
    ``lateness_seconds``, which a streaming job allowing that much lateness sets aside),
    ``median_lag_seconds`` and ``p95_lag_seconds`` (approximate: each lies within ``1 /
    accuracy`` of the true rank in its group) and the exact ``min_lag_seconds`` and
    ``max_lag_seconds``.
    """
    return lag_summary(arrival_lags(lines), late_seconds, lateness_seconds, accuracy)


def lag_summary(
    lags: DataFrame, late_seconds: float = 3_600.0, lateness_seconds: float = 86_400.0, accuracy: int = 10_000
) -> DataFrame:
    """:func:`arrival_lag_summary` over rows of :func:`lags_of`."""
    lagged = lags.withColumn("day", utc_day(F.col("ts")))
    lag = F.col("lag_seconds")
    quantiles = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    grouped = lagged.groupBy("parameter", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lag < 0).alias("n_early"),
        F.count_if(lag > F.lit(late_seconds)).alias("n_late"),
        F.count_if(lag > F.lit(lateness_seconds)).alias("n_beyond_lateness"),
        quantiles.alias("q"),
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return grouped.select(
        "parameter",
        "day",
        "n",
        "n_early",
        "n_late",
        "n_beyond_lateness",
        F.col("q")[0].alias("median_lag_seconds"),
        F.col("q")[1].alias("p95_lag_seconds"),
        "min_lag_seconds",
        "max_lag_seconds",
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Each line text that landed more than once, with its copies and first and last arrival.

    Columns: ``line``, ``copies``, ``first_line_id``, ``first_received_at``,
    ``last_line_id``, ``last_received_at`` and ``spread_seconds`` (last minus first
    arrival). Texts are compared exactly, blank and junk lines included.

    Lines can carry payloads of several kilobytes, so texts are not shuffled wholesale when
    that can be avoided. A first aggregate over a 64-bit hash of each line finds the hashes
    seen more than once. That set is written under ``spark.checkpoint.dir`` and read back, so
    Spark knows its size when it chooses how to join, and only lines with such a hash are
    grouped by hash and full text. A hash collision only adds candidates, which the exact
    grouping drops.
    """
    landed = lines.select("line_id", "received_at", "line", F.xxhash64("line").alias("line_hash"))
    repeated = landed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).select("line_hash")
    path = scratch_path(lines.sparkSession, "repeated-hashes")
    repeated.write.parquet(path)
    candidates = landed.join(lines.sparkSession.read.schema(repeated.schema).parquet(path), "line_hash", "left_semi")
    arrival = F.struct(F.col("received_at"), F.col("line_id"))
    grouped = candidates.groupBy("line_hash", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(arrival).alias("first"),
        F.max(arrival).alias("last"),
    )
    again = grouped.where(F.col("copies") > 1)
    spread = (F.unix_micros(F.col("last.received_at")) - F.unix_micros(F.col("first.received_at"))) / F.lit(1_000_000.0)
    return again.select(
        "line",
        "copies",
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.received_at").alias("first_received_at"),
        F.col("last.line_id").alias("last_line_id"),
        F.col("last.received_at").alias("last_received_at"),
        spread.alias("spread_seconds"),
    )


def node_clock_faults(
    lines: DataFrame, ahead_seconds: float = 60.0, seconds_window: float = 86_400.0, far_past_seconds: float = 30 * 86_400.0
) -> DataFrame:
    """Per node: timed readings and those whose timestamp lies far from their arrival.

    One row per non-NULL ``node_id`` with a timed reading. A reading counts as

    * ``n_seconds_stamps``: its stamp reads as a time before 1973 in milliseconds but lies
      within ``seconds_window`` of arrival when read as seconds (a clock writing seconds);
    * ``n_ahead``: otherwise stamped more than ``ahead_seconds`` after it landed;
    * ``n_far_past``: otherwise stamped more than ``far_past_seconds`` before it landed.

    ``n_faults`` is their sum and ``fault_share`` its share of ``n``; ``max_ahead_seconds``
    is the largest lead of a stamp over arrival (NULL when no stamp leads). Nodes without
    faults are listed with zeros, so shares compare across nodes.
    """
    return clock_faults(arrival_lags(lines), ahead_seconds, seconds_window, far_past_seconds)


def clock_faults(
    lags: DataFrame, ahead_seconds: float = 60.0, seconds_window: float = 86_400.0, far_past_seconds: float = 30 * 86_400.0
) -> DataFrame:
    """:func:`node_clock_faults` over rows of :func:`lags_of`."""
    lagged = lags.where(F.col("node_id").isNotNull())
    stamp = F.unix_millis(F.col("ts"))
    arrived = F.unix_millis(F.col("received_at")).cast("double")
    as_seconds = (stamp >= 0) & (stamp < F.lit(SECONDS_STAMP_LIMIT)) & (
        F.abs(stamp.cast("double") * F.lit(1000.0) - arrived) <= F.lit(seconds_window * 1000.0)
    )
    lag = F.col("lag_seconds")
    classified = lagged.select(
        "node_id",
        "lag_seconds",
        F.when(as_seconds, "seconds")
        .when(lag < -F.lit(ahead_seconds), "ahead")
        .when(lag > F.lit(far_past_seconds), "far_past")
        .alias("fault"),
    )
    fault = F.col("fault")
    grouped = classified.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fault == "seconds").alias("n_seconds_stamps"),
        F.count_if(fault == "ahead").alias("n_ahead"),
        F.count_if(fault == "far_past").alias("n_far_past"),
        F.max(F.when(lag < 0, -lag)).alias("max_ahead_seconds"),
    )
    n_faults = F.col("n_seconds_stamps") + F.col("n_ahead") + F.col("n_far_past")
    return grouped.select(
        "node_id",
        "n",
        "n_seconds_stamps",
        "n_ahead",
        "n_far_past",
        n_faults.alias("n_faults"),
        (n_faults / F.col("n")).alias("fault_share"),
        "max_ahead_seconds",
    )


def node_silent_days(lines: DataFrame) -> DataFrame:
    """Per node: the UTC days its lines landed on, and the days it stayed silent in between.

    Columns: ``node_id``, ``first_day``, ``last_day``, ``active_days``, ``silent_days``
    (days between the first and last landing day with no line), ``gaps`` (runs of silent
    days) and ``longest_gap_days``. Every landed JSON-object line naming a node counts,
    usable reading or not. Days come from the landing time, not the node's own clock, so a
    node stamping in seconds does not invent activity in 1970.

    The lines are reduced to distinct (node, day) pairs before the shuffle; gaps are then
    found per node over at most one row per day, however many lines a node sends.
    """
    return silent_days(landed_readings(lines, keep=("received_at",)))


def silent_days(typed: DataFrame) -> DataFrame:
    """:func:`node_silent_days` over typed landed readings (one row per JSON-object line)."""
    days = typed.where(F.col("node_id").isNotNull()).select(
        "node_id", utc_day(F.col("received_at")).alias("day")
    ).distinct()
    previous = F.lag("day").over(Window.partitionBy("node_id").orderBy("day"))
    gap = F.date_diff(F.col("day"), previous) - F.lit(1)
    gapped = days.select("node_id", "day", gap.alias("gap"))
    per_node = gapped.groupBy("node_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("gap") > 0).alias("gaps"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
    )
    span = F.date_diff(F.col("last_day"), F.col("first_day")) + F.lit(1)
    return per_node.select(
        "node_id",
        "first_day",
        "last_day",
        "active_days",
        (span - F.col("active_days")).cast("bigint").alias("silent_days"),
        "gaps",
        F.col("longest_gap_days").cast("bigint").alias("longest_gap_days"),
    )
