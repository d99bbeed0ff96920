"""Streaming jobs: incremental counts, ingest, alerts and daily summaries.

Every job reads a stream of landed rows (``line_id``, ``received_at``, ``line`` for sensor
lines; ``line_id``, ``line`` for corpus lines), keeps its progress in a checkpoint folder,
and writes so that a restarted query neither loses nor repeats a row, without deleting
anything:

* Keyed results (counts, running aggregates) run in update mode. Each micro-batch writes
  the keys it changed under ``<table>/batch_id=<n>``, one folder per attempt; a batch re-run
  after a failure skips the write when an earlier attempt completed, and readers take one
  completed attempt per batch (:mod:`kerbside.sources.folders`). :func:`current_rows` reads
  the newest row of every key.
* Appended results (ingest, alerts) are written per micro-batch the same way, or through
  Spark's file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from kerbside.functions.dates import utc_day
from kerbside.functions.numbers import usable_value
from kerbside.operators import aggregates as agg
from kerbside.operators import filters, readings, words
from kerbside.sources import folders, text
from kerbside.streaming import day_state, silence


# --- sources and sinks ----------------------------------------------------------------

def table_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only names matching ``file_glob``).

    With ``spread_to``, each micro-batch's rows are dealt out round-robin over that many
    partitions before any parsing: for landings of a few large files, whose splits would
    leave most cores idle. A busy landing folder gives enough splits and needs no spread.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    return stream.repartition(spread_to) if spread_to else stream


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of text files landing in ``folder``, with their origin; files must land complete."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text.with_origin(reader.text(folder))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    folders.write_batch_once(df, path, batch_id)


def upsert_by_batch(path: str):
    """A ``foreachBatch`` writer storing each micro-batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, path, batch_id)

    return write


def current_rows(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest row of every key written by :func:`upsert_by_batch`.

    Starts from the newest snapshot made by :func:`compact_rows`, if any, and reads only the
    batches after it (up to batch ``upto`` when given).
    """
    snapshot = folders.latest_snapshot(spark, path)
    after = snapshot[0] if snapshot else None
    log = folders.read_batches(spark, path, after=after, upto=upto)
    if snapshot:
        base = spark.read.parquet(snapshot[1])
        log = base if log is None else base.unionByName(log)
    if log is None:
        raise FileNotFoundError(f"no completed micro-batch under {path}")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_rows(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Write the current rows of a keyed table as a snapshot; returns the batch id it covers.

    Safe while the stream runs: only batches completed when it starts are folded in, and
    later readers combine the snapshot with the batches after it. Nothing is deleted.
    ``None`` when there is no completed batch newer than the last snapshot.
    """
    snapshot = folders.latest_snapshot(spark, path)
    newest = max(folders.completed_batches(spark, path, snapshot[0] if snapshot else None), default=None)
    if newest is None:
        return None
    rows = current_rows(spark, path, keys, upto=newest).withColumn("batch_id", F.lit(newest))
    rows.write.parquet(folders.snapshot_path(path, newest))
    return newest


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row appended per micro-batch under ``path``, without the batch id.

    Batches folded in by :func:`compact_appended` are read from its snapshots.
    """
    done = folders.snapshots(spark, path)
    rows = folders.read_batches(spark, path, after=done[-1][0] if done else None)
    if done:
        base = spark.read.parquet(*[folder for _, folder in done])
        return base if rows is None else base.unionByName(rows.drop("batch_id"))
    if rows is None:
        raise FileNotFoundError(f"no completed micro-batch under {path}")
    return rows.drop("batch_id")


def compact_appended(spark: SparkSession, path: str) -> int | None:
    """Write the rows appended since the last snapshot as one more; returns the batch id it covers.

    Each row is copied once, however often this runs, and many small files become few. Safe
    while the stream runs, and nothing is deleted. ``None`` when no newer batch has completed.
    """
    snapshot = folders.latest_snapshot(spark, path)
    after = snapshot[0] if snapshot else None
    newest = max(folders.completed_batches(spark, path, after), default=None)
    if newest is None:
        return None
    rows = folders.read_batches(spark, path, after=after, upto=newest)
    rows.drop("batch_id").write.parquet(folders.snapshot_path(path, newest))
    return newest


def _start(stream: DataFrame, checkpoint: str, mode: str, writer=None, path: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if writer is not None:
        return w.foreachBatch(writer).start()
    return w.format("parquet").start(path)


# --- jobs -----------------------------------------------------------------------------

def parameter_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-parameter counts of arriving JSON-object lines, upserted by parameter."""
    counts = agg.parameter_counts(readings.typed_readings(lines.select("line"), keep=()))
    return _start(counts, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


def node_parameter_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per node and parameter counts of arriving lines, upserted by the pair."""
    counts = agg.node_parameter_counts(readings.typed_readings(lines.select("line"), keep=()))
    return _start(counts, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


def rejects_by_reason(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of unusable arriving lines by first reason, upserted by reason."""
    parsed = readings.parse_records(lines.select("line")).select(readings.reject_reason().alias("reason"))
    counts = readings.reason_counts(parsed)
    return _start(counts, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


def word_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts of arriving corpus lines, upserted by word."""
    counts = words.word_counts(lines.select("line"))
    return _start(counts, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


def range_aggregate(lines: DataFrame, table: str, checkpoint: str, parameter: str, start: str, end: str,
                    tz: str | None = "UTC", available_now: bool = True) -> StreamingQuery:
    """Count, min, max and mean of one parameter strictly between two midnights, kept current.

    Late readings count whenever they arrive: the result is keyed by the parameter only.
    """
    start_day, end_day, zone = filters.date_bounds(start, end, tz)
    rows = readings.typed_readings(lines.select("line"), keep=())
    matched = filters.filter_parameter(rows, parameter).where(
        filters.in_date_range(F.col("ts"), start_day, end_day, zone) & usable_value(F.col("value"))
    )
    stats = matched.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
    ).select("parameter", F.lit(start_day).alias("start_date"), F.lit(end_day).alias("end_date"),
             "n", "min_value", "max_value", "avg_value")
    return _start(stats, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


def ingest_batches(readings_table: str, quarantine_table: str):
    """A ``foreachBatch`` writer appending each micro-batch's typed readings and rejects to their tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per micro-batch; a lost block is recomputed from the replayable batch.
        outcomes = readings.landing_outcomes(batch.select("line_id", "line")).persist()
        try:
            kept, rejected = readings.outcome_tables(outcomes)
            _write_batch(kept, readings_table, batch_id)
            _write_batch(rejected, quarantine_table, batch_id)
        finally:
            outcomes.unpersist()

    return write


def ingest_readings(lines: DataFrame, readings_table: str, quarantine_table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Land arriving lines as typed readings and quarantined rejects, each line exactly once."""
    return _start(lines, checkpoint, "append", ingest_batches(readings_table, quarantine_table), available_now=available_now)


def land_text_files(lines: DataFrame, readings_table: str, quarantine_table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Land the files of a :func:`text_stream` as readings and rejects with ``file`` and ``line_no``.

    A file arrives whole in one micro-batch, so its lines are numbered there, whatever arrives with it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("row", F.monotonically_increasing_id())
        outcomes = readings.landing_outcomes(placed, keep=(*text.ORIGIN, "row")).persist()
        try:
            kept, rejected = readings.outcome_tables(text.numbered(outcomes, text.block_offsets(outcomes)), keep=("file", "line_no"))
            _write_batch(kept, readings_table, batch_id)
            _write_batch(rejected, quarantine_table, batch_id)
        finally:
            outcomes.unpersist()

    return _start(lines, checkpoint, "append", write, available_now=available_now)


def outlier_alerts(lines: DataFrame, path: str, checkpoint: str, parameter: str, low: float, high: float,
                   available_now: bool = True) -> StreamingQuery:
    """One alert per arriving out-of-range reading of ``parameter``, through the exactly-once file sink."""
    lo, hi = filters.check_bound(low), filters.check_bound(high)
    rows = readings.typed_readings(lines.select("line_id", "received_at", "line"), keep=("line_id", "received_at"))
    hits = filters.filter_parameter(rows, parameter).where(filters.out_of_range(F.col("value"), lo, hi))
    alerts = hits.select(
        "line_id", "received_at", F.coalesce(F.col("node_id"), F.lit("")).alias("node_id"),
        "latitude", "longitude", "geohash", "value",
    )
    return _start(alerts, checkpoint, "append", path=path, available_now=available_now)


def silent_node_alerts(lines: DataFrame, table: str, checkpoint: str, hours: int = 24, available_now: bool = True,
                       slack_ms: int = 1) -> StreamingQuery:
    """An alert per node that has not been heard for more than ``hours`` hours, closed when it is heard again.

    Read the alerts with ``current_rows(spark, table, ["node_id", "last_heard"])``; ``resumed_at`` is null while the node is
    silent. A node is heard when a line with its id lands, whatever else the line holds, and every landed
    line moves time on. Lines must land in order of arrival, give or take ``slack_ms``. Alerts
    of nodes that stay silent are due to the millisecond.

    Two lines less than ``hours`` apart never make an alert, so each task first reduces a node's
    lines to the first and last of every such span. A busy node then sends few rows to its state.
    """
    arrivals = lines.select("received_at", "line").withWatermark("received_at", f"{slack_ms} milliseconds")
    heard = readings.typed_readings(arrivals, keep=("received_at",)).where(F.col("node_id").isNotNull()).select(
        "received_at", "node_id", F.unix_micros("received_at").alias("heard"))
    # The schema names the watermark's column, so it holds for the reduced rows too.
    silences = heard.mapInPandas(silence.span_ends(hours), heard.schema).groupBy("node_id").applyInPandasWithState(
        silence.alerts(hours, slack_ms), "node_id string, last long, resumed long", "last long", "update", GroupStateTimeout.EventTimeTimeout)
    alerts = silences.select("node_id", F.timestamp_micros("last").alias("last_heard"), F.timestamp_micros("resumed").alias("resumed_at"))
    return _start(alerts, checkpoint, "update", upsert_by_batch(table), available_now=available_now)


# One partial row per (parameter, day, salt); :func:`daily_rows` merges the salts.
DAILY_PARTIAL_SCHEMA = StructType([
    StructField("parameter", StringType()),
    StructField("day", DateType()),
    StructField("salt", IntegerType()),
    StructField("n", LongType()),
    StructField("min_value", DoubleType()),
    StructField("max_value", DoubleType()),
    StructField("sum_value", DoubleType()),
])
_DAILY_STATE = StructType([
    StructField("n", LongType()),
    StructField("lo", DoubleType()),
    StructField("hi", DoubleType()),
    StructField("total", DoubleType()),
])
_MS_PER_DAY = 86_400_000
# Default salting of the daily summary: one salt per this many cores of the cluster.
CORES_PER_SALT = 8

# The state functions run in Python workers, which may not have this package installed.
cloudpickle.register_pickle_by_value(day_state)
cloudpickle.register_pickle_by_value(silence)


def daily_parameter_summary(lines: DataFrame, path: str, checkpoint: str, lateness_days: int = 1,
                            available_now: bool = True, arrival_slack: str = "0 seconds",
                            salts: int | None = None) -> StreamingQuery:
    """Daily per-parameter count, min, max and mean; a day closes ``lateness_days`` after it ends.

    A reading counts only if it arrived before 00:00 UTC ``lateness_days + 1`` days after its
    own day. The arrival-time watermark closes each day, which is then appended once; read
    the result with :func:`daily_rows`.

    A busy parameter can hold a large share of every micro-batch, so each day's readings are
    spread over ``salts`` groups (by a hash of the line, the same on a replay). By default
    there is one salt per eight cores of the cluster: a key holding a third of a batch then
    splits into pieces of under three average tasks' worth, while a small cluster keeps one
    Python call per day. Each group keeps and emits a partial count, min, max and sum, and
    :func:`daily_rows` merges them into one row per parameter and day.

    Lines are expected in arrival order. Where landing files can interleave, ``arrival_slack``
    (such as ``"10 minutes"``) holds the watermark that far behind the latest arrival, so a
    day is not emitted while a line that arrived before its close may still land in a later
    micro-batch; each day is then emitted that much later. A line landing after the
    watermark has passed its day's close (out of order by more than the slack) is dropped as
    late.
    """
    # Every landed line moves arrival time forward, including late and unusable ones.
    n_salts = salts or max(1, lines.sparkSession.sparkContext.defaultParallelism // CORES_PER_SALT)
    salt = F.pmod(F.xxhash64("line"), F.lit(n_salts)).cast("int")
    arrivals = lines.select("received_at", "line", salt.alias("salt")).withWatermark("received_at", arrival_slack)
    rows = readings.typed_readings(arrivals, keep=("received_at", "salt"))
    usable = rows.where(F.col("parameter").isNotNull() & F.col("ts").isNotNull() & usable_value(F.col("value")))
    dated = usable.withColumn("day", utc_day(F.col("ts")))
    closes = F.timestamp_micros(
        (F.unix_date(F.col("day")).cast("bigint") + F.lit(lateness_days + 1)) * F.lit(_MS_PER_DAY * 1000)
    )
    on_time = dated.where(F.col("received_at") < closes).select(
        "received_at", "parameter", "day", "salt", "value", F.unix_millis(closes).alias("closes_at_ms")
    )
    summary = on_time.groupBy("parameter", "day", "salt").applyInPandasWithState(
        day_state.close_day, DAILY_PARTIAL_SCHEMA, _DAILY_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return _start(summary, checkpoint, "append", path=path, available_now=available_now)


def daily_rows(spark: SparkSession, path: str, ended: str | None = None) -> DataFrame:
    """``(parameter, day, n, min_value, max_value, avg_value)`` from :func:`daily_parameter_summary` output.

    Only closed days are listed. When the input has come to its end, no later arrival will close the last ones;
    ``ended``, the checkpoint folder of the finished query, then adds the days still open in its
    state. Nothing is written, so the stream can still be resumed later as if it had only stopped.
    """
    partials = spark.read.schema(DAILY_PARTIAL_SCHEMA).parquet(path)
    if ended:
        open_days = spark.read.format("statestore").load(ended).select("key.*", "value.groupState.*")
        partials = partials.union(open_days.select("parameter", "day", "salt", "n", "lo", "hi", "total"))
    return partials.groupBy("parameter", "day").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("sum_value") / F.sum("n")).alias("avg_value"),
    )
