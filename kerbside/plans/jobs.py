"""Path-to-path batch jobs with a command-line entry point.

Each job checks its arguments before reading anything, reads every file under the input
folder, skips unusable lines without failing, and writes text to a new output folder
(failing if it exists). ``main`` returns exit status 0 on success and 1 on failure.

    python -m kerbside.plans.jobs parameter-count IN OUT
    python -m kerbside.plans.jobs parameter-count-tuple IN OUT
    python -m kerbside.plans.jobs range-aggregate IN START END PARAMETER FN OUT [--tz ZONE]
    python -m kerbside.plans.jobs range-aggregate-tuple IN START END PARAMETER FN OUT [--tz ZONE]
    python -m kerbside.plans.jobs outlier-report IN PARAMETER LOW HIGH OUT
    python -m kerbside.plans.jobs word-count IN OUT
    python -m kerbside.plans.jobs ingest-readings LINES_TABLE READINGS_OUT QUARANTINE_OUT
    python -m kerbside.plans.jobs land-text-files IN READINGS_OUT QUARANTINE_OUT
    python -m kerbside.plans.jobs clean-readings LINES_TABLE OUT
    python -m kerbside.plans.jobs landing-health LINES_TABLE OUT
    python -m kerbside.plans.jobs compact-rows KEYED_TABLE KEY [KEY ...]
    python -m kerbside.plans.jobs compact-appended TABLE
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import aggregate_label, location_label
from kerbside.operators import aggregates as agg
from kerbside.operators import filters, readings, words
from kerbside.sources import sinks
from kerbside.plans.partitioning import spread
from kerbside.sources.text import read_lines


# --- rows -----------------------------------------------------------------------------

def parameter_count_rows(lines: DataFrame) -> DataFrame:
    """``(parameter, n)`` over ``line`` rows: lines that are one JSON object with a parameter."""
    return agg.parameter_counts(readings.typed_readings(lines.select("line"), keep=()))


def range_aggregate_rows(lines: DataFrame, start: str, end: str, parameter: str, fns: str | tuple[str, ...],
                         tz: str | None = "UTC") -> DataFrame:
    """The date-range aggregate over ``line`` rows: per function one row, or none."""
    fns = (fns,) if isinstance(fns, str) else tuple(fns)
    for fn in fns:
        agg.check_function(fn)
    filters.date_bounds(start, end, tz)
    rows = readings.typed_readings(lines.select("line"), keep=())
    return agg.range_aggregates(rows, start, end, parameter, fns, tz)


def outlier_report_rows(lines: DataFrame, parameter: str, low: float | str, high: float | str) -> DataFrame:
    """``(node_id, latitude, longitude, geohash, value)`` of out-of-range readings over ``line`` rows."""
    lo, hi = filters.check_bound(low), filters.check_bound(high)
    rows = readings.typed_readings(lines.select("line"), keep=())
    return filters.outlier_report(rows, parameter, lo, hi)


def word_count_rows(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over ``line`` rows."""
    return words.word_counts(lines, "line")


# --- jobs -----------------------------------------------------------------------------

def run_parameter_count(spark: SparkSession, input_path: str, output_path: str, sort: bool = True) -> None:
    """Write ``parameter<TAB>n`` in byte order of parameter, or ``(parameter,n)`` unsorted."""
    rows = parameter_count_rows(spread(read_lines(spark, input_path)))
    if sort:
        sinks.write_tab_text(rows.orderBy("parameter"), output_path, "parameter", F.col("n"))
    else:
        sinks.write_lines(
            rows.select(F.format_string("(%s,%s)", F.col("parameter"), F.col("n")).alias("line")), output_path
        )


def run_range_aggregate(spark: SparkSession, input_path: str, start: str, end: str, parameter: str, fn: str,
                        output_path: str, tz: str | None = "UTC", tuple_style: bool = False) -> None:
    """Write zero or one labelled line with the aggregate value."""
    agg.check_function(fn)
    filters.date_bounds(start, end, tz)
    rows = range_aggregate_rows(spread(read_lines(spark, input_path)), start, end, parameter, fn, tz)
    label = aggregate_label(F.col("start_date"), F.col("end_date"), F.col("parameter"), F.col("fn"), tuple_style)
    labelled = rows.select(label.alias("label"), "value")
    if tuple_style:
        sinks.write_tuple_text(labelled, output_path, "label", "value")
    else:
        sinks.write_tab_text(labelled, output_path, "label", "value")


def run_outlier_report(spark: SparkSession, input_path: str, parameter: str, low: str, high: str, output_path: str) -> None:
    """Write ``node,(latitude,longitude),geohash<TAB>value`` lines in byte order of the label."""
    lo, hi = filters.check_bound(low), filters.check_bound(high)
    rows = outlier_report_rows(spread(read_lines(spark, input_path)), parameter, lo, hi)
    labelled = rows.select(
        location_label(F.col("node_id"), F.col("latitude"), F.col("longitude"), F.col("geohash")).alias("label"), "value"
    )
    sinks.write_tab_text(labelled.orderBy("label"), output_path, "label", "value")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``word<TAB>n`` lines in byte order of word."""
    rows = word_count_rows(spread(read_lines(spark, input_path)))
    sinks.write_tab_text(rows.orderBy("word"), output_path, "word", F.col("n"))


def ingest_readings(spark: SparkSession, lines: DataFrame, readings_path: str, quarantine_path: str) -> int:
    """Land ``(line_id, line)`` rows as a typed readings table and a quarantine table.

    Every line lands in exactly one of the two. Each run writes both tables as a new version
    (``<path>/version=<n>``) and returns its number; :func:`read_ingested` reads the newest
    version both tables completed, so a re-run on the same input replaces the tables rather
    than doubling them, and nothing already written is deleted. Two runs started at the same
    moment would pick the same number; the second then fails on the existing folder rather
    than mixing its rows into the first run's tables.

    The lines are parsed once: the typed outcome of every line (raw text kept only for the
    rejects) is written to a scratch table under ``spark.checkpoint.dir``, both tables are
    written from it, and the scratch table, made by this run, is then removed.
    """
    from kerbside.plans.checkpoints import remove_scratch, scratch_path
    from kerbside.sources.folders import next_version, version_path

    version = next_version(spark, readings_path, quarantine_path)
    staged = scratch_path(spark, "ingest-outcomes")
    readings.landing_outcomes(lines).write.parquet(staged)
    try:
        kept, rejected = readings.outcome_tables(spark.read.parquet(staged))
        kept.write.parquet(version_path(readings_path, version))
        rejected.write.parquet(version_path(quarantine_path, version))
    finally:
        remove_scratch(spark, staged)
    return version


def land_text_files(spark: SparkSession, input_path: str, readings_path: str, quarantine_path: str) -> int:
    """Land every text file under a folder like :func:`ingest_readings`, with ``file`` and ``line_no`` in place of ``line_id``.

    ``file`` is the name without its folder. Lines are numbered from 1 within their file, however many tasks read
    it; blank and unusable lines count too.
    """
    from kerbside.plans.checkpoints import remove_scratch, scratch_path
    from kerbside.sources.folders import next_version, version_path
    from kerbside.sources.text import ORIGIN, block_offsets, numbered, read_placed_lines

    version = next_version(spark, readings_path, quarantine_path)
    staged, blocks = scratch_path(spark, "text-outcomes"), scratch_path(spark, "text-blocks")
    readings.landing_outcomes(spread(read_placed_lines(spark, input_path)), keep=(*ORIGIN, "row")).write.parquet(staged)
    try:
        outcomes = spark.read.parquet(staged)
        block_offsets(outcomes).write.parquet(blocks)
        kept, rejected = readings.outcome_tables(numbered(outcomes, spark.read.parquet(blocks)), keep=("file", "line_no"))
        kept.write.parquet(version_path(readings_path, version))
        rejected.write.parquet(version_path(quarantine_path, version))
    finally:
        remove_scratch(spark, staged)
        remove_scratch(spark, blocks)
    return version


def clean_readings(spark: SparkSession, lines: DataFrame, output_path: str) -> int:
    """Write the cleaned readings of ``(line_id, received_at, line)`` as a new version of one table; returns its number.

    See :mod:`kerbside.operators.cleaning` for the rules, and :func:`kerbside.sources.folders.read_latest` to read the table.
    The readings are typed once, into a scratch table that also gives the distinct parameter texts.
    """
    from kerbside.operators import cleaning
    from kerbside.plans.checkpoints import remove_scratch, scratch_path
    from kerbside.sources.folders import next_version, version_path

    version = next_version(spark, output_path)
    staged, names = scratch_path(spark, "first-arrivals"), scratch_path(spark, "spellings")
    cleaning.first_arrivals(lines).write.parquet(staged)
    try:
        rows = spark.read.parquet(staged)
        cleaning.spellings(rows).write.parquet(names)
        cleaning.with_plain_parameters(rows, spark.read.parquet(names)).write.parquet(version_path(output_path, version))
    finally:
        remove_scratch(spark, staged)
        remove_scratch(spark, names)
    return version


def read_ingested(spark: SparkSession, readings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The readings and quarantine tables of the newest complete :func:`ingest_readings` run."""
    from kerbside.sources.folders import read_latest

    kept, rejected = read_latest(spark, readings_path, quarantine_path)
    return kept, rejected


LANDING_REPORTS = ("arrival_lag_summary", "node_clock_faults", "node_silent_days", "redelivered_lines")


def landing_health(spark: SparkSession, lines: DataFrame, output_path: str) -> None:
    """Write the landing reports of a landed-lines table as Parquet folders under ``output_path``.

    Reports: arrival lag per parameter and day, clock faults and silent days per node, and
    redelivered lines. The lines are parsed once into a scratch table of typed readings under
    ``spark.checkpoint.dir``, which the three reading-based reports share and which is removed
    when they are written; redelivered lines compare the raw texts. Fails if a report folder
    exists.
    """
    from kerbside.operators import arrivals
    from kerbside.plans.checkpoints import remove_scratch, scratch_path

    from kerbside.sources.folders import exists

    out = output_path.rstrip("/")
    taken = [name for name in LANDING_REPORTS if exists(spark, f"{out}/{name}")]
    if taken:
        raise FileExistsError(f"report folders already exist under {out}: {', '.join(taken)}")
    staged = scratch_path(spark, "landing-readings")
    typed = arrivals.landed_readings(lines, keep=("line_id", "received_at"))
    typed.select("line_id", "received_at", "ts", "parameter", "node_id").write.parquet(staged)
    try:
        readings_once = spark.read.parquet(staged)
        lags = arrivals.lags_of(readings_once)
        arrivals.lag_summary(lags).write.parquet(f"{out}/arrival_lag_summary")
        arrivals.clock_faults(lags).write.parquet(f"{out}/node_clock_faults")
        arrivals.silent_days(readings_once).write.parquet(f"{out}/node_silent_days")
    finally:
        remove_scratch(spark, staged)
    arrivals.redelivered_lines(lines).write.parquet(f"{out}/redelivered_lines")


# --- command line ---------------------------------------------------------------------

def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kerbside-jobs")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("parameter-count", "parameter-count-tuple", "word-count", "clean-readings"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    for name in ("range-aggregate", "range-aggregate-tuple"):
        s = sub.add_parser(name)
        for a in ("input", "start", "end", "parameter", "fn", "output"):
            s.add_argument(a)
        s.add_argument("--tz", default="UTC")
    s = sub.add_parser("outlier-report")
    for a in ("input", "parameter", "low", "high", "output"):
        s.add_argument(a)
    for name in ("ingest-readings", "land-text-files"):
        s = sub.add_parser(name)
        for a in ("input", "readings", "quarantine"):
            s.add_argument(a)
    s = sub.add_parser("landing-health")
    for a in ("input", "output"):
        s.add_argument(a)
    s = sub.add_parser("compact-rows")
    s.add_argument("table")
    s.add_argument("keys", nargs="+")
    sub.add_parser("compact-appended").add_argument("table")
    return p


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run the job named by ``argv`` on ``spark``; raises on bad arguments or failure."""
    args = _parser().parse_args(argv)
    if args.job == "parameter-count":
        run_parameter_count(spark, args.input, args.output, sort=True)
    elif args.job == "parameter-count-tuple":
        run_parameter_count(spark, args.input, args.output, sort=False)
    elif args.job == "word-count":
        run_word_count(spark, args.input, args.output)
    elif args.job in ("range-aggregate", "range-aggregate-tuple"):
        run_range_aggregate(spark, args.input, args.start, args.end, args.parameter, args.fn, args.output,
                            args.tz, tuple_style=args.job.endswith("tuple"))
    elif args.job == "outlier-report":
        run_outlier_report(spark, args.input, args.parameter, args.low, args.high, args.output)
    elif args.job == "ingest-readings":
        ingest_readings(spark, spark.read.parquet(args.input), args.readings, args.quarantine)
    elif args.job == "clean-readings":
        clean_readings(spark, spark.read.parquet(args.input), args.output)
    elif args.job == "land-text-files":
        land_text_files(spark, args.input, args.readings, args.quarantine)
    elif args.job == "landing-health":
        landing_health(spark, spark.read.parquet(args.input), args.output)
    elif args.job == "compact-rows":
        from kerbside.streaming.jobs import compact_rows

        compact_rows(spark, args.table, list(args.keys))
    elif args.job == "compact-appended":
        from kerbside.streaming.jobs import compact_appended

        compact_appended(spark, args.table)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry point; 0 on success, 1 on any failure (including bad arguments)."""
    try:
        session = spark or SparkSession.builder.appName("kerbside-jobs").getOrCreate()
        run(session, list(sys.argv[1:] if argv is None else argv))
        return 0
    except SystemExit as exc:
        return 0 if exc.code == 0 else 1
    except Exception as exc:
        print(f"kerbside job failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
