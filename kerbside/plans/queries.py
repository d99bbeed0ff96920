"""Named queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder holding the tables (``sensor_lines``,
``sensor_records``, ``corpus_lines``, ``range_requests``, ``outlier_rules``, ``documents``)
and returns a DataFrame; nothing runs until the caller acts on it, except where a query
must materialise an intermediate table first (noted in its docstring).

* ``sensor_lines`` holds raw landed JSON lines (``line_id``, ``file``, ``received_at``, ``line``).
* ``sensor_records`` holds readings exported as nested records (``timestamp`` in epoch ms,
  ``latitude``, ``longitude``, ``geohash``, ``features`` struct).
* ``corpus_lines`` holds lines of text files (``line_id``, ``file``, ``line_no``, ``line``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import location_label
from kerbside.operators import aggregates as agg
from kerbside.operators import approx, arrivals, filters, readings, requests, rules, series, words
from kerbside.plans import jobs
from kerbside.plans.partitioning import spread
from kerbside.sources.records import parse_records
from kerbside.sources.tables import table

PARAMETER = "temperature"
START, END, ZONE = "2024-02-01", "2024-02-15", "UTC"
LOW, HIGH = -30.0, 40.0


# --- inputs ---------------------------------------------------------------------------

def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, line)`` of every landed sensor line."""
    return spread(table(spark, data_dir, "sensor_lines").select("line_id", "line"))


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sensor line with its arrival: ``(line_id, file, received_at, line)``."""
    return spread(table(spark, data_dir, "sensor_lines").select("line_id", "file", "received_at", "line"))


def record_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the exported nested records."""
    return readings.records_to_readings(table(spark, data_dir, "sensor_records"))


def line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the landed lines that are JSON objects, with ``line_id``."""
    return readings.typed_readings(landed_lines(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines, spread over the cluster's cores for tokenising."""
    return spread(table(spark, data_dir, "corpus_lines"))


def _records_of(spark: SparkSession, data_dir: str, parameter: str | None = None, start=None, end=None, zone="UTC") -> DataFrame:
    """Exported records with scan-level predicates on the raw columns, then typed.

    Equality on ``features.parameter`` and bounds on the raw epoch-ms ``timestamp`` reach the
    Parquet reader as pushed filters; the exact typed predicates are applied afterwards.
    """
    raw = table(spark, data_dir, "sensor_records")
    if parameter is not None:
        raw = raw.where(F.col("features.parameter") == F.lit(parameter))
    if start is not None:
        from kerbside.functions.dates import midnight_millis

        start_day, end_day, zone = filters.date_bounds(start, end, zone)
        raw = raw.where(
            (F.col("timestamp") > F.lit(midnight_millis(start_day, zone)))
            & (F.col("timestamp") < F.lit(midnight_millis(end_day, zone)))
        )
    return readings.records_to_readings(raw)


# --- exported records -----------------------------------------------------------------

def records_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_readings(spark, data_dir)


def parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.parameter_counts(record_readings(spark, data_dir))


def value_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.aggregate_values(record_readings(spark, data_dir), "min")


def value_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.aggregate_values(record_readings(spark, data_dir), "max")


def value_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.aggregate_values(record_readings(spark, data_dir), "avg")


def range_aggregate(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, start: str = START,
                    end: str = END, fns: tuple[str, ...] = ("avg", "min", "max"), tz: str = ZONE) -> DataFrame:
    """The date-range aggregate for each function in ``fns``, one labelled row each (or none)."""
    rows = _records_of(spark, data_dir, parameter, start, end, tz)
    return agg.range_aggregates(rows, start, end, parameter, fns, tz)


def range_aggregate_all_parameters(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    rows = _records_of(spark, data_dir, None, start, end, "UTC")
    return agg.range_summary(rows, start, end, "UTC").select("parameter", "n", "min_value", "max_value", "avg_value")


def parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.parameter_summary(record_readings(spark, data_dir))


def daily_parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.daily_summary(record_readings(spark, data_dir)).select(
        "parameter", "day", "n", "min_value", "max_value", "avg_value"
    )


def node_parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = record_readings(spark, data_dir).where(F.col("node_id").isNotNull())
    return agg.value_stats(rows, ["node_id", "parameter"])


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.repeated_records(table(spark, data_dir, "sensor_records"))


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.records_to_sensor_readings(table(spark, data_dir, "sensor_records"))
    return agg.sensor_catalog(rows)


def parameter_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.parameter_spellings(record_readings(spark, data_dir))


def nodes_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.nodes_per_parameter(record_readings(spark, data_dir))


def node_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.node_locations(record_readings(spark, data_dir)).select(
        "node_id", "latitude", "longitude", "geohash", "n", "first_ts", "last_ts"
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_value_quantiles(record_readings(spark, data_dir))


def filter_parameter(spark: SparkSession, data_dir: str, parameter: str = PARAMETER) -> DataFrame:
    return filters.filter_parameter(_records_of(spark, data_dir, parameter), parameter)


def filter_date_range(spark: SparkSession, data_dir: str, start: str = START, end: str = END, tz: str = ZONE) -> DataFrame:
    return filters.filter_date_range(_records_of(spark, data_dir, None, start, end, tz), start, end, tz)


def filter_out_of_range(spark: SparkSession, data_dir: str, low: float = LOW, high: float = HIGH) -> DataFrame:
    return filters.filter_out_of_range(record_readings(spark, data_dir), low, high)


def outlier_report(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, low: float = LOW, high: float = HIGH) -> DataFrame:
    return filters.outlier_report(_records_of(spark, data_dir, parameter), parameter, low, high)


def location_labels(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, low: float = LOW, high: float = HIGH) -> DataFrame:
    return filters.labelled_outlier_report(_records_of(spark, data_dir, parameter), parameter, low, high)


def outlier_report_date_range(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, low: float = LOW,
                              high: float = HIGH, start: str = START, end: str = END, tz: str = ZONE) -> DataFrame:
    rows = filters.filter_date_range(_records_of(spark, data_dir, parameter, start, end, tz), start, end, tz)
    hits = filters.filter_parameter(rows, parameter).where(
        filters.out_of_range(F.col("value"), filters.check_bound(low), filters.check_bound(high))
    )
    return hits.select("ts", F.coalesce(F.col("node_id"), F.lit("")).alias("node_id"), "latitude", "longitude", "geohash", "value")


def records_rejected_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "sensor_records")
    return readings.reason_counts(raw.select(readings.record_reject_reason().alias("reason")))


# --- rules and requests ---------------------------------------------------------------

def outlier_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_rules(table(spark, data_dir, "outlier_rules"))


def outlier_report_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.outlier_report_by_rules(record_readings(spark, data_dir), table(spark, data_dir, "outlier_rules"))


def outlier_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.outlier_rule_summary(record_readings(spark, data_dir), table(spark, data_dir, "outlier_rules"))


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers of a node and rule that follow each other within 24 hours, as one incident."""
    return rules.outlier_episodes(record_readings(spark, data_dir), table(spark, data_dir, "outlier_rules"))


def gas_readings_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas concentrations with the temperature that correcting them needs."""
    return series.with_latest(line_readings(spark, data_dir), "concentration", "temperature")


def daily_peak_8h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's highest eight-hour mean, to compare with air-quality limits."""
    return series.daily_peak_means(record_readings(spark, data_dir), 8)


def gap_filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken daily series of every node and parameter, for charts and forecasts."""
    return series.filled_daily_series(record_readings(spark, data_dir), dt.date(2024, 1, 1), dt.date(2024, 4, 1))


def node_offsets_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each node's daily means lie from its neighbours', to find sensors to calibrate."""
    return series.neighbour_offsets(record_readings(spark, data_dir))


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quantities rise and fall together over the hours."""
    return series.rank_correlations(record_readings(spark, data_dir))


def outlier_counts_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.outlier_counts_by_node(outlier_report_by_rules(spark, data_dir))


def range_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(table(spark, data_dir, "range_requests"))


def range_aggregate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_requests(record_readings(spark, data_dir), table(spark, data_dir, "range_requests"))


# --- landed lines ---------------------------------------------------------------------

def parse_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_records(landed_lines(spark, data_dir), exact_numbers=True)
    return parsed.select(
        "line_id", "malformed", "timestamp", "latitude", "longitude", "geohash", "parameter", "node_id", "value_hrf"
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_readings(spark, data_dir)


def feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.feature_entries(landed_lines(spark, data_dir))


def feature_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = feature_entries(spark, data_dir)
    return entries.groupBy("feature").agg(F.count(F.lit(1)).alias("n_lines"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejected = readings.split_rejects(landed_lines(spark, data_dir))
    return rejected


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.reason_counts(rejected_records(spark, data_dir))


def record_preview(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return readings.preview(line_readings(spark, data_dir), n, ("ts", "line_id"))


def node_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.node_parameter_counts(line_readings(spark, data_dir))


def node_location_labels(spark: SparkSession, data_dir: str, parameter: str = PARAMETER) -> DataFrame:
    rows = filters.filter_parameter(line_readings(spark, data_dir), parameter).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    labelled = rows.select(location_label(F.col("node_id"), F.col("latitude"), F.col("longitude"), F.col("geohash")).alias("label"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def approx_nodes_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_nodes_per_parameter(line_readings(spark, data_dir))


def ingest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the ingest job into a fresh folder under the checkpoint folder and reads the readings back."""
    from kerbside.plans.checkpoints import scratch_path

    out = scratch_path(spark, "ingest")
    jobs.ingest_readings(spark, landed_lines(spark, data_dir), f"{out}/readings", f"{out}/quarantine")
    kept, _ = jobs.read_ingested(spark, f"{out}/readings", f"{out}/quarantine")
    return kept


def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder under the checkpoint folder and reads its table back."""
    from kerbside.plans.checkpoints import scratch_path
    from kerbside.sources.folders import read_latest

    out = scratch_path(spark, "clean")
    jobs.clean_readings(spark, landed_rows(spark, data_dir), out)
    return read_latest(spark, out)[0]


def parameter_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.parameter_count_rows(landed_lines(spark, data_dir))


def parameter_count_tuple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.parameter_count_rows(landed_lines(spark, data_dir))


def range_aggregate_job(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, start: str = START,
                        end: str = END, fns: tuple[str, ...] = ("avg", "min", "max"), tz: str = ZONE) -> DataFrame:
    return jobs.range_aggregate_rows(landed_lines(spark, data_dir), start, end, parameter, fns, tz)


def range_aggregate_tuple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_aggregate_job(spark, data_dir)


def outlier_report_job(spark: SparkSession, data_dir: str, parameter: str = PARAMETER, low: float = LOW, high: float = HIGH) -> DataFrame:
    return jobs.outlier_report_rows(landed_lines(spark, data_dir), parameter, low, high)


# --- arrivals ---------------------------------------------------------------------------

def arrival_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrival_lag_summary(landed_rows(spark, data_dir))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.redelivered_lines(table(spark, data_dir, "sensor_lines"))


def node_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.node_clock_faults(landed_rows(spark, data_dir))


def node_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.node_silent_days(landed_rows(spark, data_dir))


# --- corpus ---------------------------------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(corpus(spark, data_dir), "line", ("line_id",))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(corpus(spark, data_dir))


def word_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts_by(corpus(spark, data_dir), "file").select("file", "word", "n")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return words.top_words(word_counts(spark, data_dir), k)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each file apart from the rest of the corpus."""
    return words.file_keywords(corpus(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.vocabulary_size(corpus(spark, data_dir))


def ordered_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialises the sorted counts once under the checkpoint folder to number them."""
    return words.ordered_word_counts(word_counts(spark, data_dir))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(spread(table(spark, data_dir, "documents").select("text")), "text")


def file_text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.file_text_totals(corpus(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.word_count_rows(corpus(spark, data_dir).select("line"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_words(words.word_occurrences(corpus(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words: the sketch's candidates are broadcast into the counting pass of the same query."""
    return approx.approx_top_words(words.word_occurrences(corpus(spark, data_dir)))
