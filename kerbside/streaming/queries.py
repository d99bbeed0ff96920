"""Streaming queries run to completion over a folder of tables.

Each function streams a table of the folder (``sensor_lines`` or ``corpus_lines``) into a
fresh result table under the session's checkpoint folder with an available-now trigger,
waits for it, and returns the result table as it stands once everything has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans.checkpoints import scratch_path
from kerbside.plans.queries import END, HIGH, LOW, PARAMETER, START
from kerbside.streaming import jobs

SENSOR_LINES = "sensor_lines.parquet"
CORPUS_LINES = "corpus_lines.parquet"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a stream: a single file, or a folder of part files.

    Rows are spread over the cluster's cores, since one file gives few splits.
    """
    path = f"{data_dir.rstrip('/')}/{name}"
    table, cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
    if any(f"/{name}/" in file for file in table.inputFiles()[:1]):
        return jobs.table_stream(spark, path, table.schema, spread_to=cores)
    return jobs.table_stream(spark, data_dir, table.schema, file_glob=name, spread_to=cores)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-parameter-counts")
    _run(jobs.parameter_counts(_stream(spark, data_dir, SENSOR_LINES), f"{out}/table", f"{out}/checkpoint"))
    return jobs.current_rows(spark, f"{out}/table", ["parameter"]).select("parameter", "n")


def streaming_node_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-node-parameter-counts")
    _run(jobs.node_parameter_counts(_stream(spark, data_dir, SENSOR_LINES), f"{out}/table", f"{out}/checkpoint"))
    return jobs.current_rows(spark, f"{out}/table", ["node_id", "parameter"]).select("node_id", "parameter", "n")


def streaming_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-rejects")
    _run(jobs.rejects_by_reason(_stream(spark, data_dir, SENSOR_LINES), f"{out}/table", f"{out}/checkpoint"))
    return jobs.current_rows(spark, f"{out}/table", ["reason"]).select("reason", "n")


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-word-counts")
    _run(jobs.word_counts(_stream(spark, data_dir, CORPUS_LINES), f"{out}/table", f"{out}/checkpoint"))
    return jobs.current_rows(spark, f"{out}/table", ["word"]).select("word", "n")


def streaming_range_aggregate(spark: SparkSession, data_dir: str, parameter: str = PARAMETER,
                              start: str = START, end: str = END) -> DataFrame:
    out = scratch_path(spark, "stream-range-aggregate")
    _run(jobs.range_aggregate(_stream(spark, data_dir, SENSOR_LINES), f"{out}/table", f"{out}/checkpoint",
                              parameter, start, end, "UTC"))
    return jobs.current_rows(spark, f"{out}/table", ["parameter"]).select(
        "parameter", "start_date", "end_date", "n", "min_value", "max_value", "avg_value"
    )


def streaming_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-ingest")
    _run(jobs.ingest_readings(_stream(spark, data_dir, SENSOR_LINES), f"{out}/readings", f"{out}/quarantine",
                              f"{out}/checkpoint"))
    return jobs.appended_rows(spark, f"{out}/readings")


def streaming_outlier_alerts(spark: SparkSession, data_dir: str, parameter: str = PARAMETER,
                             low: float = LOW, high: float = HIGH) -> DataFrame:
    out = scratch_path(spark, "stream-alerts")
    _run(jobs.outlier_alerts(_stream(spark, data_dir, SENSOR_LINES), f"{out}/alerts", f"{out}/checkpoint",
                             parameter, low, high))
    return spark.read.parquet(f"{out}/alerts")


def streaming_silent_node_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a node of more than a day, with its end if it has one."""
    out = scratch_path(spark, "stream-silence")
    _run(jobs.silent_node_alerts(_stream(spark, data_dir, SENSOR_LINES), f"{out}/alerts", f"{out}/checkpoint"))
    return jobs.current_rows(spark, f"{out}/alerts", ["node_id", "last_heard"])


def streaming_daily_parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries; the end of the table closes the days that are still open."""
    out = scratch_path(spark, "stream-daily")
    _run(jobs.daily_parameter_summary(_stream(spark, data_dir, SENSOR_LINES), f"{out}/summary", f"{out}/checkpoint"))
    return jobs.daily_rows(spark, f"{out}/summary", ended=f"{out}/checkpoint")
