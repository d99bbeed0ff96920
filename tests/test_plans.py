"""Plan shape: JVM-only expressions, one parse, pushed filters, no needless shuffles."""

from __future__ import annotations

import re

from kerbside.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_queries_run_without_python(spark, sf001):
    for name in ("typed_readings", "rejected_records", "parameter_count_job", "word_counts", "range_aggregate_requests",
                 "outlier_report_by_rules", "approx_value_quantiles"):
        text = plan_text(getattr(queries, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_each_line_is_parsed_once(spark, sf001):
    text = queries.typed_readings(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # One parse of the line and one of its features object.
    assert len(re.findall(r"from_json\(", text)) == 2


def test_outlier_report_filters_reach_the_scan_and_do_not_shuffle(spark, sf001):
    text = plan_text(queries.outlier_report(spark, sf001))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(features.parameter), EqualTo(features.parameter,temperature)]" in text


def test_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(queries.filter_date_range(spark, sf001))
    assert "GreaterThan(timestamp,1706745600000)" in text and "LessThan(timestamp,1707955200000)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(queries.parameter_counts(spark, sf001))
    assert "ReadSchema: struct<features:struct<parameter:string>>" in text


def test_vocabulary_totals_scan_the_corpus_once(spark, sf001):
    text = plan_text(queries.vocabulary_size(spark, sf001))
    assert text.count("FileScan parquet") == 1


def test_silent_days_reduce_to_node_days_before_the_shuffle(spark, sf001):
    text = plan_text(queries.node_silent_days(spark, sf001))
    # Distinct (node, day) pairs are formed on each task (partial) and after the exchange (final).
    assert len(re.findall(r"HashAggregate\(keys=\[node_id#\d+, day#\d+\]", text)) == 2
    assert "Window" in text


def test_redelivered_lines_shuffle_only_the_grouping(spark, sf001):
    from kerbside.operators import arrivals

    lines = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    found = arrivals.redelivered_lines(lines)
    found.count()
    text = plan_text(found)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


def test_added_batch_queries_run_without_python(spark, sf001):
    for name in ("arrival_lag_summary", "node_clock_faults", "node_silent_days", "parameter_spellings",
                 "sensor_catalog", "repeated_records", "feature_entries"):
        text = plan_text(getattr(queries, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
