"""Reference SQL (DuckDB dialect) stating what the record and corpus queries return.

Each constant is a self-contained query over the tables registered as views under their
names. The test suite runs them in DuckDB and compares the results with the Spark queries
of :mod:`kerbside.plans.queries`. The landed-line queries that parse JSON are checked
against a plain Python JSON reader instead, since SQL JSON functions follow other rules for
repeated keys, byte-order marks and trailing text.
"""

# value_hrf read as a number: optional white space around decimal or exponent form, NaN or Infinity.
_VALUE = r"""CASE WHEN regexp_matches(features.value_hrf, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$')
         THEN TRY_CAST(regexp_extract(features.value_hrf, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE)
    END"""

# Epoch milliseconds to an instant; NULL when the instant is out of range.
_TS = """CASE WHEN timestamp BETWEEN -9223372036854775 AND 9223372036854775
         THEN make_timestamp(timestamp * 1000) END"""

# Typed readings of sensor_records: epoch ms to instant, strict numeric text to double.
_READINGS = f"""
WITH readings AS (
  SELECT
    {_TS} AS ts,
    latitude, longitude, geohash,
    features.parameter AS parameter,
    features.node_id AS node_id,
    {_VALUE} AS value
  FROM sensor_records
), usable AS (
  SELECT * FROM readings WHERE parameter IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
"""

RECORDS_TO_READINGS_SQL = _READINGS + "SELECT * FROM readings"

PARAMETER_COUNTS_SQL = _READINGS + "SELECT parameter, count(*) AS n FROM readings WHERE parameter IS NOT NULL GROUP BY parameter"

VALUE_MIN_SQL = _READINGS + "SELECT parameter, min(value) AS value FROM usable GROUP BY parameter"
VALUE_MAX_SQL = _READINGS + "SELECT parameter, max(value) AS value FROM usable GROUP BY parameter"
VALUE_AVG_SQL = _READINGS + "SELECT parameter, avg(value) AS value FROM usable GROUP BY parameter"

_IN_FEB_RANGE = "ts > TIMESTAMP '2024-02-01 00:00:00' AND ts < TIMESTAMP '2024-02-15 00:00:00'"

RANGE_AGGREGATE_SQL = _READINGS + f"""
SELECT DATE '2024-02-01' AS start_date, DATE '2024-02-15' AS end_date, parameter, f.fn,
       CASE f.fn WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) ELSE avg(value) END AS value
FROM usable, (VALUES ('avg'), ('min'), ('max')) f(fn)
WHERE parameter = 'temperature' AND {_IN_FEB_RANGE}
GROUP BY parameter, f.fn
"""

RANGE_AGGREGATE_ALL_PARAMETERS_SQL = _READINGS + f"""
SELECT parameter, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM usable WHERE {_IN_FEB_RANGE} GROUP BY parameter
"""

PARAMETER_SUMMARY_SQL = _READINGS + """
SELECT parameter, count(*) AS n_records,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS avg_value,
       count(DISTINCT node_id) AS n_nodes
FROM readings WHERE parameter IS NOT NULL GROUP BY parameter
"""

DAILY_PARAMETER_SUMMARY_SQL = _READINGS + """
SELECT parameter, CAST(ts AS DATE) AS day, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value
FROM usable WHERE ts IS NOT NULL GROUP BY parameter, CAST(ts AS DATE)
"""

NODE_PARAMETER_SUMMARY_SQL = _READINGS + """
SELECT node_id, parameter, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM usable WHERE node_id IS NOT NULL GROUP BY node_id, parameter
"""

NODES_PER_PARAMETER_SQL = _READINGS + """
SELECT parameter, count(*) AS n_records, count(DISTINCT node_id) AS n_nodes
FROM readings WHERE parameter IS NOT NULL AND node_id IS NOT NULL GROUP BY parameter
"""

NODE_LOCATIONS_SQL = _READINGS + """
SELECT node_id, latitude, longitude, geohash, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE node_id IS NOT NULL GROUP BY node_id, latitude, longitude, geohash
"""

FILTER_PARAMETER_SQL = _READINGS + "SELECT * FROM readings WHERE parameter = 'temperature'"

FILTER_DATE_RANGE_SQL = _READINGS + f"SELECT * FROM readings WHERE {_IN_FEB_RANGE}"

FILTER_OUT_OF_RANGE_SQL = _READINGS + "SELECT * FROM readings WHERE NOT isnan(value) AND (value < -30 OR value > 40)"

OUTLIER_REPORT_SQL = _READINGS + """
SELECT coalesce(node_id, '') AS node_id, latitude, longitude, geohash, value
FROM usable WHERE parameter = 'temperature' AND (value < -30 OR value > 40)
"""

OUTLIER_REPORT_DATE_RANGE_SQL = _READINGS + f"""
SELECT ts, coalesce(node_id, '') AS node_id, latitude, longitude, geohash, value
FROM usable WHERE parameter = 'temperature' AND (value < -30 OR value > 40) AND {_IN_FEB_RANGE}
"""

RECORDS_REJECTED_BY_REASON_SQL = r"""
SELECT reason, count(*) AS n FROM (
  SELECT CASE
    WHEN features IS NULL THEN 'no_features'
    WHEN features.parameter IS NULL THEN 'no_parameter'
    WHEN timestamp IS NULL OR timestamp NOT BETWEEN -9223372036854775 AND 9223372036854775 THEN 'bad_timestamp'
    WHEN NOT regexp_matches(features.value_hrf, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$')
      OR features.value_hrf IS NULL
      OR isnan(CAST(regexp_extract(features.value_hrf, '^\s*(.*?)\s*$', 1) AS DOUBLE)) THEN 'bad_value'
  END AS reason
  FROM sensor_records
) WHERE reason IS NOT NULL GROUP BY reason
"""

_RULES = r"""
, rules AS (
  SELECT rule_id, parameter,
    CASE WHEN regexp_matches(low, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$')
         THEN CAST(regexp_extract(low, '^\s*(.*?)\s*$', 1) AS DOUBLE) END AS low_value,
    CASE WHEN regexp_matches(high, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$')
         THEN CAST(regexp_extract(high, '^\s*(.*?)\s*$', 1) AS DOUBLE) END AS high_value
  FROM outlier_rules
), checked_rules AS (
  SELECT *, CASE WHEN parameter IS NULL THEN 'no_parameter'
                 WHEN low_value IS NULL OR isnan(low_value) THEN 'bad_low'
                 WHEN high_value IS NULL OR isnan(high_value) THEN 'bad_high'
                 ELSE 'ok' END AS status
  FROM rules
), report AS (
  SELECT r.rule_id, u.parameter, coalesce(u.node_id, '') AS node_id, u.latitude, u.longitude, u.geohash, u.value
  FROM usable u JOIN checked_rules r ON u.parameter = r.parameter
  WHERE r.status = 'ok' AND (u.value < r.low_value OR u.value > r.high_value)
)
"""

OUTLIER_RULE_VALIDATION_SQL = _READINGS + _RULES + "SELECT rule_id, parameter, low_value, high_value, status FROM checked_rules"

OUTLIER_REPORT_BY_RULES_SQL = _READINGS + _RULES + "SELECT * FROM report"

OUTLIER_RULE_SUMMARY_SQL = _READINGS + _RULES + """
SELECT r.rule_id, r.parameter, count(u.value) AS n_checked,
       count(u.value) FILTER (WHERE u.value < r.low_value OR u.value > r.high_value) AS n_outliers,
       CASE WHEN count(u.value) > 0 THEN
         (count(u.value) FILTER (WHERE u.value < r.low_value OR u.value > r.high_value))::DOUBLE / count(u.value) END AS share
FROM checked_rules r LEFT JOIN usable u ON u.parameter = r.parameter
WHERE r.status = 'ok' GROUP BY r.rule_id, r.parameter
"""

OUTLIER_COUNTS_BY_NODE_SQL = _READINGS + _RULES + """
SELECT rule_id, node_id, parameter, count(*) AS n_outliers, min(value) AS min_value, max(value) AS max_value
FROM report GROUP BY rule_id, node_id, parameter
"""

_REQUESTS = r"""
, parsed_requests AS (
  SELECT request_id, parameter, fn, coalesce(tz, 'UTC') AS zone,
    CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      make_date(CAST(split_part(start_date, '-', 1) AS INT), 1, 1)
      + to_months(CAST(split_part(start_date, '-', 2) AS INT) - 1)
      + to_days(CAST(split_part(start_date, '-', 3) AS INT) - 1) END AS s,
    CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      make_date(CAST(split_part(end_date, '-', 1) AS INT), 1, 1)
      + to_months(CAST(split_part(end_date, '-', 2) AS INT) - 1)
      + to_days(CAST(split_part(end_date, '-', 3) AS INT) - 1) END AS e
  FROM range_requests
), checked_requests AS (
  SELECT request_id, parameter, fn, CAST(s AS DATE) AS start_date, CAST(e AS DATE) AS end_date, zone,
    CASE WHEN parameter IS NULL THEN 'no_parameter'
         WHEN s IS NULL THEN 'bad_start'
         WHEN e IS NULL THEN 'bad_end'
         WHEN fn IS NULL OR fn NOT IN ('min', 'max', 'avg') THEN 'bad_fn'
         WHEN zone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_zone'
         WHEN s >= e THEN 'empty_range'
         ELSE 'ok' END AS status
  FROM parsed_requests
)
"""

RANGE_REQUEST_VALIDATION_SQL = _READINGS + _REQUESTS + """
SELECT request_id, parameter, fn, start_date, end_date, zone, status FROM checked_requests
"""

RANGE_AGGREGATE_REQUESTS_SQL = _READINGS + _REQUESTS + """
, bounds AS (
  SELECT *, epoch_us(timezone(zone, CAST(start_date AS TIMESTAMP))) AS lo,
            epoch_us(timezone(zone, CAST(end_date AS TIMESTAMP))) AS hi
  FROM checked_requests WHERE status = 'ok'
)
SELECT b.request_id, b.parameter, b.fn, b.start_date, b.end_date, count(*) AS n,
       CASE b.fn WHEN 'min' THEN min(u.value) WHEN 'max' THEN max(u.value) ELSE avg(u.value) END AS value
FROM bounds b JOIN usable u ON u.parameter = b.parameter
WHERE epoch_us(u.ts) > b.lo AND epoch_us(u.ts) < b.hi
GROUP BY b.request_id, b.parameter, b.fn, b.start_date, b.end_date
"""

# Words: maximal runs of characters outside the delimiter set.
_TOKENS = r"""
WITH lines AS (
  SELECT *, regexp_extract_all(line, '[^;"''. \t\r\n‘“]+') AS w FROM corpus_lines
), tokens AS (
  SELECT line_id, file, unnest(generate_series(1, len(w))) AS position, unnest(w) AS word FROM lines
), counts AS (
  SELECT word, count(*) AS n FROM tokens GROUP BY word
)
"""

TOKENIZE_SQL = _TOKENS + "SELECT line_id, CAST(position AS INT) AS position, word FROM tokens"

WORD_COUNTS_SQL = _TOKENS + "SELECT word, n FROM counts"

WORD_COUNTS_BY_FILE_SQL = _TOKENS + "SELECT file, word, count(*) AS n FROM tokens GROUP BY file, word"

TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100
"""

VOCABULARY_SIZE_SQL = _TOKENS + """
SELECT (SELECT count(*) FROM counts) AS n_words,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(*) FROM lines) AS n_lines,
       (SELECT count(*) FROM lines WHERE len(w) = 0) AS n_empty_lines
"""

ORDERED_WORD_COUNTS_SQL = _TOKENS + "SELECT row_number() OVER (ORDER BY word) AS position, word, n FROM counts"

WORD_COUNT_JOB_SQL = WORD_COUNTS_SQL

FILE_TEXT_TOTALS_SQL = _TOKENS + """
SELECT file, count(*) AS n_lines, sum(len(w)) AS n_tokens, max(len(w)) AS max_line_tokens,
       count(DISTINCT line) AS n_distinct_lines
FROM lines GROUP BY file
"""

DOCUMENT_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '[^;"''. \t\r\n‘“]+')) AS word FROM documents
) GROUP BY word
"""

# Line texts landed more than once, with the first and last copy by arrival, then landing id.
REDELIVERED_LINES_SQL = """
WITH ranked AS (
  SELECT line, line_id, timezone('UTC', received_at) AS received_at,
         count(*) OVER (PARTITION BY line) AS copies,
         row_number() OVER (PARTITION BY line ORDER BY received_at, line_id) AS first_rank,
         row_number() OVER (PARTITION BY line ORDER BY received_at DESC, line_id DESC) AS last_rank
  FROM sensor_lines
)
SELECT f.line, f.copies,
       f.line_id AS first_line_id, f.received_at AS first_received_at,
       l.line_id AS last_line_id, l.received_at AS last_received_at,
       (epoch_us(l.received_at) - epoch_us(f.received_at)) / 1e6 AS spread_seconds
FROM ranked f JOIN ranked l ON f.line = l.line AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.copies > 1
"""

# Per parameter and the subsystem, sensor and unit reporting it: readings, values, nodes, range and span.
SENSOR_CATALOG_SQL = f"""
WITH r AS (
  SELECT features.parameter AS parameter, features.subsystem AS subsystem, features.sensor AS sensor,
         features.uom AS uom, features.node_id AS node_id, {_TS} AS ts, {_VALUE} AS value
  FROM sensor_records
)
SELECT parameter, subsystem, sensor, uom, count(*) AS n_records,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       count(DISTINCT node_id) AS n_nodes,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE parameter IS NOT NULL GROUP BY parameter, subsystem, sensor, uom
"""

# Exported records occurring more than once, compared on every field.
REPEATED_RECORDS_SQL = """
SELECT timestamp, latitude, longitude, geohash,
       features.node_id AS node_id, features.subsystem AS subsystem, features.sensor AS sensor,
       features.parameter AS parameter, features.value_raw AS value_raw,
       features.value_hrf AS value_hrf, features.uom AS uom, count(*) AS copies
FROM sensor_records
GROUP BY ALL
HAVING count(*) > 1
"""

REFERENCE_SQL = {
    "records_to_readings": RECORDS_TO_READINGS_SQL,
    "parameter_counts": PARAMETER_COUNTS_SQL,
    "value_min": VALUE_MIN_SQL,
    "value_max": VALUE_MAX_SQL,
    "value_avg": VALUE_AVG_SQL,
    "range_aggregate": RANGE_AGGREGATE_SQL,
    "range_aggregate_all_parameters": RANGE_AGGREGATE_ALL_PARAMETERS_SQL,
    "parameter_summary": PARAMETER_SUMMARY_SQL,
    "daily_parameter_summary": DAILY_PARAMETER_SUMMARY_SQL,
    "node_parameter_summary": NODE_PARAMETER_SUMMARY_SQL,
    "nodes_per_parameter": NODES_PER_PARAMETER_SQL,
    "node_locations": NODE_LOCATIONS_SQL,
    "filter_parameter": FILTER_PARAMETER_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "filter_out_of_range": FILTER_OUT_OF_RANGE_SQL,
    "outlier_report": OUTLIER_REPORT_SQL,
    "outlier_report_date_range": OUTLIER_REPORT_DATE_RANGE_SQL,
    "records_rejected_by_reason": RECORDS_REJECTED_BY_REASON_SQL,
    "outlier_rule_validation": OUTLIER_RULE_VALIDATION_SQL,
    "outlier_report_by_rules": OUTLIER_REPORT_BY_RULES_SQL,
    "outlier_rule_summary": OUTLIER_RULE_SUMMARY_SQL,
    "outlier_counts_by_node": OUTLIER_COUNTS_BY_NODE_SQL,
    "range_request_validation": RANGE_REQUEST_VALIDATION_SQL,
    "range_aggregate_requests": RANGE_AGGREGATE_REQUESTS_SQL,
    "tokenize": TOKENIZE_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "word_counts_by_file": WORD_COUNTS_BY_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "ordered_word_counts": ORDERED_WORD_COUNTS_SQL,
    "word_count_job": WORD_COUNT_JOB_SQL,
    "file_text_totals": FILE_TEXT_TOTALS_SQL,
    "document_word_counts": DOCUMENT_WORD_COUNTS_SQL,
    "redelivered_lines": REDELIVERED_LINES_SQL,
    "sensor_catalog": SENSOR_CATALOG_SQL,
    "repeated_records": REPEATED_RECORDS_SQL,
}
