"""Landed JSON-line queries against a plain Python reader of the same rules.

The Python reader accepts a line only when ``json.loads`` reads exactly one object from it
(white space around it allowed; a byte-order mark, trailing text, single quotes and bare
NaN refused), lets the last of a repeated key win, and keeps numbers as written.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from kerbside.operators import readings
from kerbside.plans import queries
from tests.conftest import first_difference, same_bag


class Raw(str):
    """A number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(name)


def read_line(line: str):
    try:
        doc = json.loads(line, parse_float=Raw, parse_int=Raw, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    features = doc.get("features")
    if "features" in doc and features is not None and not isinstance(features, dict):
        return None
    return doc


def compact(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"
    return "[" + ",".join(compact(x) for x in v) + "]"


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return compact(v)


DIGITS = re.compile(r"^[+-]?[0-9]+$")
NUMERIC = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$")


def millis(t):
    if t is None or not DIGITS.match(t):
        return None
    v = int(t)
    return v if abs(v) * 1000 < 2**63 else None


def number(v):
    if v is None:
        return None
    m = NUMERIC.match(v)
    return float(m.group(1)) if m else None


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return [(r["line_id"], r["line"]) for r in queries.landed_lines(spark, sf001).collect()]


def expected_records(lines):
    out = []
    for line_id, line in lines:
        doc = read_line(line)
        if doc is None:
            out.append((line_id, True) + (None,) * 7)
            continue
        f = doc.get("features") or {}
        out.append(
            (line_id, False, text(doc.get("timestamp")), text(doc.get("latitude")), text(doc.get("longitude")),
             text(doc.get("geohash")), text(f.get("parameter")), text(f.get("node_id")), text(f.get("value_hrf")))
        )
    return out


def test_parse_sensor_records(spark, sf001, lines):
    got = queries.parse_sensor_records(spark, sf001).collect()
    expected = expected_records(lines)
    assert same_bag(got, expected), first_difference(got, expected)


def test_reject_reasons_and_typed_readings(spark, sf001, lines):
    reasons = Counter()
    kept_ids = set()
    for rec in expected_records(lines):
        line_id, malformed, ts, lat, lon, gh, param, node, value = rec
        doc = None if malformed else read_line(dict(lines)[line_id])
        if malformed:
            reason = "malformed"
        elif not isinstance(doc.get("features"), dict):
            reason = "no_features"
        elif param is None:
            reason = "no_parameter"
        elif millis(ts) is None:
            reason = "bad_timestamp"
        elif number(value) is None or number(value) != number(value):
            reason = "bad_value"
        else:
            reason = None
            kept_ids.add(line_id)
        if reason:
            reasons[reason] += 1
    got = {r["reason"]: r["n"] for r in queries.rejects_by_reason(spark, sf001).collect()}
    assert got == dict(reasons)
    kept, rejected = readings.split_rejects(queries.landed_lines(spark, sf001))
    assert {r["line_id"] for r in kept.select("line_id").collect()} == kept_ids
    assert kept.count() + rejected.count() == len(lines)


def test_typed_readings_values(spark, sf001, lines):
    expected = []
    for rec in expected_records(lines):
        line_id, malformed, ts, lat, lon, gh, param, node, value = rec
        if malformed:
            continue
        ms = millis(ts)
        expected.append((line_id, ms, param, node, number(value)))
    got = queries.typed_readings(spark, sf001).selectExpr(
        "line_id", "unix_millis(ts)", "parameter", "node_id", "value"
    ).collect()
    assert same_bag(got, expected), first_difference(got, expected)


def test_feature_entries(spark, sf001, lines):
    expected = []
    for line_id, line in lines:
        doc = read_line(line)
        if doc is None or not isinstance(doc.get("features"), dict):
            continue
        for k, v in doc["features"].items():
            expected.append((line_id, k, text(v)))
    got = queries.feature_entries(spark, sf001).collect()
    assert same_bag(got, expected), first_difference(got, expected)
