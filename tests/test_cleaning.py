"""Cleaned readings against a plain Python reading of made-up lines."""

from __future__ import annotations

import datetime as dt
import json

from kerbside.operators.cleaning import plain_spelling
from kerbside.plans import jobs
from kerbside.sources.folders import read_latest


def line(parameter, timestamp=1704153600000, value=1.5):
    return json.dumps({"timestamp": timestamp, "features": {"parameter": parameter, "node_id": "n1", "value_hrf": value}}, ensure_ascii=False)


def test_plain_spellings():
    assert [plain_spelling(t) for t in ("  Température\t", "TEMPÉRATURE\xa0", "pm2.5", "PM2_5", "́ ", "a  b")] == [
        "temperature", "temperature", "pm2.5", "pm2_5", "", "a  b"]


def test_lines_are_cleaned_and_a_run_replaces_the_last(spark, scratch_dir):
    at = lambda minute: dt.datetime(2024, 1, 4, 0, minute)
    twice = line("Température ")
    rows = [
        (5, at(3), twice), (4, at(2), twice), (3, at(2), twice), (9, at(9), twice + " "),  # equal texts, and one with a space more
        (10, at(0), line("p", 10 ** 9)), (11, at(0), line("p", 10 ** 10 - 1)), (12, at(0), line("p", 10 ** 10)), (13, at(0), line("p", 10 ** 9 - 1)),
        (20, at(0), line("p", value=-9999)), (21, at(0), line("p", value="-9999.0")), (22, at(0), line("p", value="Infinity")),
        (23, at(0), line("p", value="NaN")), (24, at(0), line(" \t")), (25, at(0), line(None)), (26, at(0), line("p", "soon")), (27, at(0), "")]
    lines = spark.createDataFrame(rows, "line_id long, received_at timestamp, line string").repartition(4)
    source, out = f"{scratch_dir}/lines", f"{scratch_dir}/clean"
    lines.write.parquet(source)
    for _ in range(2):
        assert jobs.main(["clean-readings", source, out], spark) == 0
        got = {r.line_id: r for r in read_latest(spark, out)[0].collect()}
        assert sorted(got) == [3, 9, 10, 11, 12, 13, 22]
        assert got[3].parameter == got[9].parameter == "temperature" and got[22].value == float("inf")
        seconds = {i: got[i].ts.replace(tzinfo=dt.timezone.utc).timestamp() for i in (10, 11, 12, 13)}
        assert seconds == {10: 10 ** 9, 11: 10 ** 10 - 1, 12: 10 ** 7, 13: 999_999.999}
    assert read_latest(spark, out)[0].columns == ["line_id", "ts", "latitude", "longitude", "geohash", "parameter", "node_id", "value"]
