"""Parameter spellings against a plain Python grouping without case, accents or padding."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

from kerbside.operators import aggregates
from kerbside.plans import queries
from tests.conftest import first_difference, same_bag

WHITE = re.compile(r"[ \t\n\x0b\f\r]+")


def _key(text: str) -> str:
    folded = unicodedata.normalize("NFD", WHITE.sub(" ", text).strip(" ")).casefold()
    return "".join(ch for ch in folded if not unicodedata.combining(ch))


def expected_spellings(parameters):
    counts = Counter(p for p in parameters if p is not None)
    groups = defaultdict(list)
    for spelling, n in counts.items():
        groups[_key(spelling)].append((spelling, n))
    out = []
    for members in groups.values():
        canonical = min(members, key=lambda m: (-m[1], m[0].encode("utf-8")))[0]
        total = sum(n for _, n in members)
        for spelling, n in members:
            out.append((canonical, spelling, n, total, len(members), n / total))
    return out


def test_small_spellings(spark):
    # Made-up parameter texts, one per kind of variant.
    texts = ["temperature"] * 3 + ["Temperature", " temperature\t", "témperature", "témperature",
                                   "tem perature", "humidity", None, "PM2_5", "pm2_5", "pm2_5"]
    df = spark.createDataFrame([(t,) for t in texts], "parameter string")
    got = aggregates.parameter_spellings(df).collect()
    expected = expected_spellings(texts)
    assert same_bag(got, expected), first_difference(got, expected)
    canon = {r["spelling"]: r["canonical"] for r in got}
    assert canon["témperature"] == "temperature"
    assert canon["tem perature"] == "tem perature"
    assert canon["PM2_5"] == "pm2_5"


def test_spellings_match_python(spark, sf001):
    parameters = [r["parameter"] for r in queries.record_readings(spark, sf001).select("parameter").collect()]
    got = queries.parameter_spellings(spark, sf001).collect()
    expected = expected_spellings(parameters)
    assert same_bag(got, expected), first_difference(got, expected)
    assert sum(r["n"] for r in got) == sum(p is not None for p in parameters)
