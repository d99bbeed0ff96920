"""Text files landed with their line numbers, in one run and as a stream, against a plain Python reader."""

from __future__ import annotations

import os
import re

import pytest

from kerbside.plans import jobs
from kerbside.streaming import jobs as streaming
from tests.fixtures import CLEAN_LINES, DIRTY_LINES

# Made-up files: all kinds of line ends, blank lines, and a byte-order mark that opens a file or a later line.
GOOD = CLEAN_LINES[0]
FILES = {
    "long.jsonl": "".join(f"{line}{end}" for i, line in enumerate((CLEAN_LINES + DIRTY_LINES) * 20) for end in [("\n", "\r\n", "\r")[i % 3]]),
    "marked.jsonl": f"﻿{GOOD}\n\n﻿{GOOD}\r\n\r\n{GOOD}",
    "empty.jsonl": "",
    "blank.jsonl": "\n\n",
}


def expected(names):
    """Every line by file and number, with whether it can be used."""
    out = {}
    for name in names:
        lines = re.split("\r\n|\n|\r", FILES[name].removeprefix("﻿"))
        for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
            out[name, i] = line
    return out


def write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(FILES[name])


def check(kept, rejected, names):
    kept, rejected = kept.collect(), rejected.collect()
    lines = expected(names)
    places = [(r.file, r.line_no) for r in kept + rejected]
    assert sorted(places) == sorted(lines)
    assert all(lines[r.file, r.line_no] == r.line for r in rejected)
    usable = set(CLEAN_LINES) | {line for line in DIRTY_LINES if '"value_hrf":2}}' in line or "60}}" in line or '"parameter":7' in line}
    assert {lines[r.file, r.line_no] for r in kept} <= usable
    assert not {lines[r.file, r.line_no] for r in rejected} & usable


@pytest.fixture()
def small_splits(spark):
    """Files are read in parts of about 2,000 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_keep_their_numbers_in_split_files(spark, scratch_dir, small_splits):
    source, kept, rejected = (f"{scratch_dir}/{x}" for x in ("in", "readings", "quarantine"))
    write(source, FILES)
    assert spark.read.text(source).rdd.getNumPartitions() > 5
    for _ in range(2):  # a second run replaces what readers see
        assert jobs.main(["land-text-files", source, kept, rejected], spark) == 0
        check(*jobs.read_ingested(spark, kept, rejected), FILES)


@pytest.mark.parametrize("at_once", [1, None])
def test_streamed_files_keep_their_numbers(spark, scratch_dir, small_splits, at_once):
    source, kept, rejected, progress = (f"{scratch_dir}/{x}" for x in ("in", "readings", "quarantine", "progress"))
    for names in (["marked.jsonl", "long.jsonl"], ["blank.jsonl"], []):
        write(source, names)
        streaming.land_text_files(streaming.text_stream(spark, source, at_once), kept, rejected, progress).awaitTermination()
    check(streaming.appended_rows(spark, kept), streaming.appended_rows(spark, rejected), ["marked.jsonl", "long.jsonl", "blank.jsonl"])
