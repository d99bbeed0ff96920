"""Streaming jobs: results after every file has arrived equal the batch queries, across restarts.

Landed sensor lines are written as Parquet files in arrival order, a few at a time; each run
uses an available-now trigger, so stopping between runs is a restart from the checkpoint.
Removing the newest commit marker makes the next run repeat that micro-batch, as after a
crash between writing and committing it.
"""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.functions.dates import utc_day
from kerbside.functions.numbers import usable_value
from kerbside.operators import aggregates as agg
from kerbside.operators import readings, words
from kerbside.streaming import jobs
from tests.conftest import first_difference, same_bag


@pytest.fixture(scope="module")
def landed(data_root):
    table = pq.read_table(f"{data_root}/sf0.001/sensor_lines.parquet").sort_by([("received_at", "ascending"), ("line_id", "ascending")])
    n = table.num_rows
    step = (n + 5) // 6
    return [table.slice(i, step) for i in range(0, n, step)]


def land(folder: str, chunks) -> None:
    """Write each chunk as the next file; modification times rise a second per file.

    The file stream takes files in modification-time order, so files written within the same
    millisecond would otherwise be read in any order.
    """
    os.makedirs(folder, exist_ok=True)
    start = len(glob.glob(f"{folder}/*.parquet"))
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{start + i:04d}.parquet"
        pq.write_table(chunk, path)
        stamp = 1_700_000_000 + start + i
        os.utime(path, (stamp, stamp))


def stream(spark, folder, schema):
    return jobs.table_stream(spark, folder, schema, max_files_per_trigger=1)


def forget_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def batch_lines(spark, folder):
    return spark.read.parquet(folder)


def test_parameter_counts_survive_restarts_and_repeated_batches(spark, scratch_dir, landed):
    src, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    land(src, landed[:2])
    schema = batch_lines(spark, src).schema
    jobs.parameter_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    land(src, landed[2:4])
    jobs.parameter_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    forget_last_commit(ckpt)
    land(src, landed[4:])
    jobs.parameter_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    got = jobs.current_rows(spark, table, ["parameter"]).select("parameter", "n").collect()
    expected = agg.parameter_counts(readings.typed_readings(batch_lines(spark, src), keep=())).collect()
    assert same_bag(got, expected), first_difference(got, expected)


def test_ingest_lands_every_line_once(spark, scratch_dir, landed):
    src, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    land(src, landed[:3])
    schema = batch_lines(spark, src).schema
    jobs.ingest_readings(stream(spark, src, schema), f"{scratch_dir}/r", f"{scratch_dir}/q", ckpt).awaitTermination()
    forget_last_commit(ckpt)
    land(src, landed[3:])
    jobs.ingest_readings(stream(spark, src, schema), f"{scratch_dir}/r", f"{scratch_dir}/q", ckpt).awaitTermination()
    kept = jobs.appended_rows(spark, f"{scratch_dir}/r")
    quarantined = jobs.appended_rows(spark, f"{scratch_dir}/q")
    exp_kept, exp_rejected = readings.split_rejects(batch_lines(spark, src).select("line_id", "line"))
    assert same_bag(kept.collect(), exp_kept.collect())
    assert same_bag(quarantined.collect(), exp_rejected.collect())
    ids = [r["line_id"] for r in kept.select("line_id").union(quarantined.select("line_id")).collect()]
    assert len(ids) == len(set(ids)) == sum(c.num_rows for c in landed)


def test_outlier_alerts_once_per_line(spark, scratch_dir, landed):
    src, ckpt, out = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", f"{scratch_dir}/alerts"
    land(src, landed[:3])
    schema = batch_lines(spark, src).schema
    jobs.outlier_alerts(stream(spark, src, schema), out, ckpt, "temperature", -30, 40).awaitTermination()
    land(src, landed[3:])
    jobs.outlier_alerts(stream(spark, src, schema), out, ckpt, "temperature", -30, 40).awaitTermination()
    alerts = spark.read.parquet(out)
    ids = [r["line_id"] for r in alerts.collect()]
    typed = readings.typed_readings(batch_lines(spark, src).select("line_id", "line"))
    expected = typed.where((F.col("parameter") == "temperature") & usable_value(F.col("value"))
                           & ((F.col("value") < -30) | (F.col("value") > 40)))
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r["line_id"] for r in expected.collect())


@pytest.mark.parametrize("salts", [None, 5])
def test_daily_summary_closes_days_after_one_day_of_lateness(spark, scratch_dir, landed, salts):
    src, ckpt, out = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", f"{scratch_dir}/daily"
    land(src, landed[:3])
    schema = batch_lines(spark, src).schema
    jobs.daily_parameter_summary(stream(spark, src, schema), out, ckpt, salts=salts).awaitTermination()
    land(src, landed[3:])
    jobs.daily_parameter_summary(stream(spark, src, schema), out, ckpt, salts=salts).awaitTermination()
    got = jobs.daily_rows(spark, out).collect()
    typed = readings.typed_readings(batch_lines(spark, src).select("received_at", "line"), keep=("received_at",))
    dated = typed.where(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts")))
    on_time = dated.where(F.col("received_at") < F.to_utc_timestamp(F.date_add("day", 2).cast("timestamp_ntz").cast("string"), "UTC"))
    expected = agg.value_stats(on_time, ["parameter", "day"]).select(
        "parameter", "day", "n", "min_value", "max_value", "avg_value").collect()
    late = dated.count() - on_time.count()
    assert late > 0
    assert same_bag(got, expected), first_difference(got, expected)


def test_daily_summary_with_slack_counts_a_line_landing_behind_later_ones(spark, scratch_dir, landed):
    import pyarrow as pa

    first, second = landed[0], landed[1]
    # Move one line from near the end of the first file into the second, so it lands one
    # micro-batch after lines that arrived later than it.
    k = first.num_rows - 3
    moved = first.slice(k, 1)
    first = pa.concat_tables([first.slice(0, k), first.slice(k + 1)])
    second = pa.concat_tables([moved, second])
    behind = first.column("received_at")[-1].as_py() - moved.column("received_at")[0].as_py()
    assert 0 < behind.total_seconds() < 2 * 86_400
    src, ckpt, out = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", f"{scratch_dir}/daily"
    land(src, [first, second] + landed[2:])
    schema = batch_lines(spark, src).schema
    jobs.daily_parameter_summary(stream(spark, src, schema), out, ckpt, arrival_slack="2 days", salts=3).awaitTermination()
    got = jobs.daily_rows(spark, out).collect()
    lines = batch_lines(spark, src)
    typed = readings.typed_readings(lines.select("received_at", "line"), keep=("received_at",))
    usable = typed.where(F.col("parameter").isNotNull() & F.col("ts").isNotNull() & usable_value(F.col("value")))
    dated = usable.withColumn("day", utc_day(F.col("ts")))
    closes = F.to_utc_timestamp(F.date_add("day", 2).cast("timestamp_ntz").cast("string"), "UTC")
    watermark = lines.agg(F.max("received_at")).first()[0] - __import__("datetime").timedelta(days=2)
    on_time = dated.where((F.col("received_at") < closes) & (closes < F.lit(watermark)))
    expected = agg.value_stats(on_time, ["parameter", "day"]).select(
        "parameter", "day", "n", "min_value", "max_value", "avg_value").collect()
    assert same_bag(got, expected), first_difference(got, expected)


def _landing(schema, rows):
    """A landed file of ``(line_id, received_at, parameter, ts_ms, value)`` readings."""
    import json

    import pyarrow as pa

    lines = [
        json.dumps({"timestamp": ts, "features": {"parameter": p, "node_id": "0200aa00bb01", "value_hrf": v}})
        for _, _, p, ts, v in rows
    ]
    return pa.table({
        "line_id": [r[0] for r in rows],
        "file": ["landing/made-up.jsonl"] * len(rows),
        "received_at": [r[1] for r in rows],
        "line": lines,
    }).cast(schema)


@pytest.mark.parametrize("salts", [None, 4])
def test_daily_summary_line_landing_after_its_day_closed(spark, scratch_dir, data_root, salts):
    import datetime as dt

    utc = dt.timezone.utc
    schema = pq.read_schema(f"{data_root}/sf0.001/sensor_lines.parquet")
    jan1 = 1704067200000
    # Made-up landings: a reading of Jan 1, a later arrival that moves the watermark past
    # Jan 1's close (Jan 3 00:00), then a Jan 1 reading that arrived on time (Jan 2) but lands last.
    a = _landing(schema, [(1, dt.datetime(2024, 1, 1, 10, tzinfo=utc), "p", jan1 + 3_600_000, 1.0)])
    b = _landing(schema, [(2, dt.datetime(2024, 1, 5, tzinfo=utc), "p", jan1 + 4 * 86_400_000, 5.0)])
    c = _landing(schema, [(3, dt.datetime(2024, 1, 2, 12, tzinfo=utc), "p", jan1 + 7_200_000, 3.0)])

    # All three files in one run: the last line lands after the watermark passed Jan 1's
    # close, so it is dropped as late, whichever group it falls in.
    src, ckpt, out = f"{scratch_dir}/one/landing", f"{scratch_dir}/one/ckpt", f"{scratch_dir}/one/daily"
    land(src, [a, b, c])
    spark_schema = batch_lines(spark, src).schema
    jobs.daily_parameter_summary(stream(spark, src, spark_schema), out, ckpt, salts=salts).awaitTermination()
    rows = [(r["day"], r["n"], r["max_value"]) for r in jobs.daily_rows(spark, out).collect()]
    assert rows == [(dt.date(2024, 1, 1), 1, 1.0)]

    # The last file lands after a restart, when Jan 1 was already emitted: it is dropped as
    # late, and Jan 1 stays a single row.
    src, ckpt, out = f"{scratch_dir}/two/landing", f"{scratch_dir}/two/ckpt", f"{scratch_dir}/two/daily"
    land(src, [a, b])
    jobs.daily_parameter_summary(stream(spark, src, spark_schema), out, ckpt, salts=salts).awaitTermination()
    land(src, [c])
    query = jobs.daily_parameter_summary(stream(spark, src, spark_schema), out, ckpt, salts=salts)
    query.awaitTermination()
    assert query.exception() is None
    rows = [(r["day"], r["n"], r["max_value"]) for r in jobs.daily_rows(spark, out).collect()]
    assert rows == [(dt.date(2024, 1, 1), 1, 1.0)]


def test_word_counts_stream_equals_batch(spark, scratch_dir, data_root):
    corpus = pq.read_table(f"{data_root}/sf0.001/corpus_lines.parquet").sort_by("line_id")
    src, ckpt, table = f"{scratch_dir}/corpus", f"{scratch_dir}/ckpt", f"{scratch_dir}/table"
    half = corpus.num_rows // 2
    land(src, [corpus.slice(0, half)])
    schema = spark.read.parquet(src).schema
    jobs.word_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    land(src, [corpus.slice(half)])
    jobs.word_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    got = jobs.current_rows(spark, table, ["word"]).select("word", "n").collect()
    expected = words.word_counts(spark.read.parquet(src)).collect()
    assert same_bag(got, expected)


def test_batch_writes_skip_completed_attempts_and_ignore_incomplete_ones(spark, scratch_dir):
    from kerbside.sources import folders

    table = f"{scratch_dir}/table"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    folders.write_batch_once(rows, table, 0)
    # A re-run of batch 0 with other rows is skipped: the first attempt completed.
    folders.write_batch_once(rows.limit(1), table, 0)
    # An attempt of batch 1 that stopped before completing holds stray files.
    os.makedirs(f"{table}/batch_id=1/attempt=stopped")
    rows.limit(1).write.parquet(f"{scratch_dir}/stray")
    for f in glob.glob(f"{scratch_dir}/stray/*.parquet"):
        os.link(f, f"{table}/batch_id=1/attempt=stopped/{os.path.basename(f)}")
    folders.write_batch_once(rows.limit(1).selectExpr("'c' AS k", "3L AS n"), table, 1)
    got = sorted(tuple(r) for r in jobs.appended_rows(spark, table).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]
    assert len(glob.glob(f"{table}/batch_id=0/attempt=*")) == 1


def test_compaction_keeps_current_rows_and_deletes_nothing(spark, scratch_dir):
    from kerbside.sources import folders

    table = f"{scratch_dir}/counts"
    schema = "k string, n long"
    folders.write_batch_once(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    folders.write_batch_once(spark.createDataFrame([("a", 2)], schema), table, 1)
    assert jobs.compact_rows(spark, table, ["k"]) == 1
    assert jobs.compact_rows(spark, table, ["k"]) is None
    folders.write_batch_once(spark.createDataFrame([("b", 5), ("c", 1)], schema), table, 2)
    assert sorted(tuple(r) for r in jobs.current_rows(spark, table, ["k"]).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert jobs.compact_rows(spark, table, ["k"]) == 2
    assert sorted(tuple(r) for r in jobs.current_rows(spark, table, ["k"]).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert len(glob.glob(f"{table}/batch_id=*")) == 3 and len(glob.glob(f"{table}/snapshot=*")) == 2


def test_compacted_batches_are_neither_read_nor_listed(spark, scratch_dir, monkeypatch):
    from kerbside.sources import folders

    keyed, appended, listed = f"{scratch_dir}/keyed", f"{scratch_dir}/appended", []
    rows = lambda *r: spark.createDataFrame(list(r), "k string, n long")
    for batch_id in range(3):
        for table in (keyed, appended):
            folders.write_batch_once(rows(("a", batch_id)), table, batch_id)
        if batch_id < 2:
            assert jobs.compact_rows(spark, keyed, ["k"]) == batch_id
            assert jobs.compact_appended(spark, appended) == batch_id
            assert jobs.compact_appended(spark, appended) is None
    look = folders._glob
    monkeypatch.setattr(folders, "_glob", lambda s, pattern: listed.append(pattern) or look(s, pattern))
    every, newest = jobs.appended_rows(spark, appended), jobs.current_rows(spark, keyed, ["k"])
    assert sorted(tuple(r) for r in every.collect()) == [("a", 0), ("a", 1), ("a", 2)]
    assert [tuple(r) for r in newest.collect()] == [("a", 2)]
    old = ("batch_id=*", "batch_id=0/", "batch_id=1/")
    assert not [x for x in [*listed, *every.inputFiles(), *newest.inputFiles()] if any(o in x for o in old)]


def test_parameter_counts_with_compaction_between_runs(spark, scratch_dir, landed):
    src, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    land(src, landed[:3])
    schema = batch_lines(spark, src).schema
    jobs.parameter_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    assert jobs.compact_rows(spark, table, ["parameter"]) is not None
    land(src, landed[3:])
    jobs.parameter_counts(stream(spark, src, schema), table, ckpt).awaitTermination()
    got = jobs.current_rows(spark, table, ["parameter"]).select("parameter", "n").collect()
    expected = agg.parameter_counts(readings.typed_readings(batch_lines(spark, src), keep=())).collect()
    assert same_bag(got, expected), first_difference(got, expected)


def test_end_of_input_closes_the_open_days(spark, scratch_dir, data_root):
    import datetime as dt

    schema, jan1 = pq.read_schema(f"{data_root}/sf0.001/sensor_lines.parquet"), 1704067200000
    # Made-up landings: one reading on each of five days, landing as it is taken.
    days = [_landing(schema, [(i, dt.datetime(2024, 1, 1 + i, 12, tzinfo=dt.timezone.utc), "p", jan1 + i * 86_400_000 + 43_200_000, float(i))])
            for i in range(5)]
    src, ckpt, out = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", f"{scratch_dir}/daily"
    for part in (days[:3], days[3:]):
        land(src, part)
        jobs.daily_parameter_summary(stream(spark, src, batch_lines(spark, src).schema), out, ckpt, salts=2).awaitTermination()
        closed = jobs.daily_rows(spark, out).count()
        assert closed < 4  # stopping closes nothing
    rows = sorted((r.day.day, r.n, r.avg_value) for r in jobs.daily_rows(spark, out, ended=ckpt).collect())
    assert rows == [(i + 1, 1, float(i)) for i in range(5)]
    assert jobs.daily_rows(spark, out).count() == closed


def test_a_stopped_compaction_can_be_run_again(spark, scratch_dir):
    from kerbside.sources import folders

    table = f"{scratch_dir}/appended"
    for batch_id in range(3):
        folders.write_batch_once(spark.createDataFrame([(batch_id,)], "n long"), table, batch_id)
    # Made-up remains of an attempt that was stopped before it finished.
    stopped = folders.snapshot_path(table, 2)
    os.makedirs(stopped)
    pq.write_table(pq.read_table(glob.glob(f"{table}/batch_id=0/attempt=*/*.parquet")[0]), f"{stopped}/part-0.parquet")
    assert sorted(r.n for r in jobs.appended_rows(spark, table).collect()) == [0, 1, 2]
    assert jobs.compact_appended(spark, table) == 2
    rows = jobs.appended_rows(spark, table)
    assert sorted(r.n for r in rows.collect()) == [0, 1, 2] and all("snapshot=" in f for f in rows.inputFiles())
