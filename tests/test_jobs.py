"""Path-to-path jobs: exact output lines, order across part files, and failure handling."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from kerbside.plans import jobs
from tests.conftest import same_bag
from tests.fixtures import CLEAN_LINES, DIRTY_LINES, TEXT_LINES


def write_input(folder: str, name: str, lines: list[str], newline: str = "\n", compress: bool = False) -> str:
    os.makedirs(folder, exist_ok=True)
    data = newline.join(lines) + newline
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path + ".gz", "wt", encoding="utf-8") as fh:
            fh.write(data)
    else:
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(data)
    return folder


def output_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_outlier_report_job_writes_sorted_labels(spark, scratch_dir):
    src = write_input(f"{scratch_dir}/in", "a.jsonl", CLEAN_LINES)
    assert jobs.main(["outlier-report", src, "temperature", "10", "30", f"{scratch_dir}/out"], spark) == 0
    assert output_lines(f"{scratch_dir}/out") == [
        "n1,(41.5,-87.5),g1\t100.0",
        "n1,(41.5,-87.5),g1\t100.0",
        "n2,(41.75,-87.25),g2\t-50.0",
    ]


def test_range_aggregate_jobs_write_labelled_lines(spark, scratch_dir):
    src = write_input(f"{scratch_dir}/in", "a.jsonl", CLEAN_LINES, newline="\r\n")
    args = [src, "2024-01-01", "2024-01-03", "temperature", "avg"]
    assert jobs.main(["range-aggregate", *args, f"{scratch_dir}/tab"], spark) == 0
    assert jobs.main(["range-aggregate-tuple", *args, f"{scratch_dir}/tuple"], spark) == 0
    assert output_lines(f"{scratch_dir}/tab") == [
        "Start Date: 2024-01-01 End Date: 2024-01-03 Parameter: temperature Aggregate function: avg Value:\t20.0"]
    assert output_lines(f"{scratch_dir}/tuple") == [
        "(Start Date: 2024-01-01 End Date: 2024-01-03 Parameter: temperature Aggregate function: avg Value: ,20.0)"]


def test_range_aggregate_job_with_no_match_writes_nothing(spark, scratch_dir):
    src = write_input(f"{scratch_dir}/in", "a.jsonl", CLEAN_LINES)
    assert jobs.main(["range-aggregate", src, "2024-01-01", "2024-01-03", "humidity", "avg", f"{scratch_dir}/out"], spark) == 0
    assert output_lines(f"{scratch_dir}/out") == []


def test_parameter_count_jobs_skip_bad_lines(spark, scratch_dir):
    src = write_input(f"{scratch_dir}/in", "dirty.jsonl", DIRTY_LINES, compress=True)
    write_input(f"{scratch_dir}/in/nested", "clean.jsonl", CLEAN_LINES)
    assert jobs.main(["parameter-count", src, f"{scratch_dir}/tab"], spark) == 0
    assert output_lines(f"{scratch_dir}/tab") == ["7\t1", "Temperature\t1", "field_z\t2", "p\t7", "temperature\t6"]
    assert jobs.main(["parameter-count-tuple", src, f"{scratch_dir}/tuple"], spark) == 0
    assert sorted(output_lines(f"{scratch_dir}/tuple")) == sorted(
        ["(7,1)", "(Temperature,1)", "(field_z,2)", "(p,7)", "(temperature,6)"])


def test_word_count_job_orders_by_bytes_across_parts(spark, scratch_dir):
    many = [" ".join(f"w{i:05d}" for i in range(j, 3000, 7)) for j in range(7)]
    src = write_input(f"{scratch_dir}/in", "t.txt", TEXT_LINES + many)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert jobs.main(["word-count", src, f"{scratch_dir}/out"], spark) == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lines = output_lines(f"{scratch_dir}/out")
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda w: w.encode("utf-8"))
    assert len(glob.glob(f"{scratch_dir}/out/part-*")) > 1
    assert "cat\t2" in lines and "well-known\t1" in lines and len(lines) == 11 + 3000


@pytest.mark.parametrize(
    "argv",
    [
        ["range-aggregate", "IN", "2024-01-01", "2024-01-03", "temperature", "sum", "OUT"],
        ["range-aggregate", "IN", "2024-01-01x", "2024-01-03", "temperature", "avg", "OUT"],
        ["outlier-report", "IN", "temperature", "low", "30", "OUT"],
        ["no-such-job"],
    ],
)
def test_bad_arguments_exit_with_one(spark, scratch_dir, argv):
    src = write_input(f"{scratch_dir}/in", "a.jsonl", CLEAN_LINES)
    argv = [src if a == "IN" else f"{scratch_dir}/out" if a == "OUT" else a for a in argv]
    assert jobs.main(argv, spark) == 1
    assert not os.path.exists(f"{scratch_dir}/out")


def test_existing_output_folder_fails(spark, scratch_dir):
    src = write_input(f"{scratch_dir}/in", "a.jsonl", CLEAN_LINES)
    os.makedirs(f"{scratch_dir}/out")
    assert jobs.main(["parameter-count", src, f"{scratch_dir}/out"], spark) == 1


def test_ingest_rerun_replaces_tables(spark, scratch_dir):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(DIRTY_LINES)], "line_id long, line string")
    paths = f"{scratch_dir}/readings", f"{scratch_dir}/quarantine"
    versions = [jobs.ingest_readings(spark, lines, *paths) for _ in range(2)]
    assert versions == [1, 2]
    kept, quarantined = jobs.read_ingested(spark, *paths)
    assert kept.count() == 3 and quarantined.count() == 12
    assert set(quarantined.columns) == {"line_id", "line", "reason"}
    # The earlier run's tables are still there: a re-run replaces them without deleting.
    assert os.path.exists(f"{scratch_dir}/readings/version=0000000001/_SUCCESS")
    # A run on other input replaces what readers see.
    jobs.ingest_readings(spark, lines.limit(0), *paths)
    kept, quarantined = jobs.read_ingested(spark, *paths)
    assert kept.count() == 0 and quarantined.count() == 0


def test_ingest_reads_the_newest_version_both_tables_completed(spark, scratch_dir):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(DIRTY_LINES)], "line_id long, line string")
    paths = f"{scratch_dir}/readings", f"{scratch_dir}/quarantine"
    jobs.ingest_readings(spark, lines, *paths)
    # A later run that stopped after writing only part of its readings table.
    os.makedirs(f"{scratch_dir}/readings/version=0000000002")
    kept, quarantined = jobs.read_ingested(spark, *paths)
    assert kept.count() == 3 and quarantined.count() == 12
    assert jobs.ingest_readings(spark, lines, *paths) == 3


def test_landing_health_writes_each_report_like_its_query(spark, scratch_dir, sf001):
    from kerbside.operators import arrivals
    from kerbside.plans import queries

    lines = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    assert jobs.main(["landing-health", f"{sf001}/sensor_lines.parquet", f"{scratch_dir}/health"], spark) == 0
    expected = {
        "arrival_lag_summary": arrivals.arrival_lag_summary(lines),
        "node_clock_faults": arrivals.node_clock_faults(lines),
        "node_silent_days": arrivals.node_silent_days(lines),
        "redelivered_lines": queries.redelivered_lines(spark, sf001),
    }
    for name in jobs.LANDING_REPORTS:
        got = spark.read.parquet(f"{scratch_dir}/health/{name}")
        assert got.columns == expected[name].columns
        assert same_bag(got.collect(), expected[name].collect()), name
    # The staged readings are gone; a second run into the same folder fails.
    assert jobs.main(["landing-health", f"{sf001}/sensor_lines.parquet", f"{scratch_dir}/health"], spark) == 1


def test_compact_rows_command(spark, scratch_dir):
    from kerbside.sources import folders
    from kerbside.streaming import jobs as stream_jobs

    table = f"{scratch_dir}/counts"
    folders.write_batch_once(spark.createDataFrame([("a", 1)], "k string, n long"), table, 0)
    folders.write_batch_once(spark.createDataFrame([("a", 4)], "k string, n long"), table, 1)
    assert jobs.main(["compact-rows", table, "k"], spark) == 0
    assert [batch for batch, _ in folders.snapshots(spark, table)] == [1]
    assert [tuple(r) for r in stream_jobs.current_rows(spark, table, ["k"]).collect()] == [("a", 4)]


def test_scratch_removal_refuses_other_folders(spark, scratch_dir):
    from kerbside.plans.checkpoints import remove_scratch, scratch_path

    os.makedirs(f"{scratch_dir}/keep")
    with pytest.raises(ValueError):
        remove_scratch(spark, f"{scratch_dir}/keep")
    assert os.path.isdir(f"{scratch_dir}/keep")
    mine = scratch_path(spark, "probe")
    spark.range(3).write.parquet(mine)
    remove_scratch(spark, mine)
    assert not os.path.exists(mine.replace("file:", ""))
