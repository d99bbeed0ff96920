"""Output folders that are replaced or retried without deleting anything.

Jobs never delete an output path they were given. Instead:

* A job whose re-run must replace its tables writes each run into a new numbered folder
  ``<table>/version=<n>``; readers take the newest version that every table of the run
  completed. Older versions stay until the owner of the data drops them.
* A streaming micro-batch that may be re-run after a failure writes each attempt into its
  own folder ``<table>/batch_id=<b>/attempt=<id>``, and skips the write when an earlier
  attempt of the same batch completed. Readers take one completed attempt per batch.
* A keyed table of micro-batches can be compacted into ``<table>/snapshot=<b>``: its current
  rows up to batch ``b``, one folder per attempt. Readers then take the newest complete snapshot and only the
  batches after it; the older batch folders stay, unread and unlisted.
* A table of appended rows is compacted the same way, but each snapshot holds only the rows
  since the one before, so readers take all of them.

A folder is complete when Spark's writer left its ``_SUCCESS`` marker in it. Folder names
are listed on the driver through the file system that the path names; no data passes through it.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIGITS = 10


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _file_system(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return [] if statuses is None else [s.getPath().toString() for s in statuses]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` that hold a ``_SUCCESS`` marker, sorted."""
    return sorted(marker.rsplit("/", 1)[0] for marker in _glob(spark, f"{pattern.rstrip('/')}/_SUCCESS"))


# --- versions -------------------------------------------------------------------------

def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version:0{_VERSION_DIGITS}d}"


def _version_of(folder: str) -> int:
    return int(folder.rsplit("version=", 1)[1])


def next_version(spark: SparkSession, *tables: str) -> int:
    """One more than the highest version folder, complete or not, under any of ``tables``."""
    seen = [_version_of(f) for t in tables for f in _glob(spark, f"{t.rstrip('/')}/version=*")]
    return max(seen, default=0) + 1


def latest_complete_version(spark: SparkSession, *tables: str) -> int:
    """The newest version that every one of ``tables`` completed; ``FileNotFoundError`` if none."""
    complete = [{_version_of(f) for f in complete_folders(spark, f"{t.rstrip('/')}/version=*")} for t in tables]
    common = set.intersection(*complete) if complete else set()
    if not common:
        raise FileNotFoundError(f"no complete version under {', '.join(tables)}")
    return max(common)


def read_latest(spark: SparkSession, *tables: str) -> list[DataFrame]:
    """Each of ``tables`` at the newest version all of them completed."""
    version = latest_complete_version(spark, *tables)
    return [spark.read.parquet(version_path(t, version)) for t in tables]


# --- micro-batch attempts -------------------------------------------------------------

def write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``table/batch_id=<b>`` unless an attempt already completed.

    A micro-batch re-run after a failure reads the same input and gives the same rows, so a
    completed earlier attempt already holds them; an incomplete one is ignored by readers.
    A skipped batch still runs through Spark's ``noop`` sink, so a stateful query upstream
    processes every partition and commits its state for the batch.
    """
    batch_dir = f"{table.rstrip('/')}/batch_id={batch_id}"
    if complete_folders(df.sparkSession, f"{batch_dir}/attempt=*"):
        df.write.format("noop").mode("append").save()
        return
    df.write.parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def _batch_of(batch_dir: str) -> int:
    return int(batch_dir.rsplit("batch_id=", 1)[1])


def completed_batches(spark: SparkSession, table: str, after: int | None = None) -> dict[int, str]:
    """One completed attempt folder per micro-batch id under ``table``, from ``after`` on if given.

    A stream numbers its micro-batches without gaps and completes them in order. Those after a
    known one are therefore looked up one by one, and older folders are never listed.
    """
    chosen: dict[int, str] = {}
    if after is None:
        for folder in complete_folders(spark, f"{table.rstrip('/')}/batch_id=*/attempt=*"):
            chosen.setdefault(_batch_of(folder.rsplit("/", 1)[0]), folder)
        return chosen
    for batch_id in count(after + 1):
        attempts = complete_folders(spark, f"{table.rstrip('/')}/batch_id={batch_id}/attempt=*")
        if not attempts:
            return chosen
        chosen[batch_id] = attempts[0]


def read_batches(spark: SparkSession, table: str, after: int | None = None, upto: int | None = None) -> DataFrame | None:
    """Rows of one completed attempt per micro-batch, with the ``batch_id`` column.

    Only batches with ``after < batch_id <= upto`` are read when those bounds are given;
    ``None`` when no completed batch is in range.
    """
    chosen = completed_batches(spark, table, after)
    ids = [b for b in sorted(chosen) if upto is None or b <= upto]
    if not ids:
        return None
    return spark.read.option("basePath", table).parquet(*[chosen[b] for b in ids]).drop("attempt")


def snapshots(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """One complete attempt at each ``table/snapshot=<b>`` with the last batch id it covers, oldest first."""
    chosen: dict[int, str] = {}
    for folder in complete_folders(spark, f"{table.rstrip('/')}/snapshot=*/attempt=*"):
        chosen.setdefault(int(folder.rsplit("snapshot=", 1)[1].split("/")[0]), folder)
    return sorted(chosen.items())


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The newest complete ``table/snapshot=<b>`` attempt and the batch id it covers, if any."""
    return max(snapshots(spark, table), default=None)


def snapshot_path(table: str, batch_id: int) -> str:
    """A new folder for one attempt at a snapshot, so a stopped attempt never stands in the way of the next."""
    return f"{table.rstrip('/')}/snapshot={batch_id:0{_VERSION_DIGITS}d}/attempt={uuid.uuid4().hex}"
