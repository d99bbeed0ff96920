"""Intermediate tables of the operators, and keys that tell input rows apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.plans.checkpoints import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then read the table instead of computing it again, also after executors are
    lost, and row ids given while writing stay as they are.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(*columns: Column | str) -> list[Column]:
    """Two 64-bit hashes of the columns, ``key1`` and ``key2``: equal rows share them, and
    different rows do not, short of a 128-bit collision."""
    nulls = F.concat_ws("", *[F.isnull(c).cast("string") for c in columns])
    return [F.xxhash64(F.lit(i), *columns, nulls).alias(f"key{i}") for i in (1, 2)]


MARKS = 1 << 25


def marks(hashes: DataFrame, size: int = MARKS) -> np.ndarray:
    """A bitmap of ``size`` bits, a power of two from 2^15 on, with the low bits of every hash in the one column set.

    It takes ``size / 8`` bytes however many rows there are, so every task can have it. A hash
    whose bit is not set is not among the rows; one whose bit is set probably is.
    """
    place = F.pmod(F.col(hashes.columns[0]), F.lit(size)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((size >> 15, 4096), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def marks_for(rows: int) -> int:
    """Bits for a bitmap of so many hashes: 16 to 32 each, and 64 MB in all at most.

    Beyond that, more hashes are taken for marked that are not.
    """
    return 1 << min(29, max(20, (16 * rows).bit_length()))


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes have their bit set."""
    place = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
