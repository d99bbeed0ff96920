"""Keeping per-row work spread over the cluster.

Parsing and tokenising cost far more per row than reading does. A few large files (or one
large row group) give a scan only a few partitions, which would leave most cores idle for
the whole parse. When the scan has fewer partitions than the cluster has cores, the rows are
dealt out round-robin first; a scan that already has enough partitions is left alone, so
large inputs pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin when it has fewer than ``min_partitions`` partitions.

    ``min_partitions`` defaults to the cluster's default parallelism (its total cores).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
