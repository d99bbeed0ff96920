"""Total-order positions without funnelling all rows through one task.

A window ordered over the whole table runs in a single task. Instead the rows are range
partitioned and sorted, written once to the checkpoint folder so both passes below see the
same partitions, and each row's position is its partition's offset plus its index within
the partition. Only one row per partition reaches the offset computation, and that small
table is broadcast back (its size is the partition count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.plans.checkpoints import ensure_checkpoint_dir

_INDEX_BITS = 33


def with_total_position(df: DataFrame, *order: str) -> DataFrame:
    """``df`` plus ``position`` (bigint, 1-based) in ascending order of ``order`` columns."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS)).withColumn(
        "_index", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.select(
        *df.columns, (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint").alias("position")
    )
