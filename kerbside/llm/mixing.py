"""Mixing sources to target weights by fitting each source's budget with whole documents."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
WINDOW = 65_536


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to ``budget``, or as
    near to it as they can.

    Dynamic programming over the reachable sums, with each count split into powers of two. The
    table reaches far enough beyond the budget to hold the nearest sum above it.
    """
    take = np.zeros(len(sizes), np.int64)
    usable = np.flatnonzero((counts > 0) & (sizes > 0))
    if budget <= 0 or not len(usable):
        return take
    top = budget + min(budget, int(sizes[usable].max()))
    reached = np.zeros(top + 1, bool)
    reached[0] = True
    by = np.full(top + 1, -1, np.int32)
    items: list[tuple[int, int]] = []
    for i in usable[np.argsort(-sizes[usable], kind="stable")]:
        left, step = min(int(counts[i]), top // int(sizes[i])), 1
        while left > 0 and not reached[budget]:
            n = min(step, left)
            new = np.zeros_like(reached)
            new[n * sizes[i]:] = reached[: top + 1 - n * sizes[i]]
            new &= ~reached
            by[new] = len(items)
            reached |= new
            items.append((i, n))
            left, step = left - n, step * 2
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, n = items[by[at]]
        take[i] += n
        at -= n * int(sizes[i])
    return take


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, window: int = WINDOW) -> np.ndarray:
    """How many documents of each size to take towards ``budget``.

    An equal share of every size comes first, which keeps the source's mix of lengths. It
    leaves about ``window`` words, and :func:`knapsack` fits those exactly where it can.
    """
    take = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return take
    share, seen, taken = max(0, budget - window) / total, 0, 0
    for i in np.argsort(-sizes, kind="stable"):
        if size := int(sizes[i]):
            seen += size * int(counts[i])
            take[i] = max(0, min(int(counts[i]), int(share * seen - taken) // size))
            taken += size * int(take[i])
    return take + knapsack(sizes, counts - take, budget - taken)


def targets(totals: DataFrame, most_copies: int) -> DataFrame:
    """``totals(source, source_size, weight)`` with each source's target size.

    The targets share the sum of all sizes by weight. None passes ``most_copies`` times its
    source's size; what it leaves goes to the others by weight. One window over the sources,
    in the order in which they would reach their limit, finds the level at which that holds.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    full = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0))
    left = F.col("all_sizes") - most_copies * full(F.col("source_size"))
    level = (left / (F.sum("weight").over(everywhere) - full(F.col("weight")))).alias("level")
    return totals.withColumn("all_sizes", F.sum("source_size").over(everywhere)).where("weight > 0").select("*", level).select(
        *totals.columns,
        F.least(most_copies * F.col("source_size"), F.max("level").over(everywhere) * F.col("weight")).alias("target"),
    )


def _fit(most_copies: int):
    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        total, budget = int(lengths.source_size.iloc[0]), round(lengths.target.iloc[0])
        passes = min(budget // total, most_copies) if total else 0
        left = budget - passes * total if passes < most_copies else 0
        extra = fill_budget(lengths["size"].to_numpy(), lengths.n.to_numpy(), left)
        return lengths[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)

    return fit


def mix_sources(documents: DataFrame, weights: DataFrame, size: Column, source: str = "source",
                seed: int = 0, most_copies: int = 3) -> DataFrame:
    """Decide how often each document is taken, so that every source comes near its target.

    :param weights: ``(source, weight)``, one row per source; a source without a weight above
        0 gets the target 0.
    :param size: a document's size in tokens or words, from the columns of ``documents``.

    Returns the columns of ``documents`` with ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (``copies * size``) appended; columns of these names in the input are replaced.

    A source's documents are counted by exact size. Whole passes over the source come first;
    :func:`fill_budget` then says how many documents of each size are taken once more. Those
    are chosen by a seeded hash of the row, so a rerun takes the same ones. Ranks within one
    size are found per hash range, so a size that holds most rows is spread over many tasks.
    Only the counts of one source's distinct sizes meet in one task.

    A null source is a source of its own. Documents of size 0 are never taken. Equal rows
    count separately. An empty table gives an empty result.
    """
    own = ("size", "source_size", "target", "copies", "taken")
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    order = F.xxhash64(F.lit(seed), *documents.columns)
    rows = documents.select(
        F.struct(*[c for c in documents.columns if c not in own]).alias("row"), key.alias("source"),
        size.cast("long").alias("size"), order.alias("order"),
        F.shiftrightunsigned(order, 64 - BUCKET_BITS).alias("bucket"))
    counts = rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    weights = weights.select(F.coalesce(F.concat(F.lit("="), weights[0].cast("string")), F.lit("null")).alias("source"),
                             weights[1].alias("weight"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    totals = totals.join(weights, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    goal = targets(totals, most_copies).select("source", "target")
    totals = totals.join(goal, "source", "left").withColumn("target", F.coalesce("target", F.lit(0.0)))
    plan = lengths.join(totals, "source").groupBy("source").applyInPandas(
        _fit(most_copies), "source string, size long, source_size long, target double, passes long, extra long")
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("n")
    here = counts.join(plan, ["source", "size"]).select(
        "source", "size", "bucket", "source_size", "target", "passes",
        F.greatest(F.lit(0), F.col("extra") - before).alias("extra"))
    place = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("order"))
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("place") <= F.col("extra")).cast("long")).otherwise(0)
    return (
        rows.withColumn("place", place).join(here, ["source", "size", "bucket"])
        .withColumn("copies", copies.cast("long"))
        .select("row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, without the columns that the mix appended."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop(
        "size", "source_size", "target", "copies", "taken")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``(source, weight)`` for the distinct sources by code point, null last, weighted in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))
