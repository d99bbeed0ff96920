"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import stored

#: Edges of a task that are contracted at once.
BLOCK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Every task first replaces its edges by stars that connect the same nodes, so a node has one
    smaller neighbour a task at most. Until all edges form one star per component, each edge then
    moves on to the smallest neighbour of its lower end, and the edges of each upper end meet in
    one task, which contracts them again. The edges of every step are written to the shared
    checkpoint folder. Edges with a null end or equal ends are left out. No edges give no rows.
    """
    links = _contracted(edges.where(edges.a.isNotNull() & edges.b.isNotNull()).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _all_stars(links):
        low = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        moved = links.join(low, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        links = _contracted(moved.repartition("a"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1 and up > 0").agg(F.count("*")).first()[0] == 0


def _contracted(links: DataFrame) -> DataFrame:
    kind = links.schema["a"].dataType.simpleString()
    return stored(links.mapInArrow(_contract, f"a {kind}, b {kind}"), "edges")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars that connect the same nodes as the edges, each around its smallest node."""
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        held.clear()
        nodes, ends = np.unique(np.concatenate([table[c].to_numpy() for c in "ab"]), return_inverse=True)
        low = roots(len(nodes), *np.split(ends, 2))
        own = np.flatnonzero(low != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[x], table.schema.field("a").type) for x in (own, low[own])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK:
            yield block()
    if held:
        yield block()


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
