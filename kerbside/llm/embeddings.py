"""Near-duplicate embeddings by exact cosine, comparing tiles of vectors along their principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import components, roots
from kerbside.llm.tables import row_keys, stored

TILE = 1024
#: Leading axes that are summed before the rest of a product is bounded.
LEADING = 16


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of norm 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        dims = batch["dims"].to_numpy()
        for d in np.unique(dims):
            x = _matrix(batch["vector"].filter(pa.array(dims == d)))
            sums[d] = sums.get(d, 0) + x.T @ x
    for d, s in sums.items():
        yield pa.RecordBatch.from_pydict({"dims": np.full(d * d, d, np.int32), "cell": np.arange(d * d, dtype=np.int64), "value": s.ravel()})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes by falling share of the unit vectors' products.

    Every task adds up its own products; the driver gets one number per pair of dimensions.
    """
    cells = vectors.mapInArrow(_moments, "dims int, cell long, value double").groupBy("dims", "cell").agg(F.sum("value").alias("value"))
    axes = {}
    for d, part in cells.toPandas().groupby("dims"):
        _, turned = np.linalg.eigh(part.sort_values("cell")["value"].to_numpy().reshape(d, d))
        axes[int(d)] = np.ascontiguousarray(turned[:, ::-1])
    return axes


def _cells(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Ranges of rows with one label and one vector length, of :data:`TILE` rows at most."""
    label, dims = batch["label"].to_numpy(), batch["dims"].to_numpy()
    cuts = np.flatnonzero((label[1:] != label[:-1]) | (dims[1:] != dims[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        yield from ((i, min(i + TILE, b)) for i in range(a, b, TILE))


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the rows of ``a`` and ``b`` whose product is ``threshold`` or more.

    The leading axes are summed for all pairs. What the others can add is at most the product
    of the two rests' norms, so only pairs that can still reach the threshold are completed.
    """
    k = min(LEADING, a.shape[1])
    rest = lambda x: np.linalg.norm(x[:, k:], axis=1)
    part = a[:, :k] @ b[:, :k].T
    i, j = np.nonzero(part + np.outer(rest(a), rest(b)) >= threshold - 1e-9)
    keep = np.empty(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        p, q = i[at: at + (1 << 16)], j[at: at + (1 << 16)]
        keep[at: at + (1 << 16)] = part[p, q] + np.einsum("ij,ij->i", a[p, k:], b[q, k:]) >= threshold
    return i[keep], j[keep]


def near_embeddings(embeddings: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Rows link when their labels are equal and their cosine is ``threshold`` or more. All pairs
    within a label are covered. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks the row that has it.

    Equal vectors of a label are compared once, with their number as weight. The distinct ones
    are turned to their principal axes and sorted along the first, then packed into tiles. Two
    tiles meet only if vectors so far apart along that axis can still link. A pair of tiles
    returns one row per linked vector, however many links there are.

    Vectors link with nothing, not even a copy, when the label is null or when they are null,
    empty or zero, or hold a null or a non-finite component. Vectors of different length don't
    link. Rows with a null id take part, but never name a component. Repeated rows count separately.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).select(
        "vec_id", F.xxhash64("label").alias("label"), "vector", F.coalesce(usable, F.lit(False)).alias("usable"), *row_keys("label", "vector"))
    unique = stored(
        rows.where("usable").groupBy("key1", "key2")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("node")), "vectors")
    turned = unique.mapInArrow(_turn(principal_axes(unique)), "label long, dims int, axis double, node long, copies long, turned binary")
    tiles = stored(
        turned.repartitionByRange("label", "dims", "axis").sortWithinPartitions("label", "dims", "axis").mapInArrow(_pack, TILES)
        .select("*", F.monotonically_increasing_id().alias("tile")), "tiles")
    side = lambda n: tiles.select("label", "dims", *[F.col(c).alias(f"{c}_{n}") for c in ("tile", "low", "high")])
    full = lambda n: tiles.select(*[F.col(c).alias(f"{c}_{n}") for c in ("tile", "nodes", "copies", "turned")])
    apart = (2 - 2 * threshold) ** 0.5 + 1e-9
    pairs = side("a").join(side("b"), ["label", "dims"]).where(
        f"tile_a <= tile_b and low_b - high_a <= {apart} and low_a - high_b <= {apart}").select("dims", "tile_a", "tile_b")
    found = stored(pairs.join(full("a"), "tile_a").join(full("b"), "tile_b").mapInArrow(
        _compare(threshold), "node long, links long, root long"), "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (unique.select("key1", "key2", "node", "copies", "least")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    known = nodes.join(names, "component").select(
        "key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    single = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where("usable").join(known, ["key1", "key2"]).select("vec_id", "n_links", "component_id").union(single).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


TILES = "label long, dims int, low double, high double, nodes array<long>, copies array<long>, turned binary"


def _turn(axes: dict[int, np.ndarray]):
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dims"].to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                x = _matrix(part["vector"]) @ axes[int(d)]
                yield pa.RecordBatch.from_arrays(
                    [part["label"], part["dims"], pa.array(x[:, 0]), part["node"], part["copies"], pa.array([r.tobytes() for r in x], pa.binary())],
                    ["label", "dims", "axis", "node", "copies", "turned"])

    return turn


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        for a, b in _cells(batch):
            part = batch.slice(a, b - a)
            axis = part["axis"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "label": part["label"][:1], "dims": part["dims"][:1], "low": axis[:1], "high": axis[-1:],
                "nodes": [part["node"].to_pylist()], "copies": [part["copies"].to_pylist()], "turned": [b"".join(part["turned"].to_pylist())]})


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                d, same = batch["dims"][row].as_py(), batch["tile_a"][row] == batch["tile_b"][row]
                side = lambda n: (np.frombuffer(batch[f"turned_{n}"][row].as_buffer(), np.float64).reshape(-1, d),
                                  *(batch[f"{c}_{n}"][row].values.to_numpy() for c in ("nodes", "copies")))
                (a, nodes_a, copies_a), (b, nodes_b, copies_b) = side("a"), side("b")
                i, j = linked(a, b, threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(a)
                nodes, copies = (nodes_a, copies_a) if same else (np.concatenate([nodes_a, nodes_b]), np.concatenate([copies_a, copies_b]))
                links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({
                    "node": nodes[has], "links": links[has].astype(np.int64), "root": nodes[roots(len(nodes), i, j)[has]]})

    return compare
