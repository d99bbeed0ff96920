"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import components, roots
from kerbside.llm.tables import marked, marks, stored
from kerbside.llm.words import U64, find_words, mix, pieces, shingles

#: N-grams are counted in blocks of about this many, and those seen twice in a block are added up.
BLOCK = 4_000_000
#: An n-gram counts as frequent from this sum on.
FREQUENT = 8
#: How often each column's documents are compared with one of them, another each time.
STARS = 2
#: Clusters may be wider than links allow: there, a common column counts this many times.
EASE = 6
#: Documents of one cluster that are multiplied at once, and columns of each partial product.
TILE = 256
#: Documents dealt to a tile on average, so that hardly any gets more than it holds.
FILL = 192
COLUMNS = 4096


def _repeated(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            every = np.concatenate([np.empty(0, U64), *held])
            held.clear()
            every.sort()
            values, more = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
            return pa.RecordBatch.from_pydict({"ngram": values.view(np.int64), "times": more + 1})

        for batch in pieces(batches):
            held.append(shingles(find_words(batch["text"]), n)[0])
            if sum(map(len, held)) >= BLOCK:
                yield block()
        yield block()

    return count


def _sets(texts: pa.Array, n: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, by hash but after those not ``frequent``, and where each text's begin."""
    hashes, at = shingles(find_words(texts), n)
    keys = hashes >> U64(1)
    if frequent is not None:
        keys |= marked(frequent, hashes).astype(U64) << U64(63)
    for a, b in zip(at[:-1], at[1:]):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[at[:-1][at[:-1] < len(keys)]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[at]


def _digests(keys: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of each set, which don't depend on its order."""
    sums = [np.concatenate([np.zeros(1, U64), np.cumsum(mix(keys ^ U64(salt)))]) for salt in (0, 0x5DEECE66D)]
    return [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))


def _describe(n: int, percent: int, frequent: Broadcast):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            keys, at = _sets(batch["text"], n, frequent.value)
            size = np.diff(at)
            first = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            lead = np.concatenate([[0], np.cumsum(first)])
            taken = np.arange(lead[-1]) + np.repeat(at[:-1] - lead[:-1], first)
            d1, d2 = _digests(keys, at)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), pa.array(d1), pa.array(d2), _lists(keys[taken], lead)],
                                             ["doc_id", "size", "digest1", "digest2", "lead"])

    return describe


def _fetch(n: int, frequent: Broadcast, wanted: Broadcast):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            keys, at = _sets(batch["text"], n, frequent.value)
            d1, d2 = _digests(keys, at)
            keep = pa.array(marked(wanted.value, d1.view(U64)))
            yield pa.RecordBatch.from_arrays([pa.array(d1), pa.array(d2), batch["text"]], ["digest1", "digest2", "text"]).filter(keep)

    return fetch


def _verify(n: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            sets, keep = [_sets(batch[f"text_{s}"], n) for s in "ab"], np.zeros(len(batch), bool)
            for i in range(len(batch)):
                both = np.sort(np.concatenate([keys[at[i]: at[i + 1]] for keys, at in sets]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return verify


def _pack(n: int):
    """Rows sorted by cluster and deal as tiles of one deal each, with the sets of a tile end to end."""
    schema = pa.schema([(k, pa.int64()) for k in ("cluster", "low", "high")] + [
        ("nodes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, deal = batch["cluster"].to_numpy(), batch["deal"].to_numpy()
            cuts = np.flatnonzero((cluster[1:] != cluster[:-1]) | (deal[1:] != deal[:-1])) + 1
            parts = (batch.slice(i, min(TILE, b - i)) for a, b in zip([0, *cuts], [*cuts, len(batch)]) for i in range(a, b, TILE))
            for part in pieces(parts):
                (keys, at), component = _sets(part["text"], n), part["component"].to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "cluster": part["cluster"][0].as_py(), "low": component.min(), "high": component.max(),
                    "nodes": part["node"].to_numpy(), "sizes": np.diff(at), "keys": keys.view(np.int64)}], schema=schema)

    return pack


def overlaps(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many n-grams each two of the sets have in common, added up over blocks of columns."""
    _, column, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float64)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        block = np.zeros((len(sizes), COLUMNS), np.float32)
        block[row[a:b], column[a:b] - at] = 1
        common += block @ block.T
    return common


def _multiply(percent: int):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = "a" if batch["tile_a"][row] == batch["tile_b"][row] else "ab"
                nodes, sizes, keys = (np.concatenate([batch[f"{c}_{s}"][row].values.to_numpy() for s in sides]) for c in ("nodes", "sizes", "keys"))
                common = overlaps(keys, sizes)
                i, j = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
                low = roots(len(nodes), i, j)
                own = np.flatnonzero(low != np.arange(len(nodes)))
                yield pa.RecordBatch.from_pydict({"a": nodes[own], "b": nodes[low[own]]})

    return multiply


def _within(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect whatever is linked within a cluster, for ``members(cluster, deal, component, node, text)``.

    Two tiles whose documents are all in one component already are left out.
    """
    order = ("cluster", "deal", "component", "node")
    tiles = stored(members.select(*order, "text").repartition("cluster", "deal").sortWithinPartitions(*order).mapInArrow(
        _pack(n), "cluster long, low long, high long, nodes array<long>, sizes array<int>, keys array<long>")
        .withColumn("tile", F.monotonically_increasing_id()), "ngram-tiles")
    side = lambda s, *names: [F.col(c).alias(f"{c}_{s}") for c in names]
    a, b = (tiles.select("cluster", *side(s, "tile", "low", "high")) for s in "ab")
    pairs = a.join(b, "cluster").where(
        "tile_a <= tile_b and not (low_a = high_a and low_b = high_b and low_a = low_b)").select("tile_a", "tile_b")
    full = lambda s: tiles.select(*side(s, "tile", "nodes", "sizes", "keys"))
    return stored(pairs.join(full("a"), "tile_a").join(full("b"), "tile_b").mapInArrow(_multiply(percent), "a long, b long"), "ngram-links")


def ngram_groups(documents: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Two documents link when their sets of ``n``-word shingles share at least ``percent`` of
    their union, with A-Z in lower case and words parted by ASCII white space.
    ``component_id`` is the smallest id that can be reached over links. All links count.

    Documents with equal sets are compared once. The others form a sparse matrix of documents
    by n-grams, of which only each document's leading columns are stored: a document that
    shares enough with another shares at least one of these. Frequent n-grams come last in
    that order, so widely shared passages hardly ever bring two documents together. Their counts
    only set the order: a missed one costs time, never a link.

    In each column, one document first meets the others. Pairs that share too few columns for
    their sizes are dropped, and what remains ties documents into clusters. Documents of
    different clusters that share enough columns are listed as well, and all these pairs are
    compared. Clusters that this leaves in several parts have their whole sets multiplied, tile
    by tile, adding up overlaps over blocks of columns. A tile returns what its links connect,
    so a large group of copies never becomes a list of pairs. What moves between tasks are
    texts, which take less room than their n-grams.

    A text with fewer than ``n`` words has its word sequence as its only shingle. Null texts
    and texts without words have no shingles and link with nothing. Rows with a null id take
    part but never name a component. Repeated rows link. Shingles are 63-bit hashes, so
    different ones may in principle be taken for equal.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    repeated = texts.select("text").mapInArrow(_repeated(n), "ngram long, times long")
    frequent = repeated.groupBy("ngram").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT).select("ngram")
    frequent = spark.sparkContext.broadcast(marks(frequent))
    described = stored(texts.mapInArrow(
        _describe(n, percent, frequent), f"doc_id {kind}, size long, digest1 long, digest2 long, lead array<long>"), "ngram-sets")
    nodes = stored(
        described.where("size > 0").groupBy("digest1", "digest2")
        .agg(F.min("doc_id").alias("least"), F.first("size").alias("size"), F.first("lead").alias("lead"))
        .withColumn("node", F.monotonically_increasing_id()), "ngram-nodes")
    entries = nodes.select("node", "size", F.explode("lead").alias("column")).repartition("column")
    shared = entries.groupBy("column").agg(F.count("*").alias("n")).where("n > 1").select("column")
    matrix = stored(entries.join(shared, "column"), "ngram-matrix")

    pairs = stored(reduce(DataFrame.union, [_stars(matrix, turn, percent) for turn in range(STARS)]).distinct(), "ngram-pairs")
    clusters = components(pairs).withColumnRenamed("component", "cluster")
    pairs = pairs.union(stored(_product(_apart(matrix, clusters), percent), "ngram-pairs"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(wanted.join(nodes.select("node", "digest1", "digest2"), "node"), "ngram-wanted")
    bits = spark.sparkContext.broadcast(marks(wanted.select("digest1")))
    found = texts.select("text").mapInArrow(_fetch(n, frequent, bits), "digest1 long, digest2 long, text string")
    found = found.groupBy("digest1", "digest2").agg(F.first("text").alias("text"))
    found = stored(found.join(wanted, ["digest1", "digest2"]).select("node", "text"), "ngram-texts")

    side = lambda s: found.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))
    links = stored(pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _verify(n, percent), "a long, b long"), "ngram-links")
    members = stored(_unsettled(clusters, components(links)), "ngram-members")
    groups = components(links.union(_within(found.join(members, "node"), n, percent)))
    names = nodes.select("digest1", "digest2", "node", "least").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = names.groupBy("component").agg(F.min("least").alias("component_id"))
    names = names.join(least, "component").select("digest1", "digest2", "component_id")
    empty = described.where("size = 0").select("doc_id", "size", "doc_id")
    return described.where("size > 0").join(names, ["digest1", "digest2"]).select("doc_id", "size", "component_id").union(
        empty).withColumnRenamed("size", "n_shingles")


def _unsettled(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """``(cluster, deal, component, node)`` of the clusters in which more links may be found.

    A cluster of two is one pair, which has been compared, and one whose documents are all in
    one component can't gain by more links. A deal is what goes into one tile: a part of a large
    component, or several small ones. So the number of tiles depends on that of the documents only.
    """
    members = clusters.join(groups, "node", "left").select("cluster", F.coalesce("component", "node").alias("component"), "node")
    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    open_ = parts.groupBy("cluster").agg(
        F.sum("n").alias("all"), F.count("*").alias("parts"), F.sum(F.when(F.col("n") < TILE, F.col("n"))).alias("small"))
    deal = F.expr(f"if(n is null, pmod(xxhash64(component), ceil(small / {FILL})), xxhash64(component, pmod(xxhash64(node), ceil(n / {FILL}))))")
    return members.join(open_.where("all > 2 and parts > 1").select("cluster", "small"), "cluster").join(
        parts.where(f"n >= {TILE}"), ["cluster", "component"], "left").select("cluster", deal.alias("deal"), "component", "node")


def _apart(matrix: DataFrame, clusters: DataFrame) -> DataFrame:
    """The entries of columns in which different clusters meet."""
    rows = matrix.join(clusters, "node", "left").select("column", "node", "size", F.coalesce("cluster", "node").alias("cluster"))
    split = rows.groupBy("column").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low <> high")
    return rows.join(split.select("column"), "column")


def _overlapping(pairs: DataFrame, percent: int, ease: int = 1) -> DataFrame:
    """Pairs whose number of common leading columns, times ``ease``, leaves room for enough overlap.

    Beyond these, a document of s n-grams has at most ceil(percent * s / 100) - 1 more to share.
    """
    sizes = [F.first(c).alias(c) for c in ("size_a", "size_b")]
    rest = f"ceil({percent} * greatest(size_a, size_b) / 100) - 1"
    pairs = pairs.where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("common"), *sizes).where(
        f"(common * {ease} + {rest}) * {100 + percent} >= {percent} * (size_a + size_b)").select("a", "b")


def _stars(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document with those that stand for its columns, one a column and another every turn."""
    hubs = rows.groupBy("column").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "size")).alias("hub"))
    pairs = rows.join(hubs, "column").where("node <> hub.node").select(
        F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.size").alias("size_a"), F.col("size").alias("size_b"))
    return _overlapping(pairs, percent, EASE)


def _product(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of different clusters that share enough columns for their sizes.

    In each column, the documents outside its largest cluster meet all others, so the pairs
    within that cluster are never made.
    """
    largest = rows.groupBy("column", "cluster").agg(F.count("*").alias("n")).groupBy("column").agg(
        F.max_by("cluster", F.struct("n", "cluster")).alias("largest"))
    rows = stored(rows.join(largest, "column"), "ngram-open")
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "cluster")]
    left = rows.where("cluster <> largest").select("column", "largest", *side("a"))
    pairs = left.join(rows.select("column", *side("b")), "column").where(
        f"cluster_a <> cluster_b and (cluster_b = largest or node_a < node_b)"
        f" and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    swap = F.col("node_a") < F.col("node_b")
    either = lambda x, y, name: F.when(swap, F.col(x)).otherwise(F.col(y)).alias(name)
    return _overlapping(pairs.select(
        either("node_a", "node_b", "a"), either("node_b", "node_a", "b"), either("size_a", "size_b", "size_a"), either("size_b", "size_a", "size_b")), percent)
