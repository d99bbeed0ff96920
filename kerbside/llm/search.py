"""The best matching documents of many search texts, scoring documents with equal counts once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import marked, marks, marks_for, stored
from kerbside.llm.words import U64, byte_set, find_words, pieces

#: ASCII characters other than letters and digits part terms.
BETWEEN = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Items, and their terms, that a pass over the documents scores.
ITEMS = 1000
TERMS = 20_000
#: Classes scored at once.
CLASSES = 1024


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = find_words(batch["text"], between=BETWEEN)
        items = batch["item_id"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(words.first))))
        yield pa.RecordBatch.from_arrays([items, pa.array(words.hashes().view(np.int64))], ["item_id", "term"])


def _bags(wanted: Broadcast):
    """How many terms each document has, and how often it has each of the wanted ones, by rising hash."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], between=BETWEEN)
            hashes, size = words.hashes(), np.diff(words.first)
            keep = marked(wanted.value, hashes)
            text, hashes = np.repeat(np.arange(len(batch)), size)[keep], hashes[keep].view(np.int64)
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
            at = pa.array(np.searchsorted(text[first], np.arange(len(batch) + 1)), pa.int32())
            times = np.diff(np.append(first, len(text)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.ListArray.from_arrays(at, pa.array(hashes[first])), pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))],
                ["doc_id", "n", "terms", "times"])

    return bags


def _blocks(items: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Items in blocks: their numbers, the block's terms by rising hash, the terms' weights, and which item has which."""
    held: list[Row] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        size = [len(r.terms) for r in held]
        terms, first, column = np.unique(np.array([t.term for r in held for t in r.terms], np.int64), return_index=True, return_inverse=True)
        weights = np.array([t.weight for r in held for t in r.terms], np.int64)[first]
        has = np.zeros((len(terms), len(held)), np.float64)
        has[column, np.repeat(np.arange(len(held)), size)] = 1
        numbers = np.array([r.item for r in held], np.int64)
        held.clear()
        return numbers, terms, weights, has

    for item in items:
        if held and (len(held) == ITEMS or sum(len(r.terms) for r in held) + len(item.terms) > TERMS):
            yield block()
        held.append(item)
    if held:
        yield block()


def _best(block: Broadcast, top: int):
    """The ``top`` classes of each item among a task's, equal scores by the class's first document."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, terms, weights, has = block.value
        least = np.ones(len(numbers))
        item, score, label = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        for batch in (b.slice(i, CLASSES) for b in batches for i in range(0, len(b), CLASSES)):
            size = np.diff(batch["terms"].offsets.to_numpy())
            found, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            column = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            known = terms[column] == found
            row, column, times = np.repeat(np.arange(len(batch)), size)[known], column[known], times[known]
            length = batch["m"].to_numpy()[row]
            parts = np.zeros((len(batch), len(terms)))
            parts[row, column] = weights[column] * (1_000_000_000 * times // (1000 * times + 20 * length))
            scores = parts @ has
            row, column = np.nonzero(scores >= least)
            item, score = np.append(item, column), np.append(score, scores[row, column])
            label = np.append(label, batch["class"].to_numpy()[row])
            order = np.lexsort((label, -score, item))
            place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            item, score, label = (x[order[place < top]] for x in (item, score, label))
            full = place[place < top] == top - 1
            least[item[full]] = score[full]
        yield pa.RecordBatch.from_pydict({"item": numbers[item], "class": label, "score": score.astype(np.int64)})

    return best


def _top(rows: DataFrame, top: int, *order: Column | str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), *order))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def ranked_search(documents: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of each item with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. With
    ``N`` documents that have terms and ``L`` terms in all, a term that ``df`` documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms has the length measure
    ``m = 50 + 50 * n * N div L``, and a term it has ``tf`` times adds its weight times
    ``10^9 * tf div (1000 * tf + 20 * m)``. Equal scores are ranked by rising ``doc_id``.

    Documents are reduced to their counts of the items' terms. Those with equal counts and equal
    ``m`` form a class: they are brought together by a hash and compared. Each class is scored once, and
    only the ``top`` smallest ids of a class can be among an item's best. Items are scored in
    blocks of at most :data:`ITEMS`, as the product of two matrices. It is exact for items of
    up to 100,000 terms, whose sums stay below 2^53.

    Null texts have no terms. Rows that repeat an ``item_id`` are one item with the terms of all. Repeated
    documents are ranked one by one. Words are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    queries = items.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text"))
    kind = queries.schema["item_id"].dataType.simpleString()
    wanted = stored(queries.mapInArrow(_item_terms, f"item_id {kind}, term long").distinct(), "item-terms")
    vocabulary = wanted.select("term").distinct()
    bits = spark.sparkContext.broadcast(marks(vocabulary, marks_for(vocabulary.count())))

    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    bags = stored(texts.mapInArrow(_bags(bits), "doc_id long, n long, terms array<long>, times array<int>"), "bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2 * F.col("df") + 1)))
    numbered = stored(
        wanted.join(held, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
        .withColumn("item", F.monotonically_increasing_id()), "items")

    measure = (50 + F.call_function("div", 50 * F.col("n") * F.lit(total.documents), F.lit(max(1, total.terms)))).alias("m")
    sized = bags.where(F.size("terms") > 0).select("doc_id", measure, "terms", "times")
    same = Window.partitionBy(F.xxhash64("m", "terms", "times"), "m", "terms", "times").orderBy("doc_id")
    members = stored(
        sized.withColumn("place", F.row_number().over(same)).where(F.col("place") <= top)
        .withColumn("class", F.first("doc_id").over(same)), "classes")
    classes = members.where("place = 1").select("class", "m", "terms", "times")

    found = [classes.mapInArrow(_best(spark.sparkContext.broadcast(block), top), "item long, class long, score long")
             for block in _blocks(numbered.toLocalIterator())]
    if not found:
        return numbered.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best = _top(reduce(DataFrame.union, found), top, "class").select("item", "class", "score")
    ranked = _top(best.join(members.select("class", "doc_id"), "class"), top, "doc_id")
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
