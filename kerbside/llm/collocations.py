"""Phrases whose words occur together more often than apart, mined level by level from sorted occurrences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import marked, marks, marks_for, stored
from kerbside.llm.words import U64, Words, byte_set, find_words, mix, pieces

PIECE_ENDS = byte_set(b".,;:!?\n\v\f\r")
BETWEEN = PIECE_ENDS | byte_set(b" \t")
#: Occurrences that a task counts at once.
BLOCK = 1_000_000
#: Occurrences in a row of their tables.
ROW = 128
OCCURRENCES = "part long, items array<long>"
#: Parts in which a language's phrases are ranked before their best meet.
PARTS = 64


def _items(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of a batch and their 64-bit ids, which differ between languages and are never 0."""
    words, langs = find_words(batch["text"], between=BETWEEN), batch["lang"].dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], U64)
    seeds = np.repeat(seeds[langs.indices.to_numpy()], np.diff(words.first))
    return words, np.maximum(mix(words.hashes() ^ seeds), U64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a language with its occurrences in a block of texts."""
    held: list[tuple[pa.RecordBatch, Words, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        ids, at, n = np.unique(np.concatenate([np.empty(0, U64), *(i for _, _, i in held)]), return_index=True, return_counts=True)
        langs, texts, start = np.empty(len(ids), object), np.empty(len(ids), object), 0
        for batch, words, own in held:
            here = np.flatnonzero((at >= start) & (at < start + len(own)))
            place = at[here] - start
            langs[here] = batch["lang"].take(pa.array(np.searchsorted(words.first, place, "right") - 1)).to_pylist()
            texts[here] = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[place], words.ends[place])]
            start += len(own)
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(n, pa.int64())],
            ["phrase", "lang", "text", "a"])

    for batch in pieces(batches):
        held.append((batch, *_items(batch)))
        if sum(len(i) for _, _, i in held) >= BLOCK:
            yield block()
    yield block()


def _rows(items: np.ndarray) -> pa.RecordBatch:
    """Occurrences as rows of about :data:`ROW`, cut only after a 0, without rows that hold nothing else.

    ``part`` numbers the task that writes them.
    """
    zeros = np.flatnonzero(items == 0)
    at = np.unique(np.concatenate([[0], zeros[np.diff(zeros // ROW, prepend=0) > 0] + 1, [len(items)]]))
    rows = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(items.view(np.int64)))
    some = np.concatenate([[0], np.cumsum(items != 0)])[at]
    rows = rows.filter(pa.array(some[1:] > some[:-1]))
    return pa.RecordBatch.from_pydict({"part": np.full(len(rows), TaskContext.get().partitionId()), "items": rows})


def _occurrences(frequent: Broadcast):
    """The frequent words of all texts in order; 0 stands for any other word and for the end of a piece or text."""
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, ids = _items(batch)
            ids[~marked(frequent.value, ids)] = 0
            ends = np.cumsum(PIECE_ENDS[words.data], dtype=np.int32)
            after = ends[words.starts[1:]] > ends[words.ends[:-1] - 1]
            cut = np.union1d(np.flatnonzero(after) + 1, words.first[1:][words.first[1:] > 0])
            yield _rows(np.insert(ids, cut, 0))

    return occurrences


def _joined(items: np.ndarray) -> np.ndarray:
    """The id of the phrase that each occurrence forms with the next one, or 0."""
    out = np.zeros_like(items)
    both = np.flatnonzero((items[:-1] != 0) & (items[1:] != 0))
    out[both] = np.maximum(mix(mix(items[both]) + items[both + 1]), U64(1))
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The occurrences of many rows of one part end to end, after a 0."""
    part, held, size = 0, [np.zeros(1, U64)], 0
    for batch in batches:
        parts = batch["part"].to_numpy()
        cuts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if size and (size >= BLOCK or parts[a] != part):
                yield part, np.concatenate(held)
                held, size = held[:1], 0
            if a < b:
                part = int(parts[a])
                held.append(batch["items"].slice(a, b - a).flatten().to_numpy().view(U64))
                size += len(held[-1])
    yield part, np.concatenate(held)


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases one word longer than the occurrences given, with how often a block of texts has them."""
    for part, items in _blocks(batches):
        phrases, n = np.unique(_joined(items), return_counts=True)
        some = phrases != 0
        yield pa.RecordBatch.from_pydict({"phrase": phrases[some].view(np.int64), "a": n[some], "part": np.full(int(some.sum()), part)})


def _parts(frequent: Broadcast, told: Broadcast):
    """What the frequent phrases consist of: the phrases without their last and without their first word.

    ``told`` marks each phrase in one part that holds it. Only that part tells it, so the rows are
    hardly more than the phrases.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, items in _blocks(batches):
            phrases = _joined(items)
            phrases[~(marked(frequent.value, phrases) & marked(told.value, phrases ^ U64(part)))] = 0
            phrases, at = np.unique(phrases, return_index=True)
            phrases, at = phrases[phrases != 0], at[phrases != 0]
            yield pa.RecordBatch.from_pydict({
                "phrase": phrases.view(np.int64), "head": items[at].view(np.int64), "tail": items[at + 1].view(np.int64)})

    return parts


def _extend(frequent: Broadcast):
    """Occurrences of the frequent phrases one word longer than those given."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = _joined(batch["items"].flatten().to_numpy().view(U64))
            items[~marked(frequent.value, items)] = 0
            yield _rows(items)

    return extend


def _bits(phrases: DataFrame) -> Broadcast:
    return phrases.sparkSession.sparkContext.broadcast(marks(phrases.select("phrase"), marks_for(phrases.count())))


def _described(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """``found(phrase, head, tail, a)`` with its words and the counts of its first and last 1, 2, ... words."""
    heads = shorter.select(F.col("phrase").alias("head"), "lang", "text", "firsts")
    tails = shorter.select(F.col("phrase").alias("tail"), "last", "lasts")
    own = F.array("a")
    return found.join(heads, "head").join(tails, "tail").select(
        "phrase", "head", "tail", "a", "lang", F.concat_ws(" ", "text", "last").alias("text"), "last",
        F.concat("firsts", own).alias("firsts"), F.concat("lasts", own).alias("lasts"))


def _lowest_cut(words: int) -> Column:
    """The cut with the lowest score, as a struct of score, place, and the counts of both sides.

    Products of two counts and 1000 pass 64 bits, so they are 38-digit decimals.
    """
    wide = lambda c: c.cast("decimal(19,0)")
    cuts = []
    for k in range(1, words):
        left, right = F.col("firsts")[k - 1], F.col("lasts")[words - k - 1]
        score = F.call_function("div", wide(1000 * F.col("a")) * wide(F.col("n")), wide(left) * wide(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered: int = 100,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    Texts end pieces at ``.,;:!?`` and line ends, and phrases lie within a piece. ``a`` counts a
    phrase's occurrences, overlapping ones included, and must reach ``least``. ``n`` counts all
    words of the language. A cut into two parts that occur ``l`` and ``r`` times scores
    ``floor(1000 * a * n / (l * r))``, and a phrase has the score of its lowest cut, the first
    of equals. A phrase is left out if a longer one that contains it occurs at least ``covered``
    percent as often. Equal scores are ranked by falling ``a``, then by the phrase's bytes.

    The occurrences of frequent words are written once, in text order. Each level joins
    occurrences at neighbouring places of a piece, counts the phrases that this forms by their
    hashes alone, looks up the words of the frequent ones, and writes the occurrences of the frequent ones for the next level. The frequent phrases reach
    the tasks as a bitmap of at most 64 MB. It may let others pass, which costs time only, as every level counts
    anew. So occurrences never move between tasks; partial counts do.

    A null text is empty, and a null language is ``und``. Repeated rows count. Without texts
    there are no rows. Words and phrases are told apart by 64-bit hashes.
    """
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    words = stored(
        rows.mapInArrow(_count_words, "phrase long, lang string, text string, a long")
        .groupBy("phrase").agg(F.sum("a").alias("a"), F.first("lang").alias("lang"), F.first("text").alias("text")), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    level = words.where(F.col("a") >= least).select(
        "phrase", "a", "lang", "text", F.col("text").alias("last"), F.array("a").alias("firsts"), F.array("a").alias("lasts"))
    bits = _bits(level)
    occurrences = stored(rows.mapInArrow(_occurrences(bits), OCCURRENCES), "occurrences-1")
    levels = []
    for k in range(2, longest + 1):
        found = stored(occurrences.mapInArrow(_count_phrases, "phrase long, a long, part long").groupBy("phrase").agg(
            F.sum("a").alias("a"), F.min("part").alias("part")).where(F.col("a") >= least), f"frequent-{k}")
        bits, told = _bits(found), _bits(found.select(F.col("phrase").bitwiseXOR(F.col("part")).alias("phrase")))
        parts = occurrences.mapInArrow(_parts(bits, told), "phrase long, head long, tail long").groupBy("phrase").agg(
            F.first("head").alias("head"), F.first("tail").alias("tail"))
        level = stored(_described(found.drop("part").join(parts, "phrase"), level), f"phrases-{k}")
        levels.append(level)
        if k < longest:
            occurrences = stored(occurrences.mapInArrow(_extend(bits), OCCURRENCES), f"occurrences-{k}")

    # Whatever contains a phrase and is as frequent has a part one word longer than it that is, too.
    longer = reduce(DataFrame.union, [x.select(c, "a") for x in levels for c in ("head", "tail")])
    longer = longer.groupBy(F.col("head").alias("phrase")).agg(F.max("a").alias("within"))
    scored = reduce(DataFrame.union, [
        x.join(totals, "lang").select("phrase", "lang", "text", "a", "n", _lowest_cut(k).alias("cut")) for k, x in enumerate(levels, 2)])
    kept = scored.join(longer, "phrase", "left").where(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))
    order = (F.col("cut.score").desc(), F.col("a").desc(), "text")
    part = F.pmod("phrase", F.lit(PARTS))
    best = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
