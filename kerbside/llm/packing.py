"""Documents packed into as few token sequences of one length as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import stored
from kerbside.llm.token_files import WordIds
from kerbside.llm.words import SPACE, Words, byte_set, pieces, text_bytes

#: Pieces that a task packs at once, at most, and sequences that it gives back for the next round.
PIECES = 1_000_000
GIVEN_BACK = 8

#: The last byte but one of white space outside ASCII, and ASCII controls that some take for white space.
_WIDE_SPACE = byte_set(b"\xc2\x9a\x80\x81\xa0")
_CONTROL = byte_set(b"\x1c\x1d\x1e\x1f")
_MARKS, _PLAIN = byte_set(b".,;:!?)"), byte_set(b"".join(bytes([c]) for c in range(128) if chr(c).isalnum()))


class SpacedWordIds(WordIds):
    """Token ids of words with the white space before them, each encoded once.

    For a byte-level tokenizer that starts a new part wherever white space follows other text
    or punctuation follows a letter, the ids of a text are those of these words and marks, one
    after another.
    """

    remembered = 2_000_000

    def split(self, texts: pa.Array) -> Words:
        data, at = text_bytes(texts)
        space, high = SPACE[data], data >= 0x80
        before = np.ones(len(data), bool)  # whether the character before may be white space
        before[1:] = space[:-1] | _CONTROL[data[:-1]]
        before[2:] |= high[1:-1] & _WIDE_SPACE[data[:-2]]
        start = space & ~before
        start[1:] |= _MARKS[data[1:]] & _PLAIN[data[:-1]]
        start[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(start)
        return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, at))

    def learn(self, words: list[str]) -> None:
        """Append the ids of the words. Most follow each other as they would in a text, so they are encoded together."""
        parts: list[list[str]] = []
        for word in words:
            if not parts or len(parts[-1]) == 500 or not word[0].isspace() or parts[-1][-1][-1].isspace():
                parts.append([])
            parts[-1].append(word)
        ids, counts = [self.ids], []
        for part, coded in zip(parts, self.tokenizer.encode_batch(["".join(p) for p in parts], add_special_tokens=False)):
            ends = np.cumsum([len(w) for w in part])
            starts = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded))
            counts.append(np.bincount(np.minimum(np.searchsorted(ends, starts, "right"), len(part) - 1), minlength=len(part)))
            ids.append(np.array(coded.ids, np.int32))
        self.ids = np.concatenate(ids)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts)))


@cache
def _word_ids(path: str, end: int) -> SpacedWordIds:
    return SpacedWordIds(path, end)


def token_pieces(documents: DataFrame, tokenizer: str, end: int, length: int = 2048) -> DataFrame:
    """``(doc_id, piece, start, length, ids, ids_crc32)``: the token ids of ``documents(doc_id, text)``.

    :param tokenizer: file of a byte-level tokenizer, as :class:`SpacedWordIds` takes it.
    :param end: id that is appended to every document.
    :param length: documents with more ids are cut into pieces of so many; the first takes the rest.

    ``start`` counts the document's ids before the piece. The checksum is that of the ids as
    little-endian unsigned 32-bit numbers. A null text is empty, and its only id is ``end``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer, end)
        for batch in pieces(batches):
            ids, size = words.encode(batch["text"])
            count = -(-size // length)
            row = np.repeat(np.arange(len(batch)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            stop = size[row] - (count[row] - 1 - piece) * length
            start = np.maximum(0, stop - length)
            at = np.append(0, np.cumsum(stop - start))
            plain = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array([zlib.crc32(plain[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each length, given in falling order.

    Each goes to the smallest gap that holds it, or else begins a new sequence. Bit ``g`` of
    ``sizes`` says whether a gap of size ``g`` is left.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = count = 0
    for i, n in enumerate(lengths.tolist()):
        if fitting := sizes >> n:
            gap = n + (fitting & -fitting).bit_length() - 1
            at = gaps[gap].pop()
            if not gaps[gap]:
                sizes ^= 1 << gap
        else:
            gap, at, count = capacity, count, count + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap := gap - n:
            gaps[gap].append(at)
            sizes |= 1 << gap
    return sequence, offset


def _sweep(capacity: int, number: int, last: bool):
    """Pack a task's pieces; the emptiest sequences are given back unless this is the last round."""
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["key"].to_numpy(), b["length"].to_numpy()) for b in batches] or [(np.empty(0, np.int64),) * 2]
        keys, lengths = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((keys, -lengths))
        keys, lengths = keys[order], lengths[order]
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, lengths)
        back = np.zeros(len(filled), bool)
        if not last:
            back[np.argsort(filled, kind="stable")[:GIVEN_BACK]] = True
        first = (number << 56) + (TaskContext.get().partitionId() << 32)
        for batch in pa.table({
                "key": keys, "length": lengths, "sequence_id": first + sequence, "offset": offset, "back": back[sequence]}).to_batches(100_000):
            yield batch

    return sweep


def pack(sized: DataFrame, capacity: int) -> DataFrame:
    """``(key, sequence_id, offset)`` for ``sized(key, length)``: pieces packed without gaps between them.

    Lengths run from 1 to ``capacity``, and keys are unique numbers. Rounds go on until one
    task holds all that is left. In each, the pieces are range-sorted by length and dealt out by
    rank, so every task gets the same mix of lengths, and no two tasks contend for a gap.
    Each task sweeps its pieces from the longest on and puts each into the smallest gap that holds it.
    It then gives its emptiest sequences back, and an eighth as many tasks pack their pieces anew. So a
    round after the first handles a bounded number of sequences per task, and the result has hardly
    more sequences than if one task had packed everything.
    """
    waiting, placed, number = sized.select("key", F.col("length").cast("long").alias("length")), [], 0
    tasks = max(int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sized.count() // PIECES))
    while True:
        order = (F.col("length").desc(), F.xxhash64("key"))
        ranked = waiting.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id())
        dealt = ranked.repartitionById(tasks, F.pmod("rank", F.lit(tasks)).cast("int")).select("key", "length")
        packed = stored(dealt.mapInArrow(
            _sweep(capacity, number, tasks == 1), "key long, length long, sequence_id long, offset long, back boolean"), "packed")
        placed.append(packed.where("not back").select("key", "sequence_id", "offset"))
        if tasks == 1:
            return reduce(DataFrame.union, placed)
        waiting, tasks, number = packed.where("back").select("key", "length"), -(-tasks // 8), number + 1


def pack_documents(documents: DataFrame, tokenizer: str, end: int, length: int = 2048) -> DataFrame:
    """The pieces of :func:`token_pieces` with the ``sequence_id`` and ``offset`` at which each stands.

    A sequence holds at most ``length`` ids, and its pieces follow each other without gaps from
    0 on. Repeated documents are packed one by one, and extra columns are ignored. No documents give no rows.
    """
    found = stored(token_pieces(documents, tokenizer, end, length).withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    return found.join(pack(found, length), "key").drop("key")
