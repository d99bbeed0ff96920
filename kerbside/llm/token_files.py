"""Documents as token ids in Arrow files of equal-length sequences, open to random access."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm.tables import stored
from kerbside.llm.words import Numbered, Words, find_words, pieces

#: Bytes of text handled at once, sequences in a record batch, and words whose ids a worker remembers.
PIECE = 1 << 21
BATCH = 64
REMEMBERED = 500_000


class WordIds:
    """Token ids of words, each encoded once.

    For a tokenizer that never joins text across white space, the ids of a text are those of
    its words, one after another. Slot 0 holds the id that ends a document.
    """

    remembered = REMEMBERED

    def __init__(self, path: str, end: int):
        # Spark runs a task for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.clear()

    def clear(self) -> None:
        self.slots = Numbered()
        self.ids, self.starts = np.array([self.end], np.int32), np.array([0, 1], np.int64)

    def split(self, texts: pa.Array) -> Words:
        return find_words(texts, lower=False)

    def learn(self, words: list[str]) -> None:
        """Append the ids of the words; they are encoded side by side and told apart by offsets."""
        parts = [words[i: i + 500] for i in range(0, len(words), 500)]
        ids, counts = [self.ids], []
        for part, coded in zip(parts, self.tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
            ends = np.cumsum([len(w) + 1 for w in part])
            starts = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded))
            counts.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(part)))
            ids.append(np.array(coded.ids, np.int32))
        self.ids = np.concatenate(ids)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end, and how many each has."""
        words = self.split(texts)
        hashes, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.slots) + len(hashes) > self.remembered:
            self.clear()
        new = np.flatnonzero(self.slots.find(hashes) < 0)
        if len(new):
            self.slots.add(hashes[new], len(self.starts) - 1)
            self.learn([words.data[words.starts[w]: words.ends[w]].tobytes().decode("utf-8") for w in first[new]])
        slots = self.slots.find(hashes)[inverse]
        slots = np.insert(slots, words.first[1:], 0)
        length = self.starts[slots + 1] - self.starts[slots]
        done = np.cumsum(length)
        ids = self.ids[np.arange(done[-1] if len(done) else 0) + np.repeat(self.starts[slots] - done + length, length)]
        ends = words.first[1:] + np.arange(len(texts))
        return ids, np.diff(done[ends], prepend=0)


@cache
def _word_ids(path: str, end: int) -> WordIds:
    return WordIds(path, end)


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    """``ids`` and, as masks, which of them belong to a document and which end one; ``documents``
    names those that end in the sequence."""
    return pa.schema([("ids", pa.list_(id_type, length)), ("used", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(pa.int64()))])


def _sequences(schema: pa.Schema, length: int, ids: np.ndarray, used: np.ndarray, ends: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    at = np.concatenate([[0], np.cumsum(ends.reshape(-1, length).sum(axis=1))])
    fixed = [pa.FixedSizeListArray.from_arrays(pa.array(x, f.type.value_type), length) for x, f in zip((ids, used, ends), schema)]
    return pa.RecordBatch.from_arrays([*fixed, pa.ListArray.from_arrays(pa.array(at, pa.int32()), names)], schema=schema)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end: int, length: int = 2048, parts: int | None = None) -> DataFrame:
    """Write the ids of ``documents(doc_id, text)`` by rising ``doc_id``; return the list of files.

    :param path: folder that every executor can write to, as a path or a URI that Arrow knows.
    :param tokenizer: file of a tokenizer that never joins text across white space.
    :param end: id that is appended to every document.
    :param length: ids in a sequence. Documents follow each other without gaps; only a file's
        last sequence is filled up, with zeros that ``used`` leaves out.

    The result is ``(part, file, tokens)``. Reading the files by part gives all documents in
    order. Each attempt of a task writes a file of its own, and only listed files count, so lost
    executors and repeated tasks do no harm. A null text counts as empty; null ids come first.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer, end)
        small = words.tokenizer.get_vocab_size() <= 1 << 16
        schema = _schema(length, pa.uint16() if small else pa.uint32())
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        name, total = f"part-{part:06d}-{uuid.uuid4().hex}.arrow", 0
        ids, ends, names = np.empty(0, np.int32), np.empty(0, bool), []
        with store.open_output_stream(f"{folder}/{name}") as out, pa.ipc.new_file(out, schema) as file:
            def put(n: int, used: np.ndarray) -> None:
                nonlocal ids, ends, names
                for at in range(0, n, BATCH * length):
                    to = min(n, at + BATCH * length)
                    here = int(ends[at:to].sum())
                    file.write(_sequences(schema, length, ids[at:to], used[at:to], ends[at:to], pa.array(names[:here], pa.int64())))
                    names = names[here:]
                ids, ends = ids[n:], ends[n:]

            for batch in pieces(batches, size=PIECE):
                more, counts = words.encode(batch["text"])
                last = np.zeros(len(more), bool)
                last[np.cumsum(counts) - 1] = True
                ids, ends, names = np.append(ids, more), np.append(ends, last), names + batch["doc_id"].to_pylist()
                total += len(more)
                put(len(ids) // length * length, np.ones(len(ids), bool))
            if len(ids):
                fill = -len(ids) % length
                used = np.append(np.ones(len(ids), bool), np.zeros(fill, bool))
                ids, ends = np.append(ids, np.zeros(fill, np.int32)), np.append(ends, np.zeros(fill, bool))
                put(len(ids), used)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [total]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(write, "part long, file string, tokens long"), "token-files")


def read_tokens(files: DataFrame, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it. The checksum is that of the ids as
    little-endian unsigned 32-bit numbers. Local files are mapped, not read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for before, name in ((p, n) for b in batches for p, n in zip(b["before"].to_pylist(), b["file"].to_pylist())):
            source = f"{folder}/{name}"
            with (pa.memory_map(source) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(source)) as file:
                reader, at, start, crc = pa.ipc.open_file(file), before, before, 0
                for k in range(reader.num_record_batches):
                    batch = reader.get_batch(k)
                    ids, used, ends = (batch[c].flatten() for c in ("ids", "used", "ends"))
                    ids, begin, made = ids.to_numpy()[: used.true_count].astype("<u4"), 0, []
                    for stop in np.flatnonzero(ends.to_numpy(zero_copy_only=False)) + 1:
                        made.append((start, at + stop - start, zlib.crc32(ids[begin:stop], crc)))
                        start, begin, crc = at + int(stop), stop, 0
                    crc, at = zlib.crc32(ids[begin:], crc), at + len(ids)
                    made = list(zip(*made)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [batch["documents"].flatten(), *(pa.array(m, pa.int64()) for m in made)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, added up in order of the parts. Every task then knows where its files begin.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = files.select("file", before.alias("before"), F.row_number().over(Window.orderBy("part")).alias("place"))
    return placed.repartitionById(max(1, files.count()), "place").select("file", "before").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
