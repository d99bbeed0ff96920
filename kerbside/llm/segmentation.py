"""The best segmentations of texts into SentencePiece pieces, and texts from pieces."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from kerbside.llm.words import U64, Numbered, Words, mix, pieces, text_bytes

SPACE = "▁"
#: Bytes of text handled at once, and chunks of text whose pieces a worker remembers.
PIECE = 1 << 21
REMEMBERED = 500_000
#: Chunks longer than this are segmented one by one.
LONG = 40


class Lattice:
    """The pieces of a model with their scores, as log probabilities.

    A unigram model has such scores. Those of a byte-pair model are merge ranks, which are
    turned into probabilities by Zipf's law. Characters outside the vocabulary become byte pieces.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = range(model.vocab_size())
        plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names, scores = [model.id_to_piece(i) for i in plain], np.array([model.get_score(i) for i in plain])
        if any(SPACE in n.lstrip(SPACE) for n in names):
            raise ValueError("pieces that hold a space after other text are not supported")
        ranks = scores.min() < -1000
        total = math.log(sum(1 / k for k in range(1, len(plain) + 1)))
        # Ids rise with the merge rank; some models give runs of spaces a rank of their own.
        scores = np.array([-math.log(k + 1) - total for k in range(len(plain))]) if ranks else scores
        # Whole multiples of a small power of two add up without rounding, so equally good ways have equal scores.
        scores = np.round(scores * (1 << 20)) / (1 << 20)
        self.ids = dict(zip(names, zip(plain, scores.tolist())))
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        self.unknown, self.worst, self.most = model.unk_id(), float(scores.min()) - 10, max(map(len, names))
        self.text = {i: n.replace(SPACE, " ").encode() for n, i in zip(names, plain)} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.texts = pa.array([self.text.get(i, b"\xef\xbf\xbd") for i in size], pa.large_binary())
        codes = np.array([self._hash(n) for n in names], U64)
        order = np.argsort(codes)
        self.codes, self.code_ids, self.code_scores = codes[order], np.array(plain)[order], scores[order]

    @staticmethod
    def _hash(name: str) -> int:
        h = np.zeros(1, U64)
        for c in name:
            h = mix(h + U64(ord(" " if c == SPACE else c)))
        return int(h[0])

    def arcs(self, text: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """``(start, ids, score)`` of every piece that ends at ``end``."""
        for start in range(max(0, end - self.most), end):
            # A space is the model's own sign for it, and that sign itself is an unknown character.
            part = text[start:end]
            if SPACE not in part and (found := self.ids.get(part.replace(" ", SPACE))):
                yield start, (found[0],), found[1]
            elif end - start == 1:
                data = part.encode()
                yield start, tuple(self.bytes.get(b, self.unknown) for b in data), self.worst * len(data)

    def best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations with their scores, best first.

        The forward pass finds the best score up to every position. The search then runs
        backward from the end. Adding that score to what it has gone through gives the exact
        value of the best way to finish, so complete segmentations leave the queue in order.
        Each way in the queue leads to a segmentation of its own, so the queue needs no more
        ways than segmentations are still wanted. Of equally good ways the shortest rest goes first.
        """
        reach = [0.0]
        for end in range(1, len(text) + 1):
            reach.append(max(reach[start] + score for start, _, score in self.arcs(text, end)))
        number = count()
        queue, found = [(-reach[-1], len(text), next(number), 0.0, None)], []
        while queue and len(found) < n:
            _, at, _, score, way = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while way:
                    ids.extend(way[0])
                    way = way[1]
                found.append((score, tuple(ids)))
                continue
            for start, piece, more in self.arcs(text, at):
                heapq.heappush(queue, (-(reach[start] + more + score), start, next(number), score + more, (piece, way)))
            queue = heapq.nsmallest(n - len(found), queue)
        return found

    def two_best(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For many short texts at once: the pieces of the best segmentation, and what the second costs."""
        ids, loss = [np.empty(0, np.int64)] * len(texts), np.zeros(len(texts))
        length = np.array([len(t) for t in texts])
        for size in np.unique(length):
            own = np.flatnonzero(length == size)
            if size > LONG:
                for i in own:
                    top = self.best(texts[i], 2)
                    ids[i], loss[i] = np.array(top[0][1]), top[0][0] - top[1][0] if len(top) > 1 else np.inf
                continue
            chars = np.frombuffer("".join(texts[i] for i in own).encode("utf-32-le"), np.uint32).reshape(len(own), size).astype(U64)
            first, second = np.full((2, size + 1, len(own)), -np.inf)
            first[0], back, piece = 0, np.zeros((size + 1, len(own)), np.int64), np.zeros((size + 1, len(own)), np.int64)
            for start in range(size):
                h = np.zeros(len(own), U64)
                for end in range(start + 1, min(size, start + self.most) + 1):
                    h = mix(h + chars[:, end - 1])
                    at = np.minimum(np.searchsorted(self.codes, h), len(self.codes) - 1)
                    known = self.codes[at] == h
                    score = np.where(known, self.code_scores[at], -np.inf)
                    name = self.code_ids[at]
                    if end == start + 1:
                        c = chars[:, start]
                        wide = 1 + (c > 0x7F).astype(int) + (c > 0x7FF) + (c > 0xFFFF)
                        score, name = np.where(known, score, self.worst * wide), np.where(known, name, -1)
                    new = first[start] + score
                    better = new > first[end]
                    second[end] = np.maximum(np.where(better, first[end], np.maximum(second[end], new)), second[start] + score)
                    first[end][better], back[end][better], piece[end][better] = new[better], start, name[better]
            loss[own] = first[size] - second[size]
            for k, i in enumerate(own):
                at, made = int(size), []
                while at:
                    start = int(back[at, k])
                    if piece[at, k] >= 0:
                        made.append(int(piece[at, k]))
                    else:
                        made.extend(self.bytes.get(b, self.unknown) for b in reversed(texts[i][start:at].encode()))
                    at = start
                ids[i] = np.array(made[::-1])
        return ids, loss

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts before it."""
        return b"".join(self.text.get(i, b"\xef\xbf\xbd") for i in ids).decode("utf-8", "replace").removeprefix(" ")

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of many texts from their pieces, with the space that encoding puts before them."""
        parts = self.texts.take(ids.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) if len(parts) else np.zeros(1, np.int64)
        at = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), parts.buffers()[2]])


def spaced(texts: pa.Array) -> pa.Array:
    """Each text with a space before it; null and empty texts stay empty."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


def chunks(texts: pa.Array) -> Words:
    """Each text with a space before it, cut where no piece can cross: before spaces, and around other white space."""
    data, at = text_bytes(spaced(texts))
    space, other = data == 0x20, (data >= 0x09) & (data <= 0x0D)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | other[1:] | other[:-1]
    cut[at] = True
    starts = np.flatnonzero(cut[:-1])
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, at))


class Segmenter:
    """Segments texts chunk by chunk; the pieces of each chunk are found once."""

    def __init__(self, path: str):
        self.lattice = Lattice(path)
        self.clear()

    def clear(self) -> None:
        self.slots = Numbered()
        self.ids, self.starts, self.loss = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0)
        self.ways: dict[tuple[int, int], list] = {}

    def segment(self, texts: pa.Array, n: int) -> tuple[pa.Array, list[list[dict]]]:
        """The best ids of each text, and the next ``n - 1`` segmentations as changes to them."""
        found = chunks(texts)
        hashes, first, inverse = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.slots) + len(hashes) > REMEMBERED:
            self.clear()
        chunk = lambda w: found.data[found.starts[w]: found.ends[w]].tobytes().decode("utf-8")
        new = np.flatnonzero(self.slots.find(hashes) < 0)
        if len(new):
            self.slots.add(hashes[new], len(self.loss))
            ids, loss = self.lattice.two_best([chunk(w) for w in first[new]])
            self.ids, self.loss = np.concatenate([self.ids, *ids]), np.append(self.loss, loss)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids]))
        slots = self.slots.find(hashes)[inverse]
        length = self.starts[slots + 1] - self.starts[slots]
        place = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(place[-1]) + np.repeat(self.starts[slots] - place[:-1], length)]
        at = place[found.first]
        others = [self._others(slots[a:b], place[a:b] - place[a] if b > a else (), n, lambda i, a=a: chunk(a + i)) for a, b in zip(found.first[:-1], found.first[1:])]
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())), others

    def _others(self, slots: np.ndarray, place: np.ndarray, n: int, chunk: Callable[[int], str]) -> list[dict]:
        """Only the chunks with the cheapest second ways can differ in the best ``n`` of the whole text."""
        cost, ways = self.loss[slots], [(0.0, ())]
        few = np.argpartition(cost, n - 2)[: n - 1] if len(cost) >= n > 1 else np.arange(len(cost)) if n > 1 else ()
        for i in sorted(few):
            slot = int(slots[i])
            if (slot, n) not in self.ways:
                # Of equally good ways, the one that the text has already counts as the first.
                top, own = self.lattice.best(chunk(i), n), tuple(self.ids[self.starts[slot]: self.starts[slot + 1]].tolist())
                self.ways[slot, n] = [(0.0, own), *[(top[0][0] - score, ids) for score, ids in top if ids != own][: n - 1]]
            top, old = self.ways[slot, n], int(self.starts[slot + 1] - self.starts[slot])
            change = lambda ids: ({"start": int(place[i]), "length": old, "pieces": list(ids)},)
            ways = heapq.nsmallest(n, ((loss + more, done + (change(ids) if k else ())) for loss, done in ways
                                       for k, (more, ids) in enumerate(top)), key=lambda w: w[0])
        return [{"loss": loss, "changes": list(changes)} for loss, changes in ways if changes][: n - 1]


@cache
def _segmenter(path: str) -> Segmenter:
    return Segmenter(path)


CHANGES = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([
    ("start", pa.int32()), ("length", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))


def segment_documents(documents: DataFrame, model: str, n: int = 4, text: str = "text", restored: str | None = None) -> DataFrame:
    """``documents`` with the text replaced by ``pieces``, its best segmentation, and ``others``.

    :param model: path of a SentencePiece model that every executor can read.
    :param n: segmentations wanted. ``others`` lists the next ``n - 1``, or as many as there
        are: how much less likely each is, as a difference of log probabilities, and the runs of
        ``pieces`` it replaces. :func:`apply_changes` gives the pieces themselves.
    :param restored: name of a column to add, which says whether the text made from ``pieces``
        equals the original. A null text counts as empty.

    No piece crosses from text into a space, so each text falls into chunks with ways of their
    own. The best of the text are put together from the best of its chunks, which loses none.
    Of equally likely ways any may come first. Null and empty texts have no pieces.
    """
    others = [f for f in documents.schema if f.name not in (text, "pieces", "others", restored)]

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE):
            best, more = _segmenter(model).segment(batch[text], n)
            made = {f.name: batch[f.name] for f in others} | {"pieces": best, "others": pa.array(more, CHANGES)}
            if restored:
                made[restored] = pc.equal(_segmenter(model).lattice.decode_all(best), spaced(batch[text]).cast(pa.large_binary()))
            yield pa.RecordBatch.from_arrays(list(made.values()), list(made))

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return documents.mapInArrow(
        segment, f"{schema}pieces array<int>, others array<struct<loss:double,changes:array<struct<start:int,length:int,pieces:array<int>>>>>"
        + (f", `{restored}` boolean" if restored else ""))


def apply_changes(pieces: list[int], changes: list) -> list[int]:
    """The pieces with some runs replaced."""
    for change in sorted(changes, key=lambda c: -c["start"]):
        pieces = pieces[: change["start"]] + list(change["pieces"]) + pieces[change["start"] + change["length"]:]
    return pieces


def decode_documents(segmented: DataFrame, model: str) -> DataFrame:
    """The rows of :func:`segment_documents` with ``text``, made from ``pieces``, in place of both results."""
    others = [f for f in segmented.schema if f.name not in ("text", "pieces", "others")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _segmenter(model).lattice.decode_all(batch["pieces"]).to_pylist()
            texts = [t.decode("utf-8", "replace").removeprefix(" ") for t in found]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), pa.array(texts, pa.string())], [*(f.name for f in others), "text"])

    return segmented.mapInArrow(decode, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "text string")
