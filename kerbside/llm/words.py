"""Words of Arrow text columns as NumPy arrays: positions and 64-bit hashes, with no Python
object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Texts are handled in pieces of about this many bytes, or one text where that is longer.
PIECE = 1 << 21
#: Words of more bytes than this are hashed one by one.
LONG = 48



def byte_set(chars: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of ``chars``."""
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


SPACE = byte_set(b" \t\n\v\f\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_CODE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


class Words(NamedTuple):
    """Words of some texts, in order. ``first[i]`` is the index of text ``i``'s first word, and
    ``first[i + 1]`` that after its last."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        length = self.ends - self.starts
        short = np.minimum(length, LONG + 1).astype(np.uint8)
        order = np.argsort(LONG + 1 - short, kind="stable")
        more = len(order) - np.cumsum(np.bincount(short, minlength=LONG + 2))
        starts, h = self.starts[order], np.full(len(order), 0x2545F4914F6CDD1D, U64)
        for at in range(LONG):
            n = more[at]
            if not n:
                break
            h[:n] = (h[:n] ^ _CODE[self.data[starts[:n] + at]]) * U64(0x9FB21C651E98DF25)
            h[:n] ^= h[:n] >> U64(32)
        out = np.empty_like(h)
        out[order] = h
        for i in order[: more[LONG]]:
            out[i] = int.from_bytes(hashlib.blake2b(self.data[self.starts[i]: self.ends[i]].tobytes(), digest_size=8).digest(), "little")
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts end to end, and where each starts; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]: at[-1]]
    return data, at - at[0]


def find_words(texts: pa.Array, lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes that are not in ``between``, with A-Z in lower case if ``lower``."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=solid[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return Words(data, starts, ends, np.searchsorted(starts, at))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of about ``size`` bytes of text each."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size)))
            yield batch.slice(at, end - at)
            at = end


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` words in a row, and where each text's begin (one more at the end).

    A text of fewer words has its whole sequence as one; a text without words has none.
    """
    h, first = words.hashes(), words.first
    count = np.diff(first)
    made = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(count)), made)
    start = first[:-1][text] + np.arange(at[-1]) - at[:-1][text]
    length = np.minimum(count, n)[text]
    out = mix(h[start] + length.astype(U64)) if len(start) else np.empty(0, U64)
    for k in range(1, n):
        more = length > k
        if more.all():
            out = mix(out + h[start + k])
        else:
            out[more] = mix(out[more] + h[start[more] + k])
    return out, at


class Numbered:
    """Hashes numbered as they come, in sorted arrays that take 12 bytes each."""

    def __init__(self):
        self.hashes, self.numbers = np.empty(0, U64), np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        if not len(self):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], np.int32(-1))

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Number new hashes from ``first`` on."""
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        numbers = np.concatenate([self.numbers, np.arange(first, first + len(hashes) - len(self), dtype=np.int32)])
        self.hashes, self.numbers = hashes[order], numbers[order]
