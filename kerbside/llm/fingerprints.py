"""Fingerprints of texts by consistent weighted sampling of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.words import U64, find_words, mix

#: Samples in a fingerprint; each takes four hexadecimal digits.
SAMPLES = 96
#: Bytes of text handled at once. Larger pieces repeat more words, whose random numbers are shared.
PIECE = 1 << 23


def _uniform(bits: np.ndarray) -> np.ndarray:
    """32-bit numbers as fractions above 0 and below 1."""
    return (bits.astype(np.float64) + 0.5) * 2.0**-32


def signatures(texts: list[pa.Array], samples: int) -> list[np.ndarray]:
    """For each array of texts, a row of ``samples`` 16-bit samples a text.

    A word that occurs s times has weight s. For each sample, every word draws r and c from a
    gamma distribution with shape 2 and b from a uniform one, all fixed by the word's hash. Its
    weight is rounded down to y = exp(r (t - b)) with a whole t, and the word with the smallest
    c / (y exp(r)) is taken. Two texts take the same word and t as often as their generalised
    Jaccard similarity says.
    """
    counted = []
    for array in texts:
        found = find_words(array)
        counted.append((found.hashes(), found.first))
    terms, inverse = np.unique(np.concatenate([h for h, _ in counted]), return_inverse=True)
    sides, at = [], 0
    for h, first in counted:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        pair = np.sort(text * (len(terms) + 1) + inverse[at: at + len(h)])
        at += len(h)
        start = np.flatnonzero(np.diff(pair, prepend=-1))
        times = np.diff(np.append(start, len(pair)))
        text, term = np.divmod(pair[start], len(terms) + 1)
        often = np.flatnonzero(times > 1)
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        out = np.zeros((len(first) - 1, samples), np.uint16)
        sides.append((term, often, term[often], np.log(times[often]), begin, text[begin], out))
    low = U64(0xFFFFFFFF)
    for k in range(samples):
        one, two = mix(terms + U64((2 * k + 1) * 0x9E3779B97F4A7C15 % 2**64)), mix(terms ^ U64((2 * k + 2) * 0xD1B54A32D192ED03 % 2**64))
        r = -np.log(_uniform(one >> U64(32)) * _uniform(one & low))
        c = np.log(-np.log(_uniform(two >> U64(32)) * _uniform(two & low)))
        b = _uniform(mix(one ^ two) >> U64(32))
        single = c - r * (1 - b)
        for term, often, of, weight, begin, text, out in sides:
            if len(begin):
                value = single[term]
                value[often] = c[of] - r[of] * (np.floor(weight / r[of] + b[of]) - b[of] + 1)
                out[text, k] = mix(np.minimum.reduceat(value, begin).view(U64)) >> U64(48)
    return [side[-1] for side in sides]


def fingerprints(documents: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``documents`` with each text column named in ``columns`` replaced by its fingerprint.

    :param columns: the name of each text column, and that of its fingerprint.

    Fingerprints are hexadecimal text for :func:`likeness`. Words are parted by ASCII white
    space, with A-Z in lower case. Equal texts have equal fingerprints; null texts and texts
    without words share one of zeros. Rows keep their order within each partition.
    """
    others = [f for f in documents.schema if f.name not in columns]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, next(iter(columns)), PIECE // len(columns)):
            made = signatures([batch[c] for c in columns], samples)
            text = [pa.array([row.tobytes().hex() for row in m.byteswap()], pa.string()) for m in made]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *text], [*(f.name for f in others), *columns.values()])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{c}` string" for c in columns.values()]
    return documents.mapInArrow(sample, ", ".join(schema))


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of equal samples, an estimate of the texts' generalised Jaccard similarity."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    same = F.zip_with(*[F.regexp_extract_all(c, F.lit("(....)"), F.lit(1)) for c in (one, other)], lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(same)
