"""A document classifier: naive Bayes weights on character n-grams under a linear support vector model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import find_words, pieces, text_bytes

#: Bytes in an n-gram, and how many different features they are hashed to.
NGRAM = 3
FEATURES = 1 << 18
#: Texts whose features have a norm well below this count as short.
SHORT = 10.0
#: More features say that a text repeats a word at once so many times.
REPEATS = (2, 8, 32)
WIDTH = FEATURES + len(REPEATS)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text: which byte n-grams occur, with A-Z in lower case, and
    which of :data:`REPEATS` the number of words equal to the one before reaches."""
    data, at = text_bytes(texts)
    codes = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    hashed = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint32)
    for k in range(NGRAM):
        hashed = (hashed ^ codes[k: k + len(hashed)]) * np.uint32(0x9E3779B1)
    hashed = (hashed >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int32)
    words = find_words(texts)
    h = words.hashes()
    same = np.concatenate([[0, 0], np.cumsum(h[1:] == h[:-1])])
    start, end = words.first[:-1], words.first[1:]
    repeated = np.where(end > start, same[end] - same[np.minimum(start + 1, len(same) - 1)], 0)
    for a, b, n in zip(at[:-1], at[1:], repeated):
        found = np.unique(hashed[a: max(a, b - NGRAM + 1)])
        yield found if n < REPEATS[0] else np.append(found, [FEATURES + i for i, r in enumerate(REPEATS) if n >= r]).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of how much likelier it is in class 1 than in class 0, smoothed by one."""
    count = lambda chosen: 1 + np.bincount(np.concatenate([np.empty(0, np.int32), *chosen]), minlength=WIDTH)
    p, q = (count([r for r, g in zip(rows, good) if g == side]).astype(float) for side in (True, False))
    return np.log(p / p.sum()) - np.log(q / q.sum())


def _length(values: np.ndarray) -> float:
    """What a row's values are divided by; a short text keeps small values, and so an open verdict."""
    return float(np.sqrt(values @ values + SHORT**2))


def hinge_weights(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, epochs: int, seed: int) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent.

    A row's features have the values of ``scale``, brought to a norm of nearly 1. Both classes weigh alike.
    """
    w, rng = np.zeros(WIDTH + 1), np.random.default_rng(seed)
    values = [scale[r] / _length(scale[r]) for r in rows]
    rows = [np.append(r, WIDTH) for r in rows]
    values = [np.append(v, 1.0) for v in values]
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    dual = np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            r, v = rows[i], values[i]
            new = min(max(dual[i] - (sign[i] * (w[r] @ v) - 1) / (v @ v), 0.0), most[i])
            if new != dual[i]:
                w[r] += (new - dual[i]) * sign[i] * v
                dual[i] = new
    return w


def margins(rows: Iterator[np.ndarray], scale: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Distance of each row from the model's boundary; a row without features has the model's offset."""
    return np.array([(w[r] @ scale[r]) / _length(scale[r]) + w[WIDTH] for r in rows], float)


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, ab = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * ab
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        ab = ab - np.linalg.solve(bend, slope)
    return float(max(ab[0], 1e-3)), float(ab[1])


def fit(texts: pa.Array, good: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float, float]:
    """The model's scales, weights, slope and offset. A fifth of the rows only calibrates."""
    rows = list(features(texts))
    if good.all() or not good.any():
        share = np.log((good.sum() + 1) / ((~good).sum() + 1))
        return np.zeros(WIDTH), np.zeros(WIDTH + 1), 1.0, float(share)
    aside = np.arange(len(rows)) % 5 == 0
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
        aside = np.ones(len(rows), bool)
    train = np.flatnonzero(~aside) if not aside.all() else np.arange(len(rows))
    scale = log_count_ratios([rows[i] for i in train], good[train])
    w = hinge_weights([rows[i] for i in train], good[train], scale, cost, epochs, seed)
    return scale, w, *calibrate(margins((rows[i] for i in np.flatnonzero(aside)), scale, w), good[aside])


def score_documents(documents: DataFrame, labels: DataFrame, sample: int = 6000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of ``documents`` with ``score``, from 0 to 1: how likely the text has label 1.

    :param labels: ``(doc_id, label)``. Null labels are left out; for an id with several, the
        more frequent one counts, or 1 if they are as many.
    :param sample: most labelled documents that the model is fitted on, chosen by a hash of
        their id. They meet in one task. All documents are scored.

    Only texts are inputs of a score. A null text counts as empty and gets the score of a text
    without features. With labels of one class only, all scores are alike, and with none 0.5.
    Equal texts have equal scores. A ``score`` column in the input is replaced.
    """
    labels = labels.select(labels[0].alias("doc_id"), labels[1].cast("double").alias("label")).dropna()
    chosen = labels.groupBy("doc_id").agg((F.avg("label") >= 0.5).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    # The sample's size is fixed, so it can go to every task.
    known = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if len(b)]:
            table = pa.Table.from_batches(held).combine_chunks()
            scale, w, slope, offset = fit(table["text"].chunk(0), table["good"].to_numpy())
            yield pa.RecordBatch.from_pydict({"scale": [scale.tobytes()], "weights": [w.tobytes()], "slope": [slope], "offset": [offset]})

    found = known.mapInArrow(learn, "scale binary, weights binary, slope double, offset double").first()
    scale, w = (np.frombuffer(found[i], float) for i in (0, 1)) if found else (np.zeros(WIDTH), np.zeros(WIDTH + 1))
    slope, offset = (found.slope, found.offset) if found else (1.0, 0.0)
    model = documents.sparkSession.sparkContext.broadcast((scale, w))
    names = [c for c in documents.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            margin = margins(features(batch[text]), *model.value)
            yield batch.select(names).append_column("score", pa.array(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "score")
    return documents.mapInArrow(score, f"{schema}, score double")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from fitting: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
