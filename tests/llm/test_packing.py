"""Packed documents against encoding each text at once, and against the fewest sequences possible."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm.packing import SpacedWordIds, best_fit, pack, pack_documents
from kerbside.llm.queries import tokenizer_file

FILE = tokenizer_file("byte_bpe_50k.json")
PLAIN, WORDS = Tokenizer.from_file(FILE), SpacedWordIds(FILE, 0)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.one_of(
    st.text(max_size=30), st.text("aB.,'s \n\t\x0b\x1c\x1f\x85\xa0 ᠎    　’é#1", max_size=40),
    st.just("it's  a <|endoftext|> x\n\n  y ")), max_size=5))
def test_words_give_the_ids_of_the_whole_text(texts):
    ids, counts = WORDS.encode(pa.array(texts, pa.string()))
    expected = [PLAIN.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_documents_come_back_from_their_sequences(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "cat", "sat.", "naïve", "\n"]) for _ in range(rng.randint(0, 50))) for _ in range(300)]
    texts += [None, "", "word " * 1000, "x" * 3000, "same text"] + ["same text"] * 20
    df = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], "doc_id long, text string, length int, key string").repartition(5)
    rows = pack_documents(df, FILE, 0, 64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        documents[r.doc_id].append(r)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at and r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            at += r.length
        assert at <= 64
    total = 0
    for i, text in enumerate(texts):
        parts = sorted(documents[i], key=lambda r: r.piece)
        ids = [x for r in parts for x in r.ids]
        assert ids == PLAIN.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.piece for r in parts] == list(range(-(-len(ids) // 64)))
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert all(r.length == 64 for r in parts[1:])
        total += len(ids)
    alone = best_fit(np.sort([r.length for r in rows])[::-1], 64)[0].max() + 1
    assert -(-total // 64) <= len(sequences) <= alone + 2
    assert pack_documents(df.where("false"), FILE, 0).collect() == []


def test_rounds_lose_hardly_any_sequence(spark):
    sized = spark.range(40_000).select(F.col("id").alias("key"), (1 + F.abs(F.hash("id")) % 333 * (F.abs(F.xxhash64("id")) % 3)).alias("length"))
    lengths = np.sort([r.length for r in sized.collect()])[::-1]
    packed = pack(sized.repartition(7), 1000).toPandas()
    assert sorted(packed.key) == list(range(40_000))
    fewest = -(-int(lengths.sum()) // 1000)
    assert packed.sequence_id.nunique() <= max(fewest, best_fit(lengths, 1000)[0].max() + 1) + 3


def test_best_fit_takes_the_smallest_gap():
    sequence, offset = best_fit(np.array([9, 7, 6, 3, 2, 1, 1]), 10)
    assert sequence.tolist() == [0, 1, 2, 1, 2, 0, 2]
    assert offset.tolist() == [0, 0, 0, 7, 6, 9, 8]
