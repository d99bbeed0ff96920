"""Segmentation against listing every way through the lattice, and round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm.queries import document_pieces, tokenizer_file
from kerbside.llm.segmentation import Segmenter, apply_changes, decode_documents, segment_documents

FILE = tokenizer_file("piece_bpe_32k.model")
SEGMENTER = Segmenter(FILE)


def every_way(text):
    ways = [[(0.0, ())]]
    for end in range(1, len(text) + 1):
        ways.append([(s + more, ids + piece) for start, piece, more in SEGMENTER.lattice.arcs(text, end) for s, ids in ways[start]])
    return sorted(ways[-1], reverse=True) if text else []


@settings(deadline=None, max_examples=200)
@example(["eeeeee"])
@given(st.lists(st.text("ehrt \n▁é中", max_size=9), min_size=1, max_size=4))
def test_best_ways_match_listing_all(texts):
    best, others = SEGMENTER.segment(pa.array(texts), 4)
    for text, ids, more in zip(texts, best.to_pylist(), others):
        ways = every_way(" " + text if text else "")
        score = dict((w, s) for s, w in ways)
        made = [ids, *(apply_changes(ids, m["changes"]) for m in more)]
        assert len({tuple(m) for m in made}) == len(made) == max(1, min(4, len(ways)))
        if text:
            assert [score[tuple(m)] for m in made] == pytest.approx([s for s, _ in ways[:4]])
            assert [m["loss"] for m in more] == pytest.approx([ways[0][0] - s for s, _ in ways[1:4]])
        assert all(SEGMENTER.lattice.decode(m) == text for m in made)


def test_documents_come_back(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "  two  spaces \n\t", 0), (4, "é🙂 ▁ \x00", 0), (4, "é🙂 ▁ \x00", 0), (5, "x" * 3000 + " the end" * 9000, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, others int")
    made = segment_documents(df, FILE)
    assert made.columns == ["doc_id", "pieces", "others"]
    back = sorted(map(tuple, decode_documents(made, FILE).collect()))
    assert back == sorted((i, t or "") for i, t, _ in rows)
    assert segment_documents(df.where("false"), FILE).collect() == []
    assert [r.restored for r in segment_documents(df.where("doc_id < 5"), FILE, restored="restored").collect()] == [True] * (len(rows) - 1)


def test_every_document_of_a_table_is_decoded(spark, data_root):
    assert [tuple(r) for r in document_pieces(spark, f"{data_root}/sf0.001").select("restored").distinct().collect()] == [(True,)]


def test_a_text_that_does_not_come_back_is_seen():
    lattice = SEGMENTER.lattice
    best, _ = SEGMENTER.segment(pa.array(["the end", "", "é🙂"]), 1)
    assert lattice.decode_all(best).to_pylist() == [b" the end", b"", " é🙂".encode()]
    assert lattice.decode_all(best.slice(1)).to_pylist() == [b"", " é🙂".encode()]
    wrong = pa.array([[*best[0].as_py()[:-1]], [lattice.unknown]], pa.list_(pa.int32()))
    assert lattice.decode_all(wrong).to_pylist() == [b" the", "\ufffd".encode()]


def test_very_long_texts_without_spaces():
    texts = ["".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=100_000)), "ab" * 50_000]
    best, others = SEGMENTER.segment(pa.array(texts), 4)
    for text, ids, more in zip(texts, best.to_pylist(), others):
        made = [ids, *(apply_changes(ids, m["changes"]) for m in more)]
        assert len({tuple(m) for m in made}) == 4
        assert all(SEGMENTER.lattice.decode(m) == text for m in made)
