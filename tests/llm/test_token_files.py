"""Token files against encoding each text at once."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm.queries import tokenizer_file
from kerbside.llm.token_files import WordIds, read_tokens, write_tokens

FILE = tokenizer_file("word_bpe_49k.json")
PLAIN, WORDS = Tokenizer.from_file(FILE), WordIds(FILE, 2)
SIGMA = "Σ"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aB.,'s \n\t\x0b\x1c ́eé#1", max_size=40),
                          st.just(f"a{SIGMA} <|endoftext|>x J̌")), max_size=5))
def test_words_give_the_ids_of_the_whole_text(texts):
    ids, counts = WORDS.encode(pa.array(texts, pa.string()))
    expected = [PLAIN.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_files_give_every_document_back(spark, scratch_dir):
    rows = [(i * 37 % 101, f"# word{i} " * (i % 9), 0) for i in range(101)] + [(500, None, 0), (600, "x y " * 4000, 0), (7, "again", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    for length, parts in ((16, 4), (4096, 2)):
        path = f"file://{scratch_dir}/{length}"
        got = sorted(map(tuple, read_tokens(write_tokens(df, path, FILE, 2, length, parts), path).collect()), key=lambda r: r[1])
        assert [r[0] for r in got] == sorted(r[0] for r in rows)
        start = 0
        texts = {}
        for i, t, _ in rows:
            texts.setdefault(i, []).append(PLAIN.encode(t or "", add_special_tokens=False).ids + [2])
        for i, at, n, crc in got:
            assert at == start
            assert (n, crc) in {(len(e), zlib.crc32(np.array(e, "<u4").tobytes())) for e in texts[i]}
            start += n
    path = f"{scratch_dir}/none"
    assert read_tokens(write_tokens(df.where("false"), path, FILE, 2), path).collect() == []


def test_reading_joins_nothing(spark, scratch_dir):
    df = spark.createDataFrame([(i, "x y") for i in range(9)], "doc_id long, text string")
    found = read_tokens(write_tokens(df, f"file://{scratch_dir}/ids", FILE, 2, 16, 3), f"file://{scratch_dir}/ids")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.start for r in found.collect()) == [i * 3 for i in range(9)]
