"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from kerbside.llm.collocations import collocations


def expected(rows, least, longest, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i: i + k])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if inside[p] < a:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_matches_counting_every_phrase(spark):
    rng = random.Random(7)
    words = ["a", "B", "c", "dé", "e-f", "ß", "\x00x"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\v", "?!", " ; "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, "und", ""]))
            for _ in range(120)]
    rows += [(" ".join(rng.choice("abc") for _ in range(700)), "fr"), ("d. " * 500 + "a b", "en"), (None, "en"), ("", None), (" .\n", "fr"), ("new york city hall", "en"), ("a a a a a a a", "fr"), ("x" * 5000 + " y", "en")] * 6
    df = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for least, longest, top in ((5, 5, 2000), (3, 3, 7), (12, 2, 50)):
        got = sorted(tuple(r) for r in collocations(df, least, longest, top).collect())
        assert got == expected(rows, least, longest, top)


def test_products_beyond_64_bits(spark):
    from kerbside.llm.collocations import _lowest_cut

    big = 3 * 10 ** 12
    row = spark.createDataFrame([(big, 5 * big, [big + 7, big], [big + 9, big])], "a long, n long, firsts array<long>, lasts array<long>")
    assert row.select(_lowest_cut(2).alias("c")).first().c.score == 1000 * big * 5 * big // ((big + 7) * (big + 9))


def test_no_texts_and_extra_columns(spark):
    empty = spark.createDataFrame([], "text string, lang string, phrase long, a int")
    assert collocations(empty).collect() == []
    row = spark.createDataFrame([("x y", "en", 1, 2)] * 3, "text string, lang string, phrase long, a int")
    assert [tuple(r) for r in collocations(row, least=3).collect()] == [("en", 1, "x y", 3, 3, 3, 6, 2000)]
