"""The quality classifier: accuracy on documents it has not seen, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kerbside.llm.quality import held_out, score_documents


def made_up(rng, good):
    words = ["".join(rng.choices("aeioustnrl", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    return " ".join(words if good else [w + rng.choice(["%%", "$$", ""]) for w in words])


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("old"))
    labels = df.where(~held_out("doc_id")).select("doc_id", "quality")
    labels = labels.union(spark.createDataFrame([(1, None), (None, 0), (2, 1), (2, 1), (99999, 0)], labels.schema))
    got = score_documents(df, labels).where(held_out("doc_id")).collect()
    assert len(got) > 150
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in got) / len(got) > 0.97


def test_odd_texts_and_labels(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (None, "x" * 300_000), (5, "abc"), (5, "abc")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_documents(df, none).collect()} == {0.5}
    one = spark.createDataFrame([(5, 1)], "doc_id long, quality int")
    assert len({r.score for r in score_documents(df, one).collect()}) == 1
    both = spark.createDataFrame([(5, 1), (3, 0), (1, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_documents(df, both).collect()}
    assert got[1] == got[2] and all(0 <= s <= 1 for s in got.values())
    assert score_documents(df.where("false"), both).collect() == []
