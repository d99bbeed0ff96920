"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from kerbside.llm.queries import tokenizer_file
from kerbside.llm.segmentation import decode_documents

TOKEN = "token = 0123456789abcdef0123456789abcdef"  # made up


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(1)
    text = lambda junk: " ".join("".join(rng.choices("aeioustnrl", k=5)) + ("%%" if junk else "") for _ in range(60))
    rows = [(i, text(i % 5 == 0), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(300 + i, rows[i][1] + " end", "en", "s0", 1) for i in range(1, 5)] + [rows[7], rows[7]]
    rows += [(400, text(False) + " " + TOKEN, "en", None, 1), (401, None, None, "s1", None), (402, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, seen = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        assert docs.columns == columns
        seen.append([r.doc_id for r in docs.collect()])
    good = {i for i in range(200) if i % 5}
    assert good | {301, 400} <= set(seen[0]) and not set(seen[0]) & {i for i in range(200) if i % 5 == 0}
    assert sorted(x for x in seen[1] if x < 401) == sorted(good | {400})
    assert sorted(seen[2]) == sorted(seen[1])
    made = decode_documents(run(spark, scratch_dir), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in made) == sorted(seen[3])
    assert all("[SECRET]" in r.text and TOKEN not in r.text for r in made if r.doc_id == 400)
