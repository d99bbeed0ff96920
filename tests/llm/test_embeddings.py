"""Near-duplicate embeddings against all pairs in plain NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm import embeddings


def brute(rows, threshold):
    good = [v is not None and k is not None and None not in v and np.isfinite(v).all() and np.any(v) for _, v, k in rows]
    links = [set() for _ in rows]
    for i, (_, v, k) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows):
            if i != j and good[i] and good[j] and k == m and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                    links[i].add(j)
    out = []
    for i, (x, _, _) in enumerate(rows):
        seen, queue = {i}, [i]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        least = min((rows[s][0] for s in seen if rows[s][0] is not None), default=None)
        out.append((x, len(links[i]), least, x is not None and x == least))
    return sorted(out, key=repr)


def test_all_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 8)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        v = rng.normal(size=24) if i % 3 or i < 9 else np.array(rows[int(rng.integers(i))][1]) + rng.normal(scale=0.25, size=24)
        rows.append((i, [float(x) for x in np.float32(v)], int(rng.integers(2))))
    rows += [(200 + i, rows[4][1], rows[4][2]) for i in range(12)] + [(4, rows[4][1], rows[4][2])]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [0.0] * 24, 1), (303, [float("nan")] * 24, 1), (304, [None] * 24, 1),
             (305, rows[4][1], None), (306, rows[4][1], None), (None, rows[7][1], rows[7][2]), (307, [1.0, 2.0], 1), (308, [2.0, 4.0], 1),
             (309, [], 1), (310, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit(1))
    rows = [r if r[1] else (r[0], None, r[2]) for r in rows]
    for threshold in (0.93, 0.6):
        got = sorted(map(tuple, embeddings.near_embeddings(df, threshold).collect()), key=repr)
        assert got == brute(rows, threshold)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert list(map(tuple, embeddings.near_embeddings(df).collect())) == [(1, 0, 1, True)]
    assert embeddings.near_embeddings(df.where("false")).collect() == []
