"""Secret scans on texts with credentials made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from kerbside.llm.secrets import candidates, mask_secrets, scan_secrets, span_list

HEX = "0123456789abcdef" * 2 + "ab"  # made up
OPAQUE = "Zx81kQwP77sLmN02vBtR55yU"  # made up


def spans(text):
    return [(k, a, b) for a, k, b, _ in candidates(text)]


def test_kinds_and_boundaries():
    assert spans('token = "abcdefgh"') == [(0, 0, 17)]
    assert spans("token=abcdefg") == []
    assert spans("PassWord:'secret=12345678") == [(0, 0, 25)]
    # The short value takes the second keyword with it, so nothing is left to match.
    assert spans("password=secret:12345678") == []
    assert spans("é AKIA" + "A1" * 6) == [(1, 2, 18)]
    assert spans("AKIA" + "A1" * 5 + "A") == []
    assert spans("x" + HEX + "A") == [(2, 1, 35)]
    assert spans("ſecret=12345678") == []
    assert spans(f"api_key = {HEX} {OPAQUE}") == [(0, 0, 44), (2, 10, 44), (3, 45, 69)]


def test_values_of_many_owners_are_examples(spark):
    rows = [(i, f"owner{i % 6}", f"é token={HEX} {OPAQUE}") for i in range(12)]
    live = "password: hunter2hunter2 " + OPAQUE[::-1]  # made up
    rows += [(20, "owner1", live), (20, "owner1", live), (21, None, None), (22, "owner2", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("key1", F.lit("own"))
    found = scan_secrets(docs, F.col("source"), F.col("doc_id"))
    assert found.columns == ["doc_id", "source", "text", "key1", "secrets"]
    got = {(r.doc_id, r.spans): r for r in found.select("*", span_list("secrets").alias("spans")).collect()}
    assert found.count() == len(rows)
    shared = got[3, "assign:2:42,hex:8:42"].secrets[0]
    assert (shared.owners, shared.repositories, shared.live) == (6, 12, False)
    own = got[20, "assign:0:24,opaque:25:49"]
    assert all(s.live and s.owners == 1 for s in own.secrets)
    assert got[21, ""].secrets == [] and got[22, ""].secrets == []
    masked = {r[0]: r[1] for r in found.select("doc_id", mask_secrets(F.col("text"), F.col("secrets"))).collect()}
    assert masked[3] == f"é [EXAMPLE] {OPAQUE}"
    assert masked[20] == "[SECRET] [SECRET]"
    assert masked[21] is None and masked[22] == ""
    assert scan_secrets(docs.where("false"), F.col("source"), F.col("doc_id")).collect() == []


def test_values_in_many_repositories_of_few_owners_are_examples(spark):
    # Credentials made up for the test, each with its owners, its repositories and whether it looks live.
    cases = [(1, 40, True), (2, 9, True), (2, 10, False), (3, 12, False), (4, 4, True), (4, 40, False), (5, 5, False)]
    rows = [(f"{case}-{i}", f"owner{i % case[0]}", f"password=made-up-{case[0]}-{case[1]} {OPAQUE}{case[0]}x{case[1]}") for case in cases for i in range(case[1])]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id string, source string, text string"), F.col("source"), F.col("doc_id"))
    got = {r.doc_id: [(s.kind, s.owners, s.repositories, s.live) for s in r.secrets] for r in found.collect()}
    for owners, repositories, live in cases:
        kinds = ["assign", "opaque"] if live else ["assign"]
        for i in range(repositories):
            assert got[f"{(owners, repositories, live)}-{i}"] == [(k, owners, repositories, live) for k in kinds]
