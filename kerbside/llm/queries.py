"""The operators applied to whole tables of a data folder, with their production settings.

Each function takes ``(spark, data_dir)`` and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import collocations, embeddings, licences, mixing, ngrams, packing, quality, search, secrets, segmentation, token_files
from kerbside.llm.tables import stored
from kerbside.plans.checkpoints import scratch_path
from kerbside.sources.tables import table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes, with sources weighted 5, 2 and 1 in turn."""
    sized = stored(table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    mixed = mixing.mix_sources(sized, mixing.cyclic_weights(sized), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with how many of them look live.

    A document's source is taken as the owner and the document itself as the repository.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = secrets.scan_secrets(documents, F.col("source"), F.col("doc_id"))
    base = F.filter("secrets", lambda s: s.kind != "opaque")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings at a cosine of 0.93."""
    return embeddings.near_embeddings(table(spark, data_dir, "embeddings"), 0.93)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: 4-word shingles that overlap by 85%."""
    return ngrams.ngram_groups(table(spark, data_dir, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by a model fitted on two thirds of the labelled ones."""
    labels = table(spark, data_dir, "labels").where(~quality.held_out("doc_id")).select("doc_id", "quality")
    scored = quality.score_documents(table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Arrow files, and list what the files hold."""
    path = scratch_path(spark, "tokens")
    documents = table(spark, data_dir, "documents")
    return token_files.read_tokens(token_files.write_tokens(documents, path, tokenizer_file("word_bpe_49k.json"), end=2), path)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document into SentencePiece pieces, and whether the best gives the text back."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return segmentation.segment_documents(documents, tokenizer_file("piece_bpe_32k.model"), restored="restored")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, by line."""
    return licences.scan_licences(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find items that leaked into the corpus."""
    return search.ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in as few sequences of 2,048 as best fit finds."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end=0)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
