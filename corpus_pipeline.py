"""From raw documents to training data: filter, deduplicate, mask secrets, mix, and split into pieces.

Each stage takes the documents that the one before kept, and the folder of the other tables.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.mixing import cyclic_weights, mix_sources, mixed_documents, word_count
from kerbside.llm.ngrams import ngram_groups
from kerbside.llm.quality import score_documents
from kerbside.llm.queries import tokenizer_file
from kerbside.llm.secrets import mask_secrets, scan_secrets
from kerbside.llm.segmentation import segment_documents
from kerbside.llm.tables import stored
from kerbside.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than not, by a model fitted on the labelled ones."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    return score_documents(docs, labels).where("score >= 0.5").drop("score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word runs: the one with the smallest id."""
    rows = docs.withColumn("row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))
    groups = ngram_groups(rows, n=5, percent=80, doc_id="row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).drop("row")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every credential replaced by a mark that says whether it looked live."""
    found = scan_secrets(docs, F.col("source"), F.col("doc_id"))
    clean = found.withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with sources weighted 5, 2 and 1 in turn."""
    return mixed_documents(mix_sources(docs, cyclic_weights(docs), word_count("text"))).select(docs.columns)


def split_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The four best segmentations of each text."""
    return segment_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("mixing sources", mix),
    ("SentencePiece encoding", split_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
