"""Word operators over text columns: tokenising, counting, ranking and corpus totals.

Counting groups by the word. Spark counts each task's words before the shuffle, so the
Zipf-like head of the vocabulary (the most common words hold a large share of all tokens)
moves one partial row per task and word rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.tokens import words
from kerbside.plans.ordering import with_total_position


def tokenize(df: DataFrame, column: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position`` (1-based) and ``word``."""
    return df.select(*keep, F.posexplode(words(F.col(column))).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


def word_occurrences(df: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per occurrence, without positions."""
    return df.select(*keep, F.explode(words(F.col(column))).alias("word"))


def word_counts(df: DataFrame, column: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct word, compared code point by code point."""
    return word_occurrences(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by(df: DataFrame, key: str, column: str = "line") -> DataFrame:
    """``(key, word, n)``: occurrences of each word within each value of ``key``."""
    return word_occurrences(df, column, keep=(key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order, with ``rank`` 1..k.

    A top-k sort: every task keeps only its own k best rows before they are merged.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def file_keywords(df: DataFrame, k: int = 10, file_col: str = "file", column: str = "line") -> DataFrame:
    """``(file, rank, word, n, score)``: the ``k`` words that most set each file apart from the others.

    A word that occurs ``n`` times in a file and in ``f`` of all ``N`` files scores
    ``n * ln(N / f)``, rounded to six decimals. Files without words count among the ``N``. Words that score 0
    are left out, and equal scores are ranked by word in byte order. Every task keeps only its
    ``k`` best words of a file before these meet.
    """
    counts = word_counts_by(df, file_col, column)
    files = df.select(file_col).distinct().agg(F.count("*")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("n") * F.log(files / F.col("files")), 6).alias("score")
    scored = counts.join(spread, "word").select(F.col(file_col).alias("file"), "word", "n", score).where("score > 0")
    best = Window.partitionBy("file").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("file", "rank", "word", "n", "score")


def ordered_word_counts(counts: DataFrame) -> DataFrame:
    """Word counts with ``position`` 1, 2, ... in ascending byte order of ``word``."""
    return with_total_position(counts, "word").select("position", "word", "n")


def vocabulary_size(df: DataFrame, column: str = "line") -> DataFrame:
    """One row: distinct words, word occurrences, lines and lines without a word.

    One scan: each line yields one row per word with its position, or a single row without
    a word when it has none. Grouping by word counts occurrences and first positions (the
    lines with a word); the group without a word counts the empty lines. The grouped rows are
    then summed in one global aggregate.
    """
    zero = F.lit(0).cast("bigint")
    occurrences = df.select(F.posexplode_outer(words(F.col(column))).alias("pos", "word"))
    per_word = occurrences.groupBy("word").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("pos") == 0).alias("starts")
    )
    has_word = F.col("word").isNotNull()
    return per_word.agg(
        F.count_if(has_word).alias("n_words"),
        F.coalesce(F.sum(F.when(has_word, F.col("rows"))), zero).alias("n_tokens"),
        F.coalesce(F.sum(F.when(has_word, F.col("starts")).otherwise(F.col("rows"))), zero).alias("n_lines"),
        F.coalesce(F.sum(F.when(~has_word, F.col("rows"))), zero).alias("n_empty_lines"),
    )


def file_text_totals(df: DataFrame, file_col: str = "file", column: str = "line") -> DataFrame:
    """Per file: lines, word occurrences, most words on one line, distinct line texts."""
    per_line = df.select(F.col(file_col), F.col(column), F.size(words(F.col(column))).alias("k"))
    return per_line.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("k").cast("bigint").alias("n_tokens"),
        F.max("k").cast("bigint").alias("max_line_tokens"),
        F.count_distinct(F.col(column)).alias("n_distinct_lines"),
    )
