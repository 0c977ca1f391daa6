"""Tokens and word counts.

A token is a piece of a line cut at each single space U+0020, Java split
style (see ``graphloom.functions.text``). Tokens compare as exact code-point
strings: no case folding, trimming or Unicode normalisation. Counting is one
aggregation that combines on the map side, so a very frequent word reaches the
shuffle as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.text import split_lines, split_tokens


def tokenize(lines: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``token_no`` (1-based), ``token``."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_tokens(F.col(column))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("token_no"), "token"
    )


def line_tokens(lines: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row ``word`` per token, without positions."""
    keep = keep or []
    return lines.select(*keep, F.explode(split_tokens(F.col(column))).alias("word"))


def text_tokens(texts: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Tokens of multi-line texts: cut into lines first, then into words."""
    keep = keep or []
    lines = texts.select(*keep, F.explode(split_lines(F.col(column))).alias("line"))
    return line_tokens(lines, "line", keep)


def count_words(words: DataFrame, drop_empty: bool = False, by: list[str] | None = None) -> DataFrame:
    """``(*by, word, count)``; ``drop_empty`` leaves out the empty token."""
    by = by or []
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, column: str = "value", drop_empty: bool = False) -> DataFrame:
    """Occurrences of each token over all lines."""
    return count_words(line_tokens(lines, column), drop_empty)


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, count)``: the ``k`` most frequent words, ties by word.

    The limit runs as a per-task top-k followed by one merge of ``k`` rows per
    task, so only ``k`` rows are ever ranked in one place.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).alias("rank"), "word", "count")


def keywords(counts: DataFrame, texts: int, by: str, k: int = 10) -> DataFrame:
    """``(by, rank, word, count, files, score)``: the ``k`` most characteristic words of each text.

    ``counts`` has ``(by, word, count)`` and ``texts`` is the number of all texts.
    A word scores its count times ``ln(texts / files)``, where ``files`` is the
    number of texts with the word. Scores equal to ten digits tie, by word.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.lit(float(texts)) / F.col("files")))
    order = Window.partitionBy(by).orderBy(F.format_string("%.9e", "score").cast("double").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(by, "rank", "word", "count", "files", "score")


def format_counts(counts: DataFrame) -> DataFrame:
    """``value`` lines of the form ``(word,count)``."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
