"""Quality rules and a log-likelihood ratio of trusted text against the raw corpus.

Each document first meets rules on its words, symbols and repetitions. The
others are judged by how much likelier their n-grams are in trusted documents
than in the whole corpus: multinomials over hashed n-grams, the log ratio per
word, and one fixed threshold. The n-grams are all words, all pairs of
neighbouring words and the last three characters of every word, which carry
inflection and punctuation and recur also in texts full of words that occur
nowhere else. Each of the three kinds has its own multinomials.

Everything is built-in DataFrame operations. The corpus is counted in one pass
with map-side sums, and the table of ratios has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
ENDING = 3
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
KINDS = 3
# Log ratio per word below which a document is too unlike trusted text.
THRESHOLD = -0.25


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than space and U+0009..U+000D."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def ngram_bucket(ngram: Column) -> Column:
    """Hash bucket of a whole n-gram."""
    return F.xxhash64(ngram).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def word_codes(words: Column) -> Column:
    """For every word one number that holds its own bucket and that of its ending."""
    return F.transform(words, lambda w: ngram_bucket(w) * BUCKETS + ngram_bucket(F.substring(w, -ENDING, ENDING)))


def at_every_word(codes: Column, use: Callable[[Column, Column, Column], Column]) -> Column:
    """``use(word, ending, pair)`` for every word: the places of its n-grams in the table of ratios.

    The pair is the word with the next one, null for the last word.
    """

    def places(code: Column, after: Column) -> Column:
        # The codes are hashes already, so a weighted sum spreads their pairs.
        pair = F.shiftright(code * 3 + after, BUCKET_BITS).bitwiseAND(F.lit(BUCKETS - 1)) + 2 * BUCKETS
        return use(F.shiftright(code, BUCKET_BITS), code.bitwiseAND(F.lit(BUCKETS - 1)) + BUCKETS, pair)

    return bound(codes, lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), places))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_window_words(windows: Column) -> Column:
    """Number of words inside windows that occur at least twice, from the hashes of all windows in order."""

    def repeated(placed: Column) -> Column:
        """Where the windows stand that equal a neighbour in the sorted array, null for the others."""
        after = F.slice(placed, 2, F.size(placed))
        same = F.zip_with(placed, after, lambda p, a: p["h"].eqNullSafe(a["h"]))
        same_as_before = F.concat(F.array(F.lit(False)), same)
        return F.zip_with(F.zip_with(placed, same, lambda p, s: F.when(s, p["i"])), F.zip_with(placed, same_as_before, lambda p, s: F.when(s, p["i"])), lambda a, b: F.coalesce(a, b))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.filter(bound(placed, repeated), lambda i: i.isNotNull()))
    # Every such window adds its words up to the start of the next one.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).cast("long").alias("n"), i.cast("int").alias("last")
        ),
        lambda acc: acc["n"],
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Array with the log ratio of every bucket of words, endings and pairs, as a constant.

    The raw multinomials count every document, the target ones all those whose id
    is in ``trusted``. All are smoothed by one occurrence per bucket. Documents
    meet the trusted ids as lists of numbers, four bytes a word, not as texts.
    """
    chosen = trusted.select("doc_id").filter("doc_id IS NOT NULL").distinct().withColumn("trusted", F.lit(1))
    counts = (
        docs.select("doc_id", word_codes(words_of(F.col("text"))).alias("codes"))
        .join(chosen.hint("merge"), "doc_id", "left")
        .select("trusted", F.explode(F.flatten(at_every_word(F.col("codes"), F.array))).alias("place"))
        .filter("place IS NOT NULL")
        .groupBy("place")
        .agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw"))
    )
    found = np.zeros((2, KINDS * BUCKETS))
    for place, *both in counts.collect():
        found[:, place] = both
    by_kind = found.reshape(2, KINDS, BUCKETS)
    target, raw = np.log((by_kind + 1) / (by_kind.sum(axis=2, keepdims=True) + BUCKETS))
    return F.split(F.lit(",".join(f"{r:.5f}" for r in (target - raw).ravel())), ",").cast("array<double>")


def judge_documents(docs: DataFrame, ratios: Column, threshold: float = THRESHOLD) -> DataFrame:
    """Rule counts and verdict for every row of ``docs``.

    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, log_ratio)``. A document fails the rules with fewer than
    ten words or when over a fifth of its words lie in repeated five-word
    windows; of the others those with a log ratio per word of at least ``threshold``
    are kept. A null or empty text has no words and fails. Other columns are not
    read.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = docs.select("doc_id", text.alias("text")).withColumn("words", words_of(F.col("text")))
    words = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get(F.col("hashes"), i + k) for k in range(1, WINDOW)])),
        1,
        F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)),
    )
    gains = at_every_word(
        word_codes(F.col("words")),
        lambda word, ending, pair: F.get(ratios, word) + F.get(ratios, ending) + F.coalesce(F.get(ratios, pair), F.lit(0.0)),
    )
    total = F.aggregate(gains, F.lit(0.0), lambda acc, gain: acc + gain)
    measured = words.withColumn("windows", windows).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_window_words(F.col("windows")))
        .otherwise(F.lit(0).cast("long"))
        .alias("n_repeat_words"),
        F.when(F.size("words") > 0, total / F.size("words")).alias("log_ratio"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )
    # Stored, because a filter on the verdict would otherwise be pushed below the word arrays and compute them again.
    return stored(judged, "judged-documents")


def domain_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document; documents labelled as good are the trusted ones."""
    docs = read_table(spark, folder, "documents")
    trusted = read_table(spark, folder, "labels").filter("quality = 1")
    return judge_documents(docs, log_ratios(docs, trusted))
