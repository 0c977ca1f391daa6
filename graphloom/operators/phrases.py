"""Phrases of any length that recur in a set of texts.

Phrases grow word by word. A phrase can only be frequent if what it is without
its last word and without its first word are both frequent, so each step looks
only at places where two frequent phrases overlap. The work of a step is
proportional to the places left. There are as many steps as the longest frequent
phrase has words.

A phrase is known by a 128-bit hash made from those of its two parts, and by one
place where it stands; its text is read there at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.iteration import RoundStore
from graphloom.operators.structure import lookup

PLACE = ("text_id", "line_no", "pos")


def _counted(places: DataFrame, min_count: int) -> DataFrame:
    """``(key, head, tail, count, place)``: the frequent phrases among ``places``."""
    counts = places.groupBy("key", "head", "tail").agg(F.count(F.lit(1)).alias("count"), F.min(F.struct(*PLACE)).alias("place"))
    return counts.filter(F.col("count") >= min_count)


def _grown(places: DataFrame) -> DataFrame:
    """Places of phrases one word longer: where the next phrase of the line starts one word on."""
    line = Window.partitionBy("text_id", "line_no").orderBy("pos")
    following = places.withColumn("next", F.lead(F.struct("pos", "key")).over(line)).filter("next.pos = pos + 1")
    both = F.concat("key", F.col("next.key"))
    return following.select(*PLACE, F.unhex(F.md5(both)).alias("key"), F.col("key").alias("head"), F.col("next.key").alias("tail"))


def _complete(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that no phrase among ``longer`` contains equally often."""
    parts = longer.select(F.explode(F.array("head", "tail")).alias("key"), "count")
    most = parts.groupBy("key").agg(F.max("count").alias("longer_count"))
    return phrases.join(most, "key", "left").filter("longer_count IS NULL OR longer_count < count").select("count", "place.*")


def frequent_phrases(lines: DataFrame, min_count: int = 5, store: RoundStore | None = None) -> DataFrame:
    """``(phrase, words, count)``: phrases of two words or more that start at ``min_count`` places or more.

    ``lines`` has ``text_id``, ``line_no`` and ``value``; the first two name a line.
    Words are cut at single spaces, and empty ones don't part a phrase. A phrase is
    left out if a longer one contains it and is as frequent. A null line has no words.
    """
    store = store or RoundStore.fresh(lines.sparkSession, "frequent_phrases")
    split = lines.select("text_id", "line_no", F.filter(F.split("value", " ", -1), lambda word: word != "").alias("words"))

    def single_words() -> DataFrame:
        words = split.select("text_id", "line_no", F.posexplode("words").alias("pos", "word"))
        none = F.lit(None).cast("binary")
        return words.select(*PLACE, F.unhex(F.md5("word")).alias("key"), none.alias("head"), none.alias("tail"))

    length, found = 1, []
    places = store.table("places-1", single_words)
    phrases = store.table("phrases-1", lambda: _counted(places, min_count))
    while not phrases.isEmpty():
        frequent = lookup(places.select(*PLACE, "key"), phrases.select("key"), "key")
        places = store.table(f"places-{length + 1}", lambda: _grown(frequent))
        longer = store.table(f"phrases-{length + 1}", lambda: _counted(places, min_count))
        if length > 1:
            found.append(_complete(phrases, longer).withColumn("length", F.lit(length)))
        phrases, length = longer, length + 1
    if not found:
        found = [phrases.select("count", "place.*", F.lit(length).alias("length"))]
    text = F.array_join(F.slice("words", F.col("pos") + 1, F.col("length")), " ")
    located = reduce(DataFrame.unionByName, found).join(split, ["text_id", "line_no"])
    return located.select(text.alias("phrase"), F.col("length").alias("words"), "count")
