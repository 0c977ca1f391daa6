"""Exact n-gram Jaccard join by rare-first prefix filtering.

Two documents link when their sets of word shingles reach a Jaccard threshold.
All shingles are put in one order, rare ones first. Two sets that reach the
threshold then share a shingle among the first few of each, the set's *prefix*,
so only documents that share a prefix shingle are ever compared.

1. One pass counts shingles in a fixed number of hash ranges. These counts
   define the order; any order gives the same links, a rare-first one gives few
   candidates.
2. A second pass keeps, per document, the size and a fingerprint of its set, its
   prefix, and one bit for each of 512 hash ranges telling whether the set has
   an odd number of shingles there.
3. Documents with equal sets form one class, represented by its smallest id.
   Everything after this runs on representatives.
4. A pair that shares a prefix shingle passes the *positional* filter if enough
   shingles follow it in both sets, which covers the length filter too, and the
   *suffix* filter if the sets can be close enough: every odd-even difference is
   at least one shingle that only one of the two sets has.
5. Within each prefix shingle all holders are first paired with one pivot, the
   holder with the fewest rarer shingles, which is the most typical text of a
   group of near copies. A second round takes another pivot. The links found
   join most groups into one component after linear work.
6. Then every pair of holders that lie in different components is tried.
   Pairs inside a component can't change the result and are left out, so the
   components are exact.

Candidates are compared on the full sets of the whole texts, each pair once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.llm.pairs import similar_pairs
from graphloom.llm.scratch import discard, stored
from graphloom.llm.textbytes import hash_words, shingle_sets, utf8_buffer
from graphloom.operators.components import connected_components
from graphloom.sources.tables import read_table

# Hash ranges whose shingles are counted together, as a power of two, and how many counts travel in one row.
RANGE_BITS = 20
BLOCK = 1 << 12
PARITY_BITS = 512
# Pivots that each document is compared with in a pivot round.
PIVOTS = 2
# Documents worked on at a time.
SLICE = 256


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The shingle sets of the last column, a slice of each batch at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part, shingle_sets(hash_words(*utf8_buffer(part.column(part.num_columns - 1))), words)


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """For every hash range a rank from 0 to 255 that grows with the number of its shingles in ``texts``.

    Each task counts its own texts and the counts are summed on the cluster, so
    the driver receives one table of a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANGE_BITS, np.int64)
        for _, sets in _sets(batches, words):
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            np.add.at(counts, (flat >> np.uint64(64 - RANGE_BITS)).astype(np.int64), 1)
        yield _blocks({k: b for k, b in enumerate(counts.reshape(-1, BLOCK)) if b.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = block.values.to_numpy()
                totals[k] = totals[k] + values if k in totals else values.copy()
        yield _blocks(totals)

    schema = "block int, counts array<bigint>"
    summed = texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    counts = np.zeros((1 << RANGE_BITS) // BLOCK * BLOCK, np.float64).reshape(-1, BLOCK)
    for row in summed.toLocalIterator():
        counts[row["block"]] = row["counts"]
    return np.minimum(8 * np.log2(1 + counts.ravel()), 255).astype(np.uint8)


def _blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    offsets = np.arange(len(blocks) + 1, dtype=np.int32) * BLOCK
    values = np.concatenate(list(blocks.values())) if blocks else np.zeros(0, np.int64)
    counts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), counts], names=["block", "counts"])


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's first shingles must hold one that a similar set has in its own prefix."""
    return size - -(-percent * size // 100) + 1 if size else 0


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of packed bits per set: whether each hash range holds an odd number of its shingles."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ranges = (np.concatenate(sets) & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    odd = np.bincount(owners * PARITY_BITS + ranges, minlength=len(sets) * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(sets), PARITY_BITS), axis=1).view(np.int64)


def _profiles(texts: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """Set size, fingerprint, parities and rare-first prefix of every text."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            prefixes = []
            for s in sets:
                # A shingle's place in the order: its rank, then its hash.
                place = (ranks[s >> np.uint64(64 - RANGE_BITS)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
                length = prefix_length(len(s), percent)
                prefixes.append(np.sort(np.partition(place, length - 1)[:length] if length else place))
            lengths = np.cumsum([0, *(len(p) for p in prefixes)]).astype(np.int32)
            bits = parities(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([(s * (s >> np.uint64(32))).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bits.shape[1]), pa.array(bits.ravel())),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(prefixes).view(np.int64))),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "parities", "prefix"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    fields = "n_shingles long, set_a long, set_b long, parities array<long>, prefix array<long>"
    return texts.select("id", "text").mapInArrow(profile, f"id {kind}, {fields}")


def _enough_follow(percent: int) -> Column:
    """Positional filter: the shared shingle and all that follow it suffice for the threshold."""
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))


def _difference() -> Column:
    """Suffix filter's bound: the least number of shingles that only one of the two sets can have."""
    return sum(
        (F.bit_count(F.get("parities_a", k).bitwiseXOR(F.get("parities_b", k))) for k in range(1, PARITY_BITS // 64)),
        F.bit_count(F.get("parities_a", 0).bitwiseXOR(F.get("parities_b", 0))),
    )


def _close_enough(percent: int) -> Column:
    return (100 + percent) * _difference() <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _side(holders: DataFrame, side: str) -> DataFrame:
    """The columns of ``holders``, all but the shingle, named for one side of a pair."""
    return holders.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in holders.columns if c != "shingle"])


def _regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with those components joined that ``links`` connect."""
    known = groups.filter("id != component").select(F.col("id").alias("src"), F.col("component").alias("dst"))
    edges = known.unionByName(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return connected_components(Graph(vertices=groups.select("id"), edges=edges))


def _pivot_pairs(holders: DataFrame, classes: DataFrame, first: Column, percent: int) -> DataFrame:
    """Each holder with the closest pivots of its shingles; a shingle's pivot has the smallest ``first``.

    Only pairs of different components are formed, and no more than holders.
    """
    pivots = holders.groupBy("shingle").agg(F.min_by(F.struct("id", "n", "at", "component"), first).alias("pivot"))
    paired = (
        _side(holders, "a")
        .join(pivots.select("shingle", *[F.col(f"pivot.{c}").alias(f"{c}_b") for c in ("id", "n", "at", "component")]), "shingle")
        .filter((F.col("component_a") != F.col("component_b")) & _enough_follow(percent))
        .select("id_a", "n_a", "id_b", "n_b")
        .distinct()
    )
    bits = classes.select("id", "parities")
    closest = Window.partitionBy("id_a").orderBy("difference", "id_b")
    return (
        paired.join(bits.select(F.col("id").alias("id_a"), F.col("parities").alias("parities_a")), "id_a")
        .join(bits.select(F.col("id").alias("id_b"), F.col("parities").alias("parities_b")), "id_b")
        .filter(_close_enough(percent))
        .select("id_a", "id_b", _difference().alias("difference"))
        .withColumn("place", F.row_number().over(closest))
        .filter(F.col("place") <= PIVOTS)
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .distinct()
    )


def _open_holders(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Holders of the shingles that still occur in more than one component."""
    placed = shared.join(groups, "id")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return placed.join(mixed.select("shingle"), "shingle")


def set_profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Sizes, fingerprints, parities and rare-first prefixes of the shingle sets of ``texts`` ``(id, text)``."""
    return stored(_profiles(texts, shingle_ranks(texts, words), words, percent), "set-profiles")


def join_linked_components(
    profiles: DataFrame, texts: DataFrame, words: int, percent: int, groups: DataFrame | None = None
) -> DataFrame:
    """``(id, component)`` after joining all components with a link between them.

    ``profiles`` holds each distinct set once. ``groups`` are the components known
    so far, at first every id by itself; they may hold more ids than ``profiles``.
    """
    holders = profiles.select("id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    several = holders.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    shared = stored(holders.join(several.select("shingle"), "shingle"), "shared-prefixes")
    wanted = stored(texts.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    tried, spent = None, [shared, wanted]
    if groups is None:
        groups = profiles.select("id", F.col("id").alias("component"))
        open_holders = shared.withColumn("component", F.col("id"))
    else:
        open_holders = stored(_open_holders(shared, groups), "open-holders")
        spent.append(open_holders)
    typical = F.struct("at", F.xxhash64("id", "shingle"))
    drawn = F.struct(F.xxhash64("shingle", "id"))
    for first in (typical, drawn):
        pairs = stored(_pivot_pairs(open_holders, profiles, first, percent), "pivot-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = stored(similar_pairs(pairs, wanted, words, percent), "pivot-links")
        spent += [pairs, found]
        if not found.isEmpty():
            groups = stored(_regrouped(groups, found), "components")
            open_holders = stored(_open_holders(shared, groups), "open-holders")
            spent.append(open_holders)

    compared = open_holders.join(profiles.select("id", "parities"), "id")
    rest = (
        _side(compared, "a")
        .join(_side(compared, "b"), "shingle")
        .filter((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")))
        .filter(_enough_follow(percent) & _close_enough(percent))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "open-pairs")
    if not rest.isEmpty():
        found = stored(similar_pairs(rest, wanted, words, percent), "open-links")
        spent.append(found)
        if not found.isEmpty():
            groups = stored(_regrouped(groups, found), "components")
    discard(*spent, rest)
    return groups


def jaccard_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id_column, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. A text with fewer than ``shingle_words`` words has its whole word
    sequence as its one shingle. A null or empty text, or one without words, has
    none and is linked with nothing, and so is a row without an id, whose
    ``component_id`` is null. Rows that repeat an id each get their row. Other
    columns are not read. An empty table gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profiles = set_profiles(texts, shingle_words, percent)
    classes = stored(
        profiles.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "parities", "prefix")]),
        "set-classes",
    )
    groups = join_linked_components(classes, texts, shingle_words, percent)
    by_set = stored(classes.join(groups, "id").select("set_a", "set_b", "component"), "set-components")
    discard(classes)
    linked = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    return (
        profiles.select("id", "n_shingles", "set_a", "set_b")
        .join(by_set, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.when(linked, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))
    )


def jaccard_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` whose sets of four-word shingles are at least 85 % alike."""
    return jaccard_components(read_table(spark, folder, "documents"), shingle_words=4, percent=85)
