"""SimRank similarity through in-neighbours.

``s'(x, y) = C * sum over a -> x, b -> y of s(a, b) / (d(x) * d(y))`` and
``s'(x, x) = 1``, starting from the identity. The state is sparse: only pairs
with a positive score are stored, which is exact because zero pairs add
nothing and every vertex reached by a walk is also reached from a positive
diagonal pair.

No pair joins two components. A component of at most ``BLOCK`` vertices is one
row with its links and scores, so a round over all of them reads and writes
that table in place, without a shuffle. Only larger components take the way
over joins, which has no bound on their size: a round is two equi-join hops, ``(a, b) -> (x, b)`` then
``(x, b) -> (x, y)``, each followed by a sum that combines map-side, so a round
touches at most ``2 * pairs * degree`` rows and never materialises the
``m^2`` product graph. Each arc carries the divisor of its target, attached
once per job, so the divisors travel with the hops instead of being joined
to every round's pair table.

By default a pair is in the new state only when some state pair reaches it, so
a vertex without in-edges loses ``s(v, v) = 1`` after round 1. With
``pin_sources`` every vertex keeps its diagonal in every round, as in the
original definition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.components import component_sizes, connected_components
from graphloom.operators.structure import lookup

# Most vertices of a component whose scores are kept in one row (at most 17 KB of them).
BLOCK = 64


def simrank_rounds(
    arcs: DataFrame,
    divisors: DataFrame,
    vertices: DataFrame,
    decay: float,
    iterations: int,
    pin_sources: bool,
    store: RoundStore,
) -> DataFrame:
    """Run the recurrence on prepared inputs.

    ``arcs`` holds ``(src, dst)`` rows (repeats count as several walks),
    ``divisors`` holds ``(id, d)`` and ``vertices`` every ``id`` once.
    """

    def place() -> DataFrame:
        components = connected_components(Graph(vertices, arcs), store=store)
        sized = lookup(components, component_sizes(components), "component")
        divided = sized.join(divisors, "id", "left")
        return divided.select("id", "component", F.coalesce("d", F.lit(0)).alias("d"), (F.col("size") <= BLOCK).alias("small"))

    placed = store.table("placed", place)
    saved = store.latest("blocks") or store.save("blocks", 0, component_blocks(arcs, placed.filter("small")))
    while saved.round < iterations:
        saved = store.save("blocks", saved.round + 1, block_round(saved.frame, decay, pin_sources))
    scores = block_pairs(saved.frame)
    large = placed.filter("NOT small").select("id")
    if large.isEmpty():
        return scores
    start = large.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("score"))
    far = arcs.join(large.select(F.col("id").alias("src")), "src", "left_semi")
    return scores.unionByName(_hop_rounds(far, divisors, start, decay, iterations, large if pin_sources else None, store))


def component_blocks(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """One row per component of ``members``, with the scores of round 0.

    ``ids`` are its vertices in order and ``d`` their divisors. ``cells`` are the
    places of its links in a square matrix, row by row, and ``walks`` how often each
    occurs. ``scores`` is the lower triangle of the score matrix, row by row.
    """
    vertices = members.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("id", "d"))).alias("v"))
    walks = arcs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    links = walks.join(members.select(F.col("id").alias("src"), "component"), "src")
    links = links.groupBy("component").agg(F.collect_list(F.struct("src", "dst", "n")).alias("links"))
    ids = F.col("ids")
    rows = vertices.join(links, "component", "left").select(F.col("v.id").alias("ids"), F.col("v.d").alias("d"), "links")
    cell = F.transform("links", lambda k: (F.array_position(ids, k["src"]) - 1) * F.size(ids) + F.array_position(ids, k["dst"]) - 1)
    identity = F.transform(ids, lambda _, i: F.transform(F.sequence(F.lit(0), i), lambda j: (i == j).cast("double")))
    none = F.array().cast("array<bigint>")
    return rows.select(
        "ids",
        F.col("d").cast("array<double>").alias("d"),
        F.coalesce(cell, none).alias("cells"),
        F.coalesce(F.col("links.n"), none).alias("walks"),
        F.flatten(identity).alias("scores"),
    )


@lru_cache(maxsize=None)
def _lower(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.tril_indices(n)


def block_round(blocks: DataFrame, decay: float, pin_sources: bool) -> DataFrame:
    """The blocks with the scores of the next round."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(name) for name in ("d", "cells", "walks", "scores")]
            parts = [np.split(c.values.to_numpy(), c.offsets.to_numpy()[1:-1]) for c in columns]
            following = []
            for d, cells, walks, scores in zip(*parts):
                n = len(d)
                lower = _lower(n)
                links, old = np.zeros(n * n), np.empty((n, n))
                links[cells] = walks
                links = links.reshape(n, n)
                old[lower] = old.T[lower] = scores
                total = links.T @ old @ links
                product = np.outer(d, d)
                new = np.divide(total, product, out=np.zeros((n, n)), where=product > 0) * decay
                np.fill_diagonal(new, (total.diagonal() > 0) | pin_sources)
                following.append(new[lower])
            scores = pa.ListArray.from_arrays(columns[3].offsets, pa.array(np.concatenate(following)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=batch.schema.names)

    return blocks.mapInArrow(step, blocks.schema)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """``(a, b, score)`` of every pair with a positive score."""
    ids = F.col("ids")

    def pair(a, i, b, j):
        row = F.greatest(i, j)
        score = F.get("scores", F.shiftright(row * (row + 1), 1) + F.least(i, j))
        return F.struct(a.alias("a"), b.alias("b"), score.alias("score"))

    pairs = F.transform(ids, lambda a, i: F.transform(ids, lambda b, j: pair(a, i, b, j)))
    return blocks.select(F.inline(F.flatten(pairs))).filter("score > 0")


def _hop_rounds(
    arcs: DataFrame,
    divisors: DataFrame,
    start: DataFrame,
    decay: float,
    iterations: int,
    diagonal: DataFrame | None,
    store: RoundStore,
) -> DataFrame:
    """The rounds by joins, from the ``(a, b, score)`` rows in ``start``.

    ``diagonal`` holds the ``(id)`` rows pinned to 1 each round, if any.
    """
    hops = store.table(
        "arcs_with_divisors",
        lambda: arcs.join(divisors.select(F.col("id").alias("dst"), "d"), "dst").select("src", "dst", "d"),
    )
    saved = store.latest("scores")
    if saved is None:
        saved = store.save("scores", 0, start)
    scores, round_no = saved.frame, saved.round
    first_hop = hops.select(F.col("src").alias("a"), F.col("dst").alias("x"), F.col("d").alias("dx"))
    second_hop = hops.select(F.col("src").alias("b"), F.col("dst").alias("y"), F.col("d").alias("dy"))
    while round_no < iterations:
        half = scores.join(first_hop, "a").groupBy("x", "dx", "b").agg(F.sum("score").alias("score"))
        full = half.join(second_hop, "b").groupBy("x", "dx", "y", "dy").agg(F.sum("score").alias("total"))
        product = F.col("dx") * F.col("dy")
        scored = full.select(
            F.col("x").alias("a"),
            F.col("y").alias("b"),
            F.when(F.col("x") == F.col("y"), F.lit(1.0))
            .when(product > 0, F.col("total") / product * F.lit(decay))
            .otherwise(F.lit(0.0))
            .alias("score"),
        )
        if diagonal is not None:
            pinned = diagonal.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("score"))
            scored = scored.filter(F.col("a") != F.col("b")).unionByName(pinned)
        scored = scored.filter(F.col("score") > 0)
        round_no += 1
        saved = store.save("scores", round_no, scored)
        scores = saved.frame
    return scores.select("a", "b", "score")


def simrank(
    graph: Graph,
    decay: float = 0.8,
    iterations: int = 10,
    pin_sources: bool = False,
    store: RoundStore | None = None,
) -> DataFrame:
    """``(a, b, score)`` for every pair with a positive score after the rounds.

    Edges are deduplicated; the divisor is the distinct in-degree. Scores are
    symmetric and within [0, 1].
    """
    spark = graph.vertices.sparkSession
    store = store or RoundStore.fresh(spark, "simrank")
    arcs = store.table("arcs", lambda: graph.distinct_edges())
    divisors = store.table(
        "in_degrees", lambda: arcs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    )
    vertices = graph.vertices.select("id")
    return simrank_rounds(arcs, divisors, vertices, decay, iterations, pin_sources, store)


def simrank_adjacency(
    lists: DataFrame,
    decay: float = 0.8,
    iterations: int = 10,
    store: RoundStore | None = None,
) -> DataFrame:
    """SimRank over adjacency lists with string ids.

    ``lists`` holds ``(owner, dst)`` rows, one per list piece with repeats
    kept, and a null ``dst`` for an owner whose list has no piece, as
    ``sources.adjacency.owner_pieces`` returns. Only owners take part: a piece
    that owns no line is ignored. The divisor of a vertex is the length of its own
    list (its out-degree, repeats included), so on directed input scores can
    exceed 1.
    """
    spark = lists.sparkSession
    store = store or RoundStore.fresh(spark, "simrank_adjacency")
    owners = store.table("owners", lambda: lists.select(F.col("owner").alias("id")).distinct())
    pieces = lists.filter(F.col("dst").isNotNull()).select(F.col("owner").alias("src"), "dst")
    arcs = store.table(
        "arcs", lambda: pieces.join(owners.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst")
    )
    divisors = store.table(
        "list_lengths",
        lambda: owners.join(
            pieces.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d")), "id", "left"
        ).select("id", F.coalesce(F.col("d"), F.lit(0)).alias("d")),
    )
    return simrank_rounds(arcs, divisors, owners, decay, iterations, False, store)


def top_similar(scores: DataFrame, k: int = 5) -> DataFrame:
    """``(a, rank, b, score)``: the ``k`` best other vertices per vertex.

    Scores equal to 12 decimal places are ties, since sums of the same
    terms in another order differ in the last bits; ties go to the smaller
    ``b``. Spark keeps only the first ``k`` rows per
    vertex on each map task before the shuffle, so a vertex similar to very
    many others is never gathered whole.
    """
    order = Window.partitionBy("a").orderBy(F.round("score", 12).desc(), F.col("b").asc())
    ranked = scores.filter(F.col("a") != F.col("b")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("a", "rank", "b", "score")
