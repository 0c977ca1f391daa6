"""Importance of vertices, and links they could still make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.structure import lookup

DAMPING = 0.85
# Largest relative error that a rank may still have, by the speed at which ranks settle.
TOLERANCE = 1e-4
# Rounds that are planned together before their result is written.
STEPS = 8
# Vertices that link suggestions treat as hubs. Sets of them have at most two to this power different values.
HUBS = 12


def pagerank(graph: Graph, damping: float = DAMPING, tolerance: float = TOLERANCE, store: RoundStore | None = None) -> DataFrame:
    """``(id, rank)`` for every vertex; ranks sum to 1.

    Parallel edges count once and self-loops count. A vertex without out-edges
    hands its rank to all vertices alike. That adds the same amount to every
    vertex, so it only scales the ranks: the rounds leave it out, and the result
    is divided by its sum.
    """
    store = store or RoundStore.fresh(graph.vertices.sparkSession, "pagerank")

    def shares() -> DataFrame:
        edges = graph.distinct_edges()
        degrees = edges.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share"))
        return lookup(edges, degrees, "src")

    arcs = store.table("arcs", shares)
    # Vertices that nobody links to keep their first weight.
    sources = store.table("sources", lambda: graph.vertices.select("id").join(arcs.select(F.col("dst").alias("id")), "id", "left_anti"))
    saved = store.latest("weights")
    if saved is None:
        saved = store.save("weights", 0, graph.vertices.select("id", F.lit(1.0).alias("weight"), F.lit(True).alias("changed")), changed="changed")
    # What is still to come shrinks by the damping factor in every round.
    shrinks = damping**STEPS
    allowed = tolerance * (1 - shrinks) / shrinks
    while saved.changed:
        before = saved.frame.select("id", "weight")
        weights = before
        for _ in range(STEPS):
            sent = lookup(arcs, weights.withColumnRenamed("id", "src"), "src")
            received = sent.groupBy(F.col("dst").alias("id")).agg((1.0 + F.sum(F.col("weight") * F.col("share"))).alias("weight"))
            weights = received.unionByName(sources.select("id", F.lit(1.0).alias("weight")))
        moved = weights.join(before.withColumnRenamed("weight", "before"), "id")
        step = moved.select("id", "weight", (F.abs(F.col("weight") - F.col("before")) > allowed * F.col("weight")).alias("changed"))
        saved = store.save("weights", saved.round + 1, step, changed="changed")
    total = saved.frame.select(F.sum("weight")).scalar()
    return saved.frame.select("id", (F.col("weight") / total).alias("rank"))


def link_suggestions(graph: Graph, k: int = 5, store: RoundStore | None = None) -> DataFrame:
    """``(a, rank, b, support)``: the ``k`` vertices that most targets of ``a`` link to and ``a`` does not.

    ``support`` counts those targets; ties go to the smaller ``b``.

    A hub joins everyone who links to it with everyone it links to, so the few
    largest hubs are not walked through. Every vertex has two sets of hubs as
    bits: those it links to and those that link to it. What the two sets of a
    pair share is added to its support, and ``_hub_candidates`` finds the pairs
    that only hubs join, as far as they can be among the first ``k``.
    """
    store = store or RoundStore.fresh(graph.vertices.sparkSession, "link-suggestions")
    links = store.table("links", lambda: graph.distinct_edges().filter("src != dst"))
    outward = links.groupBy(F.col("src").alias("hub")).agg(F.count(F.lit(1)).alias("outward"))
    inward = links.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("inward"))
    largest = outward.join(inward, "hub").orderBy(F.desc(F.col("outward") * F.col("inward")), "hub").limit(HUBS).collect()
    kind = links.schema["src"].dataType.simpleString()
    hubs = F.broadcast(links.sparkSession.createDataFrame([(r["hub"], 1 << i) for i, r in enumerate(largest)], f"hub {kind}, bit long"))
    to_hubs = store.table("to-hubs", lambda: links.join(hubs, F.col("dst") == F.col("hub")).groupBy(F.col("src").alias("a")).agg(F.sum("bit").alias("to_hubs")))
    from_hubs = store.table("from-hubs", lambda: links.join(hubs, F.col("src") == F.col("hub")).groupBy(F.col("dst").alias("b")).agg(F.sum("bit").alias("from_hubs")))

    others = links.select(F.col("src").alias("a"), F.col("dst").alias("via")).join(hubs, F.col("via") == F.col("hub"), "left_anti")
    onward = links.select(F.col("src").alias("via"), F.col("dst").alias("b"))
    shared = F.bit_count(F.coalesce("to_hubs", F.lit(0)).bitwiseAND(F.coalesce("from_hubs", F.lit(0))))
    paths = others.join(to_hubs, "a", "left").join(onward.join(from_hubs, "b", "left"), "via").select("a", "b", F.lit(1).alias("steps"), shared.alias("shared"))
    found = paths.unionByName(_hub_candidates(links, to_hubs, from_hubs, k).withColumn("steps", F.lit(0))).filter("a != b")
    support = found.groupBy("a", "b").agg((F.sum("steps") + F.max("shared")).alias("support"))
    candidates = support.join(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), ["a", "b"], "left_anti")
    order = Window.partitionBy("a").orderBy(F.desc("support"), "b")
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("a", "rank", "b", "support")


def _hub_candidates(links: DataFrame, to_hubs: DataFrame, from_hubs: DataFrame, k: int) -> DataFrame:
    """``(a, b, shared)``: for each ``a`` that links to hubs, the vertices that most of these link to.

    Vertices with the same hubs share one list. Of its own ``n`` links and itself
    none can be suggested, so the first ``n + k + 1`` of the list are enough.
    Lengths are rounded up to powers of two, which leaves few different lists.
    """

    def level(count: Column) -> Column:
        return F.ceil(F.log2(count.cast("double"))).cast("int")

    degrees = links.groupBy(F.col("src").alias("a")).agg(level(F.count(F.lit(1)) + k + 1).alias("depth"))
    readers = to_hubs.join(degrees, "a")
    # Vertices that the same hubs link to, in order; a list needs no more of them than its own length.
    inside = Window.partitionBy("from_hubs").orderBy("b")
    groups = from_hubs.withColumn("level", level(F.row_number().over(inside)))
    lists = readers.select("to_hubs", "depth").distinct()
    shared = F.bit_count(F.col("to_hubs").bitwiseAND(F.col("from_hubs")))
    wanted = lists.join(F.broadcast(from_hubs.select("from_hubs").distinct()), shared > 0).select("*", shared.alias("shared"), F.explode(F.sequence(F.lit(0), "depth")).alias("level"))
    best = Window.partitionBy("to_hubs", "depth").orderBy(F.desc("shared"), "b")
    ranked = groups.join(wanted, ["from_hubs", "level"]).withColumn("place", F.row_number().over(best))
    return readers.join(ranked.filter("place <= shiftleft(1L, depth)"), ["to_hubs", "depth"]).select("a", "b", "shared")
