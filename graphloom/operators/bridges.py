"""Bridges: links whose loss splits the network.

A breadth-first search from one vertex of every component gives a spanning
forest. Every other link closes a cycle with it and gets a random 64-bit label.
The labels at the ends of links are combined with XOR over the vertices below
each forest link. A link that ends twice below cancels out, so what remains comes
from the links that lead around the forest link. If nothing remains, it is a
bridge. Another link is taken for a bridge with a chance of 2^-64.

The search takes as many rounds as the network is deep. Sums over everything
below a vertex then take the logarithm of that: each step adds what twice as
distant descendants have gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore, Saved
from graphloom.operators.components import connected_components
from graphloom.operators.messages import propagate
from graphloom.operators.structure import lookup, undirected_pairs


def _forest(links: DataFrame, depths: DataFrame) -> DataFrame:
    """``(id, up, label, size)``: the vertex above each vertex (null for a root) and the labels of its other links."""
    known = lookup(lookup(links, depths.toDF("a", "depth_a"), "a"), depths.toDF("b", "depth_b"), "b")
    label = F.xxhash64(F.lit("link"), "a", "b").alias("label")
    ends = known.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("id"), F.when(F.col("depth_b") < F.col("depth_a"), F.col("b")).alias("above"), label),
                F.struct(F.col("b").alias("id"), F.when(F.col("depth_a") < F.col("depth_b"), F.col("a")).alias("above"), label),
            )
        )
    )
    tops = ends.groupBy("id").agg(F.min(F.struct(F.col("above").isNull().alias("none"), "above", "label")).alias("top"), F.bit_xor("label").alias("all"))
    # The link to the vertex above belongs to the forest, so its label is taken out at both ends.
    chosen = tops.select("id", F.col("top.above").alias("up"), F.when(F.col("top.above").isNotNull(), F.col("top.label")).otherwise(F.lit(0)).alias("own"), "all")
    below = chosen.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.bit_xor("own").alias("down"))
    rest = F.col("all").bitwiseXOR(F.col("own")).bitwiseXOR(F.coalesce("down", F.lit(0)))
    return chosen.join(below, "id", "left").select("id", "up", rest.alias("label"), F.lit(1).cast("long").alias("size"))


def _gathered(forest: DataFrame, store: RoundStore) -> Saved:
    """``(id, label, size)`` summed over each vertex and all vertices below it."""
    state = store.latest("below")
    if state is None:
        state = store.save("below", 0, forest.withColumn("climbs", F.col("up").isNotNull()), changed="climbs")
    while state.changed:
        now = state.frame.drop("climbs")
        climbing = now.filter("up IS NOT NULL")
        gains = climbing.groupBy(F.col("up").alias("id")).agg(F.bit_xor("label").alias("more_label"), F.sum("size").alias("more_size"))
        jumps = lookup(climbing.select("id", "up"), now.select(F.col("id").alias("up"), F.col("up").alias("next")), "up").select("id", "next")
        step = now.join(gains, "id", "left").join(jumps, "id", "left").select(
            "id",
            F.col("next").alias("up"),
            F.col("label").bitwiseXOR(F.coalesce("more_label", F.lit(0))).alias("label"),
            (F.col("size") + F.coalesce("more_size", F.lit(0))).alias("size"),
            F.col("next").isNotNull().alias("climbs"),
        )
        state = store.save("below", state.round + 1, step, changed="climbs")
    return state


def bridges(graph: Graph, store: RoundStore | None = None) -> DataFrame:
    """``(a, b, cut_off)``: every bridge, and the number of vertices in the smaller part that its loss leaves.

    Direction, repeated edges and self-loops don't matter.
    """
    store = store or RoundStore.fresh(graph.vertices.sparkSession, "bridges")
    links = store.table("pairs", lambda: undirected_pairs(graph).select("a", "b"))
    groups = store.table("components", lambda: connected_components(graph, store))
    pairs = Graph(groups, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    start = F.when(F.col("id") == F.col("component"), F.lit(0).cast("long"))
    depths = propagate(pairs, start, message=F.col("value") + 1, store=store)
    forest = store.table("forest", lambda: _forest(links, depths))
    below = _gathered(forest, store).frame.select("id", "label", "size")
    cut = forest.filter("up IS NOT NULL").select("id", "up").join(below.filter("label = 0"), "id").join(groups, "id")
    totals = groups.groupBy("component").agg(F.count(F.lit(1)).alias("total"))
    return lookup(cut, totals, "component").select(
        F.least("id", "up").alias("a"), F.greatest("id", "up").alias("b"), F.least(F.col("size"), F.col("total") - F.col("size")).alias("cut_off")
    )
