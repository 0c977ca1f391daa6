"""Strongly connected components by spreading labels both ways.

Vertices get random labels, a hash of their ids. Every vertex learns the
smallest label among all vertices that reach it, and the smallest among all that
it reaches. Where both are equal, the vertex lies on a cycle with the vertex of
that label, and all vertices with that pair of labels form one component. Two
vertices of one component always learn the same two labels, so links between
unlike vertices are dropped and the rest is worked on again. Vertices without
links in one of the two directions are trimmed first.

Labels take short cuts: what reaches the vertex named by my label reaches me as
well. Because labels are random, a cycle or chain of n vertices then settles in
O(log n) rounds, not in n. Only labels that changed are sent on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore, Saved, bounded_broadcast

# Times that a round removes vertices without links in one of the directions.
TRIMS = 2


def _trimmed(links: DataFrame) -> DataFrame:
    """Links whose source has a link into it and whose target has one out of it."""
    for _ in range(TRIMS):
        entered = links.select(F.col("dst").alias("src")).distinct()
        left = links.select(F.col("src").alias("dst")).distinct()
        links = links.join(entered, "src", "left_semi").join(left, "dst", "left_semi")
    return links


def _spread(links: DataFrame, state: Saved) -> DataFrame:
    """One round: smaller labels move along links in both directions, then take short cuts."""
    labels = state.frame
    news = bounded_broadcast(labels.filter("changed").select("id", "ahead", "behind"), state.changed)
    forward = links.join(news.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "ahead", F.lit(None).cast("long").alias("behind"))
    backward = links.join(news.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), F.lit(None).cast("long").alias("ahead"), "behind")
    heard = forward.unionByName(backward).groupBy("id").agg(F.min("ahead").alias("ahead_heard"), F.min("behind").alias("behind_heard"))
    via_ahead = labels.select(F.col("id").alias("ahead"), F.col("ahead").alias("ahead_cut"))
    via_behind = labels.select(F.col("id").alias("behind"), F.col("behind").alias("behind_cut"))
    known = labels.drop("changed").join(heard, "id", "left").join(via_ahead, "ahead").join(via_behind, "behind")
    return known.select(
        "id",
        F.least("ahead", "ahead_heard", "ahead_cut").alias("ahead"),
        F.least("behind", "behind_heard", "behind_cut").alias("behind"),
        ((F.least("ahead_heard", "ahead_cut") < F.col("ahead")) | (F.least("behind_heard", "behind_cut") < F.col("behind"))).alias("changed"),
    )


def _settled(links: DataFrame, store: RoundStore, name: str) -> DataFrame:
    """``(id, ahead, behind)``: the smallest labels that reach each vertex and that it reaches."""
    state = store.latest(name)
    if state is None:
        ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        own = ids.select("id", F.col("id").alias("ahead"), F.col("id").alias("behind"), F.lit(True).alias("changed"))
        state = store.save(name, 0, own, changed="changed")
    while state.changed:
        state = store.save(name, state.round + 1, _spread(links, state), changed="changed")
    return state.frame.drop("changed")


def strongly_connected_components(graph: Graph, store: RoundStore | None = None) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id it shares a directed cycle with, or its own.

    Repeated edges and self-loops don't matter. Ids are told apart by a 64-bit
    hash, which for integer ids never makes two equal.
    """
    store = store or RoundStore.fresh(graph.vertices.sparkSession, "strongly_connected_components")
    current = store.latest("links")
    if current is None:
        links = graph.edges.filter(F.col("src") != F.col("dst")).select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
        current = store.save("links", 0, _trimmed(links.distinct()))
    members = store.latest("members")
    while not current.frame.isEmpty():
        step = current.round + 1
        labels = _settled(current.frame, store, f"labels-{step}")
        if members is None or members.round < step:
            found = labels.filter("ahead = behind").select(F.col("id").alias("label"), F.col("ahead").alias("root"))
            members = store.save("members", step, found if members is None else members.frame.unionByName(found))
        unfinished = labels.filter("ahead != behind")
        same = F.struct("ahead", "behind")
        inside = (
            current.frame.join(unfinished.select(F.col("id").alias("src"), same.alias("src_labels")), "src")
            .join(unfinished.select(F.col("id").alias("dst"), same.alias("dst_labels")), "dst")
            .filter("src_labels = dst_labels")
            .select("src", "dst")
        )
        current = store.save("links", step, _trimmed(inside))
    ids = graph.vertices.select("id")
    if members is None:
        return ids.select("id", F.col("id").alias("component"))
    rooted = ids.withColumn("label", F.xxhash64("id")).join(members.frame, "label", "left").select("id", "root")
    smallest = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("id", F.coalesce("smallest", "id").alias("component"))
