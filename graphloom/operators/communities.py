"""Community detection by neighbour label vote (label propagation).

Every vertex starts with its own id as label. In a round, each distinct
non-loop edge ``u -> v`` gives ``v`` a vote for ``u``'s label and ``u`` a vote
for ``v``'s, so a reciprocal neighbour votes twice. All vertices then take the
label with most votes at once, ties going to the smallest label; a vertex
without votes keeps its label.

The arcs lie in place by sender for all rounds. A round moves the labels to them
and every vote once to its vertex, where votes are counted per label and the best
``(-votes, label)`` is taken. The votes for a hub are dealt over several tasks by
label, so they never land in a single one as a whole.

Once few labels change (at most a tenth of the vertices, and few enough to
broadcast), only vertices with a neighbour whose label changed in the previous
round vote again. Every other vertex would get exactly the votes it got
before, so it keeps its label. The changed vertices and then the affected
ones are counted and broadcast, so such a round filters the arcs in place and
moves only the votes of the voters; any larger round votes in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import BROADCAST_ROWS, RoundStore
from graphloom.operators.placement import PlacedArcs, lane
from graphloom.operators.structure import vertex_arcs


def vote(placed: PlacedArcs, labels: DataFrame, voters: DataFrame) -> DataFrame:
    """``(id, label)``: the winning label of every vertex with votes."""
    ballots = placed.send(labels.select(F.col("id").alias("nbr"), "label"), voters).select("id", "label")
    # Each arc has its reverse, so the hubs among senders are those among receivers.
    dealt = ballots.withColumn("lane", lane("id", placed.hubs, "label")).repartition("id", "lane")
    counts = dealt.groupBy("id", "lane", "label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy("id", "lane").agg(F.min(F.struct((-F.col("votes")).alias("neg_votes"), "label")).alias("best"))
    return best.groupBy("id").agg(F.min("best").alias("best")).select("id", "best.label")


def _winners(ballots: DataFrame) -> DataFrame:
    """The label with most ``(id, label)`` rows of every id, and their number."""
    counts = ballots.groupBy("id", "label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy("id").agg(F.min(F.struct((-F.col("votes")).alias("neg_votes"), "label")).alias("best"))
    return best.select("id", F.col("best.label").alias("label"), (-F.col("best.neg_votes")).alias("votes"))


def neighbor_label_mode(graph: Graph) -> DataFrame:
    """Most frequent neighbour id of each vertex with votes, and its votes."""
    return _winners(vertex_arcs(graph).withColumnRenamed("nbr", "label"))


# Vote again only among neighbours of changed labels when at most this share
# of all vertices changed.
ACTIVE_SHARE = 0.1


def _small(rows: int | None, total: int) -> bool:
    return rows is not None and rows <= BROADCAST_ROWS and rows <= ACTIVE_SHARE * total


def _voters(arcs: DataFrame, labels: DataFrame, changed: int | None, total: int) -> DataFrame:
    """The arcs that must vote this round.

    All arcs, unless few labels changed; then only the arcs of vertices with a
    neighbour whose label changed, provided those vertices are few as well.
    """
    if not _small(changed, total):
        return arcs
    moved = F.broadcast(labels.filter(F.col("changed")).select(F.col("id").alias("nbr")))
    affected = arcs.join(moved, "nbr", "left_semi").select("id").distinct()
    if not _small(affected.count(), total):
        return arcs
    return arcs.join(F.broadcast(affected), "id", "left_semi")


def _step(placed: PlacedArcs, labels: DataFrame, voters: DataFrame) -> DataFrame:
    winners = vote(placed, labels, voters).withColumnRenamed("label", "winner")
    joined = labels.select("id", F.col("label").alias("old")).join(winners, "id", "left")
    label = F.coalesce(F.col("winner"), F.col("old"))
    return joined.select("id", label.alias("label"), (label != F.col("old")).alias("changed"))


def label_propagation(
    graph: Graph,
    max_iter: int = 10,
    stop_when_stable: bool = True,
    store: RoundStore | None = None,
) -> DataFrame:
    """``(id, label)`` after ``max_iter`` synchronous rounds.

    With ``stop_when_stable`` the loop ends early after a round that changed no
    label, which gives the same labels. Each round is written to ``store``; a
    restarted job continues after the last finished round.
    """
    if max_iter < 0:
        raise ValueError("max_iter must not be negative")
    spark = graph.vertices.sparkSession
    store = store or RoundStore.fresh(spark, "label_propagation")
    arcs = store.table("arcs", lambda: vertex_arcs(graph))
    saved = store.latest("labels")
    if saved is None:
        start = graph.vertices.select("id", F.col("id").alias("label"), F.lit(True).alias("changed"))
        saved = store.save("labels", 0, start, changed="changed")
    labels, round_no, changed = saved.frame, saved.round, saved.changed
    total = None
    with PlacedArcs(arcs, "nbr", "id") as placed:
        while round_no < max_iter and not (stop_when_stable and round_no > 0 and changed == 0):
            if round_no == 0:
                voters = placed.arcs
            else:
                total = labels.count() if total is None else total
                voters = _voters(placed.arcs, labels, changed, total)
            round_no += 1
            saved = store.save("labels", round_no, _step(placed, labels, voters), changed="changed")
            labels, changed = saved.frame, saved.changed
    return labels.select("id", "label")


def label_propagation_rounds(graph: Graph, rounds: int = 3, store: RoundStore | None = None) -> DataFrame:
    """The same vote run for exactly ``rounds`` rounds, never stopping early."""
    return label_propagation(graph, max_iter=rounds, stop_when_stable=False, store=store)


def community_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))


def community_triangles(labels: DataFrame, tri: DataFrame) -> DataFrame:
    """Size of each community and the triangles with all corners inside it."""
    lab = labels.select("id", "label")
    inside = (
        tri.select("t1", "t2", "t3")
        .join(lab.select(F.col("id").alias("t1"), F.col("label").alias("l1")), "t1")
        .join(lab.select(F.col("id").alias("t2"), F.col("label").alias("l2")), "t2")
        .join(lab.select(F.col("id").alias("t3"), F.col("label").alias("l3")), "t3")
        .filter((F.col("l1") == F.col("l2")) & (F.col("l2") == F.col("l3")))
        .groupBy(F.col("l1").alias("label"))
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return community_sizes(lab).join(inside, "label", "left").select(
        "label", "size", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )
