"""Communities of high modularity: vertices move by gain, then communities merge.

With m links, a division into communities scores Q, the sum over communities of
L/m - (D/2m)^2, where L counts the links inside and D sums the members' degrees.

1. The labels of a neighbour vote are the first division.
2. Vertices move to the neighbouring community that raises Q most. A random half
   of them decides at a time, since neighbours that move at once can undo each
   other's gain. A round that doesn't raise Q is taken back and ends this step.
3. Communities become the vertices of a smaller graph with weighted links. Each
   picks the partner with the largest gain and joins it if that one is larger and
   stays itself. Of several that join one community, each is admitted only if it
   still gains after all before it, so every round raises Q. This ends when no
   two communities gain by merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.communities import label_propagation
from graphloom.operators.structure import join_vertices, neighbor_multiplicity

MOVES = 6
# A round of moves must raise Q by this much for another one to follow.
WORTHWHILE = 1e-4


def modularity(arcs: DataFrame, labels: DataFrame, m: int) -> float:
    """Q of ``labels`` ``(id, label)`` over ``arcs``, which hold each of the ``m`` links both ways."""
    there = labels.select(F.col("id").alias("nbr"), F.col("label").alias("nbr_label"))
    ends = arcs.join(labels, "id").join(there, "nbr").groupBy("label").agg(
        F.count_if(F.col("label") == F.col("nbr_label")).alias("inside"), F.count(F.lit(1)).alias("degree")
    )
    share = F.col("degree") / (2.0 * m)
    return ends.select(F.sum(F.col("inside") / (2.0 * m) - share * share)).first()[0] or 0.0


def _moved(arcs: DataFrame, labels: DataFrame, m: int, step: int) -> DataFrame:
    """Labels after half of the vertices moved to where each of them gains most."""
    ties = arcs.join(labels.select(F.col("id").alias("nbr"), "label"), "nbr").groupBy("id", "label").agg(F.count(F.lit(1)).alias("ties"))
    degrees = arcs.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    homes = labels.join(degrees, "id")
    totals = homes.groupBy("label").agg(F.sum("degree").alias("total"))
    deciding = homes.filter(F.xxhash64("id", F.lit(step)) % 2 == 0).select("id", "degree", F.col("label").alias("home"))
    others = F.col("total") - F.when(F.col("label") == F.col("home"), F.col("degree")).otherwise(0)
    # What the vertex is worth to a community, its own included, in units of 1/m.
    worth = F.col("ties") - F.col("degree") * others / (2.0 * m)
    options = ties.join(deciding, "id").join(totals, "label").withColumn("worth", worth)
    best = options.groupBy("id").agg(
        F.max(F.struct("worth", (F.col("label") == F.col("home")).alias("stays"), "label")).alias("best"),
        F.max(F.when(F.col("label") == F.col("home"), F.col("worth"))).alias("at_home"),
    )
    moves = best.filter(F.col("best.worth") > F.coalesce("at_home", F.lit(0.0))).select("id", F.col("best.label").alias("target"))
    return labels.join(moves, "id", "left").select("id", F.coalesce("target", "label").alias("label"))


def _gain(m: int) -> Column:
    """Gain of merging two communities in units of 1/m."""
    return F.col("links") - F.col("size_a") * F.col("size_b") / (2.0 * m)


def _joining(bonds: DataFrame, sizes: DataFrame, m: int) -> DataFrame:
    """``(community, target)`` for communities that join a larger one in this round.

    ``bonds`` is ``(a, b, links)`` both ways, ``sizes`` ``(community, size)``.
    """
    a = sizes.select(F.col("community").alias("a"), F.col("size").alias("size_a"))
    b = sizes.select(F.col("community").alias("b"), F.col("size").alias("size_b"))
    gaining = bonds.join(a, "a").join(b, "b").withColumn("gain", _gain(m)).filter("gain > 0")
    picks = gaining.groupBy("a").agg(F.max(F.struct("gain", "size_b", "b", "size_a", "links")).alias("p")).select("a", "p.*")
    rising = picks.filter((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))))
    # Only into communities that stay themselves in this round.
    rising = rising.join(rising.select(F.col("a").alias("b")), "b", "left_anti")
    earlier = Window.partitionBy("b").orderBy(F.desc(F.col("links") / F.col("size_a")), "a").rowsBetween(Window.unboundedPreceding, -1)
    crowd = F.col("size_b") + F.coalesce(F.sum("size_a").over(earlier), F.lit(0))
    admitted = rising.withColumn("crowd", crowd).filter(F.col("links") > F.col("size_a") * F.col("crowd") / (2.0 * m))
    return admitted.select(F.col("a").alias("community"), F.col("b").alias("target"))


def _merged(arcs: DataFrame, labels: DataFrame, m: int, store: RoundStore) -> DataFrame:
    """Labels after merging communities until no two gain by it."""
    there = labels.select(F.col("id").alias("nbr"), F.col("label").alias("b"))
    bonds = store.save(
        "bonds", 0, arcs.join(labels.withColumnRenamed("label", "a"), "id").join(there, "nbr").groupBy("a", "b").agg(F.count(F.lit(1)).alias("links"))
    ).frame
    places = bonds.select(F.col("a").alias("start"), F.col("a").alias("community")).distinct()
    step = 0
    while True:
        step += 1
        # Both ends of a community's inner links lie in it, so all its bonds add up to its degree.
        sizes = bonds.groupBy(F.col("a").alias("community")).agg(F.sum("links").alias("size"))
        joining = store.save("joining", step, _joining(bonds.filter("a != b"), sizes, m)).frame
        if joining.isEmpty():
            break
        to = F.coalesce("target", "community")
        places = store.save("places", step, places.join(joining, "community", "left").select("start", to.alias("community"))).frame
        for end in ("a", "b"):
            bonds = bonds.join(joining.withColumnRenamed("community", end), end, "left").withColumn(end, F.coalesce("target", end)).drop("target")
        bonds = store.save("bonds", step, bonds.groupBy("a", "b").agg(F.sum("links").alias("links"))).frame
    return labels.join(places.withColumnRenamed("start", "label"), "label").select("id", F.col("community").alias("label"))


def modularity_communities(graph: Graph, votes: int = 10, store: RoundStore | None = None) -> DataFrame:
    """``(id, community)`` for every vertex: the smallest id of its community.

    Q is at least that of the labels after ``votes`` rounds of the neighbour
    vote, and no two communities would raise it by merging. Direction, repeated
    edges and self-loops don't matter, and a vertex without links is alone.
    ``store`` may hold finished rounds of that vote.
    """
    spark = graph.vertices.sparkSession
    own = RoundStore.fresh(spark, "modularity_communities")
    arcs = own.table("arcs", lambda: neighbor_multiplicity(graph).select("id", "nbr"))
    m = arcs.count() // 2
    if not m:
        return graph.vertices.select("id", F.col("id").alias("community"))
    linked = arcs.select("id").distinct()
    labels = own.save("labels", 0, label_propagation(graph, votes, store=store).join(linked, "id", "left_semi")).frame
    score = modularity(arcs, labels, m)
    for step in range(1, MOVES + 1):
        moved = own.save("labels", step, _moved(arcs, labels, m, step)).frame
        before, after = score, modularity(arcs, moved, m)
        if after <= before:
            break
        labels, score = moved, after
        if after - before < WORTHWHILE:
            break
    merged = own.save("merged", 0, _merged(arcs, labels, m, own)).frame
    smallest = merged.groupBy("label").agg(F.min("id").alias("community"))
    named = merged.join(smallest, "label").select("id", "community")
    return graph.vertices.select("id").join(named, "id", "left").select("id", F.coalesce("community", "id").alias("community"))
