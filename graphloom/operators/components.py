"""Weakly connected components by contracting neighbourhoods.

This follows Łącki et al., "Connected Components at Scale via Local Contractions"
(2018). In each round the vertices get a fresh random order. Every vertex takes
as its label the first vertex of its closed neighbourhood, all vertices with one
label become a single vertex of a smaller graph, and links inside it vanish. Labels
never leave a component, so the rounds end when every component has shrunk to
one vertex. Their number grows with the logarithm of the largest component, and
since most links vanish in the first rounds, all rounds together move the links only
a few times. Propagating the minimum id one hop per round would instead take as
many rounds as the component's diameter.

Each step is an aggregation by vertex (a minimum, combined on the map side)
joined back to the links of that vertex, so a hub vertex reaches the shuffle as
one partial minimum per task, and its links are split over tasks in the join.
Every round is written to a ``RoundStore``, which cuts the lineage and lets a
restarted job continue from its last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.structure import lookup


def _canonical_links(links: DataFrame) -> DataFrame:
    """Distinct undirected non-loop links as ``(src, dst)`` with ``src > dst``."""
    e = links.filter(F.col("src") != F.col("dst"))
    return e.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()


def _labels(links: DataFrame, round_no: int) -> DataFrame:
    """``(id, label)``: the first vertex of every closed neighbourhood in this round's order."""

    def place(vertex: str) -> Column:
        return F.xxhash64(vertex, F.lit(round_no))

    both = links.select(F.col("src").alias("id"), F.col("dst").alias("nbr")).unionByName(
        links.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    )
    first = both.groupBy("id").agg(F.min_by("nbr", place("nbr")).alias("nbr"))
    return first.select("id", F.when(place("id") < place("nbr"), F.col("id")).otherwise(F.col("nbr")).alias("label"))


def _contracted(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links between different labels."""
    for end in ("src", "dst"):
        links = lookup(links, labels.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("label", end)
    return _canonical_links(links)


def _named(levels: list[DataFrame]) -> DataFrame:
    """``(id, component)`` for every vertex with links, from the labels of all rounds."""
    last = levels[-1]
    for labels in reversed(levels[:-1]):
        onward = last.select(F.col("id").alias("label"), F.col("label").alias("next"))
        # A label without links in the next round is a whole component.
        last = lookup(labels, onward, "label", "left").select("id", F.coalesce("next", "label").alias("label"))
    smallest = last.groupBy("label").agg(F.min("id").alias("component"))
    return lookup(last, smallest, "label").select("id", "component")


def connected_components(graph: Graph, store: RoundStore | None = None) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id of its weakly connected component.

    Edge direction and self-loops are ignored; a vertex without links is its
    own component.
    """
    spark = graph.vertices.sparkSession
    store = store or RoundStore.fresh(spark, "connected_components")
    saved = store.latest("links") or store.save("links", 0, _canonical_links(graph.edges.select("src", "dst")))
    levels = [store.latest(f"labels-{done}").frame for done in range(saved.round)]
    while not saved.frame.isEmpty():
        links, round_no = saved.frame, saved.round
        levels.append(store.table(f"labels-{round_no}", lambda: _labels(links, round_no)))
        saved = store.save("links", round_no + 1, _contracted(links, levels[-1]))
    if not levels:
        return graph.vertices.select("id", F.col("id").alias("component"))
    named = store.table("named", lambda: _named(levels))
    return (
        graph.vertices.select("id")
        .join(named, "id", "left")
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, size)``: vertices per component."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
