"""Greedy colouring of a graph, all independent vertices at a time.

Vertices stand in a fixed order: those with more neighbours first, equal ones by
a hash of their ids. Each takes the smallest colour that no earlier neighbour
has. That depends on the order alone, so the colours are the same for any
partitioning, and no vertex could take a smaller one.

A colour is final once those of all earlier neighbours are. Each step works on
the vertices that are not final yet. The hash keeps chains of vertices that wait
for each other short: their length grows with the logarithm of the graph's size.
Putting hubs first means that they wait for almost nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.structure import join_vertices, lookup, neighbor_multiplicity

# Steps that are planned together before their result is written.
STEPS = 4


def _earlier_neighbors(graph: Graph) -> DataFrame:
    """``(id, nbr)``: the neighbours that come before each vertex; ``nbr`` is null for a vertex that comes first."""
    arcs = neighbor_multiplicity(graph).select("id", "nbr")
    degrees = arcs.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    known = lookup(lookup(arcs, degrees, "id"), degrees.select(F.col("id").alias("nbr"), F.col("k").alias("nbr_k")), "nbr")

    def place(vertex: str, degree: str) -> Column:
        return F.struct((-F.col(degree)).alias("k"), F.xxhash64(vertex).alias("h"), F.col(vertex).alias("v"))

    earlier = F.when(place("nbr", "nbr_k") < place("id", "k"), F.col("nbr"))
    return known.select("id", earlier.alias("nbr")).distinct()


def _recolored(waiting: DataFrame, colors: DataFrame) -> DataFrame:
    """The smallest colour that no earlier neighbour has now, and whether they are all final."""
    taken = lookup(waiting, colors.withColumnRenamed("id", "nbr"), "nbr").groupBy("id", "color").agg(F.min("final").alias("final"))
    # In ascending order the taken colours equal their places up to the first gap.
    place = F.row_number().over(Window.partitionBy("id").orderBy("color")) - 1
    return (
        taken.withColumn("place", place).groupBy("id").agg(F.count_if(F.col("color") == F.col("place")).cast("int").alias("color"), F.min("final").alias("final"))
    )


def graph_coloring(graph: Graph, store: RoundStore | None = None) -> DataFrame:
    """``(id, color)`` for every vertex, from 0; linked vertices never share a colour.

    A vertex of colour c has neighbours of all smaller colours. Direction,
    repeated edges and self-loops don't matter.
    """
    store = store or RoundStore.fresh(graph.vertices.sparkSession, "graph_coloring")
    earlier = store.table("earlier", lambda: _earlier_neighbors(graph))
    state = store.latest("colors")
    if state is None:
        first = earlier.groupBy("id").agg(F.lit(0).alias("color"), (F.count("nbr") == 0).alias("final"))
        state = store.save("colors", 0, first.withColumn("open", ~F.col("final")), changed="open")
    while state.changed:
        colors = state.frame.select("id", "color", "final")
        final = colors.filter("final")
        waiting = earlier.filter("nbr IS NOT NULL").join(colors.filter("NOT final"), "id", "left_semi")
        for _ in range(STEPS):
            colors = final.unionByName(_recolored(waiting, colors))
        state = store.save("colors", state.round + 1, colors.withColumn("open", ~F.col("final")), changed="open")
    return join_vertices(graph, state.frame.select("id", "color"), {"color": 0})
