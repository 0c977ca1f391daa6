"""Product graph of a graph with itself, restricted to connected components.

The pair ``(a, b)`` links to ``(x, y)`` for every edge ``a -> x`` and every edge
``b -> y`` with ``a`` and ``b`` in one weakly connected component. The output
is the sum over components of the squared edge count, so this is meant for
graphs of small components; each component's rows are produced by one join
key, and no pair across components is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.components import connected_components


def pair_graph(graph: Graph, store: RoundStore | None = None) -> DataFrame:
    """``(a, b, x, y)`` for every ordered choice of two distinct edges of one component."""
    components = connected_components(graph, store=store)
    edges = graph.distinct_edges().join(components.select(F.col("id").alias("src"), "component"), "src")
    left = edges.select("component", F.col("src").alias("a"), F.col("dst").alias("x"))
    right = edges.select("component", F.col("src").alias("b"), F.col("dst").alias("y"))
    return left.join(right, "component").select("a", "b", "x", "y")
