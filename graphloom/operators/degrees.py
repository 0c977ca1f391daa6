"""Degree distributions.

The fraction's divisor is the number of all vertices, taken as a scalar
subquery: Spark runs the one-row count once and inlines the value, so no join
or cross product is needed to divide by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators.structure import in_degrees, out_degrees


def _distribution(degrees: DataFrame, degree_col: str, graph: Graph) -> DataFrame:
    total = graph.vertices.select(F.count(F.lit(1))).scalar()
    histogram = degrees.groupBy(F.col(degree_col).alias("degree")).agg(F.count(F.lit(1)).alias("vertices"))
    return histogram.select("degree", (F.col("vertices") / total).alias("fraction")).orderBy("degree")


def degree_distribution(graph: Graph) -> DataFrame:
    """Share of all vertices at each out-degree, ascending; no degree-0 row.

    Fractions sum to less than 1 when some vertex has no out-edge.
    """
    return _distribution(out_degrees(graph), "out_degree", graph)


def in_degree_distribution(graph: Graph) -> DataFrame:
    """Share of all vertices at each in-degree, ascending; no degree-0 row."""
    return _distribution(in_degrees(graph), "in_degree", graph)
