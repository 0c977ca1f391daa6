"""Triangle enumeration, triangle counts and clustering coefficients.

Triangles live on the undirected simple graph: linked unordered pairs of
different vertices, direction and repeats ignored. Each pair is pointed from
its endpoint of lower ``(degree, id)`` to the higher one. A wedge is two such
arcs ``t1 -> t2 -> t3``, and it closes when ``t1 -> t3`` exists. Every triangle
is then found exactly once, and no vertex has more than ``sqrt(2m)`` outgoing
arcs, so the wedge join produces O(m^1.5) rows at most: a hub points at
nobody and adds no wedges of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.hashing import keep_with_probability
from graphloom.graph import Graph
from graphloom.operators.structure import join_vertices, lookup, pair_degrees, undirected_pairs


def oriented_pairs(pairs: DataFrame) -> DataFrame:
    """``(u, v, mult)``: each pair pointed from lower to higher ``(degree, id)``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    with_deg = lookup(lookup(pairs, degree.toDF("a", "deg_a"), "a"), degree.toDF("b", "deg_b"), "b")
    forward = (F.col("deg_a") < F.col("deg_b")) | ((F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b")))
    return with_deg.select(
        F.when(forward, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(forward, F.col("b")).otherwise(F.col("a")).alias("v"),
        "mult",
    )


def enumerate_triangles(pairs: DataFrame) -> DataFrame:
    """Each triangle once: ``t1, t2, t3`` and the mults of its three pairs."""
    arcs = oriented_pairs(pairs)
    first = arcs.select(F.col("u").alias("t1"), F.col("v").alias("t2"), F.col("mult").alias("m12"))
    second = arcs.select(F.col("u").alias("t2"), F.col("v").alias("t3"), F.col("mult").alias("m23"))
    closing = arcs.select(F.col("u").alias("t1"), F.col("v").alias("t3"), F.col("mult").alias("m13"))
    return first.join(second, "t2").join(closing, ["t1", "t3"]).select("t1", "t2", "t3", "m12", "m23", "m13")


def triangles(graph: Graph) -> DataFrame:
    return enumerate_triangles(undirected_pairs(graph))


def triangle_count(graph: Graph) -> DataFrame:
    """One row: the exact number of triangles, 0 for a graph without any."""
    return triangles(graph).agg(F.count(F.lit(1)).alias("triangles"))


def triangle_count_approx(graph: Graph, p: float = 0.5, seed: int = 745623) -> DataFrame:
    """One row: triangles among the pairs kept by a seeded draw, divided by p^3.

    The draw hashes ``seed:a:b`` of each unordered pair ``a < b``, so both
    directions of a reciprocal pair share one fate and the estimate is
    unbiased. At ``p = 1`` it equals the exact count.
    """
    pairs = undirected_pairs(graph)
    kept = pairs.filter(keep_with_probability(p, seed, F.col("a"), F.col("b")))
    return enumerate_triangles(kept).agg((F.count(F.lit(1)) / F.lit(float(p) ** 3)).alias("estimate"))


def corner_rows(tri: DataFrame) -> DataFrame:
    """Three rows per triangle: ``id`` a corner, ``pair_product`` the product of
    the mults of the two pairs meeting at it."""
    return tri.select(
        F.inline(
            F.array(
                F.struct(F.col("t1").alias("id"), (F.col("m12") * F.col("m13")).alias("pair_product")),
                F.struct(F.col("t2").alias("id"), (F.col("m12") * F.col("m23")).alias("pair_product")),
                F.struct(F.col("t3").alias("id"), (F.col("m13") * F.col("m23")).alias("pair_product")),
            )
        )
    )


def triangles_per_vertex(graph: Graph) -> DataFrame:
    """Triangles through every vertex, 0 included; sums to 3 x the count."""
    per_corner = corner_rows(triangles(graph)).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return join_vertices(graph, per_corner, {"triangles": 0})


def clustering_coefficient(graph: Graph, mode: str = "weighted") -> DataFrame:
    """Local clustering coefficient of every vertex.

    ``mode='undirected'`` is the textbook ``2T / (k(k-1))``. The default
    ``'weighted'`` counts each triangle at a corner ``v`` with the product of
    the mults of its two pairs at ``v`` (1 or 2 each), adds the total mult of
    ``v``'s pairs when ``v`` has a self-loop, and divides by ``k(k-1)``. A
    one-way triangle then scores 0.5 per corner and a fully reciprocal one 2.0,
    so values can exceed 1. Vertices with ``k <= 1`` score 0.
    """
    if mode not in ("weighted", "undirected"):
        raise ValueError(f"unknown mode {mode!r}")
    pairs = undirected_pairs(graph)
    degrees = pair_degrees(pairs)
    corners = corner_rows(enumerate_triangles(pairs))
    if mode == "undirected":
        per_vertex = corners.groupBy("id").agg((2 * F.count(F.lit(1))).alias("total"))
        stats = degrees.join(per_vertex, "id", "left").select(
            "id", "k", F.coalesce(F.col("total"), F.lit(0)).alias("total")
        )
    else:
        per_vertex = corners.groupBy("id").agg(F.sum("pair_product").alias("total"))
        loops = graph.edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct()
        stats = (
            degrees.join(per_vertex, "id", "left")
            .join(loops.withColumn("loop", F.lit(1)), "id", "left")
            .select(
                "id",
                "k",
                (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("loop"), F.lit(0)) * F.col("mult_sum")).alias(
                    "total"
                ),
            )
        )
    k = F.col("k")
    coefficient = F.when(k > 1, F.col("total").cast("double") / (k * (k - 1))).otherwise(F.lit(0.0))
    return join_vertices(graph, stats.select("id", coefficient.alias("coefficient")), {"coefficient": 0.0})


def average_clustering(graph: Graph) -> DataFrame:
    """One row: vertex count and mean textbook coefficient over all vertices."""
    return clustering_coefficient(graph, mode="undirected").agg(
        F.count(F.lit(1)).alias("vertices"), F.avg("coefficient").alias("average")
    )


def common_neighbors(graph: Graph) -> DataFrame:
    """For each linked pair ``a < b``: how many vertices are linked to both.

    A shared neighbour of a linked pair closes a triangle, so this counts the
    triangles on each pair instead of intersecting neighbour lists.
    """
    pairs = undirected_pairs(graph).select("a", "b")
    tri = triangles(graph)
    sides = tri.select(
        F.inline(
            F.array(
                F.struct(F.col("t1").alias("x"), F.col("t2").alias("y")),
                F.struct(F.col("t2").alias("x"), F.col("t3").alias("y")),
                F.struct(F.col("t1").alias("x"), F.col("t3").alias("y")),
            )
        )
    ).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    shared = sides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return pairs.join(shared, ["a", "b"], "left").select("a", "b", F.coalesce(F.col("common"), F.lit(0)).alias("common"))
