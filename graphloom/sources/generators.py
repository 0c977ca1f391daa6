"""Synthetic graphs generated on the cluster.

``lognormal_graph`` draws each vertex's out-degree from a log-normal
distribution and its targets uniformly, with replacement. Every draw is a hash
of ``(seed, vertex, draw number, purpose)``, so the graph depends only on the
seed, never on partitioning, and each task generates its own vertices' edges.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.hashing import hash64
from graphloom.graph import Graph

# Log-normal degree defaults: mean and standard deviation of the underlying normal.
DEFAULT_MU = 4.0
DEFAULT_SIGMA = 1.3
# Coefficients of Wichura's approximation AS 241 to the normal quantile, numerator and denominator,
# highest power first: for the middle, the tails and the far tails.
_MIDDLE = (
    (2509.0809287301227, 33430.57558358813, 67265.7709270087, 45921.95393154987, 13731.69376550946, 1971.5909503065513, 133.14166789178438, 3.3871328727963665),
    (5226.495278852854, 28729.085735721943, 39307.89580009271, 21213.794301586597, 5394.196021424751, 687.1870074920579, 42.31333070160091, 1.0),
)
_TAIL = (
    (0.0007745450142783414, 0.022723844989269184, 0.2417807251774506, 1.2704582524523684, 3.6478483247632045, 5.769497221460691, 4.630337846156546, 1.4234371107496835),
    (1.0507500716444169e-09, 0.0005475938084995345, 0.015198666563616457, 0.14810397642748008, 0.6897673349851, 1.6763848301838038, 2.053191626637759, 1.0),
)
_FAR_TAIL = (
    (2.0103343992922881e-07, 2.7115555687434876e-05, 0.0012426609473880784, 0.026532189526576124, 0.29656057182850487, 1.7848265399172913, 5.463784911164114, 6.657904643501103),
    (2.0442631033899397e-15, 1.421511758316446e-07, 1.8463183175100548e-05, 0.0007868691311456133, 0.014875361290850615, 0.1369298809227358, 0.599832206555888, 1.0),
)
# Edges one generating task should produce, to size the vertex ranges.
EDGES_PER_TASK = 4_000_000


def _uniform(seed: int, *keys: Column) -> Column:
    """Uniform draw in (0, 1) from the hash of the keys."""
    return (F.shiftrightunsigned(hash64(seed, *keys), 12) + F.lit(0.5)) / F.lit(2.0**52)


def normal_quantile(p: Column) -> Column:
    """The value below which a standard normal variable lies with probability ``p``, for ``p`` in (0, 1)."""

    def ratio(parts: tuple[tuple[float, ...], ...], r: Column) -> Column:
        above, below = (reduce(lambda sum_, c: sum_ * r + F.lit(c), part[1:], F.lit(part[0])) for part in parts)
        return above / below

    q = p - F.lit(0.5)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    tail = F.when(r <= 5, ratio(_TAIL, r - F.lit(1.6))).otherwise(ratio(_FAR_TAIL, r - F.lit(5.0)))
    return F.when(F.abs(q) <= 0.425, q * ratio(_MIDDLE, F.lit(0.180625) - q * q)).otherwise(F.signum(q) * tail)


def uniform_target(n: int, seed: int, *keys: Column) -> Column:
    """Uniform vertex in ``[0, n)``."""
    return F.pmod(hash64(seed, *keys), F.lit(n).cast("long"))


def _range_parts(spark: SparkSession, n: int, mu: float, sigma: float) -> int:
    """Tasks for ``n`` vertices: enough that each makes about ``EDGES_PER_TASK``
    edges at the log-normal mean degree ``exp(mu + sigma^2 / 2)``, capped at n."""
    mean_degree = min(math.exp(mu + sigma * sigma / 2), float(n))
    wanted = math.ceil(n * mean_degree / EDGES_PER_TASK)
    return max(1, min(n, max(spark.sparkContext.defaultParallelism, wanted)))


def lognormal_edges(
    spark: SparkSession,
    n: int,
    seed: int,
    mu: float = DEFAULT_MU,
    sigma: float = DEFAULT_SIGMA,
) -> DataFrame:
    """``(src, dst, weight)`` edges over vertices ``0 .. n-1``, unit weights.

    A vertex's degree is the floor of ``exp(mu + sigma * z)`` for a normal ``z``,
    drawn by inverse transform from the part of the distribution below ``n``;
    each of its edges points at a uniform target in ``[0, n)``.
    """
    if n < 1:
        raise ValueError("a graph needs at least one vertex")
    vid = F.col("id")

    below = math.erfc((mu - math.log(n)) / (sigma * math.sqrt(2))) / 2
    # A share too small for a double leaves the largest degree alone.
    z = normal_quantile(F.greatest(_uniform(seed, vid, F.lit(1)) * F.lit(below), F.lit(1e-300)))
    degree = F.least(F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)), F.lit(n - 1)).cast("long")
    vertices = spark.range(0, n, 1, _range_parts(spark, n, mu, sigma)).select(vid, degree.alias("degree"))
    slots = vertices.filter(F.col("degree") > 0).select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("degree"))).alias("j")
    )
    target = uniform_target(n, seed, F.col("src"), F.col("j"), F.lit(3))
    return slots.select("src", target.alias("dst"), F.lit(1.0).alias("weight"))


def lognormal_graph(
    spark: SparkSession,
    n: int,
    seed: int,
    mu: float = DEFAULT_MU,
    sigma: float = DEFAULT_SIGMA,
) -> Graph:
    """Log-normal graph with all ``n`` vertices, including those of degree 0."""
    vertices = spark.range(0, n, 1, _range_parts(spark, n, mu, sigma)).select(F.col("id"), F.lit(True).alias("listed"))
    return Graph(vertices, lognormal_edges(spark, n, seed, mu, sigma))


def lognormal_degree_counts(graph: Graph) -> DataFrame:
    """``(degree, vertices)``: how many vertices drew each out-degree, 0 included.

    Degrees are edge rows per source, combined on the map side, then joined
    to all vertices so that vertices without edges count at degree 0.
    """
    rows_per_src = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    per_vertex = graph.vertices.select("id").join(rows_per_src, "id", "left")
    degree = F.coalesce(F.col("degree"), F.lit(0).cast("long"))
    return per_vertex.groupBy(degree.alias("degree")).agg(F.count(F.lit(1)).alias("vertices"))
