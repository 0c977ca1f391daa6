"""Structural graph operators: deduplication, degrees, neighbourhoods, maps.

Every operator returns a lazy DataFrame. Degrees and multiplicities are built
with aggregations that combine on the map side, so a hub vertex with a large
share of the edges reaches the shuffle as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.hashing import keep_with_probability
from graphloom.graph import Graph

INFINITY = float("inf")


def usable_weight(weight: Column) -> Column:
    """The weight, or null when it is null or NaN."""
    return F.when(~F.isnan(weight), weight)


def dedupe_edges(graph: Graph, weight: str | None = "weight", keep: Callable[[Column], Column] = F.min) -> DataFrame:
    """One edge per ordered pair; ``keep`` merges the usable weights, min by default."""
    if weight is None:
        return graph.distinct_edges()
    return graph.edges.groupBy("src", "dst").agg(keep(usable_weight(F.col(weight))).alias(weight))


def edge_multiplicity(graph: Graph) -> DataFrame:
    """Distinct ordered pairs with the number of edge rows carrying each."""
    return graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity"))


def out_degrees(graph: Graph) -> DataFrame:
    """Distinct targets per source; vertices without out-edges have no row."""
    return graph.distinct_edges().groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(graph: Graph) -> DataFrame:
    """Distinct sources per target; vertices without in-edges have no row."""
    return graph.distinct_edges().groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def vertex_count(graph: Graph) -> DataFrame:
    return graph.vertices.agg(F.count(F.lit(1)).alias("vertices"))


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Every row with the columns that ``table`` has for its ``key``.

    Rows without an entry are dropped, or kept with nulls if ``how`` is "left".

    ``table`` has one row per key. Adaptive execution splits the rows of a hot
    key, such as a hub vertex, over several tasks, but only where both sides come
    straight from a shuffle. An aggregated table would skip it, as it already lies
    by key. Joining on a bit of the key's hash as well makes Spark shuffle both
    sides; a whole hash would add eight bytes to every row that is moved.
    """
    spread = F.xxhash64(key) % 2
    return rows.withColumn("_spread", spread).join(table.withColumn("_spread", spread), [key, "_spread"], how).drop("_spread")


def join_vertices(
    graph: Graph,
    table: DataFrame,
    defaults: dict[str, object],
    on: str = "id",
) -> DataFrame:
    """Left-join a per-vertex table onto all vertices, filling missing values.

    Exactly one row per vertex comes out: the table must be keyed by ``on``.
    """
    joined = graph.vertices.select("id").join(table.withColumnRenamed(on, "id"), "id", "left")
    return joined.select(
        "id",
        *[F.coalesce(F.col(name), F.lit(value)).alias(name) for name, value in defaults.items()],
    )


def map_vertices(graph: Graph, **columns: Column) -> Graph:
    """New per-vertex values; the vertex set is unchanged."""
    return graph.with_vertices(graph.vertices.withColumns(columns))


def map_edges(graph: Graph, **columns: Column) -> Graph:
    """New per-edge values; every edge row is kept."""
    return graph.with_edges(graph.edges.withColumns(columns))


def source_distance(source: int) -> Column:
    """0.0 at the source vertex and positive infinity elsewhere."""
    return F.when(F.col("id") == F.lit(source), F.lit(0.0)).otherwise(F.lit(INFINITY))


def triplets(graph: Graph, attributes: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Every edge row with the attributes of both endpoints.

    ``attributes`` is keyed by ``key``; an endpoint without an attribute row
    gets nulls. Both joins are left joins, so no edge row is lost.
    """
    attrs = attributes.select(F.col(key).alias("_id"), *columns)
    src_side = attrs.select(F.col("_id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in columns])
    dst_side = attrs.select(F.col("_id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in columns])
    return graph.edges.join(src_side, "src", "left").join(dst_side, "dst", "left")


def sample_edges(graph: Graph, p: float, seed: int) -> Graph:
    """Seeded Bernoulli sample of the distinct directed edges; all vertices kept."""
    edges = graph.distinct_edges()
    kept = edges.filter(keep_with_probability(p, seed, F.col("src"), F.col("dst")))
    return Graph(graph.vertices, kept)


def neighbor_ids(graph: Graph) -> DataFrame:
    """Sorted outgoing neighbour list per vertex, repeats kept, empty if none.

    The list is the output itself, so one row holds all of a vertex's edges;
    the graph algorithms below never build such lists.
    """
    lists = graph.edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    return graph.vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")).alias("neighbors")
    )


def undirected_pairs(graph: Graph) -> DataFrame:
    """Linked unordered pairs ``a < b`` without self-loops, with ``mult``.

    ``mult`` is how many of the two directions occur (1 or 2). One aggregation
    over the raw edges does both the deduplication and the direction count.
    """
    e = graph.edges.filter(F.col("src") != F.col("dst"))
    forward = (F.col("src") < F.col("dst")).cast("int")
    return e.groupBy(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
    ).agg((F.max(forward) + F.max(1 - forward)).cast("long").alias("mult"))


def neighbor_multiplicity(graph: Graph) -> DataFrame:
    """Both ``(v, u)`` and ``(u, v)`` rows of each linked pair, with ``mult``."""
    pairs = undirected_pairs(graph)
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("id"), F.col("b").alias("nbr"), "mult"),
                F.struct(F.col("b").alias("id"), F.col("a").alias("nbr"), "mult"),
            )
        ).alias("r")
    ).select("r.*")


def pair_degrees(pairs: DataFrame) -> DataFrame:
    """Per vertex: ``k`` distinct neighbours and ``mult_sum`` of their mults."""
    ends = pairs.select(
        F.explode(F.array(F.struct(F.col("a").alias("id"), "mult"), F.struct(F.col("b").alias("id"), "mult"))).alias("r")
    ).select("r.*")
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.sum("mult").alias("mult_sum"))


def distinct_neighbor_counts(graph: Graph) -> DataFrame:
    """Distinct neighbours of every vertex, either direction, self excluded."""
    degrees = pair_degrees(undirected_pairs(graph)).select("id", "k")
    return join_vertices(graph, degrees, {"k": 0})


def vertex_arcs(graph: Graph) -> DataFrame:
    """``(id, nbr)``: both directions of every distinct non-loop edge.

    A reciprocal pair gives two arcs each way, so it counts twice in a vote.
    """
    e = graph.distinct_edges().filter(F.col("src") != F.col("dst"))
    return e.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")),
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
            )
        ).alias("r")
    ).select("r.*")
