"""Structural jobs over the network tables ``net_vertices`` and ``net_edges``.

The network graph's edges are the ``net_edges`` rows with both endpoints; its
vertices are every listed ``vertex_id`` plus every endpoint of such a row.
Every job takes the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators import degrees, messages, structure
from graphloom.operators.triangles import triangles
from graphloom.session import fresh_folder
from graphloom.sources.edges import write_validated_edges
from graphloom.sources.tables import network_edges, network_graph, read_table

# The network's hub vertex, the default source of distance jobs.
HUB = 8800000000000000017
# Sampling parameters: keep probability and seed of the hash draw.
SAMPLE_P = 0.5
SAMPLE_SEED = 745623


def vertex_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex table: every id once, ``listed`` when it is in ``net_vertices``."""
    return network_graph(spark, folder).vertices.select("id", "listed")


def vertex_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.vertex_count(network_graph(spark, folder))


def graph_from_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges with the number of raw rows carrying each."""
    return structure.edge_multiplicity(network_graph(spark, folder))


def dedupe_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per direction with the cheapest usable weight (null if none)."""
    graph = Graph.from_edges(network_edges(spark, folder, ("src", "dst", "weight")))
    return structure.dedupe_edges(graph, "weight")


def out_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.out_degrees(Graph.from_edges(network_edges(spark, folder)))


def in_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.in_degrees(Graph.from_edges(network_edges(spark, folder)))


def degree_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.degree_distribution(network_graph(spark, folder))


def in_degree_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.in_degree_distribution(network_graph(spark, folder))


def neighbor_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.neighbor_ids(network_graph(spark, folder))


def neighbor_multiplicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.neighbor_multiplicity(Graph.from_edges(network_edges(spark, folder)))


def distinct_neighbor_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure.distinct_neighbor_counts(network_graph(spark, folder))


def join_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree of every vertex, 0 for vertices without out-edges."""
    graph = network_graph(spark, folder)
    return structure.join_vertices(graph, structure.out_degrees(graph), {"out_degree": 0})


def map_vertices_job(spark: SparkSession, folder: str, source: int = HUB) -> DataFrame:
    """Starting distances: 0 at the source, +inf elsewhere."""
    graph = structure.map_vertices(network_graph(spark, folder), distance=structure.source_distance(source))
    return graph.vertices.select("id", "distance")


def map_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable edge row with unit weight, for hop counting."""
    graph = Graph.from_edges(network_edges(spark, folder, ("src", "dst", "weight")))
    return structure.map_edges(graph, weight=F.lit(1.0)).edges.select("src", "dst", "weight")


def triplets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable edge row with the handle and kind of both endpoints."""
    edges = network_edges(spark, folder, ("src", "dst", "weight", "observed_at"))
    graph = Graph.from_edges(edges)
    attributes = read_table(spark, folder, "net_vertices").select("vertex_id", "handle", "kind")
    out = structure.triplets(graph, attributes, ["handle", "kind"], key="vertex_id")
    return out.select(
        "src", "dst", "weight", "observed_at", "src_handle", "src_kind", "dst_handle", "dst_kind"
    )


def sample_edges_job(spark: SparkSession, folder: str, p: float = SAMPLE_P, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded Bernoulli sample of the distinct directed edges.

    The sampled graph keeps the full vertex table; the job returns its edges.
    """
    return structure.sample_edges(network_graph(spark, folder), p, seed).edges


def aggregate_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable weighted row sends its weight to both ends; totals per vertex."""
    edges = Graph.from_edges(network_edges(spark, folder, ("src", "dst", "weight"))).edges
    weighted = edges.filter(F.col("weight").isNotNull() & ~F.isnan("weight"))
    return messages.aggregate_messages(
        weighted,
        to_src=F.col("weight"),
        to_dst=F.col("weight"),
        aggregates={"messages": F.count, "weight_sum": F.sum},
    )


def quarantine_bad_edges_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split the edge log into clean edges and quarantined rows with a reason.

    Both tables are written under ``output`` (a fresh folder by default); the
    quarantined rows are returned.
    """
    output = output or fresh_folder(spark, "validated_edges")
    edges = network_edges(spark, folder, ("src", "dst", "weight", "observed_at"))
    return write_validated_edges(edges, output).quarantine


def graph_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row of sizes, loops, reciprocity, sources, sinks and triangles."""
    graph = network_graph(spark, folder)
    distinct = graph.distinct_edges()
    pairs = structure.undirected_pairs(graph)
    senders = distinct.select(F.col("src").alias("id")).distinct()
    receivers = distinct.select(F.col("dst").alias("id")).distinct()

    def scalar(frame: DataFrame):
        return frame.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        scalar(graph.vertices).alias("vertices"),
        scalar(graph.edges).alias("edge_rows"),
        scalar(distinct).alias("distinct_edges"),
        scalar(distinct.filter(F.col("src") == F.col("dst"))).alias("self_loops"),
        scalar(pairs.filter(F.col("mult") == 2)).alias("reciprocal_pairs"),
        scalar(graph.vertices.join(senders, "id", "left_anti")).alias("no_out_edge"),
        scalar(graph.vertices.join(receivers, "id", "left_anti")).alias("no_in_edge"),
        scalar(triangles(graph)).alias("triangles"),
    )
