"""Analytics jobs over the network tables: triangles, communities, distances.

Iterative jobs keep their rounds in a folder keyed by the job parameters and
the content of the input tables, so a stopped job rerun on the same input
resumes after its last finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators import (
    bridges,
    centrality,
    coloring,
    communities,
    components,
    cores,
    forests,
    growth,
    messages,
    modularity,
    paths,
    ranking,
    strong,
    triangles,
)
from graphloom.session import content_key
from graphloom.sources.tables import network_edges, network_graph, network_vertices

# The network's hub vertex and the five popular vertices, in id order.
HUB = 8800000000000000017
HUBS = [
    8800000000000000017,
    8800000000000000101,
    8800000000000000103,
    8800000000000000107,
    8800000000000000109,
    8800000000000000113,
]
# Triangle sampling: keep probability and seed of the hash draw.
SAMPLE_P = 0.5
SAMPLE_SEED = 745623
# Label propagation round limits.
MAX_ITER = 10
FIXED_ROUNDS = 3


def network_store(
    spark: SparkSession, folder: str, job: str, params: object, edge_columns: tuple[str, ...] = ("src", "dst")
) -> RoundStore:
    """Round store keyed by the job, its parameters and the input content."""
    key = content_key((job, params), network_edges(spark, folder, edge_columns), network_vertices(spark, folder))
    return RoundStore.keyed(spark, job, key)


def triangle_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.triangle_count(Graph.from_edges(network_edges(spark, folder)))


def triangle_count_approx_job(
    spark: SparkSession, folder: str, p: float = SAMPLE_P, seed: int = SAMPLE_SEED
) -> DataFrame:
    return triangles.triangle_count_approx(Graph.from_edges(network_edges(spark, folder)), p, seed)


def triangles_per_vertex_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.triangles_per_vertex(network_graph(spark, folder))


def clustering_coefficient_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.clustering_coefficient(network_graph(spark, folder), mode="weighted")


def clustering_coefficient_undirected_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.clustering_coefficient(network_graph(spark, folder), mode="undirected")


def average_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.average_clustering(network_graph(spark, folder))


def common_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangles.common_neighbors(Graph.from_edges(network_edges(spark, folder)))


def label_propagation_job(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    store = network_store(spark, folder, "label_propagation", max_iter)
    return communities.label_propagation(network_graph(spark, folder), max_iter=max_iter, store=store)


def label_propagation_rounds_job(spark: SparkSession, folder: str, rounds: int = FIXED_ROUNDS) -> DataFrame:
    store = network_store(spark, folder, "label_propagation_rounds", rounds)
    return communities.label_propagation_rounds(network_graph(spark, folder), rounds=rounds, store=store)


def neighbor_label_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    return communities.neighbor_label_mode(Graph.from_edges(network_edges(spark, folder)))


def community_sizes_job(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    return communities.community_sizes(label_propagation_job(spark, folder, max_iter))


def community_triangles_job(spark: SparkSession, folder: str, max_iter: int = MAX_ITER) -> DataFrame:
    labels = label_propagation_job(spark, folder, max_iter)
    tri = triangles.triangles(Graph.from_edges(network_edges(spark, folder)))
    return communities.community_triangles(labels, tri)


def shortest_paths_job(spark: SparkSession, folder: str, source: int = HUB) -> DataFrame:
    """Weighted distance from ``source`` to every vertex; +inf if unreachable."""
    store = network_store(spark, folder, "shortest_paths", source, ("src", "dst", "weight"))
    graph = network_graph(spark, folder, edge_columns=("src", "dst", "weight"))
    return paths.shortest_paths(graph, source, weight="weight", store=store)


def shortest_paths_hops_job(spark: SparkSession, folder: str, source: int = HUB) -> DataFrame:
    """Directed hop count from ``source`` to every vertex; +inf if unreachable."""
    store = network_store(spark, folder, "shortest_paths_hops", source)
    return paths.shortest_paths(network_graph(spark, folder), source, weight=None, store=store)


def shortest_paths_from_hubs_job(spark: SparkSession, folder: str, sources: list[int] | None = None) -> DataFrame:
    """Weighted distances from each hub to every vertex it reaches."""
    sources = list(sources or HUBS)
    store = network_store(spark, folder, "shortest_paths_from_hubs", sources, ("src", "dst", "weight"))
    graph = network_graph(spark, folder, edge_columns=("src", "dst", "weight"))
    return paths.multi_source_distances(graph, sources, weight="weight", store=store)


def distance_histogram_job(spark: SparkSession, folder: str, source: int = HUB) -> DataFrame:
    return paths.distance_histogram(shortest_paths_hops_job(spark, folder, source))


def propagate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components: the least id spread along links until it settles."""
    store = network_store(spark, folder, "propagate", "min-id")
    values = messages.propagate(
        network_graph(spark, folder), F.col("id"), merge=F.min, update=F.least, direction="both", store=store
    )
    return values.select("id", F.col("value").alias("component"))


def connected_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components by contracting neighbourhoods."""
    store = network_store(spark, folder, "connected_components", "contraction")
    return components.connected_components(network_graph(spark, folder), store=store)


def component_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices in every weakly connected component."""
    return components.component_sizes(connected_components_job(spark, folder))


def strongly_connected_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vertices that reach each other along directed links."""
    store = network_store(spark, folder, "strongly_connected_components", "labels")
    return strong.strongly_connected_components(network_graph(spark, folder), store=store)


def core_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every vertex: how dense the densest part is that it belongs to."""
    store = network_store(spark, folder, "core_numbers", cores.STEPS)
    return cores.core_numbers(network_graph(spark, folder), store=store)


def minimum_spanning_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest links that keep connected all that is connected."""
    store = network_store(spark, folder, "minimum_spanning_forest", "weight", ("src", "dst", "weight"))
    return forests.minimum_spanning_forest(Graph.from_edges(network_edges(spark, folder, ("src", "dst", "weight"))), store=store)


def bridges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose loss would cut off part of the network, and how many vertices each would cut off."""
    store = network_store(spark, folder, "bridges", "labels")
    return bridges.bridges(Graph.from_edges(network_edges(spark, folder)), store=store)


def network_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, links and connected groups of the network at the end of every UTC day of the edge log."""
    store = network_store(spark, folder, "network_growth", growth.SPLIT, ("src", "dst", "observed_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int"))
    edges = network_edges(spark, folder, ("src", "dst", "observed_at")).select("src", "dst", day.alias("day"))
    return growth.network_growth(Graph.from_edges(edges), store=store)


def graph_coloring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vertices without links inside, numbered from 0."""
    store = network_store(spark, folder, "graph_coloring", coloring.STEPS)
    return coloring.graph_coloring(network_graph(spark, folder), store=store)


def modularity_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Communities with far more links inside than chance would give."""
    votes = network_store(spark, folder, "label_propagation", MAX_ITER)
    return modularity.modularity_communities(network_graph(spark, folder), MAX_ITER, store=votes)


def harmonic_centrality_job(spark: SparkSession, folder: str) -> DataFrame:
    """How close every vertex is to all others, estimated from sampled sources."""
    store = network_store(spark, folder, "harmonic_centrality", centrality.WORDS)
    return centrality.harmonic_centrality(network_graph(spark, folder), store=store)


def pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of importance every vertex gets from the vertices that link to it."""
    store = network_store(spark, folder, "pagerank", (ranking.DAMPING, ranking.TOLERANCE, ranking.STEPS))
    return ranking.pagerank(network_graph(spark, folder), store=store)


def link_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five new links for every vertex, by how many of its targets have them."""
    return ranking.link_suggestions(Graph.from_edges(network_edges(spark, folder)))


def influence_spread_job(spark: SparkSession, folder: str, source: int = HUB) -> DataFrame:
    """When news from ``source`` first reaches each vertex over contacts in time order."""
    store = network_store(spark, folder, "influence_spread", source, ("src", "dst", "observed_at"))
    graph = Graph.from_edges(network_edges(spark, folder, ("src", "dst", "observed_at")))
    first_contact = graph.edges.select(F.min("observed_at")).scalar()
    reached = messages.propagate(
        graph,
        F.when(F.col("id") == source, first_contact),
        direction="out",
        message=F.when(F.col("observed_at") >= F.col("value"), F.col("observed_at")),
        store=store,
    )
    return reached.filter(F.col("value").isNotNull() & (F.col("id") != source)).select("id", F.col("value").alias("reached_at"))
