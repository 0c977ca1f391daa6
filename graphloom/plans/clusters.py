"""Jobs over ``cluster_edges``, a directed graph of many small clusters.

Pairwise outputs (SimRank scores, the product graph) grow with the square of
a cluster's size, which is why they run on this graph: its clusters are small
and no edge joins two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.iteration import RoundStore
from graphloom.operators import products, similarity
from graphloom.session import content_key
from graphloom.sources.tables import cluster_graph, read_table

# SimRank parameters: decay and number of rounds.
DECAY = 0.8
ITERATIONS = 10
# Similar vertices kept per vertex.
TOP_K = 5


def _store(spark: SparkSession, folder: str, job: str, params: object) -> RoundStore:
    edges = read_table(spark, folder, "cluster_edges").select("src", "dst")
    return RoundStore.keyed(spark, job, content_key((job, params), edges))


def simrank_job(spark: SparkSession, folder: str, decay: float = DECAY, iterations: int = ITERATIONS) -> DataFrame:
    """SimRank in which vertices without in-edges drop out after round 1."""
    store = _store(spark, folder, "simrank", (decay, iterations, False))
    return similarity.simrank(cluster_graph(spark, folder), decay, iterations, pin_sources=False, store=store)


def simrank_pinned_job(
    spark: SparkSession, folder: str, decay: float = DECAY, iterations: int = ITERATIONS
) -> DataFrame:
    """SimRank with every vertex similar to itself in every round."""
    store = _store(spark, folder, "simrank_pinned", (decay, iterations, True))
    return similarity.simrank(cluster_graph(spark, folder), decay, iterations, pin_sources=True, store=store)


def simrank_top_similar_job(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    return similarity.top_similar(simrank_job(spark, folder), k)


def pair_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product graph of each cluster: ``(a, b) -> (x, y)`` for edges a->x, b->y."""
    store = _store(spark, folder, "pair_graph", "components")
    return products.pair_graph(cluster_graph(spark, folder), store=store)
