"""Jobs on generated graphs sized by stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.iteration import RoundStore
from graphloom.operators import paths
from graphloom.sources.generators import lognormal_degree_counts, lognormal_graph
from graphloom.sources.tables import read_table

# Seed of the generated graph and the source of its distance job.
LOGNORMAL_SEED = 7
LOGNORMAL_SOURCE = 1


def lognormal_shortest_paths_job(
    spark: SparkSession, folder: str, seed: int = LOGNORMAL_SEED, source: int = LOGNORMAL_SOURCE
) -> DataFrame:
    """Hop distances from ``source`` on a log-normal graph with as many
    vertices as the network has listed vertices."""
    n = read_table(spark, folder, "net_vertices").count()
    graph = lognormal_graph(spark, n, seed)
    # The key names the way the graph is drawn, as stored rounds of another graph must not be resumed.
    store = RoundStore.keyed(spark, "lognormal_shortest_paths", f"inverse-n{n}-s{seed}-src{source}")
    return paths.shortest_paths(graph, source, weight=None, store=store)


def lognormal_degree_distribution_job(spark: SparkSession, folder: str, seed: int = LOGNORMAL_SEED) -> DataFrame:
    """Drawn out-degrees of the same generated graph: ``(degree, vertices, fraction)``.

    The degree is the number of generated edge rows of a vertex, repeats
    included and 0 kept, so the rows can be held against the log-normal law.
    """
    n = read_table(spark, folder, "net_vertices").count()
    counts = lognormal_degree_counts(lognormal_graph(spark, n, seed))
    return counts.select("degree", "vertices", (F.col("vertices") / F.lit(float(n))).alias("fraction")).orderBy(
        "degree"
    )
