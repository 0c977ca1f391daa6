"""Jobs over the basket graph: part to the part on the next line of an order.

The graph comes from ``lineitem`` alone (see ``sources.tables.basket_edges``);
its vertices are the endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.iteration import RoundStore
from graphloom.operators import degrees, paths
from graphloom.session import content_key
from graphloom.sources.tables import basket_graph, read_table

# Default source part of the basket distance job.
BASKET_SOURCE = 1


def basket_degree_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of parts at each out-degree of the next-line graph, ascending."""
    return degrees.degree_distribution(basket_graph(spark, folder))


def basket_shortest_paths_job(spark: SparkSession, folder: str, source: int = BASKET_SOURCE) -> DataFrame:
    """Quantity-weighted distance from ``source`` to every part; +inf if unreachable."""
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    store = RoundStore.keyed(spark, "basket_shortest_paths", content_key(("basket", source), lines))
    return paths.shortest_paths(basket_graph(spark, folder), source, weight="weight", store=store)
