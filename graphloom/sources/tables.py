"""Graphs built from stored tables.

All readers take the folder holding the tables as an argument and select only
the columns a job needs, so Parquet scans read just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.graph import Graph


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def network_edges(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("src", "dst")) -> DataFrame:
    """The raw edge log of the network, as stored (nulls and repeats included)."""
    return read_table(spark, folder, "net_edges").select(*columns)


def network_vertices(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("vertex_id",)) -> DataFrame:
    return read_table(spark, folder, "net_vertices").select(*columns)


def network_graph(
    spark: SparkSession,
    folder: str,
    edge_columns: tuple[str, ...] = ("src", "dst"),
    with_listed: bool = True,
) -> Graph:
    """Network graph: usable edge rows, and listed vertices plus endpoints."""
    edges = network_edges(spark, folder, edge_columns)
    vertices = network_vertices(spark, folder) if with_listed else None
    return Graph.from_edges(edges, vertices, vertex_id="vertex_id")


def cluster_graph(spark: SparkSession, folder: str) -> Graph:
    """Graph of many small clusters; vertices are the endpoints."""
    return Graph.from_edges(read_table(spark, folder, "cluster_edges").select("src", "dst"))


def basket_edges(lineitem: DataFrame) -> DataFrame:
    """Edge from each ordered part to the part on the next line of its order.

    Every pair of lines ``a``, ``b`` of one order with ``b`` numbered one after
    ``a`` is an edge, weighted by ``b``'s quantity. Line numbers can repeat, so
    this is a join and not a ``lead()``; it shuffles once on the order key.
    """
    lines = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity").filter(
        F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull() & F.col("l_partkey").isNotNull()
    )
    a = lines.select(
        F.col("l_orderkey").alias("order_key"),
        (F.col("l_linenumber") + 1).alias("next_line"),
        F.col("l_partkey").alias("src"),
    )
    b = lines.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_linenumber").alias("next_line"),
        F.col("l_partkey").alias("dst"),
        F.col("l_quantity").cast("double").alias("weight"),
    )
    return a.join(b, ["order_key", "next_line"]).select("src", "dst", "weight")


def basket_graph(spark: SparkSession, folder: str) -> Graph:
    return Graph.from_edges(basket_edges(read_table(spark, folder, "lineitem")))
