"""A directed property multigraph held as two DataFrames.

``vertices`` has one row per vertex id, with a ``listed`` flag telling whether
the id came from a vertex table or only from an edge endpoint. ``edges`` has
``src`` and ``dst`` plus any attributes; parallel and repeated edges are kept
until a job deduplicates them. Both frames stay lazy: building a graph runs
nothing on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        vertices: DataFrame | None = None,
        src: str = "src",
        dst: str = "dst",
        vertex_id: str = "id",
        unique: bool = False,
    ) -> "Graph":
        """Graph of an edge table, optionally merged with a vertex table.

        Rows with a null endpoint are not edges and are dropped. The vertices
        are the listed ids plus every endpoint, each once. With ``unique``
        parallel edges collapse into one row with a ``multiplicity`` column.
        """
        renamed = edges
        if src != "src" or dst != "dst":
            renamed = edges.withColumnsRenamed({src: "src", dst: "dst"})
        usable = renamed.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        if unique:
            usable = usable.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity"))
        endpoints = usable.select(F.explode(F.array("src", "dst")).alias("id"), F.lit(False).alias("listed"))
        if vertices is None:
            vertex_rows = endpoints
        else:
            listed = vertices.select(F.col(vertex_id).alias("id"), F.lit(True).alias("listed")).filter(
                F.col("id").isNotNull()
            )
            vertex_rows = listed.unionByName(endpoints)
        vertex_table = vertex_rows.groupBy("id").agg(F.max("listed").alias("listed"))
        return cls(vertex_table, usable)

    def with_edges(self, edges: DataFrame) -> "Graph":
        return Graph(self.vertices, edges)

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        return Graph(vertices, self.edges)

    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id")

    def distinct_edges(self) -> DataFrame:
        """Distinct ordered ``(src, dst)`` pairs; a to b and b to a stay apart."""
        return self.edges.select("src", "dst").distinct()
