"""Single- and multi-source shortest paths (Bellman-Ford by frontier).

The state holds one row per reached ``(source, id)`` pair only, so many sources
cost no more than the vertices they actually reach. In each round only the
pairs improved in the previous round relax their out-edges; the best candidate
per target is kept when it is strictly shorter. A frontier of at most
``BROADCAST_ROWS`` rows (counted when the round was written) is broadcast, so
such a round reads the edges in place instead of shuffling them; one of a few
times that size is broadcast in parts. Parallel edges are reduced to their
cheapest usable weight once, before the loop.

When hops are counted, the first path to a vertex is the shortest. Once few
vertices are left to be reached, a large frontier follows only the edges into them.

A reachable negative cycle would let distances fall for ever. To notice it, every
path carries a mark: the vertex where it stood in the last round whose number is
a power of two. A path that comes back to its mark and is shorter there than
before has run through a negative cycle. So a cycle is found a few times its own
length after the paths reach it, however large the graph. Should no path ever meet
its mark, the number of vertices is the limit: without a negative cycle every
distance is final after ``n - 1`` rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import iteration
from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.structure import INFINITY, usable_weight

# Rounds between two looks for paths that ran through a negative cycle.
CYCLE_CHECK = 8
# Most parts in which a frontier is broadcast; each part reads the edges once.
PARTS = 3


class NegativeCycleError(RuntimeError):
    """A negative cycle is reachable from a source, so distances never settle."""


def cheapest_edges(graph: Graph, weight: str | None) -> DataFrame:
    """``(src, dst, weight)``: cheapest usable weight per ordered pair.

    Null and NaN weights are skipped. With ``weight=None`` every edge has
    length 1 and the result counts hops; repeated edges then stay, as they are
    all equally long.
    """
    if weight is None:
        return graph.edges.select("src", "dst", F.lit(1.0).alias("weight"))
    w = usable_weight(F.col(weight).cast("double"))
    return (
        graph.edges.select("src", "dst", w.alias("w"))
        .filter(F.col("w").isNotNull())
        .groupBy("src", "dst")
        .agg(F.min("w").alias("weight"))
    )


def _followed(frontier: DataFrame, rows: int, edges: DataFrame) -> DataFrame:
    """The out-edges of a frontier of ``rows`` rows, read in place unless it is too large."""
    parts = -(-rows // iteration.BROADCAST_ROWS)
    if parts > PARTS:
        return frontier.join(edges, "src")
    part = F.pmod(F.xxhash64("src"), F.lit(parts))
    return reduce(DataFrame.unionByName, [F.broadcast(frontier.filter(part == k)).join(edges, "src") for k in range(parts)])


def _into_unreached(edges: DataFrame, vertices: DataFrame, state: DataFrame) -> DataFrame:
    """The edges into vertices that some source has not reached, or all edges if those are many."""
    sources = state.filter("id = source").count()
    if vertices.count() * sources - state.count() > iteration.BROADCAST_ROWS:
        return edges
    reached = state.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == sources)
    unreached = vertices.select("id").join(reached, "id", "left_anti").select(F.col("id").alias("dst"))
    return edges.join(F.broadcast(unreached), "dst", "left_semi")


def _sources_frame(spark: SparkSession, sources: list[int]) -> DataFrame:
    schema = T.StructType([T.StructField("source", T.LongType(), False)])
    return spark.createDataFrame([(int(s),) for s in sources], schema)


def multi_source_distances(
    graph: Graph,
    sources: list[int],
    weight: str | None = "weight",
    store: RoundStore | None = None,
) -> DataFrame:
    """``(source, id, distance)`` for every vertex reachable from each source.

    A source that is not a vertex has no rows. Raises ``NegativeCycleError``
    when a negative cycle is reachable.
    """
    spark = graph.vertices.sparkSession
    store = store or RoundStore.fresh(spark, "shortest_paths")
    edges = store.table("edges", lambda: cheapest_edges(graph, weight))

    saved = store.latest("distances")
    if saved is None:
        start = (
            _sources_frame(spark, sources)
            .join(graph.vertices.select(F.col("id").alias("source")), "source", "left_semi")
            .select("source", F.col("source").alias("id"), F.lit(0.0).alias("distance"), F.lit(True).alias("changed"))
            .withColumns({"mark": F.col("id"), "cycle": F.lit(False)})
        )
        saved = store.save("marked-distances", 0, start, changed="changed")
    state, round_no, changed = saved.frame, saved.round, saved.changed
    limit = None
    while changed:
        if round_no and round_no % CYCLE_CHECK == 0:
            limit = limit or graph.vertices.count()
            if round_no >= limit or not state.filter("cycle").isEmpty():
                raise NegativeCycleError(f"a negative cycle is reachable from a source (noticed after {round_no} rounds)")
        frontier = state.filter(F.col("changed")).select("source", F.col("id").alias("src"), "distance", "mark")
        useful = edges
        if weight is None and changed > iteration.BROADCAST_ROWS:
            useful = _into_unreached(edges, graph.vertices, state)
        length = F.col("distance") + F.col("weight")
        candidates = (
            _followed(frontier, changed, useful)
            .groupBy("source", F.col("dst").alias("id"))
            .agg(F.min(length).alias("candidate"), F.min_by("mark", length).alias("new_mark"))
        )
        merged = state.select("source", "id", F.col("distance").alias("old"), "mark", "cycle").join(
            candidates, ["source", "id"], "full_outer"
        )
        better = F.col("candidate").isNotNull() & (F.col("old").isNull() | (F.col("candidate") < F.col("old")))
        round_no += 1
        renew = round_no & (round_no - 1) == 0
        step = merged.select(
            "source",
            "id",
            F.when(better, F.col("candidate")).otherwise(F.col("old")).alias("distance"),
            better.alias("changed"),
            F.when(better, F.col("id") if renew else F.col("new_mark")).otherwise(F.col("mark")).alias("mark"),
            (F.coalesce("cycle", F.lit(False)) | (better & F.col("old").isNotNull() & (F.col("new_mark") == F.col("id")))).alias("cycle"),
        )
        saved = store.save("marked-distances", round_no, step, changed="changed")
        state, changed = saved.frame, saved.changed
    return state.select("source", "id", "distance")


def shortest_paths(
    graph: Graph,
    source: int,
    weight: str | None = "weight",
    store: RoundStore | None = None,
) -> DataFrame:
    """``(id, distance)`` for every vertex; +inf when unreachable.

    ``weight=None`` counts hops. An unknown source leaves every vertex at +inf.
    """
    reached = multi_source_distances(graph, [source], weight, store).select("id", "distance")
    return graph.vertices.select("id").join(reached, "id", "left").select(
        "id", F.coalesce(F.col("distance"), F.lit(INFINITY)).alias("distance")
    )


def distance_histogram(distances: DataFrame) -> DataFrame:
    """Vertices per finite hop count, plus a ``hops = null`` unreachable row."""
    hops = F.when(F.col("distance") < F.lit(INFINITY), F.col("distance").cast("long"))
    return distances.groupBy(hops.alias("hops")).agg(F.count(F.lit(1)).alias("vertices"))
