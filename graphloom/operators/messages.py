"""Message passing along edges.

``aggregate_messages`` is one send-and-merge pass: every edge may send a value
to its source and to its destination, and each vertex merges what it gets with
an aggregate. ``propagate`` repeats such a pass, updating a vertex value until
no value changes, writing each round to a ``RoundStore`` so a stopped job
resumes from its last finished round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore, bounded_broadcast


def aggregate_messages(
    edges: DataFrame,
    to_src: Column | None,
    to_dst: Column | None,
    aggregates: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Send ``to_src`` and ``to_dst`` along each edge row and merge per vertex.

    The expressions may read any edge column; a null message is not sent.
    ``aggregates`` maps each output column to an aggregate applied to the
    message column ``msg``. Vertices that receive nothing have no row.
    """
    sends = []
    if to_src is not None:
        sends.append(F.struct(F.col("src").alias("id"), to_src.alias("msg")))
    if to_dst is not None:
        sends.append(F.struct(F.col("dst").alias("id"), to_dst.alias("msg")))
    if not sends:
        raise ValueError("at least one of to_src and to_dst is needed")
    messages = edges.select(F.inline(F.array(*sends))).filter(F.col("msg").isNotNull())
    return messages.groupBy("id").agg(*[agg(F.col("msg")).alias(name) for name, agg in aggregates.items()])


def _attributed_arcs(graph: Graph, direction: str) -> DataFrame:
    """Every edge row with its columns, as arcs ``(src, dst, ...)`` along which messages travel."""
    if direction not in ("out", "in", "both"):
        raise ValueError(f"unknown direction {direction!r}")
    others = [c for c in graph.edges.columns if c not in ("src", "dst", "value")]
    along = graph.edges.select("src", "dst", *others)
    against = graph.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)
    if direction == "both":
        return along.unionByName(against)
    return along if direction == "out" else against


def _arcs(graph: Graph, direction: str) -> DataFrame:
    """Distinct directed arcs ``(src, dst)`` along which values travel."""
    e = graph.distinct_edges().filter(F.col("src") != F.col("dst"))
    if direction == "out":
        return e
    if direction == "in":
        return e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    if direction == "both":
        return e.select(
            F.inline(
                F.array(
                    F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                    F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
                )
            )
        ).distinct()
    raise ValueError(f"unknown direction {direction!r}")


def propagate(
    graph: Graph,
    initial: Column,
    merge: Callable[[Column], Column] = F.min,
    update: Callable[[Column, Column], Column] = F.least,
    direction: str = "both",
    max_rounds: int | None = None,
    changed_only: bool = True,
    store: RoundStore | None = None,
    message: Column | None = None,
) -> DataFrame:
    """Spread a vertex value along edges until it settles.

    Each round every sending vertex passes its value along its arcs, each
    receiver merges the values it gets with ``merge`` and replaces its own by
    ``update(old, merged)``. With ``changed_only`` only vertices whose value
    changed in the previous round send; that is exact when ``update`` is
    monotone, as ``least`` with ``min`` is. A small set of senders is
    broadcast, so late rounds scan the arcs in place instead of shuffling
    them. Rounds stop when nothing changes or after ``max_rounds``. Returns
    ``(id, value)`` for every vertex.

    Without ``message`` the value itself travels, once per neighbour. With it
    every edge row carries that expression, which may read the sender's
    ``value`` and all edge columns (an edge column named ``value`` is hidden); a
    null message is not sent.
    """
    spark = graph.vertices.sparkSession
    store = store or RoundStore.fresh(spark, "propagate")
    arcs = store.table("arcs", lambda: (_arcs if message is None else _attributed_arcs)(graph, direction))

    saved = store.latest("values")
    if saved is None:
        start = graph.vertices.select("id", initial.alias("value"), F.lit(True).alias("changed"))
        saved = store.save("values", 0, start, changed="changed")
    values, round_no, changed = saved.frame, saved.round, saved.changed
    while changed and (max_rounds is None or round_no < max_rounds):
        senders = bounded_broadcast(values.filter(F.col("changed")), changed) if changed_only else values
        received = (
            senders.select(F.col("id").alias("src"), "value")
            .join(arcs, "src")
            .select(F.col("dst").alias("id"), (F.col("value") if message is None else message).alias("msg"))
            .filter(F.col("msg").isNotNull())
            .groupBy("id")
            .agg(merge(F.col("msg")).alias("incoming"))
        )
        joined = values.select("id", F.col("value").alias("old")).join(received, "id", "left")
        new_value = F.when(F.col("incoming").isNull(), F.col("old")).otherwise(update(F.col("old"), F.col("incoming")))
        step = joined.select("id", new_value.alias("value"), F.col("old"))
        step = step.select("id", "value", (~F.col("value").eqNullSafe(F.col("old"))).alias("changed"))
        round_no += 1
        saved = store.save("values", round_no, step, changed="changed")
        values, changed = saved.frame, saved.changed
    return values.select("id", "value")

