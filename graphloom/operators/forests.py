"""Minimum spanning forest by Borůvka rounds.

In every round each group of vertices picks its cheapest link to another group.
Picked links belong to the forest, the groups they join become one, and links
within a group are dropped. Between two groups only the cheapest link is kept,
so a group that has swallowed most of the network has no more links than there
are other groups. The number of groups at least halves in each round.

Links are ordered by weight and then by their ends. No two are equal in that
order, so there is exactly one forest, however the rows are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.structure import lookup, usable_weight

# What a link carries from round to round: its place in the order of all links.
LINK = ("weight", "a", "b")


def _cheapest_between(links: DataFrame) -> DataFrame:
    """One link for each pair of different groups ``x`` and ``y``."""
    pairs = links.filter("x != y").groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    return pairs.agg(F.min(F.struct(*LINK)).alias("link")).select("x", "y", "link.*")


def weighted_links(graph: Graph, weight: str = "weight") -> DataFrame:
    """``(x, y, weight, a, b)``: linked pairs ``a < b`` at their least usable weight, each vertex a group of its own."""
    usable = graph.edges.select("src", "dst", usable_weight(F.col(weight)).alias("weight")).filter("weight IS NOT NULL AND src != dst")
    pairs = usable.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight"))
    return pairs.select(F.col("a").alias("x"), F.col("b").alias("y"), *LINK)


def _picks(links: DataFrame) -> DataFrame:
    """``(id, up, weight, a, b)``: every group with the group that its cheapest link leads to.

    Two groups that pick each other pick the same link; the smaller of them
    leads to itself and is the root of its tree.
    """
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("x").alias("id"), F.col("y").alias("up"), *LINK),
                F.struct(F.col("y").alias("id"), F.col("x").alias("up"), *LINK),
            )
        )
    )
    best = ends.groupBy("id").agg(F.min(F.struct(*LINK, "up")).alias("best")).select("id", "best.*")
    back = best.select(F.col("id").alias("up"), F.col("up").alias("back"))
    mutual = (F.col("back") == F.col("id")) & (F.col("id") < F.col("up"))
    return lookup(best, back, "up").select("id", F.when(mutual, F.col("id")).otherwise(F.col("up")).alias("up"), *LINK)


def _roots(picks: DataFrame, store: RoundStore, name: str) -> DataFrame:
    """``(id, up)`` with ``up`` the root of the tree; each step doubles the length of the jumps."""
    state = store.latest(name)
    while state is None or state.changed:
        jumps = picks.select("id", "up") if state is None else state.frame.select("id", "up")
        onward = jumps.select(F.col("id").alias("up"), F.col("up").alias("next"))
        moved = lookup(jumps, onward, "up").select("id", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("changed"))
        state = store.save(name, 0 if state is None else state.round + 1, moved, changed="changed")
    return state.frame.select("id", "up")


def minimum_spanning_forest(graph: Graph, weight: str = "weight", store: RoundStore | None = None) -> DataFrame:
    """``(a, b, weight)``: the links of least total weight that keep connected what is connected.

    Direction doesn't matter and of repeated edges the cheapest counts. Edges
    with a null or NaN weight and self-loops are left out.
    """
    store = store or RoundStore.fresh(graph.edges.sparkSession, "minimum_spanning_forest")
    links = store.table("links-0", lambda: weighted_links(graph, weight))
    trees = [links.select("a", "b", "weight").limit(0)]
    while not links.isEmpty():
        step = len(trees)
        picks = store.table(f"picks-{step}", lambda: _picks(links))
        trees.append(picks.filter("id != up").select("a", "b", "weight"))
        roots = _roots(picks, store, f"roots-{step}")

        def merged() -> DataFrame:
            left = lookup(links, roots.select(F.col("id").alias("x"), F.col("up").alias("root_x")), "x")
            both = lookup(left, roots.select(F.col("id").alias("y"), F.col("up").alias("root_y")), "y")
            return _cheapest_between(both.select(F.col("root_x").alias("x"), F.col("root_y").alias("y"), *LINK))

        links = store.table(f"links-{step}", merged)
    return reduce(DataFrame.unionByName, trees)
