"""How a network grew together: sizes, links and connected groups day by day.

A spanning forest that prefers old links holds, up to any day, a spanning forest
of the network as it was on that day. So each of its links marks the day on which
two groups became one, and the number of groups is the number of vertices less
the forest's links so far.

The size of the largest group needs the groups themselves. Finding them afresh
for every day would read the forest as many times as there are days. Instead the
days are split into ``SPLIT`` spans, and the groups are found at the start of all
spans at once. Within a span only its own links matter, and they join groups
whose sizes are known, so each span is split again in the same way, all spans
side by side. A link is copied at most ``SPLIT - 1`` times in each of the few
steps: two for up to 255 days, three for eleven years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators.components import connected_components
from graphloom.operators.forests import minimum_spanning_forest, weighted_links
from graphloom.operators.structure import lookup

SPLIT = 16


def _start(at: Column, width: int) -> Column:
    """First day of the span of ``width`` days that holds day ``at``."""
    return at - at % width


def _groups(links: DataFrame, width: int, days: int, store: RoundStore) -> DataFrame:
    """``(moment, vertex, group, size)``: groups at the start of each span of ``width`` days.

    Counted from the start of the ``SPLIT`` times wider span around it. Vertices
    that have got no link since then are left out.
    """
    at = F.col("at")
    first, last = _start(at, width) + width, F.least(_start(at, width * SPLIT) + width * (SPLIT - 1), F.lit(days))
    later = links.filter(first <= last).withColumn("moment", F.explode(F.sequence(first, last, F.lit(width).cast("long"))))
    x, y = (F.struct("moment", F.col(end).alias("vertex")) for end in ("x", "y"))
    ends = F.array(F.struct(x.alias("id"), F.col("size_x").alias("size")), F.struct(y.alias("id"), F.col("size_y").alias("size")))
    members = later.select(F.inline(ends)).groupBy("id").agg(F.max("size").alias("size"))
    rounds = RoundStore(store.spark, f"{store.folder}/groups-{width}")
    labels = connected_components(Graph(members, later.select(x.alias("src"), y.alias("dst"))), rounds)
    sizes = labels.join(members, "id").groupBy("component").agg(F.sum("size").alias("size"))
    return lookup(labels, sizes, "component").select("id.*", F.col("component.vertex").alias("group"), "size")


def _merged(links: DataFrame, groups: DataFrame, width: int, end: str) -> DataFrame:
    """The links with one end moved to its group at the start of the link's span."""
    known = groups.select("moment", F.col("vertex").alias(end), "group", "size")
    joined = links.withColumn("moment", _start(F.col("at"), width)).join(known, ["moment", end], "left")
    moved = {end: F.coalesce("group", end), f"size_{end}": F.coalesce("size", f"size_{end}")}
    return joined.withColumns(moved).select(*links.columns)


def largest_groups(forest: DataFrame, days: int, store: RoundStore) -> DataFrame:
    """``(at, largest)``: vertices in the largest group at the end of each of ``days`` days, numbered from 0.

    ``forest`` has the links ``(a, b, at)`` of a spanning forest with the day of each.
    """
    one = F.lit(1).cast("long")
    links = forest.select(F.col("a").alias("x"), F.col("b").alias("y"), one.alias("size_x"), one.alias("size_y"), "at")
    found = [store.spark.range(1).select(F.col("id").alias("moment"), one.alias("largest"))]
    widths = [1]
    while widths[-1] * SPLIT <= days:
        widths.append(widths[-1] * SPLIT)
    for width in reversed(widths):
        groups = store.table(f"groups-of-{width}", lambda: _groups(links, width, days, store))
        found.append(groups.groupBy("moment").agg(F.max("size").alias("largest")))
        if width > 1:
            links = store.table(f"links-within-{width}", lambda: _merged(_merged(links, groups, width, "x"), groups, width, "y"))
    # A group that got no link in the narrowest span was found at the start of a wider one.
    starts = F.array(F.lit(0).cast("long"), *[_start(F.col("id") + 1, width) for width in widths])
    moments = store.spark.range(days).select(F.col("id").alias("at"), F.explode(F.array_distinct(starts)).alias("moment"))
    return moments.join(reduce(DataFrame.unionByName, found), "moment").groupBy("at").agg(F.max("largest").alias("largest"))


def network_growth(graph: Graph, day: str = "day", store: RoundStore | None = None) -> DataFrame:
    """``(day, vertices, links, components, largest)``: the network at the end of every day that has an edge.

    Counts the endpoints so far, the linked pairs of different vertices, the
    groups connected by links in either direction, and the vertices of the
    largest group. A vertex with only self-loops is a group of its own. Edges
    without a day are left out. The result has one row a day, so its running
    totals are made in one task.
    """
    store = store or RoundStore.fresh(graph.edges.sparkSession, "network_growth")
    first, last = graph.edges.agg(F.min(day), F.max(day)).first()
    days = (last - first).days + 1 if first else 0
    at = F.datediff(F.col(day), F.lit(first).cast("date"))
    edges = graph.edges.filter(F.col(day).isNotNull()).select("src", "dst", at.cast("double").alias("at"))
    dated = graph.with_edges(edges)
    forest = minimum_spanning_forest(dated, "at", store).select("a", "b", F.col("weight").cast("long").alias("at"))

    seen = edges.select(F.explode(F.array("src", "dst")).alias("id"), "at").groupBy("id").agg(F.min("at").alias("at"))
    news = {"vertices": seen, "links": weighted_links(dated, "at").select(F.col("weight").alias("at")), "joined": forest, "none": edges}
    events = [rows.select(F.col("at").cast("long").alias("at"), *[F.lit(int(name == kind)).alias(name) for name in news]) for kind, rows in news.items()]
    daily = reduce(DataFrame.unionByName, events).groupBy("at").agg(*[F.sum(name).alias(name) for name in news])
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("at", *[F.sum(name).over(so_far).alias(name) for name in ("vertices", "links", "joined")])
    return totals.join(largest_groups(forest, days, store), "at").select(
        F.date_add(F.lit(first).cast("date"), F.col("at").cast("int")).alias("day"),
        "vertices",
        "links",
        (F.col("vertices") - F.col("joined")).alias("components"),
        "largest",
    )
