"""Arcs that stay in place while values travel along them, round after round.

To hand every vertex's value to its neighbours, arcs are joined with the values
of their senders. Done afresh in each round of an iterative job, that moves all
arcs each time. ``PlacedArcs`` deals the arcs out by sender once and keeps them
on the executors' disks, so a round moves one row per vertex to them.

A hub would have all of its arcs in one task. Vertices with more than a hundredth
of all arcs, of which there are fewer than a hundred, are therefore dealt over
several lanes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vertex with more than one in this many arcs is a hub.
HUB_SHARE = 100
LANES = 32


def lane(vertex: str, hubs: list, by: str) -> Column:
    """Which of a hub's lanes a row goes to; 0 for every other vertex."""
    return F.when(F.col(vertex).isin(hubs), F.pmod(F.xxhash64(by), F.lit(LANES)).cast("int")).otherwise(0)


class PlacedArcs:
    """``arcs`` dealt out by their ``sender`` column while the ``with`` block runs.

    ``receiver`` names the column at the other end.
    """

    def __init__(self, arcs: DataFrame, sender: str, receiver: str):
        self._arcs = arcs
        self.sender = sender
        self.receiver = receiver

    @cached_property
    def hubs(self) -> list:
        # The estimate only decides how rows are dealt out, never what they are.
        found = self._arcs.agg(F.expr(f"approx_top_k({self.sender}, {HUB_SHARE})").alias("top"), F.count(F.lit(1)).alias("n")).first()
        return [top["item"] for top in found["top"] or [] if top["count"] * HUB_SHARE > found["n"]]

    @cached_property
    def arcs(self) -> DataFrame:
        places = int(self._arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = self._arcs.withColumn("lane", lane(self.sender, self.hubs, self.receiver)).repartition(places, self.sender, "lane")
        return dealt.sortWithinPartitions(self.sender, "lane").persist(StorageLevel.DISK_ONLY)

    def send(self, values: DataFrame, arcs: DataFrame | None = None) -> DataFrame:
        """Every arc with the columns that ``values`` has for its sender.

        ``arcs`` may be a part of the placed arcs.
        """
        lanes = F.when(F.col(self.sender).isin(self.hubs), F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(F.array(F.lit(0)))
        spread = values.withColumn("lane", F.explode(lanes))
        return (self.arcs if arcs is None else arcs).join(spread, [self.sender, "lane"]).drop("lane")

    def __enter__(self) -> "PlacedArcs":
        return self

    def __exit__(self, *_: object) -> None:
        if "arcs" in self.__dict__:
            self.arcs.unpersist()
