"""Arcs that lie in place while vertices send values along them."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.operators.placement import PlacedArcs
from tests.conftest import rows


def test_sending_moves_the_values_only(spark):
    links = [(0, v) for v in range(1, 400)] + [(v, v % 7 + 1) for v in range(1, 400)]
    arcs = spark.createDataFrame(links, "src long, dst long")
    values = spark.range(400).select(F.col("id").alias("src"), (F.col("id") * 10).alias("value"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with PlacedArcs(arcs, "src", "dst") as placed:
            assert placed.hubs == [0]
            sent = placed.send(values)
            shuffles = [f._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for f in (placed.arcs, sent)]
            assert shuffles[1] == shuffles[0] + 1
            assert rows(sent, "src", "dst", "value") == sorted((a, b, a * 10) for a, b in links)
            lanes = placed.arcs.filter("src = 0").groupBy(F.spark_partition_id()).count().collect()
            assert max(lane["count"] for lane in lanes) < 399
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
