"""Round storage helpers: size-checked broadcasts and stored rounds."""

from __future__ import annotations

from graphloom import iteration
from graphloom.iteration import RoundStore, bounded_broadcast


def join_plan(spark, capsys, rows):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        big.join(bounded_broadcast(small, rows), "k").explain()
        return capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_broadcast_only_within_the_bound(spark, capsys, monkeypatch):
    assert "BroadcastHashJoin" in join_plan(spark, capsys, 10)
    assert "BroadcastHashJoin" not in join_plan(spark, capsys, None)
    monkeypatch.setattr(iteration, "BROADCAST_ROWS", 5)
    assert "BroadcastHashJoin" not in join_plan(spark, capsys, 10)


def test_saved_round_records_changed_rows(spark):
    store = RoundStore.fresh(spark, "rounds")
    frame = spark.range(20).selectExpr("id", "id % 3 = 0 AS changed")
    saved = store.save("values", 4, frame, changed="changed")
    assert saved.changed == 7 and saved.frame.count() == 20
    latest = store.latest("values")
    assert latest.round == 4 and latest.changed == 7
    assert store.latest("other") is None
