"""SimRank inside small components and over joins."""

from __future__ import annotations

import random

import pytest

from graphloom.iteration import RoundStore
from graphloom.operators import similarity


def edges_of_components():
    draw = random.Random(7)
    return [(100 * c + draw.randrange(size), 100 * c + draw.randrange(size)) for c, size in enumerate([3, 6, 9, 12]) for _ in range(2 * size)]


def assert_rounds_stay_in_place(store, rounds, pinned=False):
    """The rounds ran on whole components, and another one needs no shuffle."""
    blocks = store.latest("blocks")
    assert blocks.round == rounds
    following = similarity.block_round(blocks.frame, 0.8, pinned)
    assert "Exchange" not in following._jdf.queryExecution().executedPlan().toString()


def test_similar_owners_do_not_depend_on_component_size(spark, monkeypatch):
    lists = spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in edges_of_components()], "owner string, dst string")
    got = []
    for limit in (64, 8):
        monkeypatch.setattr(similarity, "BLOCK", limit)
        store = RoundStore.fresh(spark, "similar-owners")
        best = similarity.top_similar(similarity.simrank_adjacency(lists, iterations=3, store=store))
        got.append({(r["a"], r["rank"]): (r["b"], round(r["score"], 9)) for r in best.collect()})
        assert_rounds_stay_in_place(store, 3)
    assert got[0] and got[0] == got[1]


def test_rounds_over_adjacency_lists_shuffle_nothing(spark):
    lists = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("x", "a"), ("y", "b")], "owner string, dst string")
    store = RoundStore.fresh(spark, "simrank-lists")
    scores = {(r["a"], r["b"]): r["score"] for r in similarity.simrank_adjacency(lists, iterations=1, store=store).collect()}
    assert scores[("x", "y")] == pytest.approx(1.6)
    assert_rounds_stay_in_place(store, 1)


def test_rounds_continue_after_the_last_one(spark, graph_of):
    graph = graph_of([(1, 2), (1, 3), (2, 3), (3, 1)])
    store = RoundStore.fresh(spark, "simrank-resume")
    similarity.simrank(graph, iterations=1, store=store)
    resumed = {(r["a"], r["b"]): r["score"] for r in similarity.simrank(graph, iterations=2, store=store).collect()}
    assert resumed == pytest.approx({(r["a"], r["b"]): r["score"] for r in similarity.simrank(graph, iterations=2).collect()})
    assert_rounds_stay_in_place(store, 2)


def test_pinned_scores_do_not_depend_on_component_size(spark, graph_of, monkeypatch):
    got = []
    for limit in (64, 8):
        monkeypatch.setattr(similarity, "BLOCK", limit)
        store = RoundStore.fresh(spark, "simrank-pinned")
        scores = similarity.simrank(graph_of(edges_of_components()), iterations=3, pin_sources=True, store=store)
        got.append({(r["a"], r["b"]): r["score"] for r in scores.collect()})
        assert_rounds_stay_in_place(store, 3, pinned=True)
    assert got[0] and got[0] == pytest.approx(got[1])
