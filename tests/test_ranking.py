"""PageRank against the solved linear system, link suggestions, and messages that read edge columns."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators import messages, paths, ranking
from tests.conftest import rows


def test_pagerank_solves_its_equations(graph_of):
    edges = [(0, 1), (0, 1), (1, 2), (2, 0), (2, 2), (3, 2), (4, 5), (5, 4), (0, 6)]  # 6 and 7 link to nothing
    n = 8
    move = np.zeros((n, n))
    for src, dst in set(edges):
        move[dst, src] = 1 / len({d for s, d in set(edges) if s == src})
    move[:, move.sum(axis=0) == 0] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    got = dict(rows(ranking.pagerank(graph_of(edges, vertices=[7]))))
    assert [got[i] for i in range(n)] == pytest.approx(expected.tolist(), rel=5e-4)


def test_pagerank_of_nothing(graph_of):
    assert rows(ranking.pagerank(graph_of([]))) == []


def test_weighted_distances_as_messages(graph_of):
    graph = graph_of([(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.5), (2, 4, 2.0), (2, 4, None), (5, 1, 1.0)], weighted=True)
    start = F.when(F.col("id") == 1, 0.0).otherwise(float("inf"))
    spread = messages.propagate(graph, start, direction="out", message=F.col("value") + F.col("weight"))
    assert rows(spread) == rows(paths.shortest_paths(graph, 1)) == [(1, 0.0), (2, 2.5), (3, 1.0), (4, 4.5), (5, float("inf"))]


def test_suggested_links(graph_of):
    graph = graph_of([(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (2, 1), (3, 2), (1, 1)])
    assert [r for r in rows(ranking.link_suggestions(graph)) if r[0] == 1] == [(1, 1, 4, 2), (1, 2, 5, 1)]


@pytest.mark.parametrize("hubs", [0, 3, 12])
def test_suggestions_equal_a_count_of_all_steps(graph_of, monkeypatch, hubs):
    monkeypatch.setattr(ranking, "HUBS", hubs)
    rnd = random.Random(hubs)
    pick = lambda: min(rnd.randrange(60), rnd.randrange(60), rnd.randrange(60))
    edges = {(pick(), pick()) for _ in range(250)}
    links = {(a, b) for a, b in edges if a != b}
    support = Counter((a, b) for a, u in links for v, b in links if u == v and a != b and (a, b) not in links)
    expected = []
    for a in {a for a, _ in support}:
        best = sorted((-n, b) for (x, b), n in support.items() if x == a)[:5]
        expected += [(a, i + 1, b, -n) for i, (n, b) in enumerate(best)]
    assert rows(ranking.link_suggestions(graph_of(edges))) == sorted(expected)


def test_suggestions_through_a_hub_take_no_time_for_every_pair(spark):
    n, start = 50_000, time.monotonic()
    edges = spark.range(1, 2 * n + 1).selectExpr(f"if(id <= {n}, id, 0) AS src", f"if(id <= {n}, 0, id) AS dst")
    found = ranking.link_suggestions(Graph.from_edges(edges)).groupBy("rank", "b", "support")
    assert rows(found.count()) == [(i + 1, n + 1 + i, 1, n) for i in range(5)]
    assert time.monotonic() - start < 60
