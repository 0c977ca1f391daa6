"""Connected components by contraction against a union-find over the same edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.iteration import RoundStore
from graphloom.operators import components, messages
from tests.conftest import rows


def union_find_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return sorted((v, min(members)) for members in groups.values() for v in members)


def path_edges(n, offset=0):
    """A path whose ids alternate ends, so minimum ids travel the whole length."""
    order = sorted(range(n), key=lambda i: (i % 2, i if i % 2 == 0 else -i))
    return [(order[i] + offset, order[i + 1] + offset) for i in range(n - 1)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graph_matches_union_find(graph_of, seed):
    rng = random.Random(seed)
    n = 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)]
    edges += [edges[0], (7, 7)]
    vertices = list(range(n + 5))
    got = rows(components.connected_components(graph_of(edges, vertices=vertices)))
    assert got == union_find_components(edges, vertices)


def test_long_path_and_star_with_hub(graph_of):
    edges = path_edges(40) + [(1000, 1000 + k) for k in range(1, 30)] + [(1029, 500), (500, 2000)]
    vertices = sorted({v for e in edges for v in e} | {3000})
    got = rows(components.connected_components(graph_of(edges, vertices=vertices)))
    assert got == union_find_components(edges, vertices)


def test_equals_min_id_propagation(graph_of, spark):
    edges = path_edges(25) + path_edges(12, offset=100) + [(200, 201), (201, 200), (202, 202)]
    g = graph_of(edges)
    stars = rows(components.connected_components(g))
    spread = messages.propagate(g, F.col("id"), merge=F.min, update=F.least, direction="both")
    assert stars == rows(spread.select("id", F.col("value").alias("component")))


def test_component_sizes(graph_of):
    g = graph_of([(1, 2), (2, 3), (5, 4)], vertices=[9])
    assert rows(components.component_sizes(components.connected_components(g))) == [(1, 3), (4, 2), (9, 1)]


def test_resume_after_last_round(graph_of, spark):
    g = graph_of(path_edges(30))
    store = RoundStore.fresh(spark, "components-resume")
    first = rows(components.connected_components(g, store=store))
    rounds = store.latest("links").round
    again = rows(components.connected_components(g, store=store))
    assert first == again and store.latest("links").round == rounds


def test_links_vanish_while_text_ids_are_grouped(spark):
    edges = path_edges(20) + [(a, b) for a in range(30, 45) for b in range(a, 45)]
    named = [(f"v{a:03d}", f"v{b:03d}") for a, b in edges]
    store = RoundStore.fresh(spark, "components-contraction")
    got = rows(components.connected_components(Graph.from_edges(spark.createDataFrame(named, "src string, dst string")), store=store))
    assert got == union_find_components(named, sorted({v for e in named for v in e}))
    assert store.latest("links").frame.isEmpty()
