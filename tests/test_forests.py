"""Spanning forests, bridges and colourings against plain sequential versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graphloom.operators import bridges, coloring, forests
from graphloom.operators.structure import lookup
from tests.conftest import rows


def components_of(vertices, links):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        parent[find(a)] = find(b)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), set()).add(v)
    return groups, find


def kruskal(edges):
    least = {}
    for src, dst, weight in edges:
        if src is not None and dst is not None and src != dst and weight is not None and weight == weight:
            pair = (min(src, dst), max(src, dst))
            least[pair] = min(weight, least.get(pair, weight))
    parent = {v: v for pair in least for v in pair}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    forest = []
    for weight, a, b in sorted((w, a, b) for (a, b), w in least.items()):
        if find(a) != find(b):
            parent[find(a)] = find(b)
            forest.append((a, b, weight))
    return sorted(forest)


def random_links(rng, n, m):
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]


@pytest.mark.parametrize("seed", [1, 2])
def test_forest_equals_kruskal(graph_of, seed):
    rng = random.Random(seed)
    # Few different weights, so most links tie; a hub; a chain whose cheapest links all point one way.
    edges = [(a, b, rng.choice([0.25, 0.5, 1.0, -2.0])) for a, b in random_links(rng, 60, 90)]
    edges += [(500, v, 3.0) for v in range(0, 60, 2)] + [(1000 + i, 1001 + i, float(40 - i)) for i in range(40)]
    edges += [(1, 2, None), (3, 4, float("nan")), (None, 5, 1.0), (7, 7, 0.0), edges[0], (700, 701, None)]
    assert rows(forests.minimum_spanning_forest(graph_of(edges, weighted=True))) == kruskal(edges)


def test_forest_of_nothing(graph_of):
    assert rows(forests.minimum_spanning_forest(graph_of([(1, 1, 2.0)], weighted=True))) == []


@pytest.mark.parametrize("seed", [3, 4])
def test_bridges_equal_removal_of_each_link(graph_of, seed):
    rng = random.Random(seed)
    edges = random_links(rng, 40, 44) + [(100 + i, 101 + i) for i in range(12)] + [(112, 100), (112, 200), (200, 201)]
    edges += [(300, v) for v in range(301, 320)] + [(301, 302), (302, 301), (303, 303), (200, 112)]
    links = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    vertices = {v for e in edges for v in e}
    expected = []
    for a, b in sorted(links):
        groups, find = components_of(vertices, links - {(a, b)})
        if find(a) != find(b):
            expected.append((a, b, min(len(groups[find(a)]), len(groups[find(b)]))))
    assert rows(bridges.bridges(graph_of(edges, vertices=[999]))) == expected


def test_no_bridges(graph_of):
    assert rows(bridges.bridges(graph_of([(1, 2), (2, 3), (3, 1), (4, 4)]))) == []
    assert rows(bridges.bridges(graph_of([]))) == []


def test_colors(graph_of):
    rng = random.Random(5)
    clique = [(200 + i, 200 + j) for i in range(9) for j in range(i)]
    edges = random_links(rng, 80, 250) + [(500, v) for v in range(80)] + [(600 + i, 601 + i) for i in range(60)] + clique + [(3, 3)]
    colors = dict(rows(coloring.graph_coloring(graph_of(edges, vertices=[999]))))
    neighbors = {v: set() for v in colors}
    for a, b in edges:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    assert colors[999] == 0
    for v, color in colors.items():
        around = {colors[u] for u in neighbors[v]}
        assert color not in around and set(range(color)) <= around
    again = edges[::-1] + edges[:50]
    assert dict(rows(coloring.graph_coloring(graph_of(again, vertices=[999])))) == colors


def test_colors_of_nothing(graph_of):
    assert rows(coloring.graph_coloring(graph_of([]))) == []


def test_lookup_splits_a_hot_key(spark):
    """Half of the rows have one key, and the table is aggregated by that key."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        links = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("v"), F.xxhash64("id").alias("w"))
        joined = lookup(links, links.groupBy("v").agg(F.min("w").alias("least")), "v")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
