"""Strong components, cores, communities and centrality against plain Python."""

from __future__ import annotations

import collections
import os
import random

import pytest

from graphloom.operators import  modularity, strong
from graphloom.operators.communities import label_propagation
from graphloom.sources.tables import network_graph
from tests.conftest import rows


def neighbors_of(edges, vertices):
    near = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def random_edges(seed, n, m):
    draw = random.Random(seed)
    edges = [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]
    return edges + [edges[0], (3, 3)]


def reachable(links, start):
    seen, open_ones = {start}, [start]
    while open_ones:
        for w in links[open_ones.pop()]:
            if w not in seen:
                seen.add(w)
                open_ones.append(w)
    return seen


def plain_strong_components(edges, vertices):
    out, back = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
        back[b].add(a)
    return [(v, min(reachable(out, v) & reachable(back, v))) for v in sorted(vertices)]


RING = [(k, (k + 7) % 60) for k in range(60)]
# Cycles of four vertices, each linked one way to the next.
CHAINED = [(4 * c + k, 4 * c + (k + 1) % 4) for c in range(10) for k in range(4)] + [(4 * c, 4 * c + 6) for c in range(9)]


@pytest.mark.parametrize("edges", [random_edges(1, 70, 90), random_edges(2, 40, 120), RING, CHAINED, [(1, 1)]])
def test_strong_components(graph_of, edges):
    vertices = {v for e in edges for v in e} | {500}
    assert rows(strong.strongly_connected_components(graph_of(edges, vertices=vertices))) == plain_strong_components(edges, vertices)


def plain_cores(near):
    near = {v: set(ns) for v, ns in near.items()}
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return sorted(core.items())


HUB = [(0, k) for k in range(1, 200)] + [(k, k + 1) for k in range(1, 30)] + [(300 + k, 301 + k) for k in range(20)]


def distances(near, start):
    found, edge, d = {start: 0}, [start], 0
    while edge:
        d += 1
        edge = [w for w in {w for v in edge for w in near[v]} if w not in found]
        found.update(dict.fromkeys(edge, d))
    return found


def plain_centrality(near):
    return {v: sum(1 / d for d in distances(near, v).values() if d) for v in near}


def plain_modularity(near, label):
    m = sum(map(len, near.values())) / 2
    inside, degree = collections.Counter(), collections.Counter()
    for v, ns in near.items():
        degree[label[v]] += len(ns)
        inside[label[v]] += sum(label[v] == label[u] for u in ns) / 2
    return sum(inside[c] / m - (degree[c] / (2 * m)) ** 2 for c in degree)


def check_communities(graph, near, got):
    """Whole and named by smallest id, isolated vertices alone, at least as good as the vote, no merge gains."""
    label = dict(got)
    assert len(got) == len(label) == len(near)
    members = collections.defaultdict(set)
    for v, c in label.items():
        members[c].add(v)
    assert all(c == min(ms) for c, ms in members.items())
    assert all(members[label[v]] == {v} for v, ns in near.items() if not ns)
    votes = dict(rows(label_propagation(graph, 10)))
    score = plain_modularity(near, label)
    assert score >= plain_modularity(near, votes) - 1e-9
    m = sum(map(len, near.values())) / 2
    degree = {c: sum(len(near[v]) for v in ms) for c, ms in members.items()}
    between = collections.Counter((label[v], label[u]) for v, ns in near.items() for u in ns if label[v] != label[u])
    assert all(n / m - degree[a] * degree[b] / (2 * m * m) <= 1e-9 for (a, b), n in between.items())
    return score


def test_communities_find_planted_groups(graph_of):
    draw = random.Random(6)
    edges = [(12 * g + a, 12 * g + b) for g in range(6) for a in range(12) for b in range(a) if draw.random() < 0.6]
    edges += [(draw.randrange(72), draw.randrange(72)) for _ in range(15)]
    vertices = set(range(72)) | {100, 101}
    graph = graph_of(edges, vertices=vertices)
    got = rows(modularity.modularity_communities(graph))
    check_communities(graph, neighbors_of(edges, vertices), got)
    assert [c for v, c in got if v < 72] == [v // 12 * 12 for v in range(72)]
    assert rows(modularity.modularity_communities(graph_of([(1, 1)], vertices=[4]))) == [(1, 1), (4, 4)]


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    """The stored network with its links as plain sets."""
    graph = network_graph(spark, os.path.join(data_dir, "sf0.01"))
    edges = [tuple(r) for r in graph.edges.select("src", "dst").collect()]
    return graph, edges, neighbors_of(edges, {r["id"] for r in graph.vertices.collect()})


def test_stored_network_strong_components(stored):
    graph, edges, near = stored
    out, back = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
        back[b].add(a)
    got = dict(rows(strong.strongly_connected_components(graph)))
    groups = collections.defaultdict(set)
    for v, c in got.items():
        groups[c].add(v)
    assert got.keys() == near.keys()
    for c in random.Random(7).sample(sorted(groups), 60) + [max(groups, key=lambda c: len(groups[c]))]:
        assert groups[c] == reachable(out, c) & reachable(back, c) and c == min(groups[c])
