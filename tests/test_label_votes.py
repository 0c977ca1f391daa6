"""Label propagation against a plain synchronous vote computed in Python.

Only vertices next to a changed label vote again after round 1; these graphs
keep changing for several rounds, so that shortcut is exercised.
"""

from __future__ import annotations

import collections
import random

import pytest

from graphloom.iteration import RoundStore
from graphloom.operators import communities
from tests.conftest import rows


def brute_force_labels(edges, vertices, rounds, stop_when_stable):
    distinct = {(a, b) for a, b in edges if a != b}
    voters = collections.defaultdict(list)
    for a, b in distinct:
        voters[a].append(b)
        voters[b].append(a)
    labels = {v: v for v in vertices}
    for _ in range(rounds):
        new = {}
        for v in vertices:
            if voters[v]:
                tally = collections.Counter(labels[u] for u in voters[v])
                new[v] = min(tally, key=lambda label: (-tally[label], label))
            else:
                new[v] = labels[v]
        changed = new != labels
        labels = new
        if stop_when_stable and not changed:
            break
    return sorted(labels.items())


@pytest.mark.parametrize("seed", [4, 9])
@pytest.mark.parametrize("stop_when_stable", [True, False])
def test_matches_synchronous_vote(spark, graph_of, seed, stop_when_stable):
    rng = random.Random(seed)
    n = 40
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(70)]
    edges += [(i, i + 1) for i in range(50, 65)] + [(3, 3), edges[0]]
    vertices = sorted({v for e in edges for v in e} | {99})
    g = graph_of(edges, vertices=vertices)
    for rounds in (1, 2, 4, 7, 12):
        store = RoundStore.fresh(spark, "votes")
        got = rows(communities.label_propagation(g, max_iter=rounds, stop_when_stable=stop_when_stable, store=store))
        assert got == brute_force_labels(edges, vertices, rounds, stop_when_stable), rounds


def test_subset_vote_in_every_round_matches(spark, graph_of, monkeypatch):
    monkeypatch.setattr(communities, "ACTIVE_SHARE", 1.0)
    rng = random.Random(21)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(50)] + [(i, i + 1) for i in range(40, 60)]
    vertices = sorted({v for e in edges for v in e})
    g = graph_of(edges, vertices=vertices)
    for rounds, stop in ((3, False), (6, True), (9, False)):
        store = RoundStore.fresh(spark, "votes-subset")
        got = rows(communities.label_propagation(g, max_iter=rounds, stop_when_stable=stop, store=store))
        assert got == brute_force_labels(edges, vertices, rounds, stop), rounds


@pytest.mark.parametrize("share", [0.1, 1.0])
def test_resumed_run_equals_fresh_run(spark, graph_of, monkeypatch, share):
    monkeypatch.setattr(communities, "ACTIVE_SHARE", share)
    rng = random.Random(33)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(40)] + [(i, i + 1) for i in range(30, 48)]
    g = graph_of(edges)
    store = RoundStore.fresh(spark, "votes-resume")
    communities.label_propagation(g, max_iter=3, stop_when_stable=False, store=store)
    resumed = rows(communities.label_propagation(g, max_iter=8, stop_when_stable=False, store=store))
    assert store.latest("labels").round == 8
    fresh = rows(communities.label_propagation(g, max_iter=8, stop_when_stable=False))
    assert resumed == fresh
