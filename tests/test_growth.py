"""Daily growth of a network against a plain recount of every day."""

from __future__ import annotations

import datetime
import random

from graphloom.graph import Graph
from graphloom.operators import growth
from tests.conftest import rows
from tests.test_forests import components_of

START = datetime.date(2025, 12, 20)


def growth_of(spark, edges):
    dated = [(a, b, None if d is None else START + datetime.timedelta(d)) for a, b, d in edges]
    return rows(growth.network_growth(Graph.from_edges(spark.createDataFrame(dated, "src long, dst long, day date"))))


def recount(edges):
    usable = [e for e in edges if None not in e]
    out = []
    for day in sorted({d for _, _, d in usable}):
        so_far = [(a, b) for a, b, d in usable if d <= day]
        vertices = {v for e in so_far for v in e}
        links = {(min(e), max(e)) for e in so_far if e[0] != e[1]}
        groups, _ = components_of(vertices, links)
        out.append((START + datetime.timedelta(day), len(vertices), len(links), len(groups), max(map(len, groups.values()))))
    return out


def test_growth_equals_recount(spark, monkeypatch):
    monkeypatch.setattr(growth, "SPLIT", 4)
    rng = random.Random(3)
    # A group that is largest early and then rests, a hub, days without edges, repeats and self-loops.
    edges = [(1000, 1000 + i, 2) for i in range(1, 9)] + [(500, v, 3 + v) for v in range(0, 30, 3)]
    edges += [(rng.randrange(60), rng.randrange(60), rng.choice([1, 5, 8, 9, 17, 26, 27, 31, 33])) for _ in range(70)]
    edges += [(7, 7, 0), (2000, 2000, 12), (None, 3, 4), (3, None, 40), (1, 2, None), edges[0], edges[20]]
    assert growth_of(spark, edges) == recount(edges)


def test_growth_of_one_day_and_of_nothing(spark):
    assert growth_of(spark, [(1, 2, 0), (3, 3, 0)]) == [(START, 3, 1, 2, 2)]
    assert growth_of(spark, [(5, 5, 0)]) == [(START, 1, 0, 1, 1)]
    assert growth_of(spark, [(None, 1, 0)]) == []
