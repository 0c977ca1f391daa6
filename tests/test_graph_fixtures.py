"""Small hand-made graphs with known answers, each edge list fed twice."""

from __future__ import annotations

import math

import pytest

from graphloom import iteration
from graphloom.iteration import RoundStore
from graphloom.operators import communities, degrees, paths, similarity, structure, triangles
from tests.conftest import rows

CYCLE3 = [(0, 1), (1, 2), (2, 0)]
BRIDGE = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 3)]
SIM4 = [(0, 1), (0, 3), (1, 2), (2, 1), (2, 3), (3, 1)]


def twice(edges):
    return list(edges) + list(edges)


def as_map(frame, key="id", value=None):
    value = value or [c for c in frame.columns if c != key][0]
    return {r[key]: r[value] for r in frame.collect()}


def test_degree_distribution_bridge(graph_of):
    got = rows(degrees.degree_distribution(graph_of(twice(BRIDGE))))
    assert got == [(1, pytest.approx(5 / 6)), (2, pytest.approx(1 / 6))]


def test_degree_distribution_has_no_zero_row(graph_of):
    got = rows(degrees.degree_distribution(graph_of([(0, 1), (0, 2)])))
    assert got == [(2, pytest.approx(1 / 3))]


def test_degree_distribution_is_sorted(graph_of):
    frame = degrees.degree_distribution(graph_of([(1, 2), (1, 3), (1, 4), (2, 3), (5, 1), (5, 2)]))
    assert [r["degree"] for r in frame.collect()] == [1, 2, 3]


@pytest.mark.parametrize(
    "edges,expected",
    [(CYCLE3, 1), (BRIDGE, 2), (CYCLE3 + [(1, 0), (2, 1), (0, 2)], 1), ([], 0), ([(1, 1), (1, 2)], 0)],
)
def test_triangle_count(graph_of, edges, expected):
    assert triangles.triangle_count(graph_of(twice(edges))).first()["triangles"] == expected


def test_approx_at_p1_equals_exact(graph_of):
    g = graph_of(twice(BRIDGE + [(0, 3), (1, 3)]))
    exact = triangles.triangle_count(g).first()["triangles"]
    assert triangles.triangle_count_approx(g, 1.0).first()["estimate"] == float(exact)


def test_approx_rejects_bad_p(graph_of):
    with pytest.raises(ValueError):
        triangles.triangle_count_approx(graph_of(CYCLE3), 0.0)


@pytest.mark.parametrize(
    "edges,expected",
    [
        (CYCLE3, {0: 0.5, 1: 0.5, 2: 0.5}),
        (BRIDGE, {0: 0.5, 1: 0.5, 2: 1 / 6, 3: 1 / 6, 4: 0.5, 5: 0.5}),
        (CYCLE3 + [(1, 0), (2, 1), (0, 2)], {0: 2.0, 1: 2.0, 2: 2.0}),
        (CYCLE3 + [(1, 0)], {0: 1.0, 1: 1.0, 2: 0.5}),
        (CYCLE3 + [(0, 0)], {0: 1.5, 1: 0.5, 2: 0.5}),
    ],
)
def test_weighted_clustering(graph_of, edges, expected):
    got = as_map(triangles.clustering_coefficient(graph_of(twice(edges))))
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("extra", [[(1, 0), (2, 1), (0, 2)], [(1, 0)], [(0, 0)]])
def test_undirected_clustering(graph_of, extra):
    got = as_map(triangles.clustering_coefficient(graph_of(twice(CYCLE3 + extra)), mode="undirected"))
    assert got == pytest.approx({0: 1.0, 1: 1.0, 2: 1.0})


def test_triangles_per_vertex_sum_to_three_times_count(graph_of):
    g = graph_of(twice(BRIDGE + [(0, 3), (1, 3), (4, 0)]))
    per_vertex = sum(r["triangles"] for r in triangles.triangles_per_vertex(g).collect())
    assert per_vertex == 3 * triangles.triangle_count(g).first()["triangles"]


def test_common_neighbors_brute_force(graph_of):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (5, 5), (2, 1), (6, 7)]
    got = {(r["a"], r["b"]): r["common"] for r in triangles.common_neighbors(graph_of(edges)).collect()}
    nbrs = {}
    for s, d in edges:
        if s != d:
            nbrs.setdefault(s, set()).add(d)
            nbrs.setdefault(d, set()).add(s)
    expected = {
        (min(a, b), max(a, b)): len((nbrs[a] & nbrs[b]) - {a, b}) for a in nbrs for b in nbrs[a]
    }
    assert got == expected


def label_rounds(graph_of, edges, rounds, fixed):
    g = graph_of(twice(edges))
    if fixed:
        return as_map(communities.label_propagation_rounds(g, rounds))
    return as_map(communities.label_propagation(g, max_iter=rounds))


@pytest.mark.parametrize("fixed", [False, True])
def test_label_propagation_bridge(graph_of, fixed):
    by_round = {1: [1, 0, 0, 2, 3, 3], 2: [0, 0, 0, 3, 2, 2], 3: [0, 0, 0, 2, 2, 2], 10: [0, 0, 0, 2, 2, 2]}
    for r, expected in by_round.items():
        assert label_rounds(graph_of, BRIDGE, r, fixed) == dict(enumerate(expected))


@pytest.mark.parametrize("fixed", [False, True])
def test_label_propagation_oscillates(graph_of, fixed):
    assert label_rounds(graph_of, [(5, 7)], 1, fixed) == {5: 7, 7: 5}
    assert label_rounds(graph_of, [(5, 7)], 2, fixed) == {5: 5, 7: 7}
    assert label_rounds(graph_of, [(5, 7)], 3, fixed) == {5: 7, 7: 5}


def test_label_propagation_self_loop_keeps_label(graph_of):
    assert label_rounds(graph_of, [(3, 3)], 5, False) == {3: 3}


def test_neighbor_label_mode_reciprocal_votes_twice(graph_of):
    got = rows(communities.neighbor_label_mode(graph_of([(1, 2), (2, 1), (1, 3), (4, 1), (4, 1)])))
    assert got == [(1, 2, 2), (2, 1, 2), (3, 1, 1), (4, 1, 1)]


WEIGHTED = [(1, 2, 5.0), (1, 2, 2.0), (2, 3, -1.0), (4, 1, 1.0)]


def test_shortest_paths_parallel_negative_unreachable(graph_of):
    g = graph_of(WEIGHTED, weighted=True)
    assert as_map(paths.shortest_paths(g, 1)) == {1: 0.0, 2: 2.0, 3: 1.0, 4: math.inf}


def test_shortest_paths_unknown_source(graph_of):
    g = graph_of(WEIGHTED, weighted=True)
    assert set(as_map(paths.shortest_paths(g, 99)).values()) == {math.inf}


def test_shortest_paths_negative_cycle_raises(graph_of):
    g = graph_of([(1, 2, 1.0), (2, 1, -2.0)], weighted=True)
    with pytest.raises(paths.NegativeCycleError):
        paths.shortest_paths(g, 1).collect()


def test_negative_cycle_in_a_large_graph_is_found_early(graph_of):
    chain = [(i, i + 1, 1.0) for i in range(9)]
    cycle = [(9, 100, 1.0), (100, 101, 50.0), (101, 102, -60.0), (102, 103, 4.0), (103, 100, 5.5), (103, 200, 1.0)]
    g = graph_of(chain + cycle, vertices=range(10_000), weighted=True)
    with pytest.raises(paths.NegativeCycleError, match="after (16|24|32) rounds"):
        paths.shortest_paths(g, 0)


def test_cycle_of_length_zero_is_no_error(graph_of):
    edges = [(1, 2, 3.0), (2, 3, -4.0), (3, 1, 1.0)] + [(i, i + 1, -1.0) for i in range(3, 14)]
    assert as_map(paths.shortest_paths(graph_of(edges, weighted=True), 1))[14] == -12.0


def test_shortest_paths_skip_null_and_nan(graph_of):
    g = graph_of([(1, 2, float("nan")), (1, 3, None), (1, 4, 2.0), (4, 2, 1.0)], weighted=True)
    assert as_map(paths.shortest_paths(g, 1)) == {1: 0.0, 2: 3.0, 3: math.inf, 4: 2.0}


def test_hops_bridge(graph_of):
    got = as_map(paths.shortest_paths(graph_of(twice(BRIDGE)), 1, weight=None))
    assert got == {0: 2.0, 1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0, 5: 4.0}


def test_no_edge_improves_a_distance(graph_of):
    edges = [(1, 2, 4.0), (1, 3, 1.0), (3, 2, 1.5), (2, 4, 0.25), (4, 5, 3.0), (3, 5, 9.0), (5, 1, 1.0)]
    dist = as_map(paths.shortest_paths(graph_of(edges, weighted=True), 1))
    for s, d, w in edges:
        assert dist[d] <= dist[s] + w


def test_hops_follow_only_edges_into_unreached_vertices(graph_of, spark, monkeypatch):
    """A frontier too large to broadcast must not drag along edges that lead back."""
    monkeypatch.setattr(iteration, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(paths, "PARTS", 4)
    followed = []
    follow = paths._followed
    monkeypatch.setattr(paths, "_followed", lambda frontier, rows, edges: followed.append(edges.count()) or follow(frontier, rows, edges))
    middle = range(1, 8)
    there = [(0, v) for v in middle] + [(v, 9) for v in middle]
    back = [(v, u) for v in middle for u in middle]
    found = paths.multi_source_distances(graph_of(there + back + [(0, 1), (9, 10)]), [0], weight=None)
    assert {r["id"]: r["distance"] for r in found.collect()} == {0: 0, **{v: 1 for v in middle}, 9: 2, 10: 3}
    everything = len(there + back) + 2
    assert followed == [everything, 7 + 1, everything, everything]


def test_multi_source_matches_single_source(graph_of):
    edges = [(1, 2, 4.0), (1, 3, 1.0), (3, 2, 1.5), (2, 4, 0.25), (6, 5, 3.0)]
    g = graph_of(edges, weighted=True)
    multi = {(r["source"], r["id"]): r["distance"] for r in paths.multi_source_distances(g, [1, 6, 42]).collect()}
    for s in (1, 6):
        single = {k: v for k, v in as_map(paths.shortest_paths(g, s)).items() if v != math.inf}
        assert {i: d for (src, i), d in multi.items() if src == s} == single


def simrank_map(frame):
    return {(r["a"], r["b"]): r["score"] for r in frame.collect()}




def test_simrank_sim4_default(graph_of):
    got = simrank_map(similarity.simrank(graph_of(twice(SIM4))))
    assert len(got) == 9 and (0, 0) not in got
    assert got[(1, 2)] == pytest.approx(0.049447, abs=1e-6)
    assert got[(1, 3)] == pytest.approx(0.135972, abs=1e-6)
    assert got[(2, 3)] == pytest.approx(0.019781, abs=1e-6)
    for (a, b), s in got.items():
        assert got[(b, a)] == pytest.approx(s) and 0 <= s <= 1


def test_simrank_sim4_pinned(graph_of):
    got = simrank_map(similarity.simrank(graph_of(twice(SIM4)), pin_sources=True))
    assert len(got) == 10 and got[(0, 0)] == 1.0
    assert got[(1, 2)] == pytest.approx(0.098878, abs=1e-6)
    assert got[(1, 3)] == pytest.approx(0.271937, abs=1e-6)
    assert got[(2, 3)] == pytest.approx(0.039545, abs=1e-6)


def test_simrank_sources_drop_out(graph_of):
    g = graph_of([(0, 1), (0, 2)])
    assert simrank_map(similarity.simrank(g)) == {}
    pinned = simrank_map(similarity.simrank(g, pin_sources=True))
    assert pinned[(1, 2)] == pytest.approx(0.8)


def test_simrank_adjacency_divides_by_list_length(spark):
    from graphloom.sources.adjacency import owner_pieces

    lines = spark.createDataFrame([("a:x,y",), ("b:x,y",), ("x:a",), ("y:b",)], "value string")
    got = simrank_map(similarity.simrank_adjacency(owner_pieces(lines), iterations=1))
    assert got[("x", "y")] == pytest.approx(1.6)


def test_simrank_adjacency_equals_simrank_on_symmetric_input(spark, graph_of):
    undirected = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5)]
    edges = undirected + [(b, a) for a, b in undirected]
    lists = {}
    for s, d in edges:
        lists.setdefault(s, []).append(d)
    text = [(f"{s}:{','.join(str(d) for d in ds)}",) for s, ds in lists.items()]
    from graphloom.sources.adjacency import owner_pieces

    adj = simrank_map(
        similarity.simrank_adjacency(owner_pieces(spark.createDataFrame(text, "value string")), iterations=4)
    )
    plain = simrank_map(similarity.simrank(graph_of(edges), iterations=4))
    assert {(int(a), int(b)): s for (a, b), s in adj.items()} == pytest.approx(plain)


def test_empty_graph(graph_of, spark):
    g = graph_of([])
    assert degrees.degree_distribution(g).count() == 0
    assert triangles.clustering_coefficient(g).count() == 0
    assert triangles.triangle_count(g).first()["triangles"] == 0
    assert communities.label_propagation(g).count() == 0
    assert similarity.simrank(g).count() == 0
    assert paths.shortest_paths(g, 1, weight=None).count() == 0


def test_resume_continues_after_last_round(spark, graph_of):
    g = graph_of(twice(BRIDGE))
    store = RoundStore.fresh(spark, "resume-test")
    first = as_map(communities.label_propagation_rounds(g, 2, store=store))
    assert first == dict(enumerate([0, 0, 0, 3, 2, 2]))
    resumed = as_map(communities.label_propagation_rounds(g, 3, store=store))
    assert resumed == dict(enumerate([0, 0, 0, 2, 2, 2]))
    assert store.latest("labels").round == 3


def test_duplicates_and_partitioning_do_not_change_results(graph_of):
    edges = BRIDGE + [(0, 3), (1, 3), (5, 0), (4, 4)]
    once = graph_of(edges)
    many = graph_of(edges * 3)
    many = many.with_edges(many.edges.repartition(7))
    for op in (
        lambda g: triangles.clustering_coefficient(g),
        lambda g: triangles.triangles_per_vertex(g),
        lambda g: communities.label_propagation(g, 4),
        lambda g: structure.distinct_neighbor_counts(g),
        lambda g: similarity.simrank(g, iterations=3),
    ):
        assert rows(op(once)) == rows(op(many))
