"""The log-normal generator against the law it draws from, and its jobs against plain checks."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from graphloom.plans.generated import lognormal_degree_distribution_job, lognormal_shortest_paths_job
from graphloom.sources.generators import lognormal_degree_counts, lognormal_edges, lognormal_graph, normal_quantile, uniform_target
from graphloom.sources.tables import read_table

MU, SIGMA = 4.0, 1.3


def normal_cdf(x):
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


@pytest.mark.parametrize("seed", [7, 11])
def test_degree_shares_follow_lognormal_law(spark, seed):
    n = 20000
    counts = {r["degree"]: r["vertices"] for r in lognormal_degree_counts(lognormal_graph(spark, n, seed)).collect()}
    assert sum(counts.values()) == n
    for k in (0, 5, 20, 54, 150, 600, 3000):
        share = sum(v for d, v in counts.items() if d <= k) / n
        # floor(exp(X)) <= k exactly when X < ln(k + 1)
        expected = normal_cdf((math.log(k + 1) - MU) / SIGMA)
        tolerance = 5 * math.sqrt(expected * (1 - expected) / n) + 1e-3
        assert abs(share - expected) <= tolerance, (k, share, expected)


def test_degrees_stay_below_n_and_targets_in_range(spark):
    n = 300
    edges = lognormal_edges(spark, n, 3)
    stats = edges.groupBy("src").agg(F.count(F.lit(1)).alias("d")).agg(F.max("d")).first()[0]
    assert stats < n
    bounds = edges.agg(F.min("dst"), F.max("dst"), F.min("src"), F.max("src")).first()
    assert bounds[0] >= 0 and bounds[1] < n and bounds[2] >= 0 and bounds[3] < n


def test_degrees_follow_the_truncated_law_when_little_of_it_is_below_n(spark):
    n, mu, sigma = 600, 12.0, 2.0
    counts = {r["degree"]: r["vertices"] for r in lognormal_degree_counts(lognormal_graph(spark, n, 3, mu, sigma)).collect()}
    for k in (100, 200, 300, 400, 500, 598):
        share = sum(v for d, v in counts.items() if d <= k) / n
        expected = normal_cdf((math.log(k + 1) - mu) / sigma) / normal_cdf((math.log(n) - mu) / sigma)
        assert abs(share - expected) <= 5 * math.sqrt(expected * (1 - expected) / n) + 1e-3, (k, share, expected)


def test_normal_quantile(spark):
    shares = [1e-300, 1e-20, 1e-6, 0.05, 0.3, 0.5, 0.9, 0.99999]
    got = spark.createDataFrame([(p,) for p in shares], "p double").select("p", normal_quantile(F.col("p")).alias("z")).collect()
    assert all(r["z"] == pytest.approx(NormalDist().inv_cdf(r["p"]), abs=1e-9) for r in got)


def test_targets_reach_every_vertex_of_a_very_large_graph(spark):
    n = 1 << 40
    low = spark.range(2000).select((uniform_target(n, 1, F.col("id")) % 256).alias("low"))
    assert low.distinct().count() == 256


def test_same_seed_same_graph_any_partitioning(spark):
    a = lognormal_edges(spark, 500, 5).repartition(3)
    b = lognormal_edges(spark, 500, 5).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert lognormal_edges(spark, 500, 6).exceptAll(a).count() > 0


def test_degree_distribution_job_covers_every_generated_vertex(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = read_table(spark, folder, "net_vertices").count()
    got = lognormal_degree_distribution_job(spark, folder).collect()
    assert [r["degree"] for r in got] == sorted(r["degree"] for r in got)
    assert sum(r["vertices"] for r in got) == n
    assert sum(r["fraction"] for r in got) == pytest.approx(1.0)
    assert max(r["degree"] for r in got) < n


def test_lognormal_hop_distances_match_breadth_first_search(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = read_table(spark, folder, "net_vertices").count()
    got = {r["id"]: r["distance"] for r in lognormal_shortest_paths_job(spark, folder, seed=5, source=1).collect()}
    out = {}
    for r in lognormal_edges(spark, n, 5).select("src", "dst").collect():
        out.setdefault(r["src"], []).append(r["dst"])
    hops, queue = {1: 0}, [1]
    for v in queue:
        for w in out.get(v, []):
            if w not in hops:
                hops[w] = hops[v] + 1
                queue.append(w)
    assert set(got) == set(range(n))
    assert got == {v: float(hops.get(v, math.inf)) for v in range(n)}
