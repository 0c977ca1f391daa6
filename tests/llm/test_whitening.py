"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from graphloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(3)
    got = whitening.whiten(frame, **options)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return got.collect()


def test_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) * 0.2 + 0.4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    # Left out: null, empty, null entry, not finite, another length.
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [0.5] * 11)]
    got = whitened(spark, rows + odd)
    x = np.floor(1024 * np.array([v for _, v in rows], np.float64)) + 100_000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert {r["vec_id"] for r in got} == set(range(400)) and len(got) == 8 * n
    expected = {i: sum(int(n * a - b) ** 2 for a, b in zip(row.tolist(), s.tolist())) for (i, _), row in zip(rows, x)}
    assert all(r["deviation"] == expected[r["vec_id"]] and r["n"] == n and r["identity_error"] < 1e-9 for r in got)
    for k in range(8):
        mine = {r["vec_id"]: r["whitened"] for r in got if r["component"] == k + 1}
        theirs = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(mine[0] * theirs[0])
        assert max(abs(mine[i] - sign * v) for (i, _), v in zip(rows, theirs)) < 1e-8
        share = next(r["explained"] for r in got if r["component"] == k + 1)
        assert share == pytest.approx(values[-1 - k] / values.sum(), rel=1e-10)


def test_directions_without_variance_give_no_component(spark):
    rows = [(i, [0.1 * i, -0.2 * i, 0.5]) for i in range(20)]
    got = whitened(spark, rows)
    assert {r["component"] for r in got} <= {1, 2} and len(got) in (20, 40)
    assert whitened(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])]) == []


def test_without_usable_vectors(spark):
    assert whitened(spark, [(1, None), (2, [])]) == []
    assert whitened(spark, []) == []


def test_rotations_keep_the_product():
    draw = np.random.default_rng(1)
    for width in (1, 2, 5, 9):
        half = draw.normal(size=(width, width)) * 10.0 ** draw.integers(-3, 3, width)
        v = half @ half.T
        factor = whitening.pivoted_cholesky(v)
        columns = whitening.orthogonal_columns(factor)
        assert np.allclose(factor @ factor.T, v, rtol=1e-10) and np.allclose(columns @ columns.T, v, rtol=1e-10)
        lengths = (columns * columns).sum(axis=0)
        assert np.allclose(columns.T @ columns / np.sqrt(np.outer(lengths, lengths)), np.eye(width), atol=1e-12)
        assert np.all(np.diff(lengths) <= 0)
