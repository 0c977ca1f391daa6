"""Whitening of embeddings: uncorrelated components of variance one.

Entries are first put on an integer grid, so sums over any number of rows are
exact. Two passes over the vectors give their mean and their scatter around it;
the second one subtracts the nearest whole mean before it multiplies, which
keeps the products small. The remaining work has the size of one vector's
dimension squared and is done once:

1. A Cholesky factorisation with pivoting turns the covariance V into L L'.
2. One-sided Jacobi rotations make the columns of the triangular factor L
   orthogonal. Their squared lengths are then the eigenvalues of V, and the
   columns divided by their lengths are its eigenvectors. Working on L instead
   of V keeps small eigenvalues accurate.

A last pass projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.tables import read_table

# An entry c lies on the grid at floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
# Vectors worked on at a time; sums of products of this many grid entries are exact.
SLICE = 4096
_LONG = 2.0**63


def on_grid(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, values)``: which vectors of the last column are usable, and their grid entries.

    A vector is usable if it has ``width`` entries, all of them finite.
    """
    vectors = batch.column(batch.num_columns - 1)
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(entries).all(axis=1)
    return rows[finite], np.floor(SCALE * entries[finite]) + SHIFT


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def _sums(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """``(width, n, sums)`` of the usable vectors; of several widths, that of most vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for part in _slices(batches):
            widths = pc.list_value_length(part.column(part.num_columns - 1))
            for width in pc.unique(widths.drop_null()).to_pylist():
                if width:
                    _, x = on_grid(part, width)
                    n, s = totals.get(width, (0, np.zeros(width, np.int64)))
                    totals[width] = (n + len(x), s + x.astype(np.int64).sum(axis=0))
        rows = [(w, i, n, int(v)) for w, (n, s) in totals.items() for i, v in enumerate(s)]
        columns = list(zip(*rows)) if rows else [(), (), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["width", "i", "n", "total"])

    sums = vectors.mapInArrow(add, "width long, i long, n long, total long").groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    widest = sums.groupBy("width").agg(F.max("n").alias("n")).filter("n > 0").orderBy(F.desc("n"), "width").limit(1).collect()
    if not widest:
        return 0, 0, []
    width, n = widest[0]
    return width, n, [row["total"] for row in sums.filter(F.col("width") == width).orderBy("i").collect()]


def _scatter(vectors: DataFrame, width: int, project) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of ``project(grid entries)`` over all usable vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in _slices(batches):
            y = project(on_grid(part, width)[1])
            y = np.column_stack([np.ones(len(y)), y])
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])

    rows = vectors.mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(rows["i"].max()) + 1
    full = np.zeros((size, size))
    full[rows["i"], rows["j"]] = rows["v"]
    return full[0, 1:], full[1:, 1:]


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == v``, triangular once its rows are put in pivot order.

    The largest remaining diagonal entry comes first. ``L`` has as many columns
    as ``v`` has independent directions.
    """
    rest = v.astype(np.float64).copy()
    least = np.finfo(np.float64).eps * len(v) * max(float(rest.diagonal().max(initial=0)), 0.0)
    columns = []
    for _ in range(len(v)):
        p = int(rest.diagonal().argmax())
        if rest[p, p] <= least:
            break
        column = rest[:, p] / np.sqrt(rest[p, p])
        rest -= np.outer(column, column)
        rest[p, :] = rest[:, p] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(v), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first.

    Every sweep rotates each pair of columns once; disjoint pairs turn together.
    """
    a = factor.copy()
    width = a.shape[1]
    if width > 1:
        players = np.arange(width + width % 2)
        for _ in range(60):
            largest = 0.0
            for _ in range(len(players) - 1):
                half = len(players) // 2
                p, q = players[:half], players[half:][::-1]
                both = (p < width) & (q < width)
                p, q = p[both], q[both]
                x, y = a[:, p], a[:, q]
                xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
                cosine = np.abs(xy) / np.sqrt(xx * yy)
                largest = max(largest, float(cosine.max()))
                turn = cosine > 1e-16
                zeta = (yy - xx) / (2 * np.where(turn, xy, 1))
                t = np.where(turn, np.where(zeta >= 0, 1, -1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
                c = 1 / np.hypot(1, t)
                a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
                players = np.concatenate([players[:1], np.roll(players[1:], 1)])
            if largest < 1e-15:
                break
    return a[:, np.argsort(-(a * a).sum(axis=0), kind="stable")]


@dataclass(frozen=True)
class Whitening:
    """What the projection of a vector needs; ``axes`` has one column per component."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.offset) @ self.axes


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the only column of ``vectors``; None if no vector is usable."""
    width, n, sums = _sums(vectors)
    if not n:
        return None
    centre = np.array([float((2 * s + n) // (2 * n)) for s in sums])
    offset = np.array([(s - int(c) * n) / n for s, c in zip(sums, centre)])
    _, products = _scatter(vectors, width, lambda x: x - centre)
    covariance = products / n - np.outer(offset, offset)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns * columns).sum(axis=0)
    # A column over its length is the component, over its length once more whitens.
    axes = (columns / np.where(values > 0, values, 1))[:, :components]
    return Whitening(n, np.array(sums, np.int64), centre, offset, axes, values[:components] / np.trace(covariance))


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``(id_column, component, n, deviation, whitened, explained, identity_error)``:
    the number of vectors, the vector's exact squared distance from the mean
    times n squared (null beyond a long's range), its coordinate, the component's
    share of the whole variance, and the largest entry by which the covariance of
    all coordinates misses the identity.

    Rows whose vector is null, or holds null or non-finite entries, are left
    out, and so are vectors of another length than most. Repeated rows count and
    are returned each. Directions without variance give no component. An empty
    table gives an empty result. Other columns are not read.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = rows.select(F.col(vector_column).alias("vector"))
    model = fit(vectors, components)
    if model is None or not model.axes.shape[1]:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    width, count = model.axes.shape
    total, products = _scatter(vectors, width, model.project)
    mean = total / model.n
    error = float(np.abs(products / model.n - np.outer(mean, mean) - np.eye(count)).max())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            at, x = on_grid(part, width)
            # Whole numbers modulo 2 ** 64, right whenever the result fits into a long.
            apart = model.n * x.astype(np.int64) - model.sums
            deviation = (apart * apart).sum(axis=1)
            fits = ((model.n * (x - model.centre - model.offset)) ** 2).sum(axis=1) < _LONG
            each = np.repeat(np.arange(len(at)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(at[each])),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(each), model.n)),
                    pa.array(deviation[each], mask=~fits[each]),
                    pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.explained, len(at))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(transform, schema).withColumnRenamed("id", id_column)


def whiten_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of ``embeddings``."""
    return whiten(read_table(spark, folder, "embeddings"))
