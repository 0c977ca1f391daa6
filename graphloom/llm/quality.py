"""Document quality by co-training on text and on metadata.

Two classifiers see the same documents through different views: one only the
text's shape (letters, punctuation, repeated words and lines), the other only
the metadata (language, source, length). In every round each view labels the
unlabelled documents it is surest of, and these join the training set of the
other view. At the end both views are calibrated on labelled documents that
neither was trained on, combined there, and used to score every document.

Fitting runs in one task on a bounded sample and gives two small weight vectors;
scoring is one pass over all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import hash_words, utf8_buffer
from graphloom.sources.tables import read_table

# Documents the views are fitted on: at most so many with and without a label.
TRAINING_DOCS = 12_000
ROUNDS = 5
# Pseudo-labels a view hands over per round, and how sure it must be of each.
HANDED_OVER = 500
SURE = 0.95
THRESHOLD = 0.4
BINS = 10
METADATA_WEIGHTS = 1 << 12

_CLASSES = np.zeros(256, np.int64)
for _index, _characters in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "#*$%&<>", "|", "!", ".?", ",;:", "\t\r\v\f"], 1):
    _CLASSES[[ord(_c) for _c in _characters]] = _index
_N_CLASSES = int(_CLASSES.max()) + 1
N_TEXT_FEATURES = _N_CLASSES + 5


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, word length and number, repeated words and lines."""
    data, offsets = utf8_buffer(column)
    n = len(column)
    words = hash_words(data, offsets)
    sizes = np.diff(offsets)
    out = np.zeros((n, N_TEXT_FEATURES))
    for i in range(n):
        a, b = words.offsets[i], words.offsets[i + 1]
        text = data[offsets[i] : offsets[i + 1]]
        out[i, :_N_CLASSES] = np.bincount(_CLASSES[text], minlength=_N_CLASSES) / max(1, sizes[i])
        own = words.hashes[a:b]
        count = b - a
        lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        out[i, _N_CLASSES:] = (
            np.log1p(count),
            (words.ends[a:b] - words.starts[a:b]).mean() if count else 0,
            len(np.unique(own)) / np.sqrt(count) if count else 0,
            np.mean(own[1:] == own[:-1]) if count > 1 else 0,
            1 - len(set(lines)) / len(lines) if lines else 0,
        )
    return out


def metadata_features(lang: list, source: list, n_chars: list) -> np.ndarray:
    """Four hashed feature indices per row: language, source, both, and length by powers of two. Null is a value of its own."""
    rows = []
    for la, so, n in zip(lang, source, n_chars):
        length = -1 if n is None else int(max(0, n)).bit_length()
        rows.append([zlib.crc32(repr(key).encode()) % METADATA_WEIGHTS for key in (("l", la), ("s", so), ("ls", la, so), ("n", length))])
    return np.array(rows, np.int64).reshape(len(rows), 4)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_indices(features: np.ndarray, labels: np.ndarray, size: int, steps: int = 300, rate: float = 0.3, shrink: float = 2e-3) -> np.ndarray:
    """Logistic regression on rows of active feature indices; the last weight is the bias."""
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-6)
    rows = np.column_stack([features, np.full(len(features), size)])
    for _ in range(steps):
        error = (_sigmoid(weights[rows].sum(axis=1)) - labels) / len(rows)
        slope = np.bincount(rows.ravel(), np.repeat(error, rows.shape[1]), size + 1) + shrink * weights / len(weights)
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
    return weights


@dataclass
class QualityModel:
    """Bin edges and weights of both views, and how their log-odds combine."""

    edges: np.ndarray
    text_weights: np.ndarray
    metadata_weights: np.ndarray
    combination: np.ndarray

    def text_indices(self, features: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(e, features[:, k], "right") + k * BINS for k, e in enumerate(self.edges)]
        return np.stack(columns, axis=1)

    def views(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of good quality in either view."""
        by_text = self.text_weights[self.text_indices(text)].sum(axis=1) + self.text_weights[-1]
        by_metadata = self.metadata_weights[metadata].sum(axis=1) + self.metadata_weights[-1]
        return np.clip(by_text, -10, 10), np.clip(by_metadata, -10, 10)

    def combined(self, by_text: np.ndarray, by_metadata: np.ndarray) -> np.ndarray:
        return _sigmoid(by_text * self.combination[0] + by_metadata * self.combination[1] + self.combination[2])


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit both views; ``labels`` is 0, 1 or -1 for an unlabelled row."""
    size = BINS * N_TEXT_FEATURES
    edges = np.array([np.quantile(text[:, k], np.linspace(0, 1, BINS + 1)[1:-1]) for k in range(text.shape[1])])
    model = QualityModel(edges, np.zeros(size + 1), np.zeros(METADATA_WEIGHTS + 1), np.array([1.0, 0.0, 0.0]))
    known = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        model.text_weights[-1] = 5.0 if not len(known) or labels[known[0]] == 1 else -5.0
        return model
    judged = np.random.default_rng(1).permutation(known)[::4]
    indices = model.text_indices(text)
    lessons = {"text": labels.copy(), "metadata": labels.copy()}
    for view in lessons.values():
        view[judged] = -1
    for round_no in range(ROUNDS + 1):
        by_text, by_metadata = (np.flatnonzero(lessons[v] >= 0) for v in ("text", "metadata"))
        model.text_weights = fit_indices(indices[by_text], lessons["text"][by_text], size)
        model.metadata_weights = fit_indices(metadata[by_metadata], lessons["metadata"][by_metadata], METADATA_WEIGHTS)
        if round_no == ROUNDS:
            break
        for odds, pupil in zip(model.views(text, metadata), ("metadata", "text")):
            sure = _sigmoid(np.abs(odds))
            open_rows = np.flatnonzero((labels < 0) & (lessons[pupil] < 0) & (sure >= SURE))
            chosen = open_rows[np.argsort(-sure[open_rows], kind="stable")[:HANDED_OVER]]
            lessons[pupil][chosen] = odds[chosen] > 0
    odds = np.column_stack([*model.views(text[judged], metadata[judged]), np.ones(len(judged))])
    weights, squares = np.array([1.0, 0.0, 0.0]), np.full(3, 1e-6)
    for _ in range(500):
        slope = odds.T @ (_sigmoid(odds @ weights) - labels[judged]) / len(judged) + 1e-3 * weights
        squares += slope**2
        weights = weights - 0.1 * slope / np.sqrt(squares)
    model.combination = weights
    return model


_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Co-train on at most ``training_docs`` labelled and as many unlabelled documents, drawn by a hash of their id."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    draw = F.xxhash64("doc_id", F.lit(5))
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    drawn = stored(
        known.select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(draw, "doc_id")
        .limit(training_docs)
        .unionByName(
            ids.join(known, "doc_id", "left_anti").select("doc_id", F.lit(-1).alias("label")).orderBy(draw, "doc_id").limit(training_docs)
        ),
        "quality-sample",
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = text_features(batch.column(1))
            metadata = metadata_features(*(batch.column(k).to_pylist() for k in (2, 3, 4)))
            columns = [batch.column(0), pa.array(list(text), pa.list_(pa.float64())), pa.array(list(metadata), pa.list_(pa.int64())), batch.column(5)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "metadata", "label"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = (
        docs.select(*_COLUMNS)
        .join(F.broadcast(drawn), "doc_id")
        .mapInArrow(describe, f"doc_id {kind}, text array<double>, metadata array<long>, label int")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        text = np.array([r[1] for r in rows]).reshape(len(rows), N_TEXT_FEATURES)
        metadata = np.array([r[2] for r in rows], np.int64).reshape(len(rows), 4)
        model = co_train(text, metadata, np.array([r[3] for r in rows]))
        parts = (model.edges.ravel(), model.text_weights, model.metadata_weights, model.combination)
        yield pa.RecordBatch.from_arrays([pa.array([p.tolist()], pa.list_(pa.float64())) for p in parts], names=["a", "b", "c", "d"])

    found = described.repartition(1).mapInArrow(learn, "a array<double>, b array<double>, c array<double>, d array<double>").collect()
    if not found:
        return co_train(np.zeros((1, N_TEXT_FEATURES)), np.zeros((1, 4), np.int64), np.array([-1]))
    edges, text_weights, metadata_weights, combination = (np.array(x) for x in found[0])
    return QualityModel(edges.reshape(N_TEXT_FEATURES, BINS - 1), text_weights, metadata_weights, combination)


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, text_score, metadata_score, score, kept)`` for every row of ``docs``.

    Scores are probabilities of good quality. Null or empty texts and null
    metadata are scored like any other value. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                metadata = metadata_features(*(part.column(k).to_pylist() for k in (2, 3, 4)))
                views = shared.value.views(text_features(part.column(1)), metadata)
                whole = shared.value.combined(*views)
                columns = [part.column(0), *(pa.array(_sigmoid(v)) for v in views), pa.array(whole), pa.array(whole >= threshold)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_score", "metadata_score", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*_COLUMNS).mapInArrow(
        score, f"doc_id {kind}, text_score double, metadata_score double, score double, kept boolean"
    )


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, co-trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, train(docs, read_table(spark, folder, "labels")))
