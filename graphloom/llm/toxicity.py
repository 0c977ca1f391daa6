"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a logistic
score from its words and word beginnings, and a document's score is the
noisy-or of its sentences: one offending sentence is enough, and a long clean
document stays clean. Training pushes the gradient of the document's label
through the noisy-or, so blame settles on the sentences that explain it, and the
same scores then locate them.

The model is fitted by one task on a bounded sample of labelled documents. It
weighs only features that are clearly likelier in toxic documents, so it is small;
scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import LETTERS, hash_words, mix64, utf8_buffer
from graphloom.sources.tables import read_table

# Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
# Documents the model is fitted on: at most so many of either label.
TRAINING_DOCS = 6000
# A feature is used when it occurs in so many toxic training documents and is this many times likelier there.
LEAST_DOCS = 4
LEAST_LIFT = 4.0
THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?\n\r"]] = True


def sentence_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every word as 32-bit hashes, by sentence.

    ``(features, sentence, owner, first_byte)``: ``features`` has one row per
    word, ``sentence`` numbers the words' sentences from 0 through the batch,
    and ``owner`` and ``first_byte`` give each sentence's text and first word.
    """
    words = hash_words(data, offsets, LETTERS)
    n = len(words.hashes)
    columns = [words.hashes]
    prefix = np.zeros(n, np.uint64)
    room = words.ends - words.starts
    for length in range(1, BEGINNINGS[-1] + 1):
        at = np.minimum(words.starts + length - 1, max(0, len(data) - 1))
        prefix = mix64(prefix + np.where(room >= length, LETTERS.codes[data[at]], np.uint64(0))) if n else prefix
        if length in BEGINNINGS:
            columns.append(np.where(room >= length, prefix, words.hashes))
    features = (np.stack(columns, axis=1) >> np.uint64(32)).astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    stops = np.searchsorted(np.flatnonzero(_ENDS_SENTENCE[data]), words.starts)
    new = np.ones(n, bool)
    new[1:] = (stops[1:] != stops[:-1]) | (text[1:] != text[:-1])
    return features, np.cumsum(new) - 1, text[new], words.starts[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def noisy_or(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Probability that at least one sentence of each of ``n`` texts is toxic."""
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-12)), n))


@dataclass
class SentenceModel:
    """Weights of known features, sorted by hash, and the bias of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.features & np.uint32((1 << 20) - 1)] = True

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known features in the flattened ``features``, and their indices in the model."""
        flat = features.ravel()
        at = np.flatnonzero(self._seen[flat & np.uint32((1 << 20) - 1)])
        index = np.minimum(np.searchsorted(self.features, flat[at]), max(0, len(self.features) - 1))
        hit = self.features[index] == flat[at] if len(self.features) else np.zeros(len(at), bool)
        return at[hit], index[hit]

    def score(self, features: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        """Probability of each of ``n`` sentences to be toxic; a feature counts once in a sentence."""
        at, index = self.known(features)
        if not len(at):
            return np.full(n, _sigmoid(np.float64(self.bias)))
        size = len(self.features)
        keys = np.unique(sentence[at // features.shape[1]].astype(np.int64) * size + index)
        return _sigmoid(np.bincount(keys // size, self.weights[keys % size], n) + self.bias)


def telling_features(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted features that are frequent enough in toxic documents and much likelier there than in others."""
    toxic = [np.unique(bag) for bag, label in zip(bags, labels) if label == 1]
    if not toxic:
        return np.zeros(0, np.uint32)
    features, counts = np.unique(np.concatenate(toxic), return_counts=True)
    features, counts = features[counts >= LEAST_DOCS], counts[counts >= LEAST_DOCS]
    others = np.zeros(len(features))
    for bag, label in zip(bags, labels):
        if label == 0:
            others[np.isin(features, bag)] += 1
    lift = (counts / len(toxic)) / ((others + 0.5) / (len(bags) - len(toxic) + 1))
    return features[lift >= LEAST_LIFT]


def fit(bags: list[np.ndarray], sentences: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 0.3, shrink: float = 1e-3) -> SentenceModel:
    """Fit the sentence model to document labels.

    ``bags`` holds each document's features, one row per word, and ``sentences``
    the words' sentence numbers. Weights stay at or above zero: a feature can be
    evidence of toxicity, and nothing excuses it.
    """
    model = SentenceModel(telling_features(bags, labels), np.zeros(0), -5.0)
    size = len(model.features)
    if not size:
        return model
    docs = []
    for bag, sentence in zip(bags, sentences):
        at, index = model.known(bag)
        keys = np.unique(sentence[at // bag.shape[1]].astype(np.int64) * size + index)
        docs.append((keys % size, keys // size, int(sentence[-1]) + 1))
    weights, bias = np.full(size, 1.0), -5.0
    squares, bias_square = np.full(size, 1e-3), 1e-3
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(len(docs)), max(1, len(docs) // 64)):
            sizes = [docs[i][2] for i in batch]
            firsts = np.cumsum([0, *sizes])
            index = np.concatenate([docs[i][0] for i in batch])
            sentence = np.concatenate([docs[i][1] + first for i, first in zip(batch, firsts)])
            owner = np.repeat(np.arange(len(batch)), sizes)
            scores = _sigmoid(np.bincount(sentence, weights[index], firsts[-1]) + bias)
            whole = np.clip(noisy_or(scores, owner, len(batch)), 1e-9, 1 - 1e-9)
            blame = np.where(labels[batch] == 1, -(1 - whole) / whole, 1.0)[owner] * scores / len(batch)
            slope = np.bincount(index, blame[sentence], size) + shrink * weights / len(docs)
            squares += slope**2
            weights = np.maximum(0, weights - rate * slope / np.sqrt(squares))
            bias_square += blame.sum() ** 2
            bias = min(-3.0, bias - rate * blame.sum() / np.sqrt(bias_square))
    return SentenceModel(model.features, weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_docs: int = TRAINING_DOCS) -> SentenceModel:
    """Fit the sentence model on at most ``training_docs`` documents of either label.

    ``labels`` has ``doc_id, toxic``. The documents are drawn by a hash of their
    id among those that ``usable`` admits. Without any labelled text the model
    finds nothing toxic.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.select("doc_id", "toxic").dropDuplicates(["doc_id"])
    draw = F.xxhash64("doc_id", F.lit(3))
    drawn = known.filter("toxic = 1").orderBy(draw, "doc_id").limit(training_docs)
    drawn = stored(drawn.unionByName(known.filter("toxic = 0").orderBy(draw, "doc_id").limit(training_docs)), "toxicity-sample")
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                features, sentence, owner, _ = sentence_features(*utf8_buffer(part.column(1)))
                text = owner[sentence]
                for i, (doc, label) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                    a, b = np.searchsorted(text, [i, i + 1])
                    if b > a:
                        known.append((doc, a - b, label, features[a:b].copy(), (sentence[a:b] - sentence[a]).astype(np.int32)))
        known.sort(key=lambda k: k[:3])  # the order of rows must not change the model
        model = fit([k[3] for k in known], [k[4] for k in known], np.array([k[2] for k in known], np.int64))
        columns = [pa.array([model.features.tolist()], pa.list_(pa.int64())), pa.array([model.weights.tolist()], pa.list_(pa.float64())), pa.array([model.bias])]
        yield pa.RecordBatch.from_arrays(columns, names=["features", "weights", "bias"])

    found = sample.repartition(1).mapInArrow(learn, "features array<long>, weights array<double>, bias double").collect()
    if not found:
        return fit([], [], np.zeros(0, np.int64))
    row = found[0]
    return SentenceModel(np.array(row["features"], np.uint32), np.array(row["weights"], np.float64), row["bias"])


def score_texts(column: pa.Array, model: SentenceModel) -> tuple[np.ndarray, list[list[str]]]:
    """Each text's score, and its sentences that score at least one half."""
    data, offsets = utf8_buffer(column)
    features, sentence, owner, first = sentence_features(data, offsets)
    scores = model.score(features, sentence, len(owner))
    found: list[list[str]] = [[] for _ in range(len(column))]
    for s in np.flatnonzero(scores >= SENTENCE_THRESHOLD).tolist():
        end = int(first[s + 1]) if s + 1 < len(first) and owner[s + 1] == owner[s] else int(offsets[owner[s] + 1])
        found[owner[s]].append(data[first[s] : end].tobytes().decode("utf-8", "replace").strip())
    return noisy_or(scores, owner, len(column)), found


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted, offending)`` for every row of ``docs``.

    ``offending`` lists the sentences that score at least one half. A null or
    empty text scores 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                whole, found = score_texts(part.column(1), shared.value)
                columns = [part.column(0), pa.array(whole), pa.array((whole >= threshold).astype(np.int32)), pa.array(found, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int, offending array<string>")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[a : a + 128] for a in range(0, len(texts), 128)]
        return pd.Series(np.concatenate([score_texts(pa.array(p, pa.string(), from_pandas=True), shared.value)[0] for p in parts]))

    return docs.filter(score("text") < threshold)


def held_out(column: str = "doc_id") -> Column:
    """A third of all documents, by the checksum of the id; these never train a model."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"), ~held_out())
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "offending"
    )
