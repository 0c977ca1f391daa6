"""Importance resampling and exact ranks against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from graphloom.llm import resampling


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets_of(text):
    return [zlib.crc32(w.encode()) % 10_000 for w in words_of(text)]


def plain_resample(docs, target, percent, least_words):
    s = collections.Counter(b for _, text in docs for b in buckets_of(text))
    t = collections.Counter(b for text in target for b in buckets_of(text))
    in_corpus, in_target = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for i, text in docs:
        found = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * in_corpus / ((s[b] + 1) * in_target))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
    able = sorted((r for r in rows if r[0] is not None and r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_resample_equals_plain_python(spark):
    draw = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma-delta", "x" * 90, "ünï", "七七", "don't", "42nd", "#", "zeta"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([0, 3, 30, 200])))) for i in range(240)]
    docs += [(900, None), (901, ""), (902, "beta\x00beta\nbeta," * 4000), (None, "beta " * 40)]
    target = ["beta beta gamma 42nd", None, "zeta"]
    frame = spark.createDataFrame([(i, t, 0, 0.5) for i, t in docs], "doc_id long, text string, score int, rank double").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(frame, wanted, percent=30, least_words=4)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_resample(docs, target, 30, 4)


def test_ranks_are_exact_with_ties_and_skew(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice([5, 5, 5, draw.randrange(1000), -draw.randrange(10)])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    got = {r["doc_id"]: r["rank"] for r in resampling.rank_by_score(frame, percent=50).collect()}
    order = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert got == {i: (k if k <= 1500 else None) for k, i in enumerate(order, 1)}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(nothing, nothing).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r["n_features"], r["rank"]) for r in resampling.resample(one, nothing).collect()] == [(2, None)]


def test_word_checksums():
    words = [b"", b"a", b"word", b"\xff" * 40, b"y" * 41, b"z" * 1000]
    ends = np.cumsum([len(w) for w in words])
    sums = resampling.word_checksums(np.frombuffer(b"".join(words), np.uint8), (ends - [len(w) for w in words])[1:], ends[1:])
    assert sums.tolist() == [zlib.crc32(w) for w in words[1:]]
