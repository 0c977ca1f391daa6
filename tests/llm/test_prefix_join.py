"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from graphloom.llm import prefix_join


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, size, percent):
    """``{(id, set size, smallest reachable id)}`` by comparing every pair of rows."""
    sets = [(i, shingles(text, size)) for i, text in rows]
    parent = list(range(len(rows)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for x, (i, s) in enumerate(sets):
        for y, (j, t) in enumerate(sets[:x]):
            if None not in (i, j) and s & t and 100 * len(s & t) >= percent * len(s | t):
                parent[find(x)] = find(y)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = i if i is None else min(i, least.get(find(k), i))
    return sorted(((i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets)), key=repr)


def made_up_texts(seed):
    """Groups of near copies around one text, chains of small edits, a shared passage and odd rows."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(400)}"
    rows = []
    passage = [word() for _ in range(30)]
    for group in range(6):
        base = [word() for _ in range(draw.choice([5, 12, 40, 80]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2])):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
            rows.append(" ".join(copy))
        chained = list(base)
        for _ in range(4):
            chained = chained[1:] + [word()]
            rows.append("\t".join(chained).upper())
        rows.append(" ".join(passage + [word() for _ in range(4 + group)]))
    rows += [None, "", "  \n", "one", "One", "a b c", "a b c d", "a b c d e", "ünï cödé a b", "same " * 500, rows[0]]
    ids = list(range(100, 100 + len(rows)))
    draw.shuffle(ids)
    return list(zip(ids, rows)) + [(ids[0], rows[0]), (None, rows[1]), (None, None)]


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_components_equal_a_comparison_of_all_pairs(spark, seed, size, percent):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, shingle int")
    got = prefix_join.jaccard_components(docs.repartition(3), shingle_words=size, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == all_pairs(rows, size, percent)


def test_empty_table(spark):
    assert prefix_join.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prefixes_of_similar_sets_meet():
    """For any order, sets at the threshold share a member of both prefixes."""
    draw = np.random.default_rng(5)
    for _ in range(500):
        n = int(draw.integers(1, 60))
        m = int(draw.integers(n, n + 12))
        shared = -(-85 * (n + m) // 185)
        if shared > n:
            continue
        order = draw.permutation(n + m)
        a = sorted(order[:n])
        b = sorted([*order[:shared], *order[n : n + m - shared]])
        assert set(a[: prefix_join.prefix_length(n, 85)]) & set(b[: prefix_join.prefix_length(m, 85)])
