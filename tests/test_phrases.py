"""Frequent phrases against a count of all phrases."""

from __future__ import annotations

import random
from collections import Counter

from graphloom.operators import phrases
from tests.conftest import rows


def all_phrases(lines, min_count):
    counts = Counter()
    for _, _, value in lines:
        words = [w for w in (value or "").split(" ") if w]
        counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1))
    frequent = {p: c for p, c in counts.items() if c >= min_count}
    covered = {part for p, c in frequent.items() for part in (p[1:], p[:-1]) if frequent.get(part) == c}
    return sorted((" ".join(p), len(p), c) for p, c in frequent.items() if p not in covered)


def test_equals_count_of_all_phrases(spark):
    rng = random.Random(1)
    lines = [(i % 7, i // 7, " ".join(rng.choice(["a", "b", "B", "c\t", "é", ""]) for _ in range(rng.randrange(12)))) for i in range(60)]
    lines += [(50 + i, 0, "one passage  that stands in six texts" + " x" * i) for i in range(6)]
    lines += [(60, 0, "z z z z z z z"), (61, 0, None), (62, 0, ""), (62, 1, "   ")]
    got = rows(phrases.frequent_phrases(spark.createDataFrame(lines, "text_id long, line_no int, value string"), 5))
    assert got == all_phrases(lines, 5)
    assert ("one passage that stands in six texts", 7, 6) in got


def test_nothing_frequent(spark):
    few = spark.createDataFrame([(1, 1, "a b c"), (1, 2, "a b")], "text_id long, line_no int, value string")
    assert rows(phrases.frequent_phrases(few, 5)) == []
    assert rows(phrases.frequent_phrases(few.limit(0), 5)) == []
