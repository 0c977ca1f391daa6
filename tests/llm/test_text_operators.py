"""Operators on document texts against plain computations of what they return.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from graphloom.llm import decontamination, domain_ratio, lattice, near_dedup, packing, repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, n_words string, spans int"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, edited copies, shared passages, and odd rows."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("aeioubdkmst", k=rnd.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rnd.choices(vocabulary, k=rnd.randint(5, 120))) for _ in range(40)]
    edited = []
    for text in prose[:12]:
        words = text.split()
        for i in range(0, len(words), rnd.randint(15, 60)):
            words[i] = "changed"
        edited.append(" ".join(words))
    shared = " ".join(rnd.choices(vocabulary, k=40))
    passages = [f"{a} {shared} {b}\n{shared}" for a, b in zip(prose[20:26], prose[26:32])]
    odd = [None, "", " \n\t", "Word", "word", "é" * 130, "é" * 130, "ab" * 300, "same same same same same same", prose[3].upper(), prose[5], prose[5]]
    return dict(enumerate(prose + edited + passages + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], "clash", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size):
    def shingles(text):
        own = words((text or "").translate(LOWER))
        return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, shingle_words=size).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (component[i] == i) for i, r in got.items())


def test_repeated_spans_equal_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    got = repeated_spans.remove_repeated_spans(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 0


def test_quality_rules_equal_plain_counts(docs, texts):
    ratios = domain_ratio.log_ratios(docs, docs.filter("doc_id < 20"))
    got = domain_ratio.judge_documents(docs, ratios).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        own = words(text)
        windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeated = {i + k for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row["n_words"] == len(own) and row["word_chars"] == sum(map(len, own))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= domain_ratio.THRESHOLD)


def test_all_trusted_documents_count(spark):
    from pyspark.sql import functions as F

    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    bucket = spark.range(1).select(domain_ratio.ngram_bucket(F.lit("word"))).first()[0]
    got = spark.range(1).select(F.get(domain_ratio.log_ratios(docs, docs.filter("doc_id < 25000")), bucket)).first()[0]
    share = [(n + 1) / (n + domain_ratio.BUCKETS) for n in (25_000, 30_000)]
    assert got == pytest.approx(math.log(share[0] / share[1]), abs=1e-4)


def test_words_and_their_order_count(spark):
    """Made-up texts of words with one ending: the trusted ones differ from the others by words, or only by their order."""
    trusted = ["walking talking singing", "one two three four"]
    others = ["spamming scamming faking", "four two one three"]
    rows = [(i, f"{text} " * 5) for i, text in enumerate([*trusted, *others] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = domain_ratio.log_ratios(docs, docs.filter("doc_id % 4 < 2"))
    got = {r["doc_id"]: r["log_ratio"] for r in domain_ratio.judge_documents(docs, ratios).collect()}
    assert got[0] > got[2] + 0.5 and got[1] > got[3] + 0.5


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    definition = packing.word_tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs, definition, capacity=64, with_ids=True).collect()
    own, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == len(own.setdefault(r["doc_id"], []))
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        own[r["doc_id"]] += r["ids"]
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.1 * sum(sequences.values()) / 64 + 1


def test_benchmark_leaks_with_and_without_edits(spark, texts):
    item = texts[0] if len(texts[0]) > 150 else next(t for t in texts.values() if t and len(t) > 300 and "\n" not in t)
    typo = item[:40] + "#" + item[43:90] + "zz" + item[90:]
    rows = [(0, "before " + item.upper() + " after"), (1, typo), (2, item[:60]), (3, None), (4, ""), (5, item.replace(" ", "  ")), (6, item[::-1])]
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 9), (1, 9), (5, 9)}


def test_benchmark_leaks_find_parts_of_items_at_any_offset():
    rnd = random.Random(5)
    items = ["".join(rnd.choices("abcdefghij", k=n)) for n in (50, 100, 300, 400)]
    passages = decontamination.Passages(items)
    parts = [(i, start) for i in (1, 2, 3) for start in range(0, len(items[i]) - 63, 7)]
    copies = ["before " + items[i][start : start + 64] + " after" for i, start in parts]
    assert [found[:2] for found in passages.search(pa.array(copies))] == [(text, i) for text, (i, _) in enumerate(parts)]
    edited = [items[2][101:131] + "x" + items[2][131:140] + "yy" + items[2][142:169], items[0][:20] + "z" + items[0][21:]]
    assert passages.search(pa.array(edited)) == [(0, 2, 3), (1, 0, 1)]
    # Seven edits in the middle third of an item, so that every window has more than four.
    crowded = "".join("x" if 38 <= k < 62 and k % 4 == 0 else c for k, c in enumerate(items[1]))
    assert passages.search(pa.array([crowded])) == [(0, 1, sum(a != b for a, b in zip(crowded, items[1])))]
    # Two texts side by side do not make up a passage together.
    assert passages.search(pa.array([items[2][:40], items[2][40:80]])) == []


def test_lattice_sums_all_segmentations():
    import numpy as np

    model = lattice.Lattice.from_vocabulary([(b"ab", -1.0), (b"abc", -2.0), (b"c", -1.5)])
    weight = {int(p).to_bytes(k + 1, "big"): model.weights[model.first[k] + i] for k, own in enumerate(model.pieces) for i, p in enumerate(own)}

    def total(word):
        return sum(math.exp(weight[word[:k]]) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in weight) if word else 1.0

    data = np.frombuffer(b"abcabxABC", np.uint8)
    got = model.log_probability(data, np.array([0, 6]), np.array([6, 9]))
    assert got == pytest.approx([math.log(total(w)) + model.weights[-1] for w in (b"abcabx", b"abc")])


def test_lattice_holds_long_pieces_and_long_words():
    import numpy as np

    scored = {b"ab": -1.0, b"ba": -1.5, b"abababababa": -2.0, b"babababababababab": -2.5}
    model = lattice.Lattice.from_vocabulary(list(scored.items()))
    keys = {(k + 1, int(p)): model.weights[model.first[k] + i] for k, own in enumerate(model.pieces) for i, p in enumerate(own)}
    weight = {p: keys[len(p), lattice.piece_key(p)] for p in [b"a", b"b", *scored]}
    for n in (20, 47, 48, 49, 130):
        word = (b"ab" * n)[:n]
        reached = [1.0] + [0.0] * n
        for end in range(1, n + 1):
            reached[end] = sum(reached[end - len(p)] * math.exp(w) for p, w in weight.items() if word[:end].endswith(p))
        data, starts, ends = np.frombuffer(word, np.uint8), np.array([0]), np.array([n])
        assert model.log_probability(data, starts, ends) == pytest.approx([math.log(reached[n]) + model.weights[-1]])
        # The expected uses of all pieces cover the word exactly once.
        uses = model.expected(data, starts, ends, np.ones(1))[:-1]
        sizes = np.repeat(np.arange(1, len(model.pieces) + 1), [len(p) for p in model.pieces])
        assert (uses * sizes).sum() == pytest.approx(n)


def test_language_model_base_counts(docs, texts, spark):
    from pyspark.sql import functions as F

    trains = F.col("doc_id") % 3 != 0
    got = {r["doc_id"]: r for r in lattice.score_documents(docs, [(b"ab", -1.0)], trains).collect()}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = got[i]
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (i % 3 == 0, len(own), n)
        assert row["n_known"] == sum(counts[t] > 0 for t in own)
        assert -math.inf < row["score"] < 0


def test_frequent_words_are_the_most_frequent_without_a_part_of_a_tie(spark):
    counts = spark.createDataFrame([(5, 9), (3, 7), (8, 7), (1, 2), (2, 2), (4, 1)], "word long, n long")
    chosen = {most: lattice.frequent_words(counts, most)["word"].to_pylist() for most in (0, 1, 2, 3, 4, 5, 6, 9)}
    assert chosen == {0: [], 1: [5], 2: [5], 3: [3, 5, 8], 4: [3, 5, 8], 5: [1, 2, 3, 5, 8], 6: [1, 2, 3, 4, 5, 8], 9: [1, 2, 3, 4, 5, 8]}


def test_long_words_cost_their_whole_length(spark, monkeypatch):
    rnd = random.Random(3)
    blob = "".join(rnd.choices("bcdfghjkl0123456789", k=4000))
    rows = [(0, "ab abab ba", "x"), (1, blob[:1000], "x"), (2, blob[:2000], "x"), (3, blob, "x"), (4, blob, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    score = lambda trains: {r["doc_id"]: r["score"] for r in lattice.score_documents(docs, [(b"ab", -1.0)], trains).collect()}
    new = score(docs["doc_id"] == 0)
    assert new[1] < -1000 and new[2] < 1.9 * new[1] and new[3] < 1.9 * new[2]
    # A word has the same probability whether it is looked up among the frequent ones or joined.
    frequent = score(docs["doc_id"] != 4)
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 1)
    assert score(docs["doc_id"] != 4) == pytest.approx(frequent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert packing.pack_documents(none, packing.word_tokenizer_json(os.environ.get("TOKENIZER_DIR"))).count() == 0
    assert domain_ratio.judge_documents(none, domain_ratio.log_ratios(none, none)).count() == 0
    assert lattice.score_documents(none, [(b"a", -1.0)], none["doc_id"] > 0).count() == 0
    assert decontamination.benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_words_tokenised_together_have_the_ids_of_the_whole_text():
    # Made-up texts with the control character that the tokenizer joins new words by.
    from tokenizers import Tokenizer

    definition = packing.word_tokenizer_json()
    whole = Tokenizer.from_str(definition)
    texts = ["plain new words, twice words", "a \x01 b\x01c \x01", "", None, "Don't ΣΑΣ é", "\x01\x01 x", "   "]
    tokenizer = packing.WordTokenizer(definition)
    for column in (texts, texts[1:2], texts):
        ids, offsets = tokenizer.encode(pa.array(column, pa.string()))
        for text, start, end in zip(column, offsets[:-1], offsets[1:]):
            assert ids[start:end].tolist() == whole.encode(text or "", add_special_tokens=False).ids
