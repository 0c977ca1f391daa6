"""Learnt operators on held-out rows, and round trips of archives and chat logs.

Texts, chat turns and offensive words are made up for the tests.
"""

from __future__ import annotations

import random

from graphloom.llm import quality, snapshots, toxicity, warc


def prose(rnd, n):
    return " ".join("".join(rnd.choices("aeiourtnsl", k=rnd.randint(2, 6))) for _ in range(n))


def test_toxicity_finds_documents_and_sentences(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        sentences = [prose(rnd, 9) for _ in range(rnd.randint(1, 12))]
        if i % 5 == 0:
            sentences[rnd.randrange(len(sentences))] += rnd.choice([" blorgface", " zugnub"])
        rows.append((i, ". ".join(sentences), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), table["doc_id"] < 300)
    got = {r["doc_id"]: r for r in toxicity.score_documents(table, model).collect()}
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[900]["predicted"] == got[901]["predicted"] == 0
    held_out = [(got[i]["predicted"], toxic) for i, _, toxic in rows if i >= 300]
    assert sum(p == t for p, t in held_out) >= 0.95 * len(held_out)
    assert all("blorgface" in s or "zugnub" in s for i in range(0, 400, 5) for s in got[i]["offending"])
    assert toxicity.without_toxic(table, model).count() == sum(r["predicted"] == 0 for r in got.values())


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, model).first()["predicted"] == 0


def test_co_training_separates_junk(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        good = i % 4 != 0
        text = prose(rnd, 40) + "." if good else " | ".join(prose(rnd, 1) + "$$$" for _ in range(40))
        rows.append((i, text, "en", f"s{i % 5}", len(text), int(good)))
    table = spark.createDataFrame([*rows, (900, None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long, quality int")
    labels = table.filter("doc_id < 300").select("doc_id", "quality")
    got = {r["doc_id"]: r["kept"] for r in quality.score_documents(table, quality.train(table, labels)).collect()}
    assert len(got) == 601
    assert sum(got[r[0]] == bool(r[5]) for r in rows[300:]) >= 290


def test_archive_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "x\r\n\r\nWARC/1.1\r\n" * 50, 5: "<p>é</p>", 6: "日本" * 400, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i} b", h, "more") for i, h in html.items()], "page_id long, url string, html string, record_type string")
    warc.write_archives(pages, str(tmp_path / "warc"), segment_bytes=200)
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        assert bytes(got[i]["payload"]) == data and got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == warc.payload_digest(data) and got[i]["problem"] is None
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 7, 5: 7, 2: 3}


def test_chunked_framing():
    data = ("aé日" * 5000).encode()
    assert warc.unchunked(warc.chunked(data, 7)) == data
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"


def test_snapshots_collapse_to_the_longest(spark):
    turns = ["hello", None, "more", "end"]
    rows = [(c, t, "user" if t % 2 == 0 else None, turns[t]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 1, "user", "other"), (5, 1, "user", "other"), (6, None, "user", "alone"), (None, 0, "user", "hello")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in snapshots.collapse_snapshots(frame).collect()}
    assert {c: (r["turns"], r["copies"]) for c, r in got.items()} == {2: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert got[5]["rendered"] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>user\nother<|im_end|>\n"
    assert snapshots.collapse_snapshots(frame.limit(0)).count() == 0
