"""The corpus pipeline on a small made-up corpus with null, empty, repeated and toxic rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def prose(draw, n):
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """``(folder, {kind: ids})``; the text of every kind is made up for the test."""
    draw = random.Random(9)
    question, passage = prose(draw, 40), prose(draw, 60)
    texts, kinds = {}, {}

    def add(kind, text):
        texts[len(texts) + 1] = text
        kinds.setdefault(kind, []).append(len(texts))

    for k in range(300):
        if k % 3:
            add("clean", prose(draw, 80))
        else:
            add("toxic", f"{prose(draw, 30)}. You are a blorgface zugnub. {prose(draw, 30)}")
    original = prose(draw, 120)
    for text in (original, original, original + " end"):
        add("copies", text)
    for _ in range(2):
        add("shared", f"{prose(draw, 50)} {passage} {prose(draw, 50)}")
    add("leak", f"{prose(draw, 30)} {question} {prose(draw, 30)}")
    for text in (None, "", "   "):
        add("blank", text)
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", "web", len(t or ""), "other") for i, t in texts.items()]
    rows += [(None, prose(draw, 50), None, None, None, None), rows[0], rows[1]]
    tables = {
        "documents": spark.createDataFrame(rows, COLUMNS),
        "labels": spark.createDataFrame([(i, 1, int(kind == "toxic")) for kind in ("clean", "toxic") for i in kinds[kind]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder, kinds


def ids(frame):
    return {r["doc_id"] for r in frame.select("doc_id").collect()}


def test_every_stage_drops_its_own_rows_only(spark, corpus):
    folder, kinds = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), gone in zip(
        corpus_pipeline.STAGES, (kinds["toxic"], kinds["copies"][1:], [], kinds["leak"], [])
    ):
        left = stage(spark, docs, folder)
        if name != "packing":
            assert left.columns == docs.columns
        assert ids(docs) - ids(left) == set(gone), name
        docs = left


def test_stages_take_empty_tables(spark, corpus):
    folder, _ = corpus
    nothing = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).collect() == []


def test_whole_run(spark, corpus):
    folder, kinds = corpus
    packed = ids(corpus_pipeline.run(spark, folder))
    assert packed == {None, *kinds["clean"], *kinds["blank"], *kinds["shared"], kinds["copies"][0]}
