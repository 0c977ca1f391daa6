"""Lines and tokens: Hadoop line breaks and Java split semantics."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from graphloom.functions.text import split_lines, split_pieces, split_tokens
from graphloom.sources.text import write_lines
from tests.conftest import rows


def java_split(text: str, sep: str) -> list[str]:
    """Plain model of Java String.split with a one-character literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def hadoop_lines(text: str) -> list[str]:
    """Plain model of line splitting: lines cut at CRLF, CR or LF; a final break adds no line."""
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def eval_arrays(spark, values, expr):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = frame.select("i", expr(F.col("v")).alias("a")).orderBy("i").collect()
    return [r["a"] for r in out]


def test_token_edge_cases(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb c", None, "x"]
    got = eval_arrays(spark, lines, split_tokens)
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb c"], [], ["x"]]


def test_line_edge_cases(spark):
    texts = ["a\r\nb\rc\n\nd\n", "", "one", "x\n", "\n", "a\r\r\nb", None]
    got = eval_arrays(spark, texts, split_lines)
    assert got == [["a", "b", "c", "", "d"], [], ["one"], ["x"], [""], ["a", "", "b"], []]


def test_comma_pieces(spark):
    got = eval_arrays(spark, ["a,,b,,", ",a", ",", "", "a b"], lambda c: split_pieces(c, ","))
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["a b"]]


# Pieces of made-up text: spaces, tabs, breaks, composed and decomposed accents.
text_pieces = st.sampled_from(["a", "b", " ", "\t", "\r", "\n", ",", "\u00e9", "e\u0301", "\u00a0", "\U0001f600"])
texts = st.lists(text_pieces, max_size=12).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_tokens_match_java_split(spark, values):
    got = eval_arrays(spark, values, split_tokens)
    assert got == [java_split(t, " ") for t in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_lines_match_line_reader(spark, values):
    got = eval_arrays(spark, values, split_lines)
    assert got == [hadoop_lines(t) for t in values]


def test_written_lines_never_replace_a_folder(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_lines(spark.createDataFrame([("kept",)], "value string"), folder)
    with pytest.raises(AnalysisException):
        write_lines(spark.createDataFrame([("other",)], "value string"), folder)
    assert rows(spark.read.text(folder)) == [("kept",)]
