"""Exact comparison of the shingle sets of document pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.textbytes import hash_words, shingle_sets, utf8_buffer

# Pairs whose texts are compared at a time.
SLICE = 256


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those rows ``(a, b)`` of ``pairs`` whose texts share enough shingles.

    ``texts`` is ``(id, text)`` with each id once. A pair stays when 100 times the
    number of shared shingles of ``words`` words reaches ``percent`` times the
    number in either text. Texts without words are similar to nothing.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                left = shingle_sets(hash_words(*utf8_buffer(part.column(2))), words)
                right = shingle_sets(hash_words(*utf8_buffer(part.column(3))), words)
                keep = []
                for x, y in zip(left, right):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.select("a", "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, f"a {kind}, b {kind}")
    )
