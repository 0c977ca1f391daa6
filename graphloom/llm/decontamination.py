"""Benchmark passages in training documents, found by q-gram filtering and banded alignment.

Texts are compared by their letters: A-Z in lower case and every run of other
ASCII characters as one space. A document holds a passage when any window of 68
or 128 characters of an item stands in it with few edits, wherever the window begins.
By the q-gram lemma a place that matches ``m`` characters with at most ``k``
edits shares at least ``m - q + 1 - k * q`` q-grams with them, on diagonals at
most ``k`` apart. So shared q-grams are counted in overlapping bands of
diagonals, windows below that bound are ruled out for certain, and the others
are verified by an alignment confined to the band.

The benchmark is the query set. It reaches every task in blocks of bounded size,
and documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import LETTERS, mix64, utf8_buffer
from graphloom.sources.tables import read_table

# Small enough that the bound of the q-gram lemma is positive for every length compared.
Q = 10
EDIT_SHARE = 0.07
# Lengths of the windows compared. The short one may have 4 edits, which can be characters missing at
# its end, so 64 copied characters are enough. The long one finds passages whose edits stand close together.
WINDOWS = (68, 128)
LONGEST = max(WINDOWS)
# Edits that the longest text compared may have, and so the most its diagonals drift.
BAND = int(EDIT_SHARE * LONGEST)
# Cost of a byte between two texts, more than any match may have.
_BORDER = 2 * BAND
# Items with fewer characters are too short to tell a leak from chance.
LEAST_CHARACTERS = 32
# Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARACTERS = 8_000_000
_FILTER_BITS = 22
_SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of a batch and their offsets; every text begins and ends with a zero byte."""
    apart = LETTERS.separates[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(apart[1:] & apart[:-1])
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    keep[firsts] = True
    folded = np.where(apart, np.uint8(0x20), _LOWER[data])[keep]
    position = np.concatenate([[0], np.cumsum(keep)])[offsets]
    sizes = np.diff(position)
    out = np.zeros(len(folded) + 2 * len(sizes), np.uint8)
    shift = np.repeat(2 * np.arange(len(sizes)) + 1, sizes)
    out[np.arange(len(folded)) + shift] = folded
    return out, position + 2 * np.arange(len(position))


def grams(text: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes that begin at every position where so many are left."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    two = text[:-1].astype(np.uint64) | (text[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    n = len(text) - Q + 1
    return mix64((four[:n] | (four[4 : n + 4] << np.uint64(32))) + two[8 : n + 8] * np.uint64(0x9E3779B97F4A7C15))


def edits_allowed(size: np.ndarray) -> np.ndarray:
    return np.floor(EDIT_SHARE * size).astype(np.int64)


def grams_shared(size: np.ndarray) -> np.ndarray:
    """Least number of q-grams that ``size`` characters share with a place that matches them."""
    return size - Q + 1 - edits_allowed(size) * Q


class Passages:
    """Benchmark items one after the other, with an index of their q-grams."""

    def __init__(self, texts: list[str | None]):
        folded, offsets = letters_only(*utf8_buffer(pa.array(texts, pa.string())))
        kept = []
        for item, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = np.frombuffer(np.trim_zeros(folded[a:b]).tobytes().strip(), np.uint8)
            if len(text) >= LEAST_CHARACTERS:
                kept.append((item, text))
        self.items = np.array([item for item, _ in kept], np.int64)
        self.sizes = np.array([len(text) for _, text in kept], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.length = int(self.sizes.sum())
        # Bands are kept so far apart that no window reaches from one into the next.
        self.span = self.length + 2 * LONGEST
        self.text = np.zeros(self.span, np.uint8)
        self.text[: self.length] = np.concatenate([text for _, text in kept]) if kept else 0
        self.owner = np.repeat(np.arange(len(kept)), self.sizes)
        left = np.repeat(self.starts + self.sizes, self.sizes) - np.arange(self.length)
        # Characters of the item from every place on; windows must not reach beyond.
        self.left = np.zeros(self.span, np.int64)
        self.left[: self.length] = left
        self.whole = self.sizes < LONGEST
        place = np.flatnonzero(left >= Q)
        flat = grams(self.text)[place]
        order = np.argsort(flat, kind="stable")
        self.place = place[order]
        self.keys, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, size, at)``: windows and whole items that share enough q-grams with a band of ``text`` from ``at``."""
        own = grams(text)
        at = np.flatnonzero(self.seen[own >> np.uint64(64 - _FILTER_BITS)])
        index = np.minimum(np.searchsorted(self.keys, own[at]), len(self.keys) - 1)
        hit = self.keys[index] == own[at]
        at, index = at[hit], index[hit]
        times = self.count[index]
        place = self.place[np.repeat(self.first[index] - (np.cumsum(times) - times), times) + np.arange(times.sum())]
        band = (np.repeat(at, times) - place + self.length) // BAND + 1
        shared = np.unique(np.concatenate([band * self.span + place, (band - 1) * self.span + place]))

        keys, sizes = [], []
        for size in WINDOWS:
            # Windows in which the i-th shared q-gram is the first and enough others follow.
            least, reach = int(grams_shared(np.int64(size))), size - Q
            i = np.flatnonzero(shared[least - 1 :] - shared[: max(0, len(shared) - least + 1)] <= reach)
            low = np.maximum(shared[i + least - 1] - reach, np.where(i > 0, shared[i - 1] + 1, 0))
            many = shared[i] - low + 1
            window = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            keys.append(window[self.left[window % self.span] >= size])
            sizes.append(np.full(len(keys[-1]), size))

        item = self.owner[shared % self.span]
        short = self.whole[item]
        pair = np.unique(shared[short] // self.span * len(self.items) + item[short])
        item = pair % max(1, len(self.items))
        first = pair // max(1, len(self.items)) * self.span + self.starts[item]
        found = np.searchsorted(shared, first + self.sizes[item] - Q + 1) - np.searchsorted(shared, first)
        enough = found >= grams_shared(self.sizes[item])

        key = np.concatenate([*keys, first[enough]])
        size = np.concatenate([*sizes, self.sizes[item[enough]]])
        start = key % self.span
        return start, size, start + (key // self.span - 1) * BAND - self.length

    def align(self, text: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(edits, end)`` of the best alignment of item texts within their bands, all bands in step."""
        lanes, longest = 2 * BAND, int(size.max())
        where = at + np.arange(longest + lanes)[:, None]
        there = np.where((where >= 0) & (where < len(text)), text[np.clip(where, 0, len(text) - 1)], 0)
        border = there == 0
        passed = np.cumsum(np.where(border, _BORDER, 1), axis=0, dtype=np.int16)
        wrong = np.where(border, _BORDER, 1).astype(np.int16)
        cost = np.zeros((lanes, len(start)), np.int16)
        best, end = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        for i in range(longest):
            step = cost + wrong[i : i + lanes] * (there[i : i + lanes] != self.text[start + i])
            step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(step - passed[i : i + lanes], axis=0) + passed[i : i + lanes]
            done = np.flatnonzero(size == i + 1)
            if len(done):
                lane = cost[:, done].argmin(axis=0)
                best[done] = cost[lane, done]
                end[done] = at[done] + lane + i
        return best, end

    def search(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """``(text, item, edits)`` for every item with a passage in a text; ``edits`` of its closest passage."""
        if not len(self.keys):
            return []
        text, offsets = letters_only(*utf8_buffer(column))
        found: dict[tuple[int, int], int] = {}
        for cut in range(0, len(text), _SLICE_BYTES):
            begin = max(0, cut - 2 * LONGEST)
            part = text[begin : cut + _SLICE_BYTES]
            start, size, at = self.candidates(part)
            for a in range(0, len(start), 4096):
                own = slice(a, a + 4096)
                edits, end = self.align(part, start[own], size[own], at[own])
                good = np.flatnonzero(edits <= edits_allowed(size[own]))
                texts = np.searchsorted(offsets, end[good] + begin, "right") - 1
                items = self.items[self.owner[start[own][good]]]
                for key in zip(texts.tolist(), items.tolist(), edits[good].tolist()):
                    found[key[:2]] = min(found.get(key[:2], key[2]), key[2])
        return [(*key, edits) for key, edits in sorted(found.items())]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits)``: benchmark items of which a document holds a passage.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. A
    passage is any 68 or 128 characters in a row, or an item of fewer than 128
    as a whole, with at most 7 percent edits. Null, empty and very short texts match nothing.
    Rows that repeat an id are searched separately and reported once.
    """
    items = stored(benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct(), "benchmark-items")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARACTERS))
    spark = docs.sparkSession
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    leaks = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])
        found = docs.select("doc_id", "text").mapInArrow(_searcher(shared, to_arrow_type(items.schema["item_id"].dataType)), f"doc_id {doc_type}, item_id {item_type}, edits int")
        leaks = found if leaks is None else leaks.unionByName(found)
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _searcher(shared: Broadcast, item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages([text for _, text in shared.value])
        ids = [item for item, _ in shared.value]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = passages.search(part.column(1))
                columns = [
                    part.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([ids[f[1]] for f in found], item_type),
                    pa.array([f[2] for f in found], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits"])

    return search


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
