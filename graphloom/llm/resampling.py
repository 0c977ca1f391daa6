"""Importance resampling of a corpus towards the word distribution of a target.

Words are counted in hash buckets, over the whole corpus and over the target.
A bucket's gain is the logarithm of how much likelier its words are in the
target, and a document's weight is the sum of its words' gains. Adding Gumbel
noise, drawn from the document's id, to the weights and taking the highest sums
draws documents without replacement in proportion to their weights' exponentials.

The highest sums are found by parallel sorting by regular sampling:

1. Every task sorts its own run and gives evenly spaced keys of it. From the
   sorted keys of all runs, evenly spaced ones become splitters, so no segment
   between two splitters can hold much more than its share.
2. Rows are exchanged by segment, and each segment is sorted in one task.
3. The counts of the segments before give each segment its first rank, so every
   rank is exact without a global sort.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import LETTERS, LOWER, hash_words, utf8_buffer
from graphloom.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
# A document can be drawn if it has this many words; this share of those is drawn.
LEAST_WORDS = 20
PERCENT = 10
# Keys that each sorted run contributes to the choice of splitters.
RUN_SAMPLES = 64
# Documents worked on at a time.
SLICE = 512

# Words up to this many bytes are hashed together.
_TABLE_BYTES = 40
_ZERO_CRC = np.array([zlib.crc32(bytes(n)) for n in range(_TABLE_BYTES + 1)], np.uint32)
# What a byte adds to the checksum of a word, by the number of bytes after it.
_BYTE_CRC = np.array(
    [[zlib.crc32(bytes([b]) + bytes(after)) for b in range(256)] for after in range(_TABLE_BYTES)], np.uint32
) ^ _ZERO_CRC[1:, None]


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every word ``data[start:end]``.

    The checksum is linear in the bytes: that of zeros of the same length, XOR
    what each byte adds at its distance from the end.
    """
    lengths = ends - starts
    sums = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(lengths <= _TABLE_BYTES)
    if len(short):
        sizes = lengths[short]
        heads = np.cumsum(sizes) - sizes
        offsets = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
        added = _BYTE_CRC[np.repeat(sizes, sizes) - 1 - offsets, data[np.repeat(starts[short], sizes) + offsets]]
        sums[short] = np.bitwise_xor.reduceat(added, heads) ^ _ZERO_CRC[sizes]
    for i in np.flatnonzero(lengths > _TABLE_BYTES):
        sums[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return sums


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The bucket of every word in the last column, and where each text's words begin."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            data, offsets = utf8_buffer(part.column(part.num_columns - 1))
            words = hash_words(data, offsets, LETTERS)
            lowered = LOWER.astype(np.uint8)[data]
            yield part, (word_checksums(lowered, words.starts, words.ends) % BUCKETS).astype(np.int64), words.offsets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of words of the column ``text`` in each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, buckets, _ in _buckets(batches):
            counts += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus probability per bucket, one occurrence added to each."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel draw, fixed by the seed and the key; null for a null key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_features, weight)``: number of words and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, buckets, offsets in _buckets(batches):
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets)), pa.array(sums[offsets[1:]] - sums[offsets[:-1]])],
                names=["doc_id", "n_features", "weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")


def _splitters(keys: DataFrame, segments: int) -> list[tuple]:
    """At most ``segments - 1`` keys that cut the rows into segments of similar size."""

    def sample_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = list(batches)
        if not run:
            return
        rows = pa.Table.from_batches(run)
        places = np.unique(np.linspace(0, rows.num_rows - 1, min(rows.num_rows, RUN_SAMPLES)).astype(np.int64))
        order = pc.sort_indices(rows, [("down", "ascending"), ("doc_id", "ascending")])
        yield from rows.take(order.take(pa.array(places))).combine_chunks().to_batches()

    samples = sorted(tuple(row) for row in keys.mapInArrow(sample_run, keys.schema).collect())
    places = {len(samples) * k // segments for k in range(1, segments)} if samples else set()
    return sorted({samples[p] for p in places})


def _with_segment(rows: DataFrame, splitters: list[tuple]) -> DataFrame:
    """``rows`` with the number of splitters before each row's key."""
    downs = np.array([s[0] for s in splitters], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            down = -batch.column("score").to_numpy()
            segment = np.searchsorted(downs, down, "left")
            tied = np.flatnonzero(segment < np.searchsorted(downs, down, "right"))
            ids = batch.column("doc_id").take(pa.array(tied)).to_pylist()
            for i, doc_id in zip(tied.tolist(), ids):
                segment[i] = bisect_left(splitters, (int(down[i]), doc_id))
            yield batch.append_column("segment", pa.array(segment.astype(np.int32)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(place, f"{fields}, segment int")


def rank_by_score(rows: DataFrame, percent: int = 100) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... by falling ``score``, ties to the smaller ``doc_id``.

    Only the first ``percent`` of all rows get a rank, rounded down; it is null
    for the others. Neither ``score`` nor ``doc_id`` may be null.
    """
    spark = rows.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(rows.select((-F.col("score")).alias("down"), "doc_id"), segments)
    placed = _with_segment(rows, splitters)
    sizes = dict(placed.groupBy("segment").count().collect())
    before = list(accumulate((sizes.get(k, 0) for k in range(len(splitters) + 1)), initial=0))
    firsts = F.broadcast(spark.createDataFrame(list(enumerate(before)), "segment int, before long"))
    inside = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id")
    rank = F.col("place") + F.col("before")
    return (
        placed.withColumn("place", F.row_number().over(inside))
        .join(firsts, "segment")
        .select(*rows.columns, F.when(rank <= percent * before[-1] // 100, rank).alias("rank"))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``rank`` orders the drawn documents, ``percent`` of those with at least
    ``least_words`` words, and is null for all others. A null or empty text has
    no words and weight 0. A row without an id has no noise, so its score is
    null and it is never drawn. Rows that repeat an id share their noise. Other
    columns are not read. With an empty target or corpus all its buckets count
    as equally likely.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id")))
    scored = stored(weighed, "scored-documents")
    eligible = F.col("doc_id").isNotNull() & (F.col("n_features") >= least_words)
    drawn = rank_by_score(scored.filter(eligible), percent)
    return drawn.unionByName(scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of ``documents``, drawn by how closely their words resemble the ``benchmark`` texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
