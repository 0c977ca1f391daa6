"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their word shingle sets
reaches a threshold; a document's component is everything reachable over links.

1. One pass over the texts keeps, per document, the size and a fingerprint of
   its shingle set, keys of 21 bands of three minima each, and a signature made
   of the lowest four bits of 64 minima, packed as four 64-bit planes.
2. Documents with equal sets form one class, represented by its smallest id.
   Everything after this runs on representatives only.
3. In every bucket of a band, each member is paired with one member drawn at
   random per bucket, never with all others, so a bucket gives as many pairs as
   it has members.
4. A pair's similarity is estimated by counting equal signature positions with
   bit operations, corrected for minima that agree in four bits by chance.
   Pairs far below the threshold go. Of the others the three most similar of
   each member are confirmed first, on the full shingle sets of the whole texts.
5. Confirmed links give components. A link that was not tried yet can only
   matter between two components that still share a bucket. Their documents go
   through the exact rare-first prefix filter of ``prefix_join``, which pairs only
   members of different components.

A pair at similarity 0.8 shares no band with probability 3e-7 and is dropped by
the estimate with probability 3e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.llm.pairs import similar_pairs
from graphloom.llm.prefix_join import join_linked_components, set_profiles
from graphloom.llm.scratch import discard, stored
from graphloom.llm.textbytes import hash_words, mix64, seeded, shingle_sets, utf8_buffer
from graphloom.operators.components import connected_components
from graphloom.sources.tables import read_table

MINIMA = 64
BITS = 4
BAND_ROWS = 3
BANDS = MINIMA // BAND_ROWS
# Estimated similarity below this share of the threshold is not confirmed.
ESTIMATE_SHARE = 0.56
# Pairs of each member that are confirmed before the first components are built.
FIRST_PAIRS = 3
# Shingles hashed at a time, so that the working arrays stay in a core's cache.
_BLOCK = 1 << 16

_SKETCH = "n_shingles long, set_a long, set_b long, planes array<long>, bands array<long>"


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """``len(sets)`` by ``MINIMA`` matrix: the smallest value of each hash function over each set."""
    out = np.full((len(sets), MINIMA), 0xFFFFFFFF, np.uint32)
    factors = (seeded(MINIMA, 5) | np.uint64(1)).astype(np.uint32)
    shifts = seeded(MINIMA, 6).astype(np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    flat = np.concatenate([(sets[i] >> np.uint64(32)).astype(np.uint32) for i in filled])
    bounds = np.concatenate([[0], np.cumsum(sizes[filled])])
    for start in range(0, len(flat), _BLOCK):
        end = min(start + _BLOCK, len(flat))
        first = int(np.searchsorted(bounds, start, "right")) - 1
        last = int(np.searchsorted(bounds, end, "left"))
        heads = np.maximum(bounds[first:last] - start, 0)
        owners = filled[first:last]
        block = flat[start:end]
        for k in range(MINIMA):
            low = np.minimum.reduceat(block * factors[k] + shifts[k], heads)
            out[owners, k] = np.minimum(out[owners, k], low)
    return out


def sketch_sets(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Set sizes, set fingerprints, packed signatures and band keys."""
    m = minima(sets)
    mixed = mix64(m.astype(np.uint64) + seeded(MINIMA, 7))
    weights = np.uint64(1) << np.arange(MINIMA, dtype=np.uint64)
    planes = np.stack(
        [(((mixed >> np.uint64(b)) & np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64) for b in range(BITS)], axis=1
    )
    rows = mixed[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
    factors = seeded(BAND_ROWS, 8) | np.uint64(1)
    bands = mix64((rows * factors).sum(axis=2, dtype=np.uint64) + seeded(BANDS, 9))
    return {
        "n_shingles": np.array([len(s) for s in sets], np.int64),
        "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "set_b": np.array([mix64(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        "planes": planes.view(np.int64),
        "bands": bands.view(np.int64),
    }


def _lists(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                parts = sketch_sets(shingle_sets(hash_words(*utf8_buffer(part.column(1))), words))
                columns = [_lists(v) if v.ndim == 2 else pa.array(v) for v in parts.values()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", *parts])

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, {_SKETCH}")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard estimate from two packed signatures, corrected for chance agreement of ``BITS`` bits."""
    differs = F.get(a, 0).bitwiseXOR(F.get(b, 0))
    for plane in range(1, BITS):
        differs = differs.bitwiseOR(F.get(a, plane).bitwiseXOR(F.get(b, plane)))
    agree = 1 - F.bit_count(differs) / F.lit(float(MINIMA))
    chance = 2.0**-BITS
    return (agree - chance) / (1 - chance)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id_column, n_shingles, component_id, kept)`` for every row of ``docs``.

    A null or empty text, or one without words, has no shingles and is linked
    with nothing. ``component_id`` is the smallest id reachable, and ``kept``
    marks that document. A row without an id is kept and linked with nothing;
    rows that repeat an id each get their row. Other columns are not read. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts, shingle_words), "sketches")
    filled = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_a", "set_b").agg(
            F.min("id").alias("id"), F.first("planes").alias("planes"), F.first("bands").alias("bands")
        ),
        "set-classes",
    )
    members = classes.select("id", F.explode("bands").alias("bucket"))
    pivots = stored(
        members.groupBy("bucket")
        .agg(F.min_by("id", F.xxhash64("id", "bucket")).alias("pivot"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("bucket", "pivot"),
        "pivots",
    )
    shared = stored(members.join(pivots, "bucket"), "shared-buckets")
    planes = classes.select("id", "planes")
    least = percent / 100 * ESTIMATE_SHARE
    similarity = estimated_similarity(F.col("planes_id"), F.col("planes_pivot"))
    closest = Window.partitionBy("id").orderBy(F.desc("similarity"), "pivot")
    pairs = stored(
        shared.filter(F.col("id") != F.col("pivot"))
        .select("id", "pivot")
        .distinct()
        .join(planes.withColumnRenamed("planes", "planes_id"), "id")
        .join(planes.select(F.col("id").alias("pivot"), F.col("planes").alias("planes_pivot")), "pivot")
        .select("id", "pivot", similarity.alias("similarity"))
        .filter(F.col("similarity") >= least)
        .withColumn("place", F.row_number().over(closest))
        .filter(F.col("place") <= FIRST_PAIRS)
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct(),
        "candidate-pairs",
    )
    wanted = stored(texts.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    links = stored(similar_pairs(pairs, wanted, shingle_words, percent), "links")
    groups = stored(_components(classes, links), "components")

    # Documents that share a bucket with another component.
    placed = shared.select("id", "bucket").join(groups, "id")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ids = placed.join(mixed.select("bucket"), "bucket").select("id").distinct()
    open_texts = stored(wanted.join(open_ids, "id", "left_semi"), "open-texts")
    profiles = set_profiles(open_texts, shingle_words, percent)
    groups = join_linked_components(profiles, open_texts, shingle_words, percent, groups)

    by_set = stored(classes.join(groups, "id").select("set_a", "set_b", "component"), "set-components")
    discard(classes, pivots, shared, pairs, wanted, links, open_texts, profiles)
    component = F.coalesce("component", "id")
    return (
        sketches.select("id", "n_shingles", "set_a", "set_b")
        .join(by_set, ["set_a", "set_b"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), component)
            .otherwise(F.col("id"))
            .alias("component_id"),
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(Graph(vertices=classes.select("id"), edges=edges))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
