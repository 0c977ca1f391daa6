"""Exact removal of long passages that stand earlier in the corpus.

Every byte goes that is covered by a string of 100 bytes which also starts
earlier, in a document with a smaller id or further up in the same one. The
result is the same as from a suffix array over the whole corpus, but nothing has
to be sorted or held as a whole:

1. Each window of 100 bytes is anchored at the smallest hash of the 24-byte
   strings in it. Equal windows have equal anchors at the same place, and about
   forty neighbouring windows share one anchor and form a stretch.
2. Windows whose anchor occurs once in the corpus are unique. For all others,
   stretches are compared as a whole: a stretch that stands earlier is removed.
3. First stretches can still hold windows that stand earlier in other
   surroundings, at the edges of repeated passages. A window reaches at least 38
   bytes beyond its anchor on one side, so only sides whose 62 bytes occur in
   several stretches are compared window by window.

Every comparison is a minimum per hash, combined before the shuffle, so a passage
that stands in a third of all documents costs no more than any other text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from graphloom.llm.scratch import discard, stored
from graphloom.llm.textbytes import mix64, powers_of, seeded, utf8_buffer
from graphloom.sources.tables import read_table

WINDOW = 100
ANCHOR = 24
# A window has at least so many bytes before its anchor, or more than that behind it.
SIDE = (WINDOW - ANCHOR) // 2
_BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_U64 = np.uint64
_LOW_HALF = _U64(0xFFFFFFFF)
_BASE = 0xD1342543DE82EF95
_CODES = seeded(256, 31)
_POWERS = powers_of(_BASE, _BLOCK + 2 * WINDOW)
_INVERSES = powers_of(pow(_BASE, -1, 1 << 64), _BLOCK + 2 * WINDOW)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring follows in constant time."""
    return np.concatenate([np.zeros(1, _U64), np.cumsum(_CODES[data] * _POWERS[: len(data)], dtype=_U64)])


def _substring_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mix64((sums[ends] - sums[starts]) * _INVERSES[: len(sums)][starts])


def stretches(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor, block by block.

    ``(text, first, last, at, anchor, content, before, behind)``: the owning text,
    the places of its first and last window and of the anchor, and hashes of the
    anchor, of all the run's bytes, and of the anchor with the bytes on either side.
    """
    out = []
    for start in range(0, len(data), _BLOCK):
        part = data[start : start + _BLOCK + WINDOW - 1]
        n = min(_BLOCK, len(part) - WINDOW + 1)
        if n <= 0:
            break
        sums = _prefix_sums(part)
        grams = _substring_hashes(sums, slice(0, len(part) - ANCHOR + 1), slice(ANCHOR, len(part) + 1))
        keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=_U64)
        # Smallest key among the grams of each window, by doubling.
        size, low = 1, keyed
        target = WINDOW - ANCHOR + 1
        while size * 2 <= target:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        low = np.minimum(low[:n], low[target - size : target - size + n])
        anchor = (low & _PLACE).astype(np.int64)
        a = int(np.searchsorted(offsets, start, "right")) - 1
        b = int(np.searchsorted(offsets, start + n, "left"))
        inside = np.diff(np.clip(offsets[a : b + 1], start, start + n))
        owner = np.repeat(np.arange(a, b), inside)
        whole = np.arange(start, start + n) + WINDOW <= np.repeat(offsets[a + 1 : b + 1], inside)
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        used = whole[first]
        first, last = first[used], last[used]
        content = _substring_hashes(sums, first, last + WINDOW)
        text, at = owner[first], anchor[first]
        before = _substring_hashes(sums, np.maximum(at - SIDE, 0), at + ANCHOR)
        behind = _substring_hashes(sums, at, np.minimum(at + ANCHOR + SIDE, len(part)))
        shift = start - offsets[text]
        out.append((text, first + shift, last + shift, at + shift, grams[at], content, before, behind))
    return out


# A stretch's place holds its first window, how many more it has, and how far behind the first its anchor
# stands, each of the last two in seven bits. Places of one text order as their first windows do.
_STRETCH_DDL = "place long, anchor long, content long, sides long"


def _text_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """The stretches of the last column, a slice of each batch at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            for found in stretches(*utf8_buffer(part.column(part.num_columns - 1))):
                yield part, found


def _stretch_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, (_, _, _, _, anchor, *_) in _text_stretches(batches):
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], names=["anchor"])


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, (text, first, last, at, anchor, content, before, behind) in _text_stretches(batches):
        place = (first << 14) | ((last - first) << 7) | (at - first)
        sides = (before & ~_LOW_HALF) | (behind >> _U64(32))
        columns = [part.column(0).take(pa.array(text)), pa.array(place.astype(np.int64))]
        columns += [pa.array(hashes.view(np.int64)) for hashes in (anchor, content, sides)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "anchor", "content", "sides"])


def window_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the window at each of the ascending ``places``; equal windows have equal hashes in any text."""
    out = np.zeros(len(places), _U64)
    for start in range(0, len(data), _BLOCK):
        a, b = np.searchsorted(places, [start, start + _BLOCK])
        if b > a:
            own = places[a:b] - start
            out[a:b] = _substring_hashes(_prefix_sums(data[start : start + _BLOCK + WINDOW]), own, own + WINDOW)
    return out


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in the stretches that have to be compared window by window."""
    names = ["doc_id", "place", "window"]
    for batch in batches:
        owners, places, hashes, waiting = [], [], [], 0
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column(1)[i].as_py().encode("utf-8"), np.uint8)
            spans = [np.arange(s["first"], s["last"] + 1) for s in batch.column(2)[i].as_py() if s["open"]]
            own = np.sort(np.concatenate(spans))
            own = own[own + WINDOW <= len(data)]
            owners.append(np.full(len(own), i))
            places.append(own.astype(np.int32))
            hashes.append(window_hashes(data, own))
            waiting += len(own)
            if waiting > 1 << 17 or i == batch.num_rows - 1:
                columns = [batch.column(0).take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(places))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(hashes).view(np.int64))], names=names)
                owners, places, hashes, waiting = [], [], [], 0


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes in ``[start, end)`` spans, and the number of runs removed."""
    step = np.zeros(len(data) + 1, np.int32)
    for start, end in spans:
        step[min(start, len(data))] += 1
        step[min(end, len(data))] -= 1
    gone = np.cumsum(step[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


_RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"


def remove_repeated_spans(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs`` (``doc_id, text``).

    With ``with_text`` also ``kept_bytes``, what is left of the text; cutting can
    split a character. A null text is empty. Texts without an id stay whole and
    remove nothing elsewhere. Rows that share an id count as one document and must
    share their text. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_texts = texts.filter("doc_id IS NOT NULL AND octet_length(text) >= 100")
    rows = long_texts.mapInArrow(_stretch_rows, f"doc_id {kind}, {_STRETCH_DDL}")
    anchors = long_texts.select("text").mapInArrow(_stretch_anchors, "anchor long")
    repeated = stored(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"), "repeated-anchors")
    shared = stored(rows.join(repeated, "anchor"), "shared-stretches")
    earliest = stored(
        shared.groupBy("content").agg(F.min(F.struct("doc_id", "place")).alias("earliest")), "earliest-stretches"
    )
    is_first = F.struct("doc_id", "place") == F.col("earliest")
    judged = stored(shared.join(earliest, "content").withColumn("new", is_first).drop("earliest", "content"), "judged-stretches")
    discard(repeated, shared, earliest)
    first = F.shiftright("place", 14).cast("int")
    last = first + F.shiftright("place", 7).bitwiseAND(F.lit(127)).cast("int")
    middle = first + F.col("place").bitwiseAND(F.lit(127)).cast("int") - SIDE
    parts = [judged.filter("NOT new").select("doc_id", first.alias("first"), last.alias("last"), F.lit(False).alias("open"))]
    before, behind = F.shiftright("sides", 32), F.col("sides").bitwiseAND(F.lit(0xFFFFFFFF))
    spent = [judged]
    for name, side, start, end in (("before", before, first, F.least(last, middle)), ("behind", behind, F.greatest(first, middle + 1), last)):
        reaching = judged.filter("new").filter(start <= end).withColumn("side", side)
        several = reaching.groupBy("anchor", "side").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor", "side")
        several = stored(several, f"repeated-{name}")
        spent.append(several)
        parts.append(reaching.join(several, ["anchor", "side"]).select("doc_id", start.alias("first"), end.alias("last"), F.lit(True).alias("open")))
    spans = parts[0].unionByName(parts[1]).unionByName(parts[2])
    spans = stored(spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last", "open")).alias("spans")), "document-spans")
    discard(*spent)

    def finish(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
        """Final rows; with ``keep_text`` documents whose spans are not settled pass through with their text."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for doc, text, own, places in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    data = text.encode("utf-8")
                    if keep_text and own and any(s["open"] for s in own):
                        out.append({"doc_id": doc, "text": text, "spans": own})
                        continue
                    gone = [(s["first"], s["last"] + WINDOW) for s in own or [] if not s["open"]]
                    gone += [(p, p + WINDOW) for p in places or []]
                    kept, runs = cut_spans(data, gone) if gone else (data, 0)
                    row = {"doc_id": doc, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs}
                    row |= {"kept_sha256": hashlib.sha256(kept).hexdigest(), "kept_bytes": kept if with_text else None}
                    out.append(row)
                yield pa.RecordBatch.from_pylist(out, passing if keep_text else final)

    id_type = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType))])
    final = id_type.append(pa.field("n_bytes", pa.int64())).append(pa.field("n_removed", pa.int64())).append(pa.field("n_spans", pa.int64()))
    final = final.append(pa.field("kept_sha256", pa.string())).append(pa.field("kept_bytes", pa.binary()))
    span = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("open", pa.bool_())])
    passing = final.append(pa.field("text", pa.string())).append(pa.field("spans", pa.list_(span)))
    span_ddl = "spans array<struct<first:int,last:int,open:boolean>>"

    no_places = F.lit(None).cast("array<int>").alias("places")
    sorted_out = stored(
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "text", "spans", no_places)
        .mapInArrow(lambda batches: finish(batches, True), f"doc_id {kind}, {_RESULT}, text string, {span_ddl}"),
        "settled-documents",
    )
    discard(spans)
    unsettled = sorted_out.filter("text IS NOT NULL").select("doc_id", "text", "spans")
    windows = unsettled.mapInArrow(_single_windows, f"doc_id {kind}, place int, window long")
    first_windows = stored(
        windows.groupBy("window")
        .agg(F.min(F.struct("doc_id", "place")).alias("earliest"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("window", "earliest"),
        "first-windows",
    )
    later = (
        windows.join(first_windows, "window")
        .filter(F.struct("doc_id", "place") != F.col("earliest"))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("places"))
    )
    cut = unsettled.join(later, "doc_id", "left").select("doc_id", "text", "spans", "places")
    cut = cut.mapInArrow(lambda batches: finish(batches, False), f"doc_id {kind}, {_RESULT}")
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept_bytes"] * with_text]
    return sorted_out.filter("text IS NULL").select(*columns).unionByName(cut.select(*columns))


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing earlier passages of 100 bytes or more leaves of every document."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
