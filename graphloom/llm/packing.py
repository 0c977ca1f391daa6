"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and one rest each. The pieces are dealt at
random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: pieces from longest to shortest, each into the first bin
that still has room. A tournament tree over the bins' free room finds that bin
in logarithmic time. Only the last bins of a group stay partly empty, so more
groups cost almost no padding.

Only piece lengths and checksums are shuffled. The token ids themselves are made
once per document, and again only when a caller asks for them.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import hash_words, utf8_buffer
from graphloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 40_000
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# A control character that stands between new words, so that many are tokenised as one text.
MARK = "\x01"
JOINED_WORDS = 64


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins words across white space.

    Every distinct word is tokenised once and remembered, so a frequent word
    costs one lookup. New words go to the tokenizer many at a time, as one text
    with a mark between them.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)  # word i has the ids from bound i to bound i + 1

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each word has."""
        if len(self._mark) == 1:
            texts = [f" {MARK} ".join([*words[i : i + JOINED_WORDS], ""]) for i in range(0, len(words), JOINED_WORDS)]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
            marks = np.flatnonzero(ids == self._mark[0])
            if len(marks) == len(words):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # A word holds the mark itself, or the tokenizer has no single id for it.
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.uint32) for e in encoded]), np.array([len(e.ids) for e in encoded], np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        if len(self._slots) > REMEMBERED_WORDS:
            self._forget()
        data, offsets = utf8_buffer(column)
        words = hash_words(data, offsets)
        if not len(words.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots = np.array([self._slots.get(h, -1) for h in distinct.tolist()], np.int64)
        unseen = np.flatnonzero(slots < 0)
        if len(unseen):
            raw = data.tobytes()
            at = first[unseen]
            fresh = [raw[a:b].decode("utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            ids, sizes = self._tokenise(fresh)
            slots[unseen] = np.arange(len(self._slots), len(self._slots) + len(fresh))
            self._slots.update(zip(distinct[unseen].tolist(), slots[unseen].tolist()))
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        slots = slots[which]
        starts = self._bounds[slots]
        lengths = self._bounds[slots + 1] - starts
        ends = np.cumsum(lengths)
        gather = np.arange(int(ends[-1])) + np.repeat(starts - (ends - lengths), lengths)
        return self._ids[gather], np.concatenate([[0], ends])[words.offsets]


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Cut each document's tokens, closed by ``end_id``, into pieces of at most ``capacity``.

    ``(id, start, length, ids_crc32, doc_tokens)``, plus the ids themselves with
    ``with_ids``. A null or empty text is the end token alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, offsets = tokenizer.encode(part.column(1))
                owner, start, length, crc, total, kept = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for s in range(0, len(own), capacity):
                        piece = own[s : s + capacity]
                        owner.append(i)
                        start.append(s)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        total.append(len(own))
                        if with_ids:
                            kept.append(piece.astype(np.int32))
                columns = [part.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, crc, total))]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each length; lengths are between 1 and ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the root; a parent holds the larger room of its children
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    for i, need in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i] = node - leaves
        offsets[i] = capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            larger = left if left > right else right
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Place every token of every document into sequences of at most ``capacity`` tokens.

    One row per piece: those of ``token_pieces`` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence. Rows that repeat an id are
    packed separately, also without an id. Other columns are not read.
    """
    # The row number tells pieces of repeated ids apart.
    cut = token_pieces(docs, tokenizer_json, id_column, text_column, capacity, end_id, with_ids)
    pieces = stored(cut.withColumn("piece_row", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    dealt = pieces.select(
        "piece_row", "length", F.pmod(F.xxhash64("piece_row", F.lit(17)), F.lit(groups)).alias("deal")
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_row")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return pd.DataFrame(
            {
                "piece_row": group["piece_row"],
                "sequence_id": (group["deal"].to_numpy(np.int64) << 32) + bins,
                "offset": offsets,
            }
        )

    placed = dealt.groupBy("deal").applyInPandas(pack, "piece_row long, sequence_id long, offset long")
    return pieces.join(placed, "piece_row").drop("piece_row")


def pack_documents_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens of the lower-casing word tokenizer.

    ``tokenizer_folder`` holds ``word_bpe_49k.json`` and defaults to the
    environment variable TOKENIZER_DIR.
    """
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer_json(tokenizer_folder))


def word_tokenizer_json(tokenizer_folder: str | None = None) -> str:
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
