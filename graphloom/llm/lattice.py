"""Document log-probability under a subword lattice.

The pieces of an existing vocabulary span a lattice over every word, and the
word's probability is the sum over all of its segmentations, computed by a
forward recursion in log space. The vocabulary's own scores weight the pieces at
first; two rounds of expectation maximisation over all distinct training words
then fit the weights to the corpus. Every distinct word counts once there, because
the lattice has to account for new words, not for frequent ones.

Whole-word counts of the training documents sharpen this: a word's probability
interpolates its count in a language, its count in the corpus and its lattice
probability, each level leaving as much room for the next as it has distinct
words (Witten and Bell). A document sums over the languages it may be in, so its
language is never an input of its score.

Counts are made by Spark over all training documents. The most frequent words,
a bounded table, reach every task; all others are joined by shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.llm.textbytes import LOWER, hash_words, utf8_buffer
from graphloom.sources.tables import read_table

# Pieces of up to so many bytes are looked up by their bytes, longer ones by these and a hash of the others.
PACKED_BYTES = 8
# Words of up to so many bytes are worked through side by side, longer ones by themselves.
SHORT_BYTES = 48
# Positions of a long word whose pieces are looked up at a time.
BLOCK_POSITIONS = 1 << 14
_BASE = 0x9E3779B97F4A7C15
# The most frequent words, which every task holds in memory.
FREQUENT_WORDS = 1 << 18
LANGUAGES = 6
ROUNDS = 3


def piece_key(piece: bytes) -> int:
    key = int.from_bytes(piece[:PACKED_BYTES], "big")
    for byte in piece[PACKED_BYTES:]:
        key = (key * _BASE + byte) % (1 << 64)
    return key


def is_in(known: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, place)`` of the keys that the sorted array ``known`` holds."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    rows = np.flatnonzero(known[at] == key)
    return rows, at[rows]


class Lattice:
    """Log-probabilities of pieces, sorted by length and key. The last weight ends a word.

    ``stems`` are the first bytes of the pieces that are too long to be packed.
    """

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray, stems: np.ndarray):
        self.pieces = pieces
        self.weights = weights
        self.stems = stems
        self.first = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    @classmethod
    def from_vocabulary(cls, scored: list[tuple[bytes, float]]) -> "Lattice":
        """All pieces with their vocabulary scores, and every single byte.

        Scores that are ranks (steps of one) become the frequencies Zipf's law
        gives these ranks; log-probabilities are used as they are.
        """
        lowest = min((s for _, s in scored), default=0.0)
        best: dict[bytes, float] = {bytes([b]): -16.0 for b in range(256)}
        for piece, score in scored:
            piece = piece.lower()
            if piece:
                value = score if lowest > -1000 else -np.log(10.0 - score)
                best[piece] = max(best.get(piece, -np.inf), value)
        by_size: dict[int, list[tuple[int, float]]] = {}
        for piece, weight in best.items():
            by_size.setdefault(len(piece), []).append((piece_key(piece), weight))
        own = [sorted(by_size.get(size, [])) for size in range(1, max(by_size) + 1)]
        pieces = [np.array([k for k, _ in same], np.uint64) for same in own]
        total = np.array([w for same in own for _, w in same])
        total = np.append(total, total.max())
        stems = np.array(sorted({piece_key(p[:PACKED_BYTES]) for p in best if len(p) > PACKED_BYTES}), np.uint64)
        return cls(pieces, total - np.log(np.exp(total).sum()), stems)

    def _begin(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, rows, piece)`` of all pieces with which rows of equally many bytes begin."""
        key = np.zeros(len(text), np.uint64)
        for size in range(1, min(PACKED_BYTES, len(self.pieces), text.shape[1]) + 1):
            key = (key << np.uint64(8)) | text[:, size - 1]
            rows, at = is_in(self.pieces[size - 1], key)
            if len(rows):
                yield size, rows, at + self.first[size - 1]
        if min(len(self.pieces), text.shape[1]) > PACKED_BYTES:
            longer, _ = is_in(self.stems, key)
            key = key[longer]
            for size in range(PACKED_BYTES + 1, min(len(self.pieces), text.shape[1]) + 1 if len(longer) else 0):
                key = key * np.uint64(_BASE) + text[longer, size - 1]
                rows, at = is_in(self.pieces[size - 1], key)
                if len(rows):
                    yield size, longer[rows], at + self.first[size - 1]

    def _arcs(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, size, rows, piece)`` of all pieces found in rows of equally long words, by position."""
        for start in range(text.shape[1]):
            for size, rows, piece in self._begin(text[:, start:]):
                yield start, size, rows, piece

    def _blocks(self, word: np.ndarray, backwards: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(start, end, piece)`` of all pieces found in one word, by start, a block of positions at a time."""
        windows = np.lib.stride_tricks.sliding_window_view(np.append(word, np.zeros(len(self.pieces), np.uint8)), len(self.pieces))
        firsts = range(0, len(word), BLOCK_POSITIONS)
        for a in reversed(firsts) if backwards else firsts:
            found = [(a + rows, a + rows + size, piece) for size, rows, piece in self._begin(windows[a : min(a + BLOCK_POSITIONS, len(word))])]
            start, end, piece = (np.concatenate(part) for part in zip(*found))
            inside = np.flatnonzero(end <= len(word))
            order = inside[np.argsort(start[inside], kind="stable")]
            order = order[::-1] if backwards else order
            yield start[order], end[order], piece[order]

    def forward_long(self, word: np.ndarray) -> list[float]:
        """What ``forward`` returns, for one word of any length."""
        reached = [0.0] + [-math.inf] * len(word)
        for start, end, piece in self._blocks(word):
            pass_on(reached, start, end, self.weights[piece])
        return reached

    def _add_long(self, word: np.ndarray, times: float, uses: np.ndarray) -> None:
        """Add the expected uses of every piece in one word of any length."""
        before = np.array(self.forward_long(word))
        after = [-math.inf] * len(word) + [0.0]
        for start, end, piece in self._blocks(word, backwards=True):
            through = pass_on(after, end, start, self.weights[piece])
            np.add.at(uses, piece, np.exp(before[start] + through - before[-1]) * times)

    def forward(self, text: np.ndarray, arcs: list | None = None) -> np.ndarray:
        """Log of the summed probability of all segmentations of every prefix; the last column is the whole word."""
        reached = np.full((text.shape[1] + 1, len(text)), -np.inf)
        reached[0] = 0
        for start, size, rows, piece in self._arcs(text) if arcs is None else arcs:
            into = reached[start + size]
            into[rows] = np.logaddexp(into[rows], reached[start][rows] + self.weights[piece])
        return reached

    def log_probability(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word ``data[start:end]``."""
        out = np.full(len(starts), self.weights[-1])
        for owner, text in equally_long(data, starts, ends):
            out[owner] += self.forward(text)[-1] if text.shape[1] <= SHORT_BYTES else [self.forward_long(word)[-1] for word in text]
        return out

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece over all segmentations of words seen ``counts`` times."""
        uses = np.zeros(len(self.weights))
        uses[-1] = counts.sum()
        for owner, text in equally_long(data, starts, ends):
            if text.shape[1] > SHORT_BYTES:
                for word, times in zip(text, counts[owner].tolist()):
                    self._add_long(word, times, uses)
                continue
            arcs = list(self._arcs(text))
            before = self.forward(text, arcs)
            after = np.full_like(before, -np.inf)
            after[-1] = 0
            times = counts[owner]
            for start, size, rows, piece in reversed(arcs):
                through = self.weights[piece] + after[start + size][rows]
                after[start][rows] = np.logaddexp(after[start][rows], through)
                share = np.exp(before[start][rows] + through - before[-1][rows]) * times[rows]
                np.add.at(uses, piece, share)
        return uses

    def refitted(self, uses: np.ndarray) -> "Lattice":
        uses = uses + 0.01
        return Lattice(self.pieces, np.log(uses / uses.sum()), self.stems)


def pass_on(reached: list[float], source: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Add the log-probability at every source to its target, in order; returns what each of them added."""
    added = []
    for s, t, w in zip(source.tolist(), target.tolist(), weight.tolist()):
        new, old = reached[s] + w, reached[t]
        added.append(new)
        reached[t] = new + math.log1p(math.exp(old - new)) if old < new else old + math.log1p(math.exp(new - old))
    return np.array(added)


def equally_long(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(owner, bytes)`` of the words by length, at most 4096 short ones or one long one at a time."""
    sizes = ends - starts
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        many = 4096 if size <= SHORT_BYTES else 1
        for a in range(0, len(rows), many):
            own = rows[a : a + many]
            yield own, LOWER[data[starts[own][:, None] + np.arange(size)]].astype(np.uint8)


def _distinct_words(column: pa.Array):
    """The batch's bytes and words, and for its distinct words: hashes, first places, and each word's index."""
    data, offsets = utf8_buffer(column)
    words = hash_words(data, offsets)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return data, words, distinct, first, which


def log_sum(a: Column, b: Column) -> Column:
    """Log of the sum of two numbers given by their natural logs; null stands for the log of zero."""
    return F.greatest(a, b) + F.coalesce(F.log1p(F.exp(-F.abs(a - b))), F.lit(0.0))


def count_words(docs: DataFrame, languages: list[str]) -> DataFrame:
    """``(word, text, c0..)``: how often each word occurs, by language; the last count is for all other languages."""
    width = len(languages) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                data, words, distinct, first, which = _distinct_words(part.column(0))
                lang = np.array([index.get(x, width - 1) for x in part.column(1).to_pylist()], np.int64)
                table = np.bincount(which * width + np.repeat(lang, np.diff(words.offsets)), minlength=len(distinct) * width)
                raw = LOWER[data].astype(np.uint8).tobytes()
                texts = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                counts = table.reshape(-1, width).astype(np.int64)
                columns = [pa.array(distinct.view(np.int64)), pa.array(texts, pa.binary()), *(pa.array(counts[:, k]) for k in range(width))]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "text", *names])

    names = [f"c{k}" for k in range(width)]
    rows = docs.select("text", "lang").mapInArrow(count, "word long, text binary, " + ", ".join(f"{n} long" for n in names))
    return rows.groupBy("word").agg(F.min("text").alias("text"), *[F.sum(n).alias(n) for n in names])


def fit_lattice(lattice: Lattice, words: DataFrame, rounds: int = ROUNDS) -> Lattice:
    """Re-estimate the piece weights on the words in the column ``text``, each row once."""
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(shared.value.weights))
            for batch in batches:
                column = batch.column(0)
                offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
                data = np.frombuffer(column.buffers()[2], np.uint8)
                counts = np.ones(len(column))
                uses += shared.value.expected(data, offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64), counts)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

        found = words.select("text").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect()
        uses = np.zeros(len(lattice.weights))
        for piece, amount in found:
            uses[piece] = amount
        shared.destroy()
        lattice = lattice.refitted(uses)
    return lattice


def frequent_words(counts: DataFrame, most: int) -> pa.Table:
    """The rows of ``counts`` with the highest ``n``, by ``word``: at most ``most``, without a part of those with equal ``n``.

    The least ``n`` comes from how many words there are of each, so only the chosen
    rows reach the driver, as Arrow data.
    """
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
    least, room = None, most
    for n, words in sizes.collect():
        room -= words
        if room < 0:
            break
        least = n
    return counts.filter(F.col("n") >= F.lit(least)).toArrow().combine_chunks().sort_by("word")


def score_documents(docs: DataFrame, vocabulary: list[tuple[bytes, float]], trains: Column) -> DataFrame:
    """Log10 probability of every document of ``docs`` (``doc_id, text, lang``).

    The model learns from the rows that the condition ``trains`` admits. Returns
    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``:
    tokens are the words and one end, known ones occur in training documents,
    and ``base_score`` is the add-one unigram estimate for comparison. A null or
    empty text is the end alone. Other columns are not read.
    """
    session = docs.sparkSession
    flagged = docs.select("doc_id", "text", "lang", F.coalesce(trains, F.lit(True)).alias("trains"))
    training = flagged.filter("trains")
    by_language = {r["lang"]: r["n"] for r in training.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()}
    languages = [lang for lang in by_language if lang is not None]
    names = [f"c{k}" for k in range(len(languages) + 1)]
    counts = stored(count_words(training, languages).withColumn("n", sum((F.col(n) for n in names), F.lit(0))), "word-counts")
    n_docs = training.count()
    ends = [by_language[lang] for lang in languages]
    ends.append(n_docs - sum(ends))
    row = counts.agg(
        F.count(F.lit(1)).alias("types"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ["n", *names]],
        *[F.count_if(F.col(n) > 0).alias(f"types_{n}") for n in names],
    ).first()
    tokens, types = row["n"] + n_docs, row["types"] + (n_docs > 0)
    sizes = np.array([row[n] + e for n, e in zip(names, ends)], np.float64)
    kinds = np.array([row[f"types_{n}"] + 1 for n in names], np.float64)
    lattice = fit_lattice(Lattice.from_vocabulary(vocabulary), counts)

    table = frequent_words(counts.select("word", "n", *names), FREQUENT_WORDS)
    own = np.stack([table[name].to_numpy() for name in names], axis=1).astype(np.float64)
    model = session.sparkContext.broadcast((lattice, table["word"].to_numpy(), table["n"].to_numpy().astype(np.float64), own))
    width = len(names)

    def levels(count: np.ndarray, own: np.ndarray, piecewise: np.ndarray) -> np.ndarray:
        """Log10 probability of words in every language from their counts and the logs of their lattice probabilities."""
        with np.errstate(divide="ignore"):
            corpus = np.logaddexp(np.log(count), np.log(types + 1) + piecewise) - np.log(tokens + types + 1)
            return (np.logaddexp(np.log(own), np.log(kinds) + corpus[:, None]) - np.log(sizes + kinds)) / np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, known, known_n, known_own = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                data, words, distinct, first, which = _distinct_words(part.column(1))
                signed = distinct.view(np.int64)
                place = np.minimum(np.searchsorted(known, signed), max(0, len(known) - 1))
                hit = known[place] == signed if len(known) else np.zeros(len(signed), bool)
                piecewise = lattice.log_probability(data, words.starts[first], words.ends[first])
                logs = np.zeros((len(signed), width + 1))
                logs[hit, :width] = levels(known_n[place[hit]], known_own[place[hit]], piecewise[hit])
                logs[hit, width] = np.log10(known_n[place[hit]] + 1)
                doc = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
                sums = [np.bincount(doc, logs[which, k], part.num_rows) for k in range(width + 1)]
                n_hit = np.bincount(doc, hit[which], part.num_rows).astype(np.int64)
                rest = np.flatnonzero(~hit[which])
                keys, times = np.unique(doc[rest] * len(signed) + which[rest], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) * max(1, len(signed))).astype(np.int32)
                word = keys % max(1, len(signed))
                others = pa.StructArray.from_arrays(
                    [pa.array(signed[word]), pa.array(times.astype(np.int64)), pa.array(piecewise[word])], names=["word", "times", "piecewise"]
                )
                columns = [
                    part.column(0),
                    part.column(2),
                    pa.array(np.diff(words.offsets).astype(np.int64) + 1),
                    pa.array(n_hit),
                    pa.array(sums[width]),
                    pa.FixedSizeListArray.from_arrays(pa.array(np.stack(sums[:width], axis=1).ravel()), width).cast(pa.list_(pa.float64())),
                    pa.ListArray.from_arrays(pa.array(bounds), others),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "trains", "n_tokens", "n_hit", "base", "logs", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    head = stored(
        flagged.select("doc_id", "text", "trains")
        .mapInArrow(
            score,
            f"doc_id {kind}, trains boolean, n_tokens long, n_hit long, base double, logs array<double>, "
            "others array<struct<word:bigint,times:bigint,piecewise:double>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "frequent-word-scores",
    )
    rare = head.select("row", F.inline("others")).join(counts.select("word", "n", *names), "word", "left")
    count = F.coalesce("n", F.lit(0))

    def log_of(name: str) -> Column:
        return F.when(F.col(name) > 0, F.log(F.col(name)))

    rare = rare.withColumn("corpus", log_sum(log_of("n"), F.col("piecewise") + float(np.log(types + 1))) - float(np.log(tokens + types + 1)))
    in_language = [
        F.sum(F.col("times") * (log_sum(log_of(c), F.col("corpus") + float(np.log(kinds[k]))) - float(np.log(sizes[k] + kinds[k]))) / float(np.log(10))).alias(f"l{k}")
        for k, c in enumerate(names)
    ]
    rare = rare.groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(count + 1)).alias("rare_base"),
        *in_language,
    )
    # The end token, and how likely each language is.
    end_logs = np.log10((np.array(ends) + kinds * (n_docs + 1) / (tokens + types + 1)) / (sizes + kinds))
    shares = np.log10((np.array(ends) + 1) / (n_docs + width))
    totals = [F.get("logs", k) + F.coalesce(f"l{k}", F.lit(0.0)) + float(end_logs[k] + shares[k]) for k in range(width)]
    ready = head.join(rare, "row", "left").withColumns({f"t{k}": t for k, t in enumerate(totals)})
    top = F.greatest(*[F.col(f"t{k}") for k in range(width)]) if width > 1 else F.col("t0")
    likely = top + F.log10(sum((F.pow(F.lit(10.0), F.col(f"t{k}") - top) for k in range(width)), F.lit(0.0)))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(n_docs + 1))
    return ready.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        (F.col("n_hit") + F.coalesce("rare_known", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        likely.alias("score"),
    )


def subword_vocabulary(tokenizer_folder: str | None = None) -> list[tuple[bytes, float]]:
    """Pieces and scores of ``piece_bpe_32k.model``; the folder defaults to the environment variable TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i).replace("▁", "").encode("utf-8"), model.get_score(i)) for i in normal]


def language_model_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Score every document; a seventh of them, by the checksum of the id, is held out of training."""
    trains = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_documents(read_table(spark, folder, "documents"), subword_vocabulary(tokenizer_folder), trains)
