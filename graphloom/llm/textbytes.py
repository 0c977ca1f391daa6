"""Word and shingle hashes of whole text columns, computed over their UTF-8 bytes.

Words are maximal runs of bytes other than space and U+0009..U+000D, with A-Z
lower-cased. An Arrow batch keeps all of its texts in one byte buffer, so numpy
hashes every word of a batch in a few passes and no text becomes a Python
string. The buffer is worked through in pieces cut between words, which bounds
the temporary arrays also for texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: a bijection that spreads every input bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit draws, the same on every machine."""
    return mix64(np.arange(1, n + 1, dtype=_U64) * _U64(_BASE) + _U64(seed))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[ord("A") : ord("Z") + 1] += 32


class Alphabet:
    """Which bytes separate words, and a 64-bit code for every other byte, A-Z as a-z."""

    def __init__(self, separates: np.ndarray):
        self.separates = separates
        self.codes = np.where(separates, _U64(0), seeded(256, 11)[LOWER])


SPACED = Alphabet(IS_SPACE)
# Words free of ASCII punctuation: everything below 0x80 but digits and letters separates.
LETTERS = Alphabet(np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)]))


def powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 ** 64."""
    factors = np.full(n, base, _U64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = powers_of(_BASE, PIECE_BYTES)
_INVERSES = powers_of(pow(_BASE, -1, 1 << 64), PIECE_BYTES)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``, null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: their hashes and byte ranges; text ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _cut(data: np.ndarray, start: int, separates: np.ndarray) -> int:
    """End of a piece that begins at ``start``, at white space where possible."""
    end = start + PIECE_BYTES
    if end >= len(data):
        return len(data)
    while end < len(data):
        spaces = np.flatnonzero(separates[data[max(start, end - PIECE_BYTES) : end]])
        if len(spaces):
            return max(start, end - PIECE_BYTES) + int(spaces[-1]) + 1
        end += PIECE_BYTES
    return len(data)


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = SPACED) -> Words:
    """Hash every word. Equal words have equal hashes wherever they stand."""
    hashes, starts, ends = [], [], []
    start = 0
    while start < len(data):
        end = _cut(data, start, alphabet.separates)
        piece = data[start:end]
        word = ~alphabet.separates[piece]
        fresh = np.empty(len(piece) + 1, bool)  # a word may begin here: after a space or at a text's start
        fresh[0] = fresh[-1] = True
        fresh[1:-1] = ~word[:-1]
        inside = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        fresh[inside] = True
        s = np.flatnonzero(word & fresh[:-1])
        if len(s):
            follows = np.append(~word[1:], True)
            e = np.flatnonzero(word & (follows | fresh[1:])) + 1
            powers, inverses = _POWERS, _INVERSES
            if len(piece) > PIECE_BYTES:  # one word longer than a piece
                powers = powers_of(_BASE, len(piece))
                inverses = powers_of(pow(_BASE, -1, 1 << 64), len(piece))
            sums = np.add.reduceat(alphabet.codes[piece] * powers[: len(piece)], s)
            hashes.append(mix64(sums * inverses[s]))
            starts.append(s + start)
            ends.append(e + start)
        start = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U64), none, none, np.zeros(len(offsets), np.int64))
    all_starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), all_starts, np.concatenate(ends), np.searchsorted(all_starts, offsets))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle, and
    a text without words has none.
    """
    padded = np.concatenate([words.hashes, np.zeros(size, _U64)])
    factors = seeded(size, 23) | _U64(1)
    n = len(words.hashes)
    full = np.zeros(n, _U64)
    for j in range(size):
        full += padded[j : n + j] * factors[j]
    full = mix64(full)
    sets = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= size:
            s = np.sort(full[a : b - size + 1])
            keep = np.empty(len(s), bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            sets.append(s[keep])
        elif b > a:
            whole = (words.hashes[a:b] * factors[: b - a]).sum(dtype=_U64) + _U64(b - a)
            sets.append(mix64(np.array([whole], _U64)))
        else:
            sets.append(np.zeros(0, _U64))
    return sets
