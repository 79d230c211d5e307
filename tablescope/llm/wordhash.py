"""Hashes of the words of many texts at once, computed with NumPy on the bytes of an Arrow string column.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BLOCK_BYTES = 1 << 19
RUNS = 1 << 16

_byte_codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_codes[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_folded_codes = _byte_codes.copy()
_folded_codes[ord("A"):ord("Z") + 1] = _byte_codes[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64. Only short tables are kept."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.kept = self._table(1 << 16)

    def _table(self, n: int) -> tuple[np.ndarray, ...]:
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in self.bases)

    def upto(self, n: int) -> tuple[np.ndarray, ...]:
        """At least the first ``n`` powers of the base, and those of its inverse."""
        if n <= len(self.kept[0]):
            return self.kept
        table = self._table(n)
        if n <= 4 * BLOCK_BYTES:
            self.kept = table
        return table


_letters, _words = Powers(0x9E3779B97F4A7C15), Powers(0xD6E8FEB86659FD93)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``BLOCK_BYTES`` each; a longer text is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield first, last
        first = last


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that don't cut a word."""
    first = 0
    while first < len(data):
        last = first + BLOCK_BYTES
        while last < len(data):
            blank = _byte_codes[data[last:last + BLOCK_BYTES]] == 0
            if blank.any():
                last += int(blank.argmax())
                break
            last += BLOCK_BYTES
        yield first, min(last, len(data))
        first = last


def word_hashes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and ``len(texts) + 1`` offsets of each text's words.

    ``fold`` treats A-Z as a-z. Nulls have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_binary())]).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, n_words, at = [], 0, np.zeros(len(offsets), np.int64)
    for first, last in _pieces(data):
        codes = (_folded_codes if fold else _byte_codes)[data[first:last]]
        inside = codes != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[(offsets >= first) & (offsets < last)] - first
        begins[edges] |= inside[edges]
        starts = np.flatnonzero(begins)
        here = offsets > first
        at[here] = n_words + np.searchsorted(starts, offsets[here] - first)
        if len(starts):
            up, down = _letters.upto(len(codes))
            codes *= up[:len(codes)]
            hashes.append(mix(np.add.reduceat(codes, starts) * down[starts]))
            n_words += len(starts)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), at


def runs_hash(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of each sequence ``words[first:last]``."""
    out = np.zeros(len(first), np.uint64)
    for i in range(0, len(first), RUNS):
        a, b = first[i:i + RUNS], last[i:i + RUNS]
        low, high = int(a.min()), int(b.max())
        up, down = _words.upto(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(words[low:high] * up[:high - low], out=total[1:])
        out[i:i + RUNS] = mix((total[b - low] - total[a - low]) * down[a - low] + (b - a).astype(np.uint64))
    return out


def grams_hash(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` consecutive words, one for every position that has as many after it."""
    first = np.arange(max(0, len(words) - size + 1))
    return runs_hash(words, first, first + size)
