"""Packing documents into sequences of a fixed length with little padding (best-fit decreasing).

Each task packs what it reads, a bounded number of tokens at a time, so nothing is
shuffled. A document longer than a sequence is first cut into full windows; what
remains of it goes, longest piece first, into the open window with the least room
that still holds it. A segment tree over the remaining room finds that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.encoding import encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
GROUP_TOKENS = 1 << 23


class OpenWindows:
    """Windows with room left, found by the least room that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        # Each node counts the windows below it; the leaf for room r is at ``leaves + r``.
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``size``."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(sizes: list[int], length: int) -> tuple[list[int], list[int]]:
    """The window and the offset in it of every piece; ``sizes`` are 1 to ``length``."""
    window, offset, open_windows, used = [0] * len(sizes), [0] * len(sizes), OpenWindows(length), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = open_windows.take(sizes[i])
        if found is None:
            found, used = (length, used), used + 1
        room, window[i] = found
        offset[i] = length - room
        open_windows.put(room - sizes[i], window[i])
    return window, offset


def _pack(path: str, end_id: int, length: int):
    end, width = np.array([end_id], "<u4").tobytes(), 4 * length

    def packed(docs: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = [(doc_id, at, ids[at:at + width], len(ids)) for doc_id, ids in docs for at in range(0, len(ids), width)]
        window, offset = best_fit([len(ids) // 4 for _, _, ids, _ in pieces], length)
        doc_id, at, ids, total = zip(*pieces)
        long = pa.int64()
        return pa.record_batch({
            "doc_id": pa.array(doc_id, long), "start": pa.array([a // 4 for a in at], long), "length": pa.array([len(x) // 4 for x in ids], long),
            "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array([n // 4 for n in total], long),
            "sequence_id": pa.array(np.array(window) + first), "offset": pa.array(offset, long),
        }), first + max(window) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, docs, held = encoder(path), [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs.append((doc_id, encode(text.as_py() or "") + end))
                held += len(docs[-1][1]) // 4
                if held >= GROUP_TOKENS:
                    out, sequence = packed(docs, sequence)
                    yield out
                    docs, held = [], 0
        if docs:
            yield packed(docs, sequence)[0]
    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """One row per piece of a document in its sequence of at most ``length`` tokens.

    Reads ``doc_id`` and ``text``. A document is its text's ids by the tokenizer file
    ``tokenizer`` and ``end_id`` after them, so a null or empty text has one token.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers, ``start``
    the document's tokens before it, ``offset`` its place in the sequence. Every token
    lies in one piece, the pieces of a sequence leave no gap, and repeated rows are
    packed as often as they occur.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(tokenizer, end_id, length), SCHEMA)


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
