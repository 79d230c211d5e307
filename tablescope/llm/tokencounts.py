"""Token counts of whole texts, however long.

A text of ordinary length is encoded as a whole. A huge one is cut into overlapping
pieces that are encoded in different tasks. Two neighbours are spliced where both
start a new word at the same place: tokenizers find words from left to right, looking
only a few characters around, and never merge across them, so from a common start on
both pieces hold the tokens of the whole text. Where neighbours have no common start,
as within a very long word, the text is cut again into longer pieces with wider
overlaps, in the end into one piece.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablescope.llm.encoding import encoder
from tablescope.llm.rows import KEY, keyed
from tablescope.sources.workspace import written

PIECE, OVERLAP, WIDEN = 1 << 16, 1 << 9, 8
# A word's end may depend on so many characters around it: the longest special token and contraction fit in.
SIGHT = 32
KEY_SCHEMA = "id0 long, text_key long"


class JsonTokenizer:
    """A tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        self.tokenizer, self.encode = Tokenizer.from_file(path), encoder(path)

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words start, the number of tokens before each of them, and the number of all tokens."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        word = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-2))
        return np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0], first, len(word)


class PieceTokenizer:
    """A ``sentencepiece`` model. No piece of it may go on with a space after other characters."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)

    def count(self, text: str) -> int:
        return len(self.model.encode(text))

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Where a space follows another character, the number of tokens before it, and the number of all tokens."""
        pieces = self.model.encode(text, return_type="proto").pieces
        ends = np.cumsum([len(p.surface) for p in pieces])
        first = [i for i in range(1, len(pieces)) if pieces[i].piece[0] == "▁" and pieces[i - 1].piece[-1] != "▁"] if self.splits else []
        return ends[np.array(first, np.int64) - 1] if first else np.zeros(0, np.int64), np.array(first, np.int64), len(pieces)


@functools.cache
def tokenizer_at(path: str) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer stored at ``path``, kept for the life of the worker process."""
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tokenizer_at(path).count
        for batch in batches:
            found = pa.array([count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], found], ["doc_id", "n_bytes", "n_tokens"])
    return run


def _cut(piece: int, overlap: int):
    """Overlapping pieces of every text, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id0, key, text in zip(batch["id0"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                text = text.as_py()
                n = -(-len(text) // piece)
                for i in range(n):
                    start = max(0, i * piece - overlap)
                    yield pa.record_batch([pa.array([v], pa.int64()) for v in (id0, key, i, n, start)] + [pa.array([text[start:(i + 1) * piece + overlap]])],
                                          ["id0", "text_key", "i", "n", "start", "piece"])
    return run


def _seams(path: str, piece: int, overlap: int):
    """The word starts of each piece that its neighbours can see, with the tokens before them: ``before`` in the piece on the left of the seam, ``after`` in that on the right."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_at(path).words
        for batch in batches:
            for row in batch.to_pylist():
                at, tokens, total = words(row["piece"])
                at, i, end = at + row["start"], row["i"], row["start"] + len(row["piece"])
                shared = (at >= row["start"] + SIGHT) & (at <= end - SIGHT)
                left, right = (shared & (np.abs(at - seam * piece) <= overlap) for seam in (i, i + 1))
                left, right = left & (i > 0), right & (i + 1 < row["n"])
                rows = [(i, p, None, t) for p, t in zip(at[left].tolist(), tokens[left].tolist())]
                rows += [(i + 1, p, t, None) for p, t in zip(at[right].tolist(), tokens[right].tolist())]
                if i + 1 == row["n"]:
                    rows.append((i + 1, end, total, 0))
                if rows:
                    columns = [[row["id0"]] * len(rows), [row["text_key"]] * len(rows), [row["n"]] * len(rows), *zip(*rows)]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["id0", "text_key", "n", "seam", "at", "before", "after"])
    return run


def _spliced(texts: DataFrame, path: str, piece: int, overlap: int) -> DataFrame:
    """``n_tokens`` of each text, NULL where two of its pieces have no common word start."""
    pieces = texts.mapInArrow(_cut(piece, overlap), f"{KEY_SCHEMA}, i long, n long, start long, piece string").repartition(*KEY, "i")
    starts = pieces.mapInArrow(_seams(path, piece, overlap), f"{KEY_SCHEMA}, n long, seam long, at long, before long, after long")
    common = starts.groupBy(*KEY, "n", "seam", "at").agg((F.max("before") - F.max("after")).alias("tokens"))
    seams = common.groupBy(*KEY, "n", "seam").agg(F.min_by("tokens", F.when(F.col("tokens").isNotNull(), F.col("at"))).alias("tokens"))
    return seams.groupBy(*KEY, "n").agg(F.when(F.count("tokens") == F.col("n"), F.sum("tokens")).alias("n_tokens")).drop("n")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Reads ``doc_id`` and ``text``. Tokens are those of the library that the file ``tokenizer``
    belongs to (``tokenizers`` for ``.json``, ``sentencepiece`` for ``.model``), without begin
    and end tokens. Texts of over ``piece`` characters are counted in pieces. A null or empty text has no bytes and no
    tokens, repeated rows are counted each, other columns are not looked at, and an empty
    table gives an empty result. ``over_limit`` is whether a text has more than ``limit`` tokens.
    """
    docs = keyed(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = F.length("text") > piece
    counted = docs.where(~huge).select("doc_id", "n_bytes", "text").mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    rest = docs.where(huge)
    left = rest
    while True:
        found = written(_spliced(left.select(*KEY, "text"), tokenizer, piece, overlap), "huge-texts")
        counted = counted.union(rest.select("doc_id", "n_bytes", *KEY).join(found.where("n_tokens is not null"), KEY).select("doc_id", "n_bytes", "n_tokens"))
        unaligned = found.where("n_tokens is null")
        if unaligned.isEmpty():
            return counted.withColumn("over_limit", F.col("n_tokens") > limit)
        piece, overlap = piece * WIDEN, overlap * WIDEN
        left = rest.join(unaligned.select(*KEY), KEY, "left_semi")
