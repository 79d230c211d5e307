"""Substring de-duplication: passages of ``length`` words or more that occur elsewhere are cut.

Every text is split into blocks at content-defined places: among the short word sequences inside each
window of ``length`` words the one with the smallest hash is the window's anchor,
and the windows that share an anchor form one block. Equal passages therefore
give equal blocks wherever they stand. All blocks of all documents are indexed by
anchor; the windows of a block whose whole content is indexed elsewhere are
repeated. Where a repeated passage begins or ends, blocks share an anchor but not
their whole content; only there the windows are compared one by one. The result
is the exact set of repeated windows, no pair of occurrences is ever formed, and a
passage in every document is reduced per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.rows import KEY, keyed
from tablescope.llm.wordhash import blocks, grams_hash, mix, runs_hash, word_hashes
from tablescope.sources.workspace import written

ANCHOR_WORDS = 8
BLOCK_SCHEMA = "id0 long, text_key long, first int, n int, anchor long, content long"
WINDOW_SCHEMA = "id0 long, text_key long, first int, w1 long, w2 long"
CUT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _cut_blocks(length: int):
    """Emit every text's blocks: windows ``first .. first + n - 1``, the anchor's hash and the content's."""
    grams = min(ANCHOR_WORDS, length)
    choices = length - grams + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"]):
                part = batch.slice(a, b - a)
                words, at = word_hashes(part["text"])
                if len(words) < length:
                    continue
                gram = mix(grams_hash(words, grams))
                anchor = np.arange(len(words) - length + 1)
                anchor += np.lib.stride_tricks.sliding_window_view(gram, choices).argmin(axis=1)
                text = np.repeat(np.arange(b - a), np.diff(at))[:len(anchor)]
                whole = np.arange(len(anchor)) + length <= at[text + 1]
                first = np.flatnonzero(whole)
                if not len(first):
                    continue
                new = np.r_[True, (np.diff(anchor[first]) != 0) | (np.diff(text[first]) != 0)]
                starts = np.flatnonzero(new)
                n = np.diff(np.r_[starts, len(first)])
                first = first[starts]
                row = text[first]
                yield pa.record_batch({
                    "id0": part["id0"].take(pa.array(row)), "text_key": part["text_key"].take(pa.array(row)),
                    "first": pa.array((first - at[row]).astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                    "anchor": _signed(gram[anchor[first]]), "content": _signed(runs_hash(words, first, first + n + length - 1)),
                })
    return run


def _hash_windows(length: int):
    """Emit the 128-bit hash of every window that ``ranges`` lists for a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"]):
                part = batch.slice(a, b - a)
                words, at = word_hashes(part["text"])
                flat, row = part["ranges"].flatten(), pc.list_parent_indices(part["ranges"]).to_numpy()
                begin, n = (flat.field(i).to_numpy() for i in (0, 1))
                row = np.repeat(row, n)
                first = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                here = first + at[row]
                yield pa.record_batch({
                    "id0": part["id0"].take(pa.array(row)), "text_key": part["text_key"].take(pa.array(row)),
                    "first": pa.array(first.astype(np.int32)), "w1": _signed(runs_hash(words, here, here + length)),
                    "w2": _signed(runs_hash(mix(words), here, here + length)),
                })
    return run


def _cut_words(length: int):
    """Cut the words that the windows in ``ranges`` cover; a text without any comes back with its words joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part, out = batch.slice(a, 256), []
                for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
                    words = text.encode().split()
                    kept = words
                    if ranges:
                        covered = np.zeros(len(words) + 1, np.int64)
                        np.add.at(covered, [r["first"] for r in ranges], 1)
                        np.add.at(covered, [r["first"] + r["n"] + length - 1 for r in ranges], -1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
                    out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
                text, n_words, n_removed = zip(*out)
                yield pa.record_batch({"doc_id": part["doc_id"], "text": pa.array(text), "n_words": pa.array(n_words, pa.int64()),
                                       "n_removed": pa.array(n_removed, pa.int64())})
    return run


def _per_text(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(KEY).agg(F.collect_list(F.struct("first", "n")).alias("ranges"))


def cut_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start anywhere else.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``text`` (kept words joined by
    one space), ``n_words`` and ``n_removed``. All copies of a passage go, also those
    within one document, and repeated rows count as copies of each other. A null
    text has no words; a text shorter than ``length`` words loses none.
    """
    texts = keyed(docs)
    index = written(texts.select(*KEY, "text").mapInArrow(_cut_blocks(length), BLOCK_SCHEMA), "blocks")
    anchors = index.groupBy("anchor").agg(
        F.count("*").alias("n_blocks"), (F.min("content") == F.max("content")).alias("same")
    ).where("n_blocks > 1").select("anchor", "same")
    # Spark splits a very common anchor or window in a join only if both sides come straight from a shuffle, so groupings are written first.
    shared = written(index.join(written(anchors, "shared-anchors"), "anchor"), "shared-blocks")

    contents = shared.where("not same").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "first", "n")).alias("one"))
    contents = written(contents, "boundary-blocks")
    factors = shared.where("same").select(*KEY, "first", "n").union(
        shared.where("not same").join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
        .select(*KEY, "first", "n"))

    # One window list per different block; a window found in two of them is repeated.
    windows = written(
        texts.join(_per_text(contents.select("one.*")), KEY).mapInArrow(_hash_windows(length), WINDOW_SCHEMA), "boundary-windows")
    twice = written(windows.groupBy("w1", "w2").agg(F.count("*").alias("n")).where("n > 1").select("w1", "w2"), "repeated-windows")
    edges = windows.join(twice, ["w1", "w2"], "left_semi").select(*KEY, "first", F.lit(1).alias("n"))
    return texts.join(_per_text(factors.union(edges)), KEY, "left").mapInArrow(_cut_words(length), CUT_SCHEMA)


def digest(cut: DataFrame) -> DataFrame:
    """Per document the counts and the SHA-256 of the kept text."""
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
