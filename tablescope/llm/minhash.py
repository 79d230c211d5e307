"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its word shingles. Its signature keeps 8 bits of each of 50
minimum hashes, cut into ten chunks of five. Two signatures that differ in at most
19 places have, by pigeonhole, a chunk that differs in one place at most. Every chunk
is therefore indexed five times, each time with one place left out, which stands for
all 255 other values there. Documents as similar as 0.8 differ in 10 places on average.

No group is ever expanded into all its pairs. Equal sets are one node. First every node
is compared with one other of its buckets, then, where a bucket still holds several
components, with one of the bucket's main component, another one in each bucket. The
few nodes still outside are compared with all that shared a bucket of the same main
component, in blocks of bounded size, of which only one link per node leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.components import components, roots
from tablescope.llm.rows import KEY, key_columns, keyed, runs
from tablescope.llm.wordhash import RUNS, blocks, grams_hash, mix, runs_hash, word_hashes
from tablescope.sources.workspace import written

CHUNKS, PLACES = 10, 5
BLOCK = 1024
COLUMNS = 4096
SIGNED_SCHEMA = "id0 long, text_key long, doc_id long, n_shingles long, set_key long, signature binary"
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * PLACES, dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct shingles, and ``len(texts) + 1`` offsets.

    Words are compared with A-Z in lower case. A text of fewer than ``size`` words is
    one shingle, a text without words has none.
    """
    words, at = word_hashes(texts, fold=True)
    if len(texts) == 1 and len(words) > size:  # maybe very long: each hash takes the place of its first word
        n = len(words) - size + 1
        for i in range(0, n, RUNS):
            words[i:min(i + RUNS, n)] = grams_hash(words[i:min(i + RUNS, n) + size - 1], size)
        found = np.unique(words[:n])
        return found, np.array([0, len(found)])
    n_words = np.diff(at)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(n)), n)
    first = at[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    hashes = runs_hash(words, first, np.minimum(first + size, at[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _sign(size: int):
    """``n_shingles``, a 64-bit key of the set and the signature of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"]):
                part = batch.slice(a, b - a)
                sets, at = shingles(part["text"], size)
                full = np.flatnonzero(np.diff(at))
                signature, key = np.zeros((b - a, len(_SEEDS)), np.uint8), np.zeros(b - a, np.uint64)
                if len(full):
                    for i, seed in enumerate(_SEEDS):
                        signature[full, i] = mix(np.minimum.reduceat(sets * seed, at[full])) >> np.uint64(56)
                    key[full] = mix(np.add.reduceat(mix(sets), at[full]))
                yield pa.record_batch({**{c: part[c] for c in ("id0", "text_key", "doc_id")}, "n_shingles": pa.array(np.diff(at)), "set_key": _signed(key),
                                       "signature": pa.array([row.tobytes() for row in signature], pa.binary())})
    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of a signature with each of its places left out, hashed."""
    for batch in batches:
        if not len(batch):
            continue
        signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, CHUNKS, PLACES).astype(np.uint64)
        keys = []
        for out in range(PLACES):
            value = np.zeros(signature.shape[:2], np.uint64)
            for i in range(PLACES):
                if i != out:
                    value = value << np.uint64(8) | signature[:, :, i]
            keys.append(mix(value << np.uint64(8) | np.arange(out, CHUNKS * PLACES, PLACES, dtype=np.uint64)))
        yield pa.record_batch({"node": batch["node"].take(pa.array(np.repeat(np.arange(len(batch)), CHUNKS * PLACES))),
                               "key": _signed(np.stack(keys, axis=2).reshape(-1))})


def _similar(size: int, percent: int):
    """The pairs whose sets have ``100 * common >= percent * all``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text_a"]):
                part = batch.slice(a, b - a)
                (x, at_x), (y, at_y) = shingles(part["text_a"], size), shingles(part["text_b"], size)
                keep = np.zeros(b - a, bool)
                for i in range(b - a):
                    one, two = x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]]
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    keep[i] = 100 * both >= percent * (len(one) + len(two) - both)
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def _common(x: np.ndarray, at_x: np.ndarray, y: np.ndarray, at_y: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``x`` shares with each of ``y``."""
    known, column_x = np.unique(x, return_inverse=True)
    column_y = np.minimum(np.searchsorted(known, y), len(known) - 1)
    hit = known[column_y] == y
    row_x, row_y = (np.repeat(np.arange(len(at) - 1), np.diff(at)) for at in (at_x, at_y))
    column_y, row_y = column_y[hit], row_y[hit]
    common = np.zeros((len(at_x) - 1, len(at_y) - 1), np.float32)
    for first in range(0, len(known), COLUMNS):
        sides = []
        for rows, columns, n in ((row_x, column_x, len(at_x) - 1), (row_y, column_y, len(at_y) - 1)):
            here = (columns >= first) & (columns < first + COLUMNS)
            side = np.zeros((n, COLUMNS), np.float32)
            side[rows[here], columns[here] - first] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common.astype(np.int64)


def _link_rest(size: int, percent: int):
    """Compare the ``outside`` nodes of a block with the others; a link from each linked node to one of its component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            block = block.combine_chunks()
            outside = block["outside"].to_numpy()
            x, y = block.filter(pa.array(outside)), block.filter(pa.array(~outside))
            if not len(x) or not len(y):
                continue
            (one, at_x), (two, at_y) = (shingles(side["text"].combine_chunks(), size) for side in (x, y))
            both = _common(one, at_x, two, at_y)
            a, b = np.nonzero(100 * both >= percent * (np.diff(at_x)[:, None] + np.diff(at_y) - both))
            node = np.r_[x["node"].to_numpy(), y["node"].to_numpy()]
            root = roots(len(node), a, len(x) + b)
            yield pa.record_batch({"a": node, "b": node[root]}).filter(pa.array(root != np.arange(len(node))))
    return run


def _pairs(one: str, two: str) -> list[Column]:
    return [F.greatest(one, two).alias("a"), F.least(one, two).alias("b")]


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of either node, as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


class _Groups:
    """Links found so far among the nodes that share a bucket."""

    def __init__(self, texts: DataFrame, sets: DataFrame, size: int, percent: int):
        self.sets, self.size, self.percent = sets, size, percent
        index = written(sets.select("node", "signature").mapInArrow(_index, "node long, key long"), "signature-index")
        shared = index.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").select("key", "centre")
        # Groupings are written before a join: Spark splits a common key only if both sides come straight from a shuffle.
        self.buckets = written(index.join(written(shared, "shared-signatures"), "key"), "signature-buckets")
        used = sets.join(self.buckets.select("node").distinct(), "node", "left_semi").select("node", "first.*")
        self.texts = written(texts.select(*KEY, "text").join(used, KEY).select("node", "text").dropDuplicates(["node"]), "node-texts")
        self.found = None

    def compare(self, pairs: DataFrame) -> None:
        """Confirm ``pairs`` on the full texts and join the components that they link."""
        pairs = written(pairs.distinct(), "near-pairs")
        self.join(_with_both(pairs, self.texts, "text").select("a", "b", "text_a", "text_b").mapInArrow(_similar(self.size, self.percent), "a long, b long"))

    def join(self, links: DataFrame) -> None:
        if self.found is not None:
            links = links.union(self.found.select("id", "component"))
        self.found = written(components(links).withColumnRenamed("component_id", "component"), "components")

    def split_buckets(self) -> DataFrame:
        """``key, node, component, main`` of the buckets whose nodes are in several components."""
        placed = self.buckets.select("key", "node").join(self.found.withColumnRenamed("id", "node"), "node", "left")
        placed = written(placed.withColumn("component", F.coalesce("component", "node")), "placed-nodes")
        several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component", True).alias("main"))
        several = written(several.where("low != high").select("key", "main"), "buckets-to-split")
        return written(placed.join(several, "key"), "split-buckets")

    def rest(self, around: DataFrame) -> DataFrame:
        """Links of the nodes marked ``out`` to any node around the same ``main`` component."""
        sizes = around.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("n_all"), F.ceil(F.count_if("out") / BLOCK).alias("n_out"))
        around = written(around.join(written(sizes, "rest-sizes"), "main"), "rest-nodes")

        def dealt(nodes: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
            """Each node in its own slice, once for every slice of the other side."""
            nodes = nodes.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            place = [F.pmod(F.xxhash64("node"), F.col(own)), F.col("slice")]
            return nodes.select("node", F.xxhash64("main", *(place if outside else place[::-1])).alias("block"), F.lit(outside).alias("outside"))

        blocks = dealt(around.where("out"), "n_out", "n_all", True).union(dealt(around, "n_all", "n_out", False))
        blocks = blocks.join(self.texts, "node").repartition("block").sortWithinPartitions("block")
        return blocks.select("block", "node", "outside", "text").mapInArrow(_link_rest(self.size, self.percent), "a long, b long")

    def link(self) -> DataFrame:
        """``node, component`` of every linked node."""
        self.compare(self.buckets.groupBy("node").agg(F.min("centre").alias("centre")).where("node != centre").select(_pairs("node", "centre")))
        split = self.split_buckets()
        centres = split.where("component = main").groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("centre"))
        self.compare(split.where("component != main").join(centres, "key").select(_pairs("node", "centre")))
        split = self.split_buckets()
        self.join(self.rest(split.select("main", "node", (F.col("component") != F.col("main")).alias("out")).distinct()))
        return self.found.withColumnRenamed("id", "node")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    texts = keyed(docs)
    signed = written(texts.mapInArrow(_sign(size), SIGNED_SCHEMA), "signatures")
    sets = signed.where("n_shingles > 0").groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("least_id"), F.min_by("signature", "text_key").alias("signature"), F.min(F.struct(*KEY)).alias("first"))
    sets = written(sets, "shingle-sets")
    linked = sets.select("node", "least_id").join(_Groups(texts, sets, size, percent).link(), "node")
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = sets.select("node", "least_id").join(linked.select("node", "component").join(least, "component"), "node", "left")
    of_set = of_set.select(F.col("node").alias("set_key"), F.coalesce("component_id", "least_id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    out = signed.drop("signature").withColumn("set_key", F.when(~alone, F.col("set_key"))).join(of_set, "set_key", "left")
    out = out.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).drop("set_key")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Reads ``doc_id`` and ``text``. Documents are linked when their sets of ``size``-word
    shingles have a Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is
    the smallest ``doc_id`` reachable by links, the document's own included, and ``kept``
    marks the document that has it. A text that is null or has no words is linked with
    nothing. Every row is a document, also one that repeats an id; a group whose ids are
    all null has a null component and is kept.
    """
    return _grouped(docs, size, percent).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the one document of each group of near duplicates that has the smallest id.

    Columns and texts stay as they are. Of rows that repeat both id and text all stay.
    """
    dropped = _grouped(docs, size, percent).where("not kept").select(F.col("id0").alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct()
    id0, text_key = key_columns()
    return docs.join(dropped, (id0 == F.col("dropped_id")) & (text_key == F.col("dropped_text")), "left_anti")
