"""The prefix trie of a set of conversations: what they share, and what training on shared beginnings once would save.

Every distinct sequence of first turns is a node, named by a hash of its turns. Totals
over subtrees come from an Euler tour: the tour enters and leaves every node once, its
arcs form one linked list, and ranking that list puts them in order. What lies between
a node's two arcs is its subtree, so two running totals give its sum, however deep or
wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.listranking import positions
from tablescope.llm.ordering import numbered, running
from tablescope.sources.workspace import written

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["k1", "k2"]
IDS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per node, named by ``node``. ``ends``: the ``node`` with which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's first 0, 1, 2, ... turns: their hash, that of one turn less, and the words of the last turn.

    A prefix's hash is the exclusive or of the hashes of its turns with their places.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = numbered(rows, "at", "conv_id", "turn", "h1", "h2")
    first = rows.groupBy("conv_id").agg(F.min("at").alias("first"))
    rows = rows.join(first, "conv_id").withColumn("depth", F.col("at") - F.col("first") + 1)
    rows = rows.withColumns({"t1": F.xxhash64("depth", "h1"), "t2": F.xxhash64("depth", "h2")}).withColumns({"k1": F.col("t1"), "k2": F.col("t2")})
    rows = written(running(rows.drop("h1", "h2", "first"), "at", KEY, exclusive_or=True), "turns")
    # The running hash began with the whole table: take out what lies before the conversation.
    before = rows.where("depth = 1").select("conv_id", *[F.col(k).bitwiseXOR(F.col(t)).alias(f"b{k}") for k, t in zip(KEY, ("t1", "t2"))])
    rows = rows.join(before, "conv_id").withColumns({k: F.col(k).bitwiseXOR(F.col(f"b{k}")) for k in KEY})
    rows = rows.select("conv_id", "depth", *KEY, F.col("k1").bitwiseXOR(F.col("t1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("t2")).alias("p2"), "words")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").distinct().select(F.col("conv_id").cast("long"), zero, zero, zero, none, none, zero)
    return rows.union(roots)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations by their turns, as role and text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; turns are in ascending order of
    ``turn``, null first, equal ones in a fixed order of their own, and repeated rows are repeated turns. ``conversations`` may name
    (``conv_id``) further ones that have no turns. A null role or text is empty; rows
    without ``conv_id`` take no part. Without conversations there are no nodes.

    ``nodes`` has ``node, conv_id`` (the smallest that begins so), ``depth, parent_conv_id``
    (null at the root), ``n_convs, n_children, n_leaves`` (nodes without children in the subtree, itself included) and ``saved_tokens``:
    over the subtree, the words of each node's last text times the conversations but one
    that share it.
    """
    prefixes = written(_prefixes(turns, conversations), "prefixes")
    nodes = prefixes.groupBy(*KEY, "p1", "p2", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = written(numbered(nodes, "node", "depth", "p1", "p2", "conv_id"), "nodes")
    # Children of one parent are numbered in a row.
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count("*").alias("n_children"), F.min("node").alias("first"), F.max("node").alias("last"))
    nodes = written(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last").alias("last_sibling"))
    nodes = written(nodes.join(parents, ["p1", "p2"], "left").withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    arcs = F.array(
        F.struct((2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first"), 2 * F.col("node") + 1).alias("next")),
        F.struct((2 * F.col("node") + 1).alias("id"), F.when(F.col("node") == F.col("last_sibling"), 2 * F.col("parent") + 1).when(F.col("depth") > 0, 2 * F.col("node") + 2).alias("next")))
    if nodes.isEmpty():
        tour = nodes.select(F.col("node").alias("id"), F.col("node").alias("position"))
    else:
        tour = positions(nodes.select(F.inline(arcs)))
    tour = tour.select("position", F.shiftright("id", 1).alias("node"), (F.col("id") % 2 == 0).alias("enters"))
    tour = tour.join(nodes.select("node", "leaves", "saved"), "node").withColumns({c: F.when(F.col("enters"), F.col(c)).otherwise(F.lit(0)) for c in ("leaves", "saved")})
    below = running(tour, "position", ["leaves", "saved"]).groupBy("node").agg(*[(F.max(c) - F.min(c)).alias(f"{c}_below") for c in ("leaves", "saved")])
    found = nodes.join(below, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.col("leaves_below")).alias("n_leaves"), (F.col("saved") + F.col("saved_below")).alias("saved_tokens"))
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("k")).select("conv_id", "k.*")
    return PrefixTrie(found, last.join(nodes.select("node", *KEY), KEY).select("node", "conv_id"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in a row that belong to one node as one text, up to so many per row."""
    node, ids = None, []

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])

    for batch in batches:
        for n, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if ids and (n != node or len(ids) == IDS_PER_ROW):
                yield row()
                ids = []
            node = n
            ids.append(conv_id)
    if ids:
        yield row()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for n, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if n != node:
                done.append((node, state.hexdigest()))
                node, state = n, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        done = [d for d in done if d[0] is not None]
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def digest(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined where they lie in order before a node's texts come together, so a node
    where many conversations end costs one task a few long rows.
    """
    texts = trie.ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined, "node long, first long, ids string")
    hashes = texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node long, ends_sha256 string")
    return trie.nodes.join(hashes, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).drop("node")
