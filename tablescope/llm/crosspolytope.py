"""Near-duplicate vectors found with cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the axis
it then lies closest to. Two hashes form a bucket's key, and besides its own bucket a
vector is in those that take its second closest axis for one of the two. With six such
tables two vectors of cosine 0.98 miss each other about once in a million pairs.

Vectors that share a bucket are compared exactly, in blocks of bounded size, and every
pair is counted in the first table where it meets. Only counts and one link per vector
leave a task, never all pairs of a group. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.components import components, roots
from tablescope.llm.rows import runs
from tablescope.llm.vectors import has_direction, matrix
from tablescope.sources.workspace import written

TABLES, HASHES = 6, 2
BLOCK = 1024
PAIRS_AT_ONCE = 1 << 16
KEYS = TABLES * (HASHES + 1)


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width)


def buckets(x: np.ndarray) -> np.ndarray:
    """The keys of every row's buckets, ``HASHES + 1`` for each table in turn."""
    n, size = x.shape
    width = 1 << max(1, (size - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - size)))
    rng, out = np.random.default_rng(size), []
    for _ in range(TABLES):
        axes = np.empty((HASHES, n, 2), np.int64)
        for h in range(HASHES):
            turned = x
            for _ in range(3):
                turned = _hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
            closest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            at = np.take_along_axis(turned, closest, axis=1)
            order = np.argsort(-np.abs(at), axis=1)
            axes[h] = np.take_along_axis(2 * closest + (at > 0), order, axis=1)
        for second in range(-1, HASHES):
            key = np.full(n, len(out) // (HASHES + 1))
            for h in range(HASHES):
                key = key * 2 * width + axes[h, :, int(h == second)]
            out.append(key)
    return np.stack(out, axis=1)


def _same_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.list_value_length(batch["embedding"]).to_numpy()
    for size in np.unique(sizes):
        yield batch.take(pa.array(np.flatnonzero(sizes == size)))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _same_length(batch):
            keys = buckets(matrix(part["embedding"]))
            yield pa.record_batch({"node": part["node"], "kind": part["kind"], "keys": pa.array(keys.tolist(), pa.list_(pa.int64()))})


def _meet_first(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Which pairs of rows have ``key`` as their first shared bucket; keys as from ``buckets``."""
    first, probes = np.ones(len(a), bool), HASHES + 1
    for t in range(0, KEYS, probes):
        one, two = a[:, t:t + probes], b[:, t:t + probes]
        both = (one[:, :, None] == two[:, None, :]).any(axis=2)
        if (one[0] == key).any():
            return first & (np.where(both, one, np.iinfo(np.int64).max).min(axis=1) == key)
        first &= ~both.any(axis=1)
    return first


def _compare(least: float):
    """Per node and block how many vectors it is linked with, and one link."""
    def links(rows: pa.Table) -> pa.RecordBatch | None:
        x, keys = matrix(rows["embedding"]), np.array(rows["keys"].to_pylist())
        node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
        x /= np.linalg.norm(x, axis=1)[:, None]
        # A block holds the pairs within one side, or those between two.
        pairs = np.tri(len(x), k=-1, dtype=bool) if side[0] == rows["other"][0].as_py() else side[:, None] < side
        a, b = np.nonzero((x @ x.T >= least) & pairs)
        if not len(a):
            return None
        count, key = np.zeros(len(x), np.int64), rows["key"][0].as_py()
        for i in range(0, len(a), PAIRS_AT_ONCE):
            one, two = a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]
            new = _meet_first(keys[one], keys[two], key)
            np.add.at(count, one[new], copies[two[new]])
            np.add.at(count, two[new], copies[one[new]])
        some = np.union1d(a, b)
        return pa.record_batch({"node": node[some], "links": count[some], "linked": node[roots(len(x), a, b)[some]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "bucket"):
            out = links(rows) if len(rows) > 1 else None
            if out is not None:
                yield out
    return run


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors of one label and one length are
    linked when their cosine is ``least`` or more, which the hashing is made for from
    0.98 on. ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable. Vectors that are null, zero or hold null or non-finite
    components, and those without a label, are linked with nothing. Every row is a vector,
    also one that repeats an id.
    """
    node = F.when(has_direction() & F.col("label").isNotNull(), F.xxhash64("label", F.size("embedding"), "embedding"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.xxhash64("label", F.size("embedding")).alias("kind"), node.alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.first("kind").alias("kind"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    nodes = written(nodes, "vectors")
    hashed = written(nodes.select("node", "kind", "embedding").mapInArrow(_hash, "node long, kind long, keys array<long>"), "vector-hashes")

    index = hashed.select("node", "kind", F.explode("keys").alias("key"))
    sizes = index.groupBy("kind", "key").agg(F.count("*").alias("n")).where("n > 1").withColumn("sides", F.ceil(F.col("n") / BLOCK).cast("int"))
    # Written before the join: Spark splits a common bucket only if both sides come straight from a shuffle.
    sizes = written(sizes, "bucket-sizes")
    index = index.join(sizes, ["kind", "key"]).withColumn("side", F.pmod(F.xxhash64("node", "key"), F.col("sides")).cast("int"))
    index = index.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    bucket = F.xxhash64("kind", "key", F.least("side", "other"), F.greatest("side", "other"))
    shared = index.select("node", "key", "side", "other", bucket.alias("bucket")).join(hashed.drop("kind"), "node").join(nodes.select("node", "embedding", "copies"), "node")
    found = shared.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(_compare(least), "node long, links long, linked long")
    found = written(found, "vector-links")

    groups = components(found.select("node", "linked")).select(F.col("id").alias("node"), F.col("component_id").alias("component"))
    groups = written(groups.join(nodes.select("node", "least_id"), "node"), "vector-groups")
    least = written(groups.groupBy("component").agg(F.min("least_id").alias("group_id")), "group-ids")
    groups = groups.join(least, "component").select("node", "group_id")
    of_node = nodes.select("node", "copies", "least_id").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    of_node = of_node.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group_id", "least_id").alias("component_id"))
    out = rows.select("vec_id", "node").join(of_node, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
