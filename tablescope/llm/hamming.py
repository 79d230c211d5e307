"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into codes of one bit per dimension whose
Hamming distance follows the angle. Codes are split into substrings of eight bits, each
with an index of its own. Of two codes within a radius one substring at least differs in
no more than its share of the radius (pigeonhole), so probing all near values of every
substring retrieves every code within the radius. What is retrieved is reranked by the
exact cosine. The radius is learned too: most near neighbours of the sample lie within it.

The index is built in blocks, one per task, and each query visits every block; a block
returns its nearest few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.vectors import has_direction, matrix
from tablescope.sources.workspace import written

SAMPLE_ROWS = 10_000
BLOCK_ROWS, BLOCK_QUERIES = 1 << 18, 1 << 16
WITHIN_RADIUS = 0.97
FOUND_SCHEMA = "query_id long, vec_id long, score double"

_BYTES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_BYTES[:, None] ^ _BYTES)


@dataclass(frozen=True)
class Codes:
    """A rotation from vectors to code bits, and the Hamming radius to search."""

    rotation: np.ndarray
    radius: int = 0

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotation > 0, axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1)[:, None]


def fit_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Rotate the sample so that its signs lose least (iterative quantisation), then measure the radius."""
    x = _unit(sample)
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(x.T @ np.sign(x @ rotation))
        rotation = left @ right
    codes = Codes(rotation)
    bits, asked = codes.encode(x), min(len(x), 500)
    near = x[:asked] @ x.T
    near[np.arange(asked), np.arange(asked)] = -2
    nearest = np.argsort(-near, axis=1)[:, :min(k, len(x) - 1)]
    apart = np.bitwise_count(bits[:asked, None] ^ bits[nearest]).sum(axis=2, dtype=np.int64)
    return Codes(rotation, int(np.quantile(apart, WITHIN_RADIUS, method="higher")) if apart.size else x.shape[1])


class MultiIndex:
    """The codes of a block, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        parts = codes.shape[1]
        # Shares of the radius: one more than each, added up, is just over the radius.
        shares = [(radius + 1 + i) // parts - 1 for i in range(parts)]
        self.near = []
        for part, share in zip(codes.T, shares):
            rows = np.packbits(part == _BYTES[:, None], axis=1)
            self.near.append(np.stack([np.bitwise_or.reduce(rows[_APART[v] <= share], axis=0, initial=0) for v in _BYTES]))

    def within(self, code: np.ndarray) -> np.ndarray:
        """The rows whose code is within the radius of ``code``."""
        found = np.bitwise_or.reduce([near[v] for near, v in zip(self.near, code)])
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= self.radius]


def _search(codes: Codes, k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            x, asked, ids = matrix(rows["embedding"]), matrix(queries["embedding"]), rows["vec_id"].to_numpy()
            norms, index = np.linalg.norm(x, axis=1), MultiIndex(codes.encode(x), codes.radius)
            for query_id, q, code in zip(queries["vec_id"].to_pylist(), asked, codes.encode(asked)):
                near = index.within(code)
                near = near[ids[near] != query_id]
                if len(near) < k:  # too few in the radius: all of the block
                    near = np.flatnonzero(ids != query_id)
                score = np.einsum("ij,j->i", x[near], q) / (norms[near] * np.sqrt(np.einsum("i,i->", q, q)))
                if len(score) > k:
                    best = score >= np.partition(score, -k)[-k]
                    near, score = near[best], score[best]
                first = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(first), query_id), ids[near[first]], score[first]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])
    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the cosine, ties go to the
    smaller ``vec_id``, and a row with the query's own id is never found. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those without an
    id or of another length than most. Of rows that repeat an id one takes part. A query
    gets fewer than ``k`` rows only if there are no more.
    """
    def vectors(table: DataFrame) -> DataFrame:
        return table.where(has_direction() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    spark = rows.sparkSession
    rows = written(vectors(rows).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, n = lengths
    rows = rows.where(F.size("embedding") == length)
    asked = vectors(queries).where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    share = int(min(1.0, SAMPLE_ROWS / n) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share).limit(2 * SAMPLE_ROWS).select("embedding").toArrow()
    codes = fit_codes(matrix(sample["embedding"]) if len(sample) else np.eye(length), k)

    blocks = max(spark.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS))
    parts = -(-asked.count() // BLOCK_QUERIES) or 1
    placed = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    visiting = asked.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), "part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")})
    found = placed.groupBy("block", "part").cogroup(visiting.groupBy("block", "part")).applyInArrow(_search(codes, k), FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
