"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of integers, so they are exact and ties are real. A task
holds a block of rows with one sorted list per dimension. For each anchor it reads all
lists in step, from the end that the sign of the anchor's component favours, and scores
every row it meets (the threshold algorithm of Fagin). No row that it has not met can
score more than the values at which it stands in the lists would give together. Once
that bound falls below the last score wanted in every window of scores, the rest of the
block is never scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.sources.workspace import written

BLOCK_VALUES, BLOCK_ANCHORS = 1 << 22, 1 << 15
FIRST_DEPTH, DEEPER = 32, 4
FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of lists of one length, one row each, as doubles that hold whole numbers."""
    column = column.combine_chunks()
    return np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(column), -1)


class SortedLists:
    """A block of rows with the order of its values in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        self.order = np.ascontiguousarray(np.argsort(x, axis=0, kind="stable").T)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and greatest score) the first ``k`` ``allowed`` rows in it, and their scores."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        weights, seen = anchor[used], np.zeros(n, bool)
        lists = [self.order[j] if anchor[j] < 0 else self.order[j, ::-1] for j in used]
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.x.dtype)
        depth, deeper = 0, FIRST_DEPTH
        while True:
            if not lists or deeper * len(lists) >= n:  # the lists up to there may hold every row
                met = np.flatnonzero(~seen)
                deeper = n
            else:
                fresh = seen.copy()
                for order in lists:
                    fresh[order[depth:deeper]] = True
                met = np.flatnonzero(fresh & ~seen)
            seen[met] = True
            met = met[allowed[met]]
            rows, scores = np.concatenate([rows, met]), np.concatenate([scores, self.x[met] @ anchor])
            found = [self._first(rows, scores, least, most, k) for least, most in windows]
            if deeper >= n:
                return found
            bound = sum(w * self.x[order[deeper - 1], j] for w, order, j in zip(weights, lists, used))
            if all(bound < least or len(s) == k and bound < s[-1] for (_, s), (least, _) in zip(found, windows)):
                return found
            depth, deeper = deeper, deeper * DEEPER

    def _first(self, rows: np.ndarray, scores: np.ndarray, least: float, most: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
        if len(rows) > k:
            high = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[high], scores[high]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[first], scores[first]


def _exact(x: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as they are if doubles can hold every sum of their products, otherwise as Python's integers."""
    if not x.size or not anchors.size or np.abs(x).max() * np.abs(anchors).max() * x.shape[1] < 1 << 53:
        return x, anchors
    return tuple(np.array([[int(v) for v in row] for row in m], object) for m in (x, anchors))


def _search(k: int, scale: int, least: int, most: int):
    """The first ``k`` rows of the anchor's label or, for anchors with positives, of the other labels within each positive's window."""
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(anchors):
            x, asked = _exact(whole_numbers(block["embedding"], scale), whole_numbers(anchors["embedding"], scale))
            lists = SortedLists(block["vec_id"].to_numpy(), block["label"].to_numpy(), x)
            for anchor_id, label, positives, q in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "positives")), asked):
                if positives is None:
                    keys, windows, allowed = [(None, None)], [(-np.inf, np.inf)], (lists.labels == label) & (lists.ids != anchor_id)
                else:
                    keys = [(p["vec_id"], p["score"]) for p in positives]
                    windows, allowed = [(-(-least * s // 100), most * s // 100) for _, s in keys], lists.labels != label
                for key, (rows, scores) in zip(keys, lists.best(q, allowed, windows, k)):
                    out += [(anchor_id, *key, i, int(s)) for i, s in zip(lists.ids[rows].tolist(), scores)]
        columns = zip(*out) if out else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of the hard negatives of each anchor.

    Both tables have ``vec_id``, ``embedding`` and ``label``. A score is the inner product of
    the anchor and a row after each component ``x`` has become ``floor(scale * x)``; higher
    scores come first, ties go to the smaller ``vec_id``. An anchor's ``positives`` are its first other rows of the
    same label. For each of them the first ``negatives`` rows of other labels are returned whose
    score is ``least`` to ``most`` percent of the positive's; there are fewer only if no more exist.

    Rows with a null id or label, a null vector or one with null or non-finite components
    take no part, nor do vectors of another length than most. Of anchors that repeat an id one is used; other repeated rows
    are found as often as they occur. An empty table gives an empty result, other columns
    are not looked at. Scores have to fit in 64 bits.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return table.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")

    spark = rows.sparkSession
    rows = usable(rows)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, n = lengths or (0, 0)
    if not length:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("embedding") == length)
    asked = usable(anchors).where(F.size("embedding") == length).groupBy("vec_id").agg(F.min_by(F.struct("label", "embedding"), F.struct("label", "embedding")).alias("v"))
    asked = written(asked.select("vec_id", "v.*"), "anchors")
    most_rows, parts = max(1, BLOCK_VALUES // length), max(1, -(-asked.count() // BLOCK_ANCHORS))

    def visit(placed: DataFrame, visiting: DataFrame, area: Column, k: int) -> DataFrame:
        """Bring every anchor to all ``blocks`` of its area; anchors come in parts, each with a copy of the block."""
        key = ["area", "block", "part"]
        placed = placed.withColumns({"area": area, "block": F.pmod(F.xxhash64("vec_id"), "blocks"), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))}).drop("blocks")
        visiting = visiting.withColumns({"area": area, "block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), "part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")}).drop("blocks")
        found = placed.groupBy(*key).cogroup(visiting.groupBy(*key)).applyInArrow(_search(k, scale, least, most), FOUND_SCHEMA)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Positives have the anchor's label, so each label has blocks of its own.
    sizes = rows.groupBy("label").count().select("label", F.ceil(F.col("count") / most_rows).alias("blocks"))
    same = visit(rows.join(sizes, "label"), asked.join(sizes, "label").withColumn("positives", F.lit(None).cast("array<struct<vec_id:long,score:long>>")), F.col("label"), positives)
    first = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    # Negatives may be anywhere.
    blocks = F.lit(max(spark.sparkContext.defaultParallelism, -(-n // most_rows))).cast("long")
    found = visit(rows.withColumn("blocks", blocks), asked.join(first, "vec_id").withColumn("blocks", blocks), F.lit(0), negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
