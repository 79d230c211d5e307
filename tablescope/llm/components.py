"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.sources.workspace import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = written(links.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every linked node; ``component_id`` is the smallest id reachable.

    ``links`` has two columns of numbers; order, repeats and links of a node to itself
    don't matter. Large-star and small-star steps alternate until nothing changes,
    which takes about as many rounds as the logarithm of the largest component. Every
    round is written to the shared folder, and so are the smallest neighbours before they
    are joined: Spark splits the links of a node with very many only if both sides of the
    join come straight from a shuffle.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    state, before = written(links, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before or not now[0]:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(state.select("b", "b").distinct())
        state, before = written(_small_star(written(_large_star(state), "larger-links")), "links"), now


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it is connected with."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root
