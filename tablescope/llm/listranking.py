"""Positions in a linked list that is spread over a table of links."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.sources.workspace import written

# A list this short is followed within one task.
SHORT = 1 << 17


def _follow(links: pa.Table) -> pa.Table:
    """Positions in a short list by pointer doubling: every element learns what follows it up to the end."""
    ids, end = links["id"].to_numpy(), len(links)
    order = np.argsort(ids)
    after = order[np.searchsorted(ids, links["next"].fill_null(links["id"][0]).to_numpy(), sorter=order)]
    step = np.append(np.where(links["next"].is_null().to_numpy(), end, after), end)
    length = np.append(links["length"].to_numpy(), 0)
    while (step != end).any():
        length, step = length + length[step], step[step]
    return pa.table({"id": ids, "position": length.max() - length[:-1]})


def positions(links: DataFrame) -> DataFrame:
    """``id, position`` (from 0) of the elements of one list, given as ``id, next``; the last ``next`` is null.

    In every round each element draws a coin. An element with a one whose predecessor
    has a zero is merged into it, which removes a quarter of the list; the rest is ranked,
    and the removed elements follow from their predecessors in reverse order. The work
    adds up to a few times the length of the list, and no element needs more than its two neighbours.
    """
    links = written(links.select("id", "next", F.lit(1).cast("long").alias("length")), "list")
    removed: list[DataFrame] = []
    while links.count() > SHORT:
        def coin(c: str, turn: int = len(removed)) -> Column:
            return F.pmod(F.xxhash64(F.lit(turn), c), F.lit(2)) == 1

        heads = links.where(~coin("id")).withColumn("wants", F.when(coin("next"), F.col("next")))
        tails = links.where(coin("id")).select(F.col("id").alias("tail"), F.col("next").alias("tail_next"), F.col("length").alias("tail_length"))
        joined = written(heads.join(tails, F.col("wants") == F.col("tail"), "full"), "list-round")
        merged = F.col("id").isNotNull() & F.col("tail").isNotNull()
        removed.append(joined.where(merged).select("tail", F.col("id").alias("before"), "length"))
        links = joined.select(
            F.coalesce("id", "tail").alias("id"),
            F.when(F.col("tail").isNotNull(), F.col("tail_next")).otherwise(F.col("next")).alias("next"),
            (F.coalesce("length", F.lit(0)) + F.coalesce("tail_length", F.lit(0))).alias("length"))
    found = [written(links.groupBy().applyInArrow(_follow, "id long, position long"), "list-positions")]
    for gone in reversed(removed):
        known = reduce(DataFrame.union, found).withColumnRenamed("id", "before")
        found.append(written(gone.join(known, "before").select(F.col("tail").alias("id"), (F.col("position") + F.col("length")).alias("position")), "list-positions"))
    return reduce(DataFrame.union, found)
