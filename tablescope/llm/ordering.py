"""Numbering rows and running totals over a whole table, without ever sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.sources.workspace import written

BLOCK = 1 << 16


def numbered(df: DataFrame, at: str, *order: str) -> DataFrame:
    """``df`` with ``at``: 1, 2, ... in ascending ``order``.

    The rows are range-partitioned and stored in order; each partition then starts
    where the one before it ends. ``order`` should tell rows apart, so that no
    partition gets too many equal ones.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ranged.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    parts = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn(at, F.col("_id") + F.col("_shift")).drop("_part", "_id", "_shift")


def running(df: DataFrame, at: str, columns: list[str], exclusive_or: bool = False) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum, or exclusive or, over all rows up to and with this one.

    ``at`` numbers the rows. They are added up in blocks of consecutive numbers, then
    each block gets what all blocks before it hold.
    """
    total = F.bit_xor if exclusive_or else F.sum
    rows = df.withColumn("_block", F.floor(F.col(at) / BLOCK))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = rows.groupBy("_block").agg(*[total(c).alias(f"_{c}") for c in columns]).select("_block", *[F.coalesce(total(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    so_far = Window.partitionBy("_block").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: total(c).over(so_far) for c in columns}).join(blocks, "_block")

    def both(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b) if exclusive_or else a + b

    return rows.withColumns({c: both(F.col(c), F.col(f"_{c}")) for c in columns}).drop("_block", *[f"_{c}" for c in columns])
