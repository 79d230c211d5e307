"""The profile of a growing table, kept up to date with each delivery.

What is stored after a delivery can be added to: counts, sums, ranges and a sketch of
the distinct values per column. The next delivery is summed up on its own and merged
with the last stored state, so old rows are never read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import col_of
from tablescope.operators.profiling import null_share
from tablescope.operators.schema import NUMERIC, role_of

# Sketches of 2**14 registers: estimates are within 1 % two times out of three, and exact for few values.
SKETCH_SIZE = 14
STATE = "delivery date, position int, column_name string, num_rows bigint, present bigint, min double, max double, whole decimal(38,0), fraction double, sketch binary"


def _summary(rows: DataFrame) -> DataFrame:
    """One row of mergeable statistics per delivery and column."""
    totals, columns = [F.count("*").alias("num_rows")], []
    for i, field in enumerate(f for f in rows.schema.fields if f.name != "delivery"):
        c, numeric = col_of(field.name), role_of(field.dataType) == NUMERIC
        whole = isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        value = F.when(c == 0, F.lit(0).cast(field.dataType)).otherwise(c) if numeric else c  # -0.0 and 0.0 are one value
        number = c.cast("double") if numeric else F.lit(None).cast("double")
        parts = {
            "present": F.count(c), "min": F.min(number), "max": F.max(number),
            "whole": F.sum(c.cast("decimal(38,0)") if whole else F.lit(None).cast("decimal(38,0)")).cast("decimal(38,0)"),
            "fraction": F.sum(F.lit(None).cast("double") if whole else number),
            "sketch": F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(value)), SKETCH_SIZE),
        }
        totals += [e.alias(f"{name}{i}") for name, e in parts.items()]
        columns.append(F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"), *[F.col(f"{name}{i}").alias(name) for name in parts]))
    return rows.groupBy("delivery").agg(*totals).select("delivery", "num_rows", F.inline(F.array(*columns)))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STATE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE)


def extend_profile(deliveries: DataFrame, path: str) -> None:
    """Add the rows of ``deliveries`` to the profile stored under ``path``, one state per ``delivery`` (a date).

    Deliveries come in ascending order. Those that the profile already covers are left
    out, so running a delivery again changes nothing; if ``deliveries`` is partitioned by
    ``delivery``, their rows are not even read.
    """
    spark = deliveries.sparkSession
    state = _stored(spark, path)
    last = state.agg(F.max("delivery")).first()[0]
    new = deliveries if last is None else deliveries.where(F.col("delivery") > F.lit(last))
    columns = [c.strip().split(" ")[0] for c in STATE.replace("(38,0)", "").split(",")]
    parts = _summary(new).select(*columns)
    if last is not None:
        parts = parts.union(state.where(F.col("delivery") == F.lit(last)).select(*columns))
    so_far = Window.partitionBy("position").orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    merged = parts.select(
        "delivery", "position", "column_name", *[F.sum(c).over(so_far).alias(c) for c in ("num_rows", "present")],
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.sum("whole").over(so_far).cast("decimal(38,0)").alias("whole"), F.sum("fraction").over(so_far).alias("fraction"),
        F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    if last is not None:
        merged = merged.where(F.col("delivery") > F.lit(last))
    merged.coalesce(1).write.mode("append").parquet(path)  # one file, so that a stop leaves all of it or nothing


def profile_history(spark: SparkSession, path: str) -> DataFrame:
    """The profile after every delivery, one row per column; distinct counts are estimates, NULL counted as one value."""
    nulls = F.col("num_rows") - F.col("present")
    total = F.coalesce(F.col("whole").cast("double"), F.col("fraction"))
    return _stored(spark, path).select(
        "delivery", "column_name", "num_rows",
        (F.hll_sketch_estimate("sketch") + (nulls > 0).cast("bigint")).cast("double").alias("n_distinct_approx"),
        null_share(nulls, F.col("num_rows")).alias("null_pct"), "min", "max", F.try_divide(total, F.col("present").cast("double")).alias("mean"))
