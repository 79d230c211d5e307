"""Calendar aggregation: daily and monthly totals and means of one value.

Daily partial sums are computed once and months are rolled up from them, so a
time series reads its input once for both grains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import col_of, day_label, day_of, month_label, trunc_month
from tablescope.operators.prepare import drop_incomplete
from tablescope.operators.schema import NUMERIC, TEMPORAL, columns_by_role
from tablescope.sources.workspace import shared_dir


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) or (
        isinstance(dtype, T.DecimalType) and dtype.scale == 0
    )


def _partials(value: Column, dtype: T.DataType) -> list[Column]:
    """Mergeable partial aggregates of a value: count and sum; integers are added exactly."""
    return [F.count(value).alias("_n"), F.sum(value.cast("decimal(38,0)" if _is_integral(dtype) else "double")).alias("_s")]


def _merge() -> list[Column]:
    return [F.sum(n).alias(n) for n in ("_n", "_s")]


def _finish(dtype: T.DataType, total_type: str | None) -> list[Column]:
    """Final ``total`` and ``avg`` (total divided by the row count) from merged partials."""
    total = F.col("_s").cast(total_type or ("bigint" if _is_integral(dtype) else "double"))
    return [total.alias("total"), (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("avg")]


def daily_partials(df: DataFrame, date_column: str, value_column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and UTC day: row count and partial sums of complete (non-NULL, non-NaN) rows."""
    dtype = df.schema[value_column].dataType
    clean = drop_incomplete(df, [date_column, value_column])
    return clean.groupBy(*[col_of(k) for k in keys], day_of(clean, date_column).alias("period")).agg(
        *_partials(col_of(value_column), dtype)
    )


def daily_summary(
    df: DataFrame, date_column: str, value_column: str, keys: Sequence[str] = (), total_type: str | None = None
) -> DataFrame:
    """Per key and UTC calendar day: ``total`` and ``avg`` of the value; empty days are absent."""
    dtype = df.schema[value_column].dataType
    parts = daily_partials(df, date_column, value_column, keys)
    return parts.select(*[col_of(k) for k in keys], "period", *_finish(dtype, total_type))


def monthly_from_daily(parts: DataFrame, dtype: T.DataType, keys: Sequence[str] = (), total_type: str | None = None) -> DataFrame:
    """Roll daily partials up to months; ``period`` is the first day of the month."""
    return (
        parts.groupBy(*[col_of(k) for k in keys], trunc_month(F.col("period")).alias("period"))
        .agg(*_merge())
        .select(*[col_of(k) for k in keys], "period", *_finish(dtype, total_type))
    )


def monthly_summary(
    df: DataFrame, date_column: str, value_column: str, keys: Sequence[str] = (), label: bool = True,
    total_type: str | None = None,
) -> DataFrame:
    """Per key and UTC calendar month: ``total`` and ``avg`` over rows (not over daily means).

    With ``label`` the period is written ``YYYY-MM-01 00:00:00``, the form a
    month-start timestamp takes; otherwise it stays a date.
    """
    dtype = df.schema[value_column].dataType
    monthly = (
        drop_incomplete(df, [date_column, value_column])
        .groupBy(*[col_of(k) for k in keys], trunc_month(day_of(df, date_column)).alias("period"))
        .agg(*_partials(col_of(value_column), dtype))
        .select(*[col_of(k) for k in keys], "period", *_finish(dtype, total_type))
    )
    if label:
        monthly = monthly.withColumn("period", month_label(F.col("period")))
    return monthly


def first_periods(summary: DataFrame, n: int = 50, key: str = "period") -> DataFrame:
    """The ``n`` earliest periods of a summary (a top-k: Spark plans it as ``TakeOrderedAndProject``)."""
    return summary.orderBy(F.col(key).asc()).limit(n)


def sort_ascending(df: DataFrame, key: str, position: str = "pos") -> DataFrame:
    """Order rows by ``key`` ascending and number them 1, 2, ... in that order.

    The numbering is computed without a single-partition window: the rows are
    range-partitioned and sorted, each row gets its index within its partition,
    and the partition offsets come from a per-partition count (one row per
    partition, so the join with it is a broadcast of bounded size). The other
    columns follow the key in the range order, so rows sharing a hot key value
    still spread over many partitions and ties are numbered deterministically.
    The partitions are already in order, so the result is sorted only within
    each of them; reading the partitions in turn gives the global order.
    The tagged rows are checkpointed to the shared folder before they are
    counted: the range bounds come from sampling, and the counts and the rows
    must see the same partitions.
    """
    order = [col_of(key)] + [col_of(c) for c in df.columns if c != key]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_id"), 33)
    ).withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33))
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part", (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(position, (F.col("_off") + F.col("_local") + 1).cast("int"))
    return out.select(position, *[col_of(c) for c in df.columns]).sortWithinPartitions(position)


def timeseries_auto(
    df: DataFrame, date_column: str | None = None, value_column: str | None = None, max_days: int = 50
) -> DataFrame:
    """Daily and monthly aggregation on the first temporal and first numeric column.

    Returns ``grain`` (day or month), ``period`` label, exact ``total`` and
    ``avg``; days are capped to the ``max_days`` earliest, months cover all
    data. Both grains come from one set of daily partial sums.
    """
    roles = columns_by_role(df)
    date_column = date_column or (roles[TEMPORAL][0] if roles[TEMPORAL] else None)
    value_column = value_column or (roles[NUMERIC][0] if roles[NUMERIC] else None)
    if date_column is None or value_column is None:
        raise ValueError("no temporal or no numeric column")
    dtype = df.schema[value_column].dataType
    total_type = "decimal(38,0)" if _is_integral(dtype) else "double"
    parts = daily_partials(df, date_column, value_column)
    days = first_periods(parts, max_days).select(
        F.lit("day").alias("grain"), day_label(F.col("period")).alias("period"), *_finish(dtype, total_type)
    )
    months = monthly_from_daily(parts, dtype, total_type=total_type).select(
        F.lit("month").alias("grain"), month_label(F.col("period")).alias("period"), "total", "avg"
    )
    return days.unionByName(months)
