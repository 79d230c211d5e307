"""Scalar column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and works the same
on any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col_of(name: str) -> Column:
    """Column reference that tolerates dots and other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def cast_to_string(c: Column) -> Column:
    """Render any value as text; arrays become ``[a, b]`` and NULL elements ``null``."""
    return c.cast("string")


def make_array(*cols: Column) -> Column:
    """Array of the given columns in order; NULL values stay as NULL elements."""
    return F.array(*cols)


def to_day(c: Column, dtype: T.DataType) -> Column:
    """Calendar date of a date or timestamp.

    Zoned timestamps are cut at UTC midnight with integer arithmetic on the
    epoch microseconds, so the result does not depend on the session time zone.
    """
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    if isinstance(dtype, T.TimestampType):
        micros = F.unix_micros(c)
        whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
        return F.date_from_unix_date(whole_days.cast("int"))
    raise TypeError(f"not a temporal type: {dtype.simpleString()}")


def day_of(df: DataFrame, name: str) -> Column:
    """UTC calendar day of column ``name`` of ``df``."""
    return to_day(col_of(name), df.schema[name].dataType)


def trunc_month(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def day_label(day: Column) -> Column:
    """A date written ``YYYY-MM-DD``."""
    return day.cast("string")


def month_label(day: Column) -> Column:
    """First instant of the month of a date, written ``YYYY-MM-01 00:00:00``."""
    return F.concat(F.substring(day.cast("string"), 1, 7), F.lit("-01 00:00:00"))


def period_label(period: Column, grain: Column) -> Column:
    """Label a period date by its grain: days as dates, months as month-start timestamps."""
    return F.when(grain == F.lit("month"), month_label(period)).otherwise(day_label(period))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals on its exact binary value, ties to even.

    ``round`` and ``bround`` in Spark first convert the double to its shortest
    decimal form, so 2.675 (stored as 2.67499...) would become 2.68.
    ``format_number`` with a plain pattern rounds the exact binary value.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).try_cast("double")


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2, scale: float = 100.0) -> Column:
    """``scale * numerator / denominator`` rounded half-even; NULL when the denominator is 0."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(scale), denominator.cast("double"))
    return round_half_even(ratio, digits)


def total_of(c: Column, dtype: T.DataType) -> Column:
    """Sum of the non-NULL values as a double; integers are added exactly. NULL when there are none."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(c.cast("decimal(38,0)")).cast("double")
    return F.sum(c).cast("double")


def mean_of(c: Column, dtype: T.DataType) -> Column:
    """Mean of the non-NULL values built on :func:`total_of`; NULL when there are none."""
    return total_of(c, dtype) / F.nullif(F.count(c), F.lit(0)).cast("double")


def is_complete(c: Column, dtype: T.DataType, finite: bool = False) -> Column:
    """True when a value is present, is not NaN and, with ``finite``, is not infinite."""
    cond = c.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
        if finite:
            cond = cond & (F.abs(c) != F.lit(float("inf")))
    return cond
