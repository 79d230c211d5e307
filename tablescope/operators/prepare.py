"""Row preparation for the analyses: null filters, feature vectors and baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions import cast_to_string, col_of, is_complete
from tablescope.operators.schema import CATEGORICAL, NUMERIC, columns_by_role


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; NaN is a value and does not match. Pushed down to the scan."""
    return df.where(col_of(column).isNull())


def complete_condition(df: DataFrame, columns: Sequence[str], finite: bool = False) -> Column:
    """True when none of ``columns`` is NULL or NaN (nor infinite, with ``finite``)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_complete(col_of(name), df.schema[name].dataType, finite)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None, finite: bool = False) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (all columns by default); other columns are untouched."""
    columns = list(df.columns if columns is None else columns)
    return df.where(complete_condition(df, columns, finite))


def assemble_features(
    df: DataFrame,
    feature_columns: Sequence[str] | None = None,
    label_column: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pack numeric columns of each complete row into ``features`` (array of doubles).

    By default every numeric column in schema order is used and the last one
    is held out as ``label``. Rows with a NULL, NaN or infinite value in any of
    them are left out, since least squares and k-means cannot use them.
    """
    numeric = columns_by_role(df)[NUMERIC]
    if feature_columns is None:
        if label_column is None:
            label_column = numeric[-1] if numeric else None
        feature_columns = [c for c in numeric if c != label_column]
    used = list(feature_columns) + ([label_column] if label_column else [])
    out = [col_of(k) for k in keep] + [F.array(*[col_of(c).cast("double") for c in feature_columns]).alias("features")]
    if label_column:
        out.append(col_of(label_column).cast("double").alias("label"))
    return drop_incomplete(df, used, finite=True).select(*out)


def build_transactions(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    qualify: bool = False,
    drop_nulls: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One basket of distinct string items per row.

    Items are the row's categorical values cast to strings (arrays become
    ``[a, b]``), in column order with repeats removed. By default items are
    bare values, so equal values of two columns are one item, and a NULL value
    is a NULL item. With ``qualify`` each item is ``column=value`` and NULL
    values give no item; ``drop_nulls`` also removes NULL items from bare baskets.
    """
    columns = list(columns if columns is not None else columns_by_role(df)[CATEGORICAL])
    if qualify:
        raw = F.array(*[F.concat(F.lit(c + "="), cast_to_string(col_of(c))) for c in columns])
        drop_nulls = True
    else:
        raw = F.array(*[cast_to_string(col_of(c)) for c in columns])
    if drop_nulls:
        raw = F.filter(raw, lambda x: x.isNotNull())
    return df.select(*[col_of(k) for k in keep], F.array_distinct(raw).alias("items"))
