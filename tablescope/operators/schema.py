"""Schema-level operators: column types, analysis roles and projections by role.

These only read ``df.schema``; no job runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablescope.functions import col_of

NUMERIC = "numeric"
TEMPORAL = "temporal"
CATEGORICAL = "categorical"


def role_of(dtype: T.DataType) -> str:
    """Analysis role of a type: numbers are numeric, dates and timestamps temporal, the rest categorical."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return TEMPORAL
    return CATEGORICAL


def columns_by_role(df: DataFrame) -> dict[str, list[str]]:
    """Column names of each role, in schema order."""
    out: dict[str, list[str]] = {NUMERIC: [], TEMPORAL: [], CATEGORICAL: []}
    for field in df.schema.fields:
        out[role_of(field.dataType)].append(field.name)
    return out


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def schema_dtypes(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name`` and short SQL ``dtype``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return _session(df).createDataFrame(rows, "position int, column_name string, dtype string")


def column_roles(df: DataFrame) -> DataFrame:
    """One row per column: ``position``, ``column_name`` and its analysis ``role``."""
    rows = [(i + 1, f.name, role_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return _session(df).createDataFrame(rows, "position int, column_name string, role string")


def project_by_role(df: DataFrame, role: str = CATEGORICAL, rename: dict[str, str] | None = None) -> DataFrame:
    """Keep the columns of one role in schema order, optionally renaming some of them."""
    rename = rename or {}
    names = columns_by_role(df)[role]
    return df.select(*[col_of(n).alias(rename.get(n, n)) for n in names])
