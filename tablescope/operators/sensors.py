"""Sensor reading jobs: re-send removal and per-station summaries.

Per-station statistics are one grouped aggregation with map-side partial
aggregation, so the hot station is reduced in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import col_of, mean_of, round_half_even
from tablescope.operators.timeseries import daily_summary

MEASURES = ("temperature", "humidity", "pressure", "wind_speed", "pm25", "battery_pct")


def _group_keys(readings: DataFrame, id_column: str) -> list[str]:
    return [c for c in readings.columns if c != id_column]


def kept_readings(readings: DataFrame, id_column: str = "reading_id") -> DataFrame:
    """One row per group of readings equal in all columns but the id: the row with the smallest id, unchanged.

    Rows are grouped on every column but the id (NULL equals NULL, NaN equals
    NaN, text compared exactly), with ``min`` of the id, so each task reduces
    its share of a group before the shuffle and a group of many copies never
    gathers in one task. Grouping normalises floating-point keys (-0.0 to
    0.0), so float columns are taken with ``min_by`` from the kept row itself;
    every buffer is fixed-width and the aggregation stays a hash aggregation.
    """
    fields = readings.schema.fields
    floats = [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    keys = [col_of(c) for c in _group_keys(readings, id_column)]
    raw = [F.min_by(col_of(c), col_of(id_column)).alias(f"_raw_{c}") for c in floats if c != id_column]
    grouped = readings.groupBy(*keys).agg(F.min(col_of(id_column)).alias("_id"), *raw)
    return grouped.select(*[
        F.col("_id").alias(f.name) if f.name == id_column
        else F.col(f"_raw_{f.name}").alias(f.name) if f.name in floats
        else col_of(f.name)
        for f in fields
    ])


def dropped_readings(readings: DataFrame, kept: DataFrame, id_column: str = "reading_id") -> DataFrame:
    """Ids of readings that were not kept, with the id kept for their group (``dropped_id``, ``kept_id``).

    An equi-join on the grouping columns with NULL-safe equality; each group
    has one kept row, so a group of many copies is one hot key on the
    readings side only, which adaptive execution splits.
    """
    others = _group_keys(readings, id_column)
    k = kept.select(*[col_of(c).alias(f"_k{i}") for i, c in enumerate(others)], col_of(id_column).alias("kept_id"))
    cond = [col_of(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(others)]
    return readings.join(k, cond).where(col_of(id_column) != F.col("kept_id")).select(
        col_of(id_column).alias("dropped_id"), "kept_id")


def null_percentage_by_station(readings: DataFrame, measures: Sequence[str] = MEASURES, key: str = "station_code") -> DataFrame:
    """Per station and measure: percentage of the station's rows where the measure is NULL, 2 decimals."""
    agg = readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(col_of(m).isNull()).alias(f"_z{i}") for i, m in enumerate(measures)]
    )
    rows = [
        F.struct(F.lit(m).alias("column_name"), rounded_ratio_pct(F.col(f"_z{i}"), F.col("_rows")).alias("null_pct"))
        for i, m in enumerate(measures)
    ]
    return agg.select(key, F.inline(F.array(*rows)))


def rounded_ratio_pct(part, whole):
    return round_half_even(F.lit(100.0) * part / whole, 2)


def numeric_summary_by_station(readings: DataFrame, columns: Sequence[str] = ("temperature", "humidity"),
                               key: str = "station_code") -> DataFrame:
    """Per station and column: min, max and mean of non-NULL values (NaN ranks above every number)."""
    exprs = []
    for i, c in enumerate(columns):
        dtype = readings.schema[c].dataType
        exprs += [F.min(col_of(c)).cast("double").alias(f"lo{i}"), F.max(col_of(c)).cast("double").alias(f"hi{i}"),
                  mean_of(col_of(c), dtype).alias(f"mu{i}")]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 F.col(f"mu{i}").alias("mean"))
        for i, c in enumerate(columns)
    ]
    return readings.groupBy(key).agg(*exprs).select(key, F.inline(F.array(*rows)))


def daily_summary_by_station(readings: DataFrame, value: str = "humidity", date: str = "read_at",
                             key: str = "station_code") -> DataFrame:
    """Per station and UTC day: total and mean of a measure over rows where it is present and not NaN."""
    return daily_summary(readings, date, value, keys=[key])
