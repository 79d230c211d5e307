"""Scalar helpers: rounding on exact binary values, UTC days and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import day_of, month_label, round_half_even, rounded_ratio, trunc_month


@pytest.mark.parametrize("x,want", [(3.125, 3.12), (2.675, 2.67), (0.125, 0.12), (0.375, 0.38), (1234.565, 1234.57), (12345.625, 12345.62),
                                    (100.0, 100.0), (0.0, 0.0), (33.333333, 33.33)])
def test_round_half_even_on_binary_value(spark, x, want):
    got = spark.range(1).select(round_half_even(F.lit(x), 2).alias("r")).first()["r"]
    assert got == want == round(x, 2)


def test_rounded_ratio_zero_denominator(spark):
    row = spark.range(1).select(rounded_ratio(F.lit(1), F.lit(0)).alias("r")).first()
    assert row["r"] is None


def test_utc_day_ignores_session_zone(spark):
    # Made-up instants either side of UTC midnight.
    stamps = [dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 1, 0, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], T.StructType([T.StructField("t", T.TimestampType())]))
    rows = df.select(day_of(df, "t").alias("d")).select(
        "d", trunc_month(F.col("d")).alias("m"), month_label(F.col("d")).alias("label")).collect()
    assert [r["d"] for r in rows] == [dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    assert [r["label"] for r in rows] == ["2024-01-01 00:00:00", "2024-02-01 00:00:00"]


def test_sort_ascending_numbers_every_row_in_key_order(spark):
    from tablescope.operators.timeseries import sort_ascending

    # Made-up rows: one hot key holding most rows, exact copies, NULL payloads.
    rows = [(5, i % 17) for i in range(400)] + [(k, None) for k in range(10, 0, -1)] + [(3, 1), (3, 1), (7, 2)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(6)
    out = sort_ascending(df, "k")
    got = out.collect()
    assert [r["pos"] for r in got] == list(range(1, len(rows) + 1))
    assert [r["k"] for r in got] == sorted(k for k, _ in rows)
    assert sorted((r["k"], -1 if r["v"] is None else r["v"]) for r in got) == sorted(
        (k, -1 if v is None else v) for k, v in rows)
    # The hot key value is split over several partitions (with adaptive
    # coalescing off, which would merge these tiny partitions into one).
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hot = sort_ascending(df, "k").where("k = 5").rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    finally:
        spark.conf.set(key, before)
    assert sum(1 for n in hot if n) > 1
