"""Calendar jobs: daily and monthly summaries, period labels and ordered results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions import day_label, day_of, month_label, trunc_month
from tablescope.operators import sensors, timeseries
from tablescope.plans.tables import read_table

# A UTC calendar day of a zoned timestamp, in DuckDB SQL.
_DAY = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"


def _utc_day(c: str) -> str:
    return _DAY.format(c=c)


def monthly_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean invoice quantity per calendar month of invoice date."""
    lines = read_table(spark, folder, "invoice_lines")
    return timeseries.monthly_summary(lines, "invoice_date", "quantity", total_type="bigint")


MONTHLY_QUANTITY_SQL = f"""
SELECT strftime(date_trunc('month', {_utc_day('invoice_date')}), '%Y-%m-01 00:00:00') AS period,
       CAST(SUM(quantity) AS BIGINT) AS total, SUM(quantity) / COUNT(*) AS avg
FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1
"""


def daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean temperature per calendar day of reading."""
    readings = read_table(spark, folder, "sensor_readings")
    return timeseries.daily_summary(readings, "read_at", "temperature")


DAILY_TEMPERATURE_SQL = f"""
SELECT {_utc_day('read_at')} AS period, CAST(SUM(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) AS total,
       CAST(SUM(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) / COUNT(*) AS avg
FROM sensor_readings WHERE read_at IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1
"""


def survey_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (first 50 days) and monthly totals on the survey's automatically chosen columns."""
    return timeseries.timeseries_auto(read_table(spark, folder, "survey_answers"))


SURVEY_TIMESERIES_SQL = f"""
WITH d AS (
  SELECT {_utc_day('submitted_at')} AS day, SUM(CAST(response_id AS DECIMAL(38,0))) AS s, COUNT(*) AS n
  FROM survey_answers WHERE submitted_at IS NOT NULL AND response_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT 'day' AS grain, strftime(day, '%Y-%m-%d') AS period, CAST(s AS DECIMAL(38,0)) AS total,
         CAST(s AS DOUBLE) / n AS avg FROM d ORDER BY day LIMIT 50)
UNION ALL
SELECT 'month', strftime(date_trunc('month', day), '%Y-%m-01 00:00:00'), CAST(SUM(s) AS DECIMAL(38,0)),
       CAST(SUM(s) AS DOUBLE) / SUM(n) FROM d GROUP BY date_trunc('month', day)
"""


def first_quantity_days(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 earliest days of the daily invoice quantity summary."""
    lines = read_table(spark, folder, "invoice_lines")
    return timeseries.first_periods(timeseries.daily_summary(lines, "invoice_date", "quantity", total_type="bigint"), 50)


FIRST_QUANTITY_DAYS_SQL = f"""
SELECT {_utc_day('invoice_date')} AS period, CAST(SUM(quantity) AS BIGINT) AS total, SUM(quantity) / COUNT(*) AS avg
FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 50
"""


def runs_by_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct runs per worker count, numbered in ascending order of workers."""
    runs = read_table(spark, folder, "run_log").groupBy("workers").agg(F.count_distinct("run_id").alias("runs"))
    return timeseries.sort_ascending(runs, "workers")


RUNS_BY_WORKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY workers) AS INTEGER) AS pos, workers, COUNT(DISTINCT run_id) AS runs
FROM run_log GROUP BY workers
"""


def reading_days(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar date of each sensor reading."""
    readings = read_table(spark, folder, "sensor_readings")
    return readings.select("reading_id", day_of(readings, "read_at").alias("day"))


READING_DAYS_SQL = f"SELECT reading_id, {_utc_day('read_at')} AS day FROM sensor_readings"


def invoice_months(spark: SparkSession, folder: str) -> DataFrame:
    """First day of the UTC month of each invoice line's date."""
    lines = read_table(spark, folder, "invoice_lines")
    return lines.select("line_id", trunc_month(day_of(lines, "invoice_date")).alias("month"))


INVOICE_MONTHS_SQL = f"SELECT line_id, CAST(date_trunc('month', {_utc_day('invoice_date')}) AS DATE) AS month FROM invoice_lines"


def invoice_period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Day and month labels of every distinct invoice day."""
    lines = read_table(spark, folder, "invoice_lines")
    days = lines.where(F.col("invoice_date").isNotNull()).select(day_of(lines, "invoice_date").alias("day")).distinct()
    return days.select("day", day_label(F.col("day")).alias("day_label"), month_label(F.col("day")).alias("month_label"))


INVOICE_PERIOD_LABELS_SQL = f"""
SELECT DISTINCT {_utc_day('invoice_date')} AS day, strftime({_utc_day('invoice_date')}, '%Y-%m-%d') AS day_label,
       strftime({_utc_day('invoice_date')}, '%Y-%m-01 00:00:00') AS month_label
FROM invoice_lines WHERE invoice_date IS NOT NULL
"""


def station_daily_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total and mean humidity of each station."""
    return sensors.daily_summary_by_station(read_table(spark, folder, "sensor_readings"))


STATION_DAILY_HUMIDITY_SQL = f"""
SELECT station_code, {_utc_day('read_at')} AS period, CAST(SUM(CAST(humidity AS DECIMAL(38,10))) AS DOUBLE) AS total,
       CAST(SUM(CAST(humidity AS DECIMAL(38,10))) AS DOUBLE) / COUNT(*) AS avg
FROM sensor_readings WHERE humidity IS NOT NULL AND NOT isnan(humidity) GROUP BY 1, 2
"""


def country_monthly_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly total and mean quantity of invoice lines per country."""
    lines = read_table(spark, folder, "invoice_lines")
    return timeseries.monthly_summary(lines, "invoice_date", "quantity", keys=["country"], total_type="bigint")


COUNTRY_MONTHLY_QUANTITY_SQL = f"""
SELECT country, strftime(date_trunc('month', {_utc_day('invoice_date')}), '%Y-%m-01 00:00:00') AS period,
       CAST(SUM(quantity) AS BIGINT) AS total, SUM(quantity) / COUNT(*) AS avg
FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2
"""
