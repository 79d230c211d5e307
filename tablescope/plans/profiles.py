"""Profiling jobs over the landing tables: shape, types, roles, distinct counts and null shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import prepare, profiling, report, schema
from tablescope.plans.tables import LANDING_TABLES, read_table

SENSOR_MEASURES = ("temperature", "humidity", "pressure", "wind_speed", "pm25", "battery_pct")


def _pct(expr: str) -> str:
    """SQL for a percentage rounded to 2 decimals on the exact double, ties to even."""
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


def run_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whole profile of the analysis run log, one row per column."""
    return profiling.profile_table(read_table(spark, folder, "run_log"))


def _profile_sql(table: str, columns: list[tuple[str, str, bool]]) -> str:
    parts = []
    for i, (name, dtype, numeric) in enumerate(columns, start=1):
        rng = (f"CAST(MIN({name}) AS DOUBLE) AS min, CAST(MAX({name}) AS DOUBLE) AS max, "
               f"CAST(SUM(CAST({name} AS DECIMAL(38,10))) AS DOUBLE) / COUNT({name}) AS mean"
               if numeric else "NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean")
        parts.append(
            f"SELECT {i} AS position, '{name}' AS column_name, '{dtype}' AS dtype, COUNT(*) AS num_rows, "
            f"{len(columns)} AS num_columns, COUNT(DISTINCT {name}) + CAST(COUNT(*) > COUNT({name}) AS BIGINT) AS n_distinct, "
            f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE {_pct(f'100.0 * (COUNT(*) - COUNT({name})) / COUNT(*)')} END AS null_pct, "
            f"{rng} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RUN_LOG_PROFILE_SQL = _profile_sql(
    "run_log",
    [("run_id", "bigint", True), ("event", "string", False), ("job", "string", False), ("file_id", "bigint", True),
     ("workers", "int", True), ("seconds", "double", True), ("logged_at", "timestamp", False)],
)


def invoice_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the invoice lines."""
    return profiling.table_shape(read_table(spark, folder, "invoice_lines"))


INVOICE_SHAPE_SQL = "SELECT COUNT(*) AS num_rows, 12 AS num_columns FROM invoice_lines"


def sensor_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max and mean of every numeric column of the sensor readings."""
    return profiling.numeric_summary(read_table(spark, folder, "sensor_readings"))


def _range_sql(table: str, cols: list[tuple[int, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {p} AS position, '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max, "
        f"CASE WHEN isnan(MAX(CAST({c} AS DOUBLE))) THEN 'NaN'::DOUBLE "
        f"WHEN MAX(CAST({c} AS DOUBLE)) = 'inf'::DOUBLE AND MIN(CAST({c} AS DOUBLE)) = '-inf'::DOUBLE THEN 'NaN'::DOUBLE "
        f"WHEN MAX(CAST({c} AS DOUBLE)) = 'inf'::DOUBLE THEN 'inf'::DOUBLE "
        f"WHEN MIN(CAST({c} AS DOUBLE)) = '-inf'::DOUBLE THEN '-inf'::DOUBLE "
        f"ELSE CAST(SUM(CAST(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN {c} END AS DECIMAL(38,10))) AS DOUBLE) "
        f"/ COUNT({c}) END AS mean FROM {table}"
        for p, c in cols
    )


SENSOR_NUMERIC_SUMMARY_SQL = _range_sql(
    "sensor_readings",
    [(1, "reading_id"), (4, "temperature"), (5, "humidity"), (6, "pressure"), (7, "wind_speed"), (8, "pm25"),
     (9, "battery_pct")],
)


def invoice_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every invoice column, NULL counted as a value."""
    return profiling.distinct_counts(read_table(spark, folder, "invoice_lines"))


INVOICE_COLUMNS = ("line_id", "invoice_no", "invoice_date", "stock_code", "description", "quantity", "unit_price",
                   "customer_ref", "country", "channel", "discount", "loaded_at")

INVOICE_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, "
    f"COUNT(DISTINCT {c}) + CAST(COUNT(*) > COUNT({c}) AS BIGINT) AS n_distinct FROM invoice_lines"
    for i, c in enumerate(INVOICE_COLUMNS, start=1)
)


def survey_null_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULLs in every survey column, in percent to 2 decimals."""
    return profiling.null_percentage(read_table(spark, folder, "survey_answers"))


SURVEY_COLUMNS = ("response_id", "submitted_at", "age_band", "household", "region_name", "device", "q_service",
                  "q_price", "q_support", "recommend", "tags", "score", "comment")

SURVEY_NULL_PERCENTAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, "
    f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE {_pct(f'100.0 * (COUNT(*) - COUNT({c})) / COUNT(*)')} END AS null_pct "
    f"FROM survey_answers"
    for i, c in enumerate(SURVEY_COLUMNS, start=1)
)


def survey_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey column with its SQL type."""
    return schema.schema_dtypes(read_table(spark, folder, "survey_answers"))


def sensor_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis role of each sensor column."""
    return schema.column_roles(read_table(spark, folder, "sensor_readings"))


def survey_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The survey table cut to its categorical columns."""
    return schema.project_by_role(read_table(spark, folder, "survey_answers"), schema.CATEGORICAL)


SURVEY_CATEGORICAL_COLUMNS_SQL = (
    "SELECT age_band, household, region_name, device, q_service, q_price, q_support, recommend, tags, comment "
    "FROM survey_answers"
)


def readings_without_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings whose pm25 is missing (NULL, not NaN)."""
    return prepare.filter_is_null(read_table(spark, folder, "sensor_readings"), "pm25")


READINGS_WITHOUT_PM25_SQL = "SELECT * FROM sensor_readings WHERE pm25 IS NULL"


def complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings with every measure present and not NaN."""
    return prepare.drop_incomplete(read_table(spark, folder, "sensor_readings"), SENSOR_MEASURES)


COMPLETE_READINGS_SQL = "SELECT * FROM sensor_readings WHERE " + " AND ".join(
    f"{m} IS NOT NULL AND NOT isnan(CAST({m} AS DOUBLE))" for m in SENSOR_MEASURES
)


def invoice_approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every invoice column, exact below 100."""
    return profiling.approx_distinct_counts(read_table(spark, folder, "invoice_lines"))


def landing_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of all seven landing tables, one row per table and column."""
    tables = {name: read_table(spark, folder, name) for name in LANDING_TABLES}
    return profiling.profile_tables(tables).drop("num_columns")


def landing_job_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the four analyses apply to each landing table, with the reason for each skip."""
    tables = {name: read_table(spark, folder, name) for name in LANDING_TABLES}
    return report.job_applicability_of_tables(tables)
