"""Reading the landing-zone tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of the landing zone, in the order reports list them.
LANDING_TABLES = (
    "upload_files",
    "invoice_lines",
    "sensor_readings",
    "survey_answers",
    "json_lines",
    "text_lines",
    "run_log",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
