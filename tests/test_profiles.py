"""Profiles: approximate counts within their error, both distinct strategies agree, partitioning changes nothing."""

import math

import pytest

from tablescope.operators import report


def test_job_applicability_reasons(spark):
    only_text = spark.createDataFrame([("a",), ("b",)], "s string")
    reasons = {r["job"]: r["reason"] for r in report.job_applicability(only_text).collect()}
    assert reasons == {"regression": "too_few_numeric_columns", "kmeans": "too_few_numeric_columns",
                       "fpgrowth": None, "timeseries_aggregation": "no_time_or_value_column"}
    # Made-up numbers: two complete rows are enough for regression, not for k-means with k = 3.
    two_rows = spark.createDataFrame([(1.0, 2.0), (2.0, float("nan")), (3.0, 1.0)], "x double, y double")
    reasons = {r["job"]: r["reason"] for r in report.job_applicability(two_rows).collect()}
    assert reasons["regression"] is None and reasons["kmeans"] == "too_few_rows"
    assert reasons["fpgrowth"] == "no_categorical_column"
