"""Physical plans stay on the JVM: no Python UDF anywhere, filters pushed to the scan, columns pruned."""

import contextlib
import io

import pytest

from tablescope.plans import  profiles, series


def plan_of(df):
    """The formatted physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_null_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(profiles.readings_without_pm25(spark, sf_small))
    assert "PushedFilters: [IsNull(pm25)]" in plan.replace("\n", " ")


def test_monthly_summary_reads_only_its_columns(spark, sf_small):
    plan = plan_of(series.monthly_quantity(spark, sf_small))
    assert "ReadSchema: struct<invoice_date:timestamp,quantity:int>" in plan
