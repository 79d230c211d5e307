"""Retail invoice jobs: daily revenue, customer totals and guest shares.

Re-delivered lines are exact copies sharing ``line_id``. De-duplication runs on
the narrow projection each job needs, hashed on ``line_id`` together with the
other kept columns, so the wholesale account that holds a tenth of all lines
is spread over many tasks; map-side partial aggregation then shrinks it before
the final shuffle on the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import day_of, total_of, rounded_ratio


def _amount(df: DataFrame):
    valid = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    return F.when(valid, F.col("quantity").cast("double") * F.col("unit_price"))


def invoice_revenue_daily(lines: DataFrame) -> DataFrame:
    """Per UTC day of invoice: counted lines, gross amount (cancellations subtract) and mean amount per line."""
    counted = lines.where(
        F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        & ~F.isnan("unit_price")
    ).select("line_id", day_of(lines, "invoice_date").alias("period"), _amount(lines).alias("amount"))
    unique = counted.distinct()
    return unique.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        total_of(F.col("amount"), T.DoubleType()).alias("amount_total"),
    ).select("period", "lines", "amount_total", (F.col("amount_total") / F.col("lines").cast("double")).alias("amount_avg"))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer (guests as one NULL group): invoices, lines, gross amount, first and last invoice date."""
    unique = lines.select(
        "line_id", "customer_ref", "invoice_no", "invoice_date", _amount(lines).alias("amount")
    ).distinct()
    return unique.groupBy("customer_ref").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        total_of(F.col("amount"), T.DoubleType()).alias("amount"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def guest_share_by_country(lines: DataFrame) -> DataFrame:
    """Per country: all lines, guest lines (no customer) and the guest percentage to 2 decimals."""
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("customer_ref").isNull()).alias("n_guest"),
    ).select("country", "n_lines", "n_guest", rounded_ratio(F.col("n_guest"), F.col("n_lines"), 2).alias("guest_pct"))
