"""Scalar column functions: casts, arrays, calendar helpers, rounding and exact sums."""

from tablescope.functions.expressions import (
    cast_to_string,
    col_of,
    day_label,
    day_of,
    mean_of,
    total_of,
    is_complete,
    make_array,
    month_label,
    period_label,
    round_half_even,
    rounded_ratio,
    to_day,
    trunc_month,
)

__all__ = [
    "col_of",
    "day_label",
    "day_of",
    "mean_of",
    "total_of",
    "is_complete",
    "month_label",
    "period_label",
    "round_half_even",
    "to_day",
    "trunc_month",
]
