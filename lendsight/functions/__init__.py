"""Reusable column expressions."""

from lendsight.functions.expressions import (
    age_segment,
    collapse_whitespace,
    exposure_segment,
    flag,
    income_segment,
    null_if_negative,
    null_if_placeholder,
    percent,
    ratio,
    zero_if_null,
)

__all__ = [
    "age_segment",
    "collapse_whitespace",
    "exposure_segment",
    "flag",
    "income_segment",
    "null_if_negative",
    "null_if_placeholder",
    "percent",
    "ratio",
    "zero_if_null",
]
