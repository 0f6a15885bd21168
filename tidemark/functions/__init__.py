"""Column expressions shared by the jobs; all built from Spark's own functions."""

from tidemark.functions.columns import (
    day_of,
    digits_to_int,
    fixed_decimals,
    key_bucket,
    nan_to_null,
    ntz,
    round_half_even_int,
    week_of_year_monday,
    year_month,
)

__all__ = [
    "day_of",
    "digits_to_int",
    "fixed_decimals",
    "key_bucket",
    "nan_to_null",
    "ntz",
    "round_half_even_int",
    "week_of_year_monday",
    "year_month",
]
