"""Scalar column helpers.

Each returns a Column built from ``pyspark.sql.functions`` so that it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(col: str | Column) -> Column:
    """The calendar date held in the first ten characters of a date text.

    Bar dates are ``YYYY-MM-DD`` and sometimes carry a time of day after it.
    """
    return F.to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null, so counts and means treat it as a missing value."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def digits_to_int(col: str | Column) -> Column:
    """A text of digits read as a whole number ('01037' gives 1037); else null."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def round_half_even_int(col: str | Column) -> Column:
    """A double rounded to the nearest integer, halves to the even neighbour."""
    return F.bround(_c(col), 0).try_cast("int")


def year_month(col: str | Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def week_of_year_monday(col: str | Column) -> Column:
    """Week number with Monday as the first day, '00' before the first Monday.

    This is the C library's ``%W``; Spark's ``weekofyear`` is the ISO week and
    differs on many days.
    """
    d = _c(col)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.lpad(week.cast("string"), 2, "0")


def fixed_decimals(col: str | Column, places: int = 4, null_text: str = "None") -> Column:
    """A number written with exactly ``places`` decimals, halves away from zero.

    The sign is written separately from the rounded magnitude, so a negative
    number that rounds to zero keeps its '-'.
    """
    c = _c(col).cast("double")
    magnitude = F.format_string(f"%.{places}f", F.round(F.abs(c), places))
    signed = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), magnitude)
    return F.when(c.isNull(), F.lit(null_text)).otherwise(signed)


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    A plain ``F.lit(datetime)`` becomes a zoned timestamp through the Python
    process's zone and is compared with zone-less columns through the session's
    zone; going through text avoids both.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def key_bucket(cols: list[str], buckets: int) -> Column:
    """A stable bucket number in ``[0, buckets)`` from key columns.

    Used as a partition column for keyed tables with no natural partition, so
    that an upsert rewrites only the buckets its batch touches.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")
