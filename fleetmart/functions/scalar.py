"""Scalar column expressions: rounding, percentages and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even_long(x) -> Column:
    """Round a double to the nearest whole number, halves to even, as bigint.

    This is how a float is cast to an integer in SQL databases that round
    (2.5 gives 2, 3.5 gives 4), unlike Spark's cast, which truncates.
    """
    return F.rint(_c(x)).cast("long")


def round_half_away_int(x) -> Column:
    """Round a double to a whole number, halves away from zero, as int."""
    return F.round(_c(x), 0).cast("int")


def pct_one_decimal(part, whole) -> Column:
    """``100 * part / whole`` rounded to one decimal, halves away from zero.

    Computed exactly in integer arithmetic on tenths of a percent, so no
    binary rounding can move a value across a half. NULL when ``whole`` is
    zero or NULL, or when ``part`` is NULL.
    """
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    num = p * F.lit(1000)  # tenths of a percent, times whole
    sign = F.signum(num) * F.signum(w)
    tenths = F.floor((F.abs(num) * 2 + F.abs(w)) / (F.abs(w) * 2))
    return F.when(w.isNull() | (w == 0) | p.isNull(), F.lit(None).cast("double")).otherwise(
        (sign * tenths / F.lit(10.0)).cast("double")
    )


def date_key(d) -> Column:
    """Integer key of a date in ``YYYYMMDD`` form; NULL for a NULL date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(d) -> Column:
    """Day of week numbered Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_c(d)) - 1).cast("int")


def weekday_monday1(d) -> Column:
    """Day of week numbered Monday = 1 to Sunday = 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def month_name(d) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(_c(d), "MMMM")


def weekday_name(d) -> Column:
    """Full English weekday name, such as ``Sunday``."""
    return F.date_format(_c(d), "EEEE")


def first_of_month(d) -> Column:
    """The first day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(d)), "month")
