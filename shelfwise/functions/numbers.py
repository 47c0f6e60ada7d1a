"""Null-safe arithmetic and fixed-decimal formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_ENOUGH_DATA = "Not enough data to answer this question."


def as_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def pct_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100 as a double; null when base is null or 0."""
    return F.try_divide(as_double(new - base), as_double(base)) * F.lit(100.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0."""
    return F.try_divide(as_double(num), as_double(den))


def exact_mean(c: str | Column) -> Column:
    """Mean as a double, from an exact sum divided by the non-null count.

    Summing decimals or integers exactly first makes the result independent of
    partitioning and row order.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(as_double(F.sum(col)), as_double(F.count(col)))


def above_mean(value: Column, factor: float, total: Column, count: Column) -> Column:
    """Whether a decimal is strictly above ``factor`` times the mean total / count.

    Compared as value x count > factor x total in exact decimals, so a value that equals the
    threshold never passes by a rounding error.  Null without any rows.
    """
    return F.when(count > 0, value * count.cast("decimal(15,0)") > F.lit(Decimal(str(float(factor)))) * total)


def fixed_decimal(c: str | Column, places: int) -> Column:
    """An exact decimal written with ``places`` decimals (half-up), no exponent or separators."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal(38,{places})").cast("string")


def sentence(template: str, *values: Column) -> Column:
    """Fill a printf-style template; the whole answer is a fallback text when any value is null."""
    filled = F.format_string(template, *values)
    present = values[0].isNotNull()
    for v in values[1:]:
        present = present & v.isNotNull()
    return F.when(present, filled).otherwise(F.lit(NOT_ENOUGH_DATA))
