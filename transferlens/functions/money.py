"""Money arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to 2 decimals the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value half-to-even. ``format_number``
    formats the exact value with half-even rounding too, whereas ``round``
    and ``bround`` first go through the shortest decimal form (1.5150 vs the
    stored 1.51499..). The grouping commas are removed before the cast.
    """
    return F.when(valid_number(x), F.regexp_replace(F.format_number(x, 2), ",", "").try_cast("double"))


def fmt1(x: Column) -> Column:
    """Text of ``x`` to one decimal, exact binary value rounded half-even, no grouping."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def cents(x: Column) -> Column:
    """Whole cents: ``x * 100`` rounded half away from zero, as a long. NaN, infinities and amounts beyond a long give null."""
    return F.round(x * F.lit(100.0)).try_cast("long")


def positive_amount(x: Column) -> Column:
    """True for a finite number above zero; false for null, NaN, infinity, zero, negative."""
    return F.coalesce((x > 0) & (x < float("inf")), F.lit(False))  # NaN is above infinity


def valid_number(x: Column) -> Column:
    """True when ``x`` is neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)
