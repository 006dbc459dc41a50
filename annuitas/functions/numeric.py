"""Exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded to ``places`` decimals, halves to even, as a double.

    Works on the exact integer ratio, so a true half (such as 23/40 = 0.575) is recognised even
    though its double value is not. Both inputs are non-negative integer counts.
    """
    scale = 10 ** places
    scaled = numerator.cast("long") * F.lit(scale)
    remainder = F.pmod(scaled, denominator.cast("long"))
    quotient = ((scaled - remainder) / denominator).cast("long")
    bump = (F.when(remainder * 2 > denominator, 1)
            .when((remainder * 2 == denominator) & (F.pmod(quotient, F.lit(2)) == 1), 1)
            .otherwise(0))
    return F.when(denominator > 0, (quotient + bump).cast("double") / F.lit(float(scale)))


def mean(c: Column) -> Column:
    """Plain mean as a double: exact sum, then one division; null when there are no values."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
