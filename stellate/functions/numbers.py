"""Exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c, scale: int = 0) -> Column:
    """Round a decimal with halves away from zero (Spark's decimal rounding mode)."""
    return F.round(F.col(c) if isinstance(c, str) else c, scale)


def rounded_mean_2dp(c) -> Column:
    """Mean of an integer column rounded to 2 places, halves away from zero, computed exactly.

    Averaging in floating point and then rounding misplaces exact halves such as
    41/40 = 1.025, so the rounding is done in integer arithmetic on sum and count.
    Null when the group has no non-null value.
    """
    v = (F.col(c) if isinstance(c, str) else c).cast("bigint")
    s, n = F.sum(v), F.count(v)
    num, den = F.abs(s) * 200 + n, n * 2
    hundredths = (num - num % den) / den
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, signed.cast("double") / 100.0)
