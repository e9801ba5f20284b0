"""Running totals per key and day, read as of any day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(daily: DataFrame, asked: DataFrame, keys: Sequence[str], day: str, sums: Sequence[str],
                 latest: Sequence[str] = ()) -> DataFrame:
    """For each ``keys`` and ``day`` of ``asked``, totals over all ``daily`` rows of the key up to and including that day.

    ``sums`` are added up and are null before the key's first row; ``latest`` columns take the value of the last row before or on
    the day that has one. ``daily`` holds one row per key and day, so a key has as many rows as days, however
    many facts happened to it. Returns one row per distinct ask; rows with a null key or day are never matched and left out.
    """
    at = [*keys, day]
    asks = asked.select(*at).dropna().distinct().withColumn("_asked", F.lit(True))
    days = daily.dropna(subset=at).unionByName(asks, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in sums} | {c: F.last(c, ignorenulls=True).over(so_far) for c in latest}
    return days.withColumns(totals).filter("_asked").select(*at, *totals)
