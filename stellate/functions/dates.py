"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width text form of timestamps used inside hash keys.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c) -> Column:
    return F.date_format(_col(c), TIMESTAMP_TEXT_FORMAT)


def weekday_abbr(c) -> Column:
    """English three-letter weekday, Mon to Sun."""
    return F.date_format(_col(c), "EEE")


def calendar_parts(c) -> dict[str, Column]:
    """Year, quarter, month, day, day of year and ISO-8601 week of a date."""
    c = _col(c)
    return {
        "year": F.year(c), "quarter": F.quarter(c), "month": F.month(c), "day": F.dayofmonth(c),
        "day_of_year": F.dayofyear(c), "week": F.weekofyear(c), "weekday": weekday_abbr(c),
    }


def days_between(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (date boundaries crossed, not 24-hour periods)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def month_start(c) -> Column:
    return F.trunc(_col(c).cast("date"), "month")
