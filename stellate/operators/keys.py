"""Gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: ``monotonically_increasing_id`` holds the partition above these bits and the place in it below.
_PLACE_BITS = 33


def gap_free_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1..N without gaps in a global order, ascending with nulls last.

    A global ``row_number()`` moves every row to one task. Here the rows are dealt into ranges of the whole sort key, sorted and
    stored in the shared checkpoint folder. A row's number is then its place in its stored range plus the rows of all ranges
    before it; the counts of the ranges, one short row each, are all that is added up in order. ``df`` is computed for the
    store alone, but for the last step before it, which Spark also samples to find the ranges. As numbers are read from
    stored rows, they stay the same when lost tasks run again.

    Rows that are equal in ``order_by`` share a range and are numbered in any order, so name enough columns.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_last() for c in order_by]
    stored = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = stored.withColumn("_place", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_place", _PLACE_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (placed.join(F.broadcast(offsets), "_range").withColumn(name, (F.col("_before") + place + 1).cast("bigint"))
            .drop("_range", "_place", "_before"))
