"""Gap-based sessionization that does not put a whole user in one task.

A session is a run of a user's events with no gap longer than ``gap``. The
direct form, a window partitioned by user, sends every event of a user to one
task, and one shared login can hold a tenth of all events. Here events are
windowed per (user, time bucket) instead. A session can only go on into the
next bucket if it comes within ``gap`` of the border between them, so only the
buckets with events that near to a border are summed up, one row each, and
linked to the one before in a window per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sortable(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _order_key(cols: Sequence[str]) -> Column:
    """A struct whose natural order equals ascending order with nulls last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def sessionize(events: DataFrame, user: str = "user_id", ts: str = "event_ts", gap_minutes: int = 30,
               order: Sequence[str] | None = None, bucket: str = "day", carry: str | None = None) -> DataFrame:
    """Add ``session_start`` to each event, plus the previous event's ``carry`` column in the same session.

    A new session starts at a user's first event and at every event more than
    ``gap_minutes`` after the previous one (a gap of exactly ``gap_minutes``
    stays in the session). ``order`` breaks ties between events with equal
    timestamps (default: the timestamp alone). With ``carry``, the column
    ``prev_<carry>`` holds that column of the preceding event in the session,
    and ``has_prev`` tells whether there is one.
    """
    order = list(order or [ts])
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    # both uses of the events below ask for the same rows, so what comes before is computed once
    ev = events.withColumn("_b", F.date_trunc(bucket, F.col(ts))).filter(F.col(user).isNotNull() & F.col("_b").isNotNull())
    w = Window.partitionBy(user, "_b").orderBy(*_sortable(order))
    prev_ts = F.lag(ts).over(w)
    ev = ev.withColumn("_first_in_b", prev_ts.isNull()).withColumn(
        "_internal_start", prev_ts.isNotNull() & (F.col(ts) > prev_ts + gap))
    if carry:
        ev = ev.withColumn("_prev_in_b", F.lag(carry).over(w))
    aggs = [F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax"),
            F.max(F.when(F.col("_internal_start"), F.col(ts))).alias("_blast_internal")]
    if carry:
        aggs.append(F.max_by(F.col(carry), _order_key(order)).alias("_blast_carry"))
    next_bucket = F.col("_b") + F.expr(f"INTERVAL 1 {bucket}")
    summary = ev.groupBy(user, "_b").agg(*aggs).filter(
        (F.col("_bmin") <= F.col("_b") + gap) | (F.col("_bmax") + gap >= next_bucket))
    ws = Window.partitionBy(user).orderBy("_b")
    prev_max = F.lag("_bmax").over(ws)
    summary = summary.withColumn("_first_starts", prev_max.isNull() | (F.col("_bmin") > prev_max + gap))
    summary = summary.withColumn("_bstart", F.coalesce(
        F.col("_blast_internal"), F.when(F.col("_first_starts"), F.col("_bmin"))))
    cols = [F.col(user).alias("_s_user"), F.col("_b").alias("_s_b"), "_first_starts",
            F.last("_bstart", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")]
    if carry:
        cols.append(F.lag("_blast_carry").over(ws).alias("_prev_b_carry"))
    linked = summary.select(*cols)
    joined = ev.join(linked, (F.col(user) == F.col("_s_user")) & (F.col("_b") == F.col("_s_b")), "left")
    is_start = F.col("_internal_start") | (F.col("_first_in_b") & F.coalesce("_first_starts", F.lit(True)))
    # a range frame gives rows tied on the order the same start, whichever tie the lag above saw first
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_is_start", is_start).withColumn(
        "session_start", F.coalesce(F.max(F.when(F.col("_is_start"), F.col(ts))).over(running), F.col("_carried")))
    if carry:
        out = out.withColumn("has_prev", ~F.col("_is_start")).withColumn(
            f"prev_{carry}", F.when(~F.col("_is_start"), F.when(F.col("_first_in_b"), F.col("_prev_b_carry"))
                                    .otherwise(F.col("_prev_in_b"))))
    drop = ["_b", "_first_in_b", "_internal_start", "_prev_in_b", "_s_user", "_s_b", "_first_starts", "_carried",
            "_prev_b_carry", "_is_start"]
    return out.drop(*[c for c in drop if c in out.columns])
