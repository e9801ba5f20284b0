"""Type-2 history (slowly changing dimension) operators.

A history holds one row per version of a key, valid over ``[valid_from, valid_to)``;
a null ``valid_to`` marks the open version. Two change rules exist:

* check rule: a version opens when any tracked column differs from the open
  version (null equals null, null differs from a value); the run time of the
  extract is the change time;
* timestamp rule: a version opens when the row's own change timestamp is later
  than the open version's start; an equal or earlier timestamp changes nothing.

A key missing from an extract stays open. Identical repeated rows count once.
If one extract holds different rows for a key, the check rule fails the fold, as
nothing tells which row is right. The timestamp rule folds the row with the
latest change timestamp; of several, the smallest by its columns in order.

Two equivalent forms are provided. ``fold_*`` folds every extract of a source
in one pass: one shuffle on the key and a window ordered by extract time
replaces the extract-by-extract loop. ``apply_*`` folds one extract into a
stored history (a full outer join of the open versions with the extract that
emits one or two rows per key) for jobs that run as extracts arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import timestamp_text

VALIDITY = ("valid_from", "valid_to", "scd_id")


def version_key(key: str, valid_from: str | Column = "valid_from") -> Column:
    """Non-null identifier of a version: MD5 of the key, ``|`` and the start time."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), timestamp_text(vf)))


def _same(cols: Sequence[str], w: Window) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    return cond


def _dedupe_by_key(rows: DataFrame, key: str) -> DataFrame:
    # Hash-partition on the key once: the duplicate removal and the key windows
    # below all reuse this partitioning, so the rows are shuffled one time.
    return rows.filter(F.col(key).isNotNull()).repartition(key).dropDuplicates()


def _latest_of_extract(rows: DataFrame, keys: Sequence[str], updated_at: str) -> DataFrame:
    """One row per ``keys``: the latest by ``updated_at``, then the smallest by all columns in order, nulls last."""
    w = Window.partitionBy(*keys).orderBy(F.col(updated_at).desc_nulls_last(),
                                          *[F.col(c).asc_nulls_last() for c in rows.columns if c not in (*keys, updated_at)])
    return rows.withColumn("_nth", F.row_number().over(w)).filter("_nth = 1").drop("_nth")


def _fail_on_conflict(key: str, at: str, w: Window) -> Column:
    return F.when(F.lag(F.col(at)).over(w) == F.col(at),
                  F.raise_error(F.concat(F.lit(f"extract holds two different rows for {key} "),
                                         F.col(key).cast("string"), F.lit(" at "),
                                         timestamp_text(F.col(at)))))


def flag_check_changes(extracts: DataFrame, key: str, tracked: Sequence[str],
                       at: str = "extracted_at") -> DataFrame:
    """Mark every folded row of a check-rule source as new, changed or ignored.

    Adds ``_status`` ('new', 'changed', 'ignored'). Null keys are left out and
    identical rows merge. The fold fails if one extract holds two different rows
    for a key.
    """
    rows = _dedupe_by_key(extracts, key)
    w = Window.partitionBy(key).orderBy(F.col(at))
    prev_at = F.lag(F.col(at)).over(w)
    status = (F.when(_fail_on_conflict(key, at, w).isNotNull(), F.lit("error"))
              .when(prev_at.isNull(), F.lit("new"))
              .when(~_same(tracked, w), F.lit("changed"))
              .otherwise(F.lit("ignored")))
    return rows.withColumn("_status", status)


def flag_timestamp_changes(extracts: DataFrame, key: str, updated_at: str = "ModifiedDate",
                           at: str = "extracted_at") -> DataFrame:
    """Mark every folded row of a timestamp-rule source as new, changed, equal or stale.

    Adds ``_status`` ('new', 'changed', 'equal', 'stale') and ``_open_from``, the
    start of the key's open version just before this row was folded. Because a
    version only opens on a later timestamp, that start is the largest change
    timestamp among the key's earlier extracts.
    """
    rows = _latest_of_extract(extracts.filter(F.col(key).isNotNull()).repartition(key), (key, at), updated_at)
    w = Window.partitionBy(key).orderBy(F.col(at))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    open_from = F.max(F.col(updated_at)).over(earlier)
    ts = F.col(updated_at)
    bad_ts = F.when(ts.isNull(), F.raise_error(F.concat(F.lit(f"null {updated_at} for {key} "),
                                                        F.col(key).cast("string"))))
    status = (F.when(bad_ts.isNotNull(), F.lit("error"))
              .when(open_from.isNull(), F.lit("new"))
              .when(ts > open_from, F.lit("changed"))
              .when(ts == open_from, F.lit("equal"))
              .otherwise(F.lit("stale")))
    return rows.withColumn("_open_from", open_from).withColumn("_status", status)


def _close_versions(opened: DataFrame, key: str, start: Column, columns: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("valid_from"))
    return (opened.withColumn("valid_from", start)
            .withColumn("valid_to", F.lead(F.col("valid_from")).over(w))
            .withColumn("scd_id", version_key(key))
            .select(*columns, *VALIDITY))


def fold_by_check(extracts: DataFrame, key: str, tracked: Sequence[str], columns: Sequence[str],
                  at: str = "extracted_at") -> DataFrame:
    """History of a check-rule source from all of its extracts at once.

    ``columns`` are carried from the row that opened each version; ``valid_from``
    is that extract's run time and ``valid_to`` the next version's start.
    """
    flagged = flag_check_changes(extracts, key, tracked, at)
    opened = flagged.filter(F.col("_status").isin("new", "changed"))
    return _close_versions(opened, key, F.col(at).cast("timestamp_ntz"), columns)


def fold_by_timestamp(extracts: DataFrame, key: str, columns: Sequence[str],
                      updated_at: str = "ModifiedDate", at: str = "extracted_at") -> DataFrame:
    """History of a timestamp-rule source from all of its extracts at once.

    ``valid_from`` is the opening row's change timestamp.
    """
    flagged = flag_timestamp_changes(extracts, key, updated_at, at)
    opened = flagged.filter(F.col("_status").isin("new", "changed"))
    return _close_versions(opened, key, F.col(updated_at).cast("timestamp_ntz"), columns)


def _single_extract(extract: DataFrame, key: str) -> DataFrame:
    rows = extract.filter(F.col(key).isNotNull()).dropDuplicates()
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    guard = F.when(n > 1, F.raise_error(F.concat(F.lit(f"extract holds two different rows for {key} "),
                                                 F.col(key).cast("string"))))
    return rows.withColumn("_guard", guard).filter(F.col("_guard").isNull()).drop("_guard")


def _apply(history: DataFrame | None, extract: DataFrame, key: str, columns: Sequence[str],
           start: Column, changed: Column, guard: Column | None = None) -> DataFrame:
    src = _single_extract(extract, key).select(*columns, start.alias("_start"))
    new_rows = src.select(*columns, F.col("_start").alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if history is None:
        return new_rows.withColumn("scd_id", version_key(key))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    h = open_.select(*[F.col(c).alias(f"_h_{c}") for c in (*columns, "valid_from")])
    j = h.join(src, F.col(f"_h_{key}") == F.col(key), "full_outer")
    has_h, has_s = F.col(f"_h_{key}").isNotNull(), F.col(key).isNotNull()
    is_change = has_h & has_s & changed
    if guard is not None:
        is_change = F.when(is_change & guard, F.raise_error(F.lit("change time is not after the open version"))
                           ).otherwise(is_change)
    fields = list(columns) + ["valid_from", "valid_to"]
    kept = F.struct(*[F.col(f"_h_{c}").alias(c) for c in columns], F.col("_h_valid_from").alias("valid_from"),
                    F.when(is_change, F.col("_start")).otherwise(F.lit(None).cast("timestamp_ntz")).alias("valid_to"))
    opened = F.struct(*[F.col(c) for c in columns], F.col("_start").alias("valid_from"),
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    emitted = F.array_compact(F.array(F.when(has_h, kept), F.when(has_s & (~has_h | is_change), opened)))
    folded = j.select(F.inline(emitted)).select(*fields)
    return (closed.select(*fields).unionByName(folded)
            .withColumn("scd_id", version_key(key)))


def apply_by_check(history: DataFrame | None, extract: DataFrame, key: str, tracked: Sequence[str],
                   columns: Sequence[str], run_ts) -> DataFrame:
    """Fold one extract into a check-rule history at run time ``run_ts``; returns the next history.

    Folding the same extract again changes nothing. A change whose run time is
    not after the open version's start fails.
    """
    t = F.lit(run_ts).cast("timestamp_ntz")
    changed = ~F.lit(True)
    for c in tracked:
        changed = changed | ~F.col(f"_h_{c}").eqNullSafe(F.col(c))
    guard = F.col("_start") <= F.col("_h_valid_from")
    return _apply(history, extract, key, columns, t, changed, guard)


def apply_by_timestamp(history: DataFrame | None, extract: DataFrame, key: str, columns: Sequence[str],
                       updated_at: str = "ModifiedDate") -> DataFrame:
    """Fold one extract into a timestamp-rule history; returns the next history."""
    start = F.col(updated_at).cast("timestamp_ntz")
    changed = F.col("_start") > F.col("_h_valid_from")
    latest = _latest_of_extract(extract.filter(F.col(key).isNotNull()).select(*columns), (key,), updated_at)
    return _apply(history, latest, key, columns, start, changed)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.filter(F.col("valid_to").isNull())


def as_of(history: DataFrame, moment) -> DataFrame:
    """Versions valid at ``moment`` (a version starting exactly then is the one shown)."""
    t = F.lit(moment).cast("timestamp_ntz") if not isinstance(moment, Column) else moment
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
