"""Point-in-time joins of facts with histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_in_time_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
                       at: Column, columns: Sequence[str], prefix: str = "_h_") -> DataFrame:
    """Left join each fact row to the history version valid at ``at``.

    A version qualifies when ``valid_from <= at`` and ``valid_to`` is null or
    later than ``at``. The join is an equi-join on the key with the interval as a
    residual condition, so Spark hash-partitions both sides on the key (or
    broadcasts the history when its measured size allows) and never builds a
    nested loop. Every fact row is kept; at most one version matches because
    the versions of a key do not overlap. Joined columns are named
    ``prefix + column``.
    """
    h = history.select(F.col(history_key).alias(f"{prefix}key"),
                       F.col("valid_from").alias(f"{prefix}valid_from"),
                       F.col("valid_to").alias(f"{prefix}valid_to"),
                       *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    cond = ((F.col(fact_key) == F.col(f"{prefix}key"))
            & (F.col(f"{prefix}valid_from") <= at)
            & (F.col(f"{prefix}valid_to").isNull() | (at < F.col(f"{prefix}valid_to"))))
    return facts.join(h, cond, "left").drop(f"{prefix}key", f"{prefix}valid_to")
