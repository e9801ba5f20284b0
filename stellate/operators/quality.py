"""Column rules on built tables and their evaluation.

A rule reports failing rows and never removes them. Row-level rules (not null,
range, set membership, pattern) on one table are folded into a single
aggregate pass; each uniqueness rule is one grouped count with map-side
combining. Null fails only ``not_null``; range bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    test: str                      # not_null | unique | range | in_set | no_upper
    min_value: object = None
    max_value: object = None
    values: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.column} {self.test}"

    def failing(self) -> Column:
        """True for rows that fail a row-level rule (not defined for ``unique``)."""
        c = F.col(self.column)
        if self.test == "not_null":
            return c.isNull()
        if self.test == "range":
            cond = F.lit(False)
            if self.min_value is not None:
                cond = cond | (c < F.lit(self.min_value))
            if self.max_value is not None:
                cond = cond | (c > F.lit(self.max_value))
            return c.isNotNull() & cond
        if self.test == "in_set":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.test == "no_upper":
            return c.isNotNull() & c.rlike("[A-Z]")
        raise ValueError(f"{self.test} is not a row-level rule")


def not_null(*cols: str) -> list[Rule]:
    return [Rule(c, "not_null") for c in cols]


def unique(col: str) -> Rule:
    return Rule(col, "unique")


def between(col: str, min_value=None, max_value=None) -> Rule:
    return Rule(col, "range", min_value, max_value)


def in_set(col: str, values: Sequence) -> Rule:
    return Rule(col, "in_set", values=tuple(values))


def no_upper(col: str) -> Rule:
    return Rule(col, "no_upper")


def failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows (or, for ``unique``, the repeated values with their counts) that break a rule."""
    if rule.test == "unique":
        return (df.filter(F.col(rule.column).isNotNull()).groupBy(rule.column).count()
                .filter(F.col("count") > 1))
    return df.filter(rule.failing())


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, in the given order: ``rule`` and its ``failures`` count."""
    row_rules = [(i, r) for i, r in enumerate(rules) if r.test != "unique"]
    parts = []
    if row_rules:
        agg = df.agg(*[F.count_if(r.failing()).alias(f"r{i}") for i, r in row_rules])
        stack = ", ".join(f"{i}, '{r.name}', r{i}" for i, r in row_rules)
        parts.append(agg.selectExpr(f"stack({len(row_rules)}, {stack}) as (_pos, rule, failures)"))
    for i, r in enumerate(rules):
        if r.test == "unique":
            repeated = failing_rows(df, r).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(repeated.select(F.lit(i).alias("_pos"), F.lit(r.name).alias("rule"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("_pos", "rule", F.col("failures").cast("bigint").alias("failures"))
