"""Column profiles: exact counts for every type, compared without turning numbers and times into text."""

import datetime as dt
import re
from decimal import Decimal

from stellate.plans.audit import profile_table

SCHEMA = ("Id long, small int, flag boolean, day date, at timestamp_ntz, price decimal(18,2), share double, name string")


def _profile(df):
    return {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in profile_table(df, "made_up").collect()}


def test_values_count_once_each_and_nulls_apart(spark):
    first, second = dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31, 2, 30, 0, 1)
    rows = [(1, 1, True, dt.date(2024, 1, 1), first, Decimal("1.50"), 0.0, "a"),
            (1, 2, False, dt.date(2024, 1, 2), second, Decimal("1.50"), -0.0, "a "),
            (2, None, None, None, None, None, None, None),
            (None, 2, True, dt.date(2024, 1, 2), first, Decimal("2.00"), float("nan"), ""),
            (None, 2, True, dt.date(2024, 1, 2), first, Decimal("2.00"), float("nan"), "A")]
    assert _profile(spark.createDataFrame(rows, SCHEMA)) == {
        "id": (5, 2, 2), "small": (5, 1, 2), "flag": (5, 1, 2), "day": (5, 1, 2), "at": (5, 1, 2), "price": (5, 1, 2),
        "share": (5, 1, 3), "name": (5, 1, 4)}


def test_a_table_without_rows_has_no_profile(spark):
    assert _profile(spark.createDataFrame([], SCHEMA)) == {}


def test_numbers_and_times_keep_their_types(spark):
    plan = profile_table(spark.createDataFrame([], SCHEMA), "made_up")._jdf.queryExecution().analyzed().toString()
    assert re.search(r"cast\(price#\d+ as string\)", plan) and not re.search(r"cast\((Id|small|day|at)#\d+ as string\)", plan)
