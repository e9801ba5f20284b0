"""The stored, extract-by-extract fold equals the one-pass fold; hand-worked history cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellate.operators.history import apply_by_check, apply_by_timestamp, fold_by_check, fold_by_timestamp
from stellate.plans import audit, jobs
from stellate.sources.raw import read_source
from tests.helpers import data_dir, spark_rows


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _same(a, b, cols):
    assert _sorted(spark_rows(a.select(*cols))) == _sorted(spark_rows(b.select(*cols)))


def test_snapshot_runs_equal_one_pass_histories(spark, scratch_dir):
    root = data_dir("sf0.01")
    store = f"{scratch_dir}/snapshots"
    for _ in range(3):
        jobs.warehouse_snapshot_run(spark, root, store).collect()
    assert jobs.warehouse_snapshot_run(spark, root, store).count() == 0   # nothing left to fold
    one_pass = audit.all_histories(spark, root)
    for name, key in audit.HISTORY_KEYS.items():
        log = spark.read.parquet(f"{store}/{name}/_log").orderBy(F.desc("written_at")).first()
        stored = spark.read.parquet(log["path"])
        _same(stored, one_pass[name], one_pass[name].columns)


def test_check_rule_hand_case(spark):
    """Only price is tracked; stock changes alone open nothing; missing keys stay open."""
    d = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    runs = [[(1, 10, 5), (2, None, 5), (3, 30, 5)], [(1, 10, 9), (2, 20, 5), (4, 40, 5)],
            [(1, 12, 7), (2, 20, 5), (4, 40, 5)]]
    schema = "id long, price int, stock int"
    history = None
    for t, rows in zip(d, runs):
        history = apply_by_check(history, spark.createDataFrame(rows, schema), "id", ["price"],
                                 ["id", "price", "stock"], t)
    again = apply_by_check(history, spark.createDataFrame(runs[-1], schema), "id", ["price"],
                           ["id", "price", "stock"], d[-1])
    assert history.count() == 6 and history.filter("valid_to is null").count() == 4
    assert _sorted(spark_rows(again.drop("scd_id"))) == _sorted(spark_rows(history.drop("scd_id")))
    all_rows = spark.createDataFrame([(*r, t) for t, rows in zip(d, runs) for r in rows],
                                     schema + ", extracted_at timestamp_ntz")
    closed = fold_by_check(all_rows, "id", ["price"], ["id", "price", "stock"])
    assert _sorted(spark_rows(closed)) == _sorted(spark_rows(history.select(*closed.columns)))
    one = {r.valid_from.month: r.stock for r in history.filter("id = 1").collect()}
    assert one == {1: 5, 3: 7}


def test_timestamp_rule_hand_case(spark):
    """Only a later change time opens a version."""
    history = None
    for v, day in (("a", 5), ("b", 5), ("c", 2), ("a", 9)):
        rows = spark.createDataFrame([(1, v, dt.datetime(2024, 1, day))], "id long, v string, ModifiedDate timestamp_ntz")
        history = apply_by_timestamp(history, rows, "id", ["id", "v", "ModifiedDate"])
    got = sorted((r.v, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in history.collect())
    assert got == [("a", 5, 9), ("a", 9, None)]


def test_timestamp_rule_takes_the_latest_of_an_extract(spark):
    """Of different rows for a key the latest is folded; ties go to the smallest, nulls last."""
    schema = "id long, v string, w string, ModifiedDate timestamp_ntz, extracted_at timestamp_ntz"
    d = lambda day: dt.datetime(2024, 1, day)
    rows = spark.createDataFrame([(1, "a", "x", d(1), d(9)), (1, "z", "x", d(2), d(9)), (2, "b", None, d(3), d(9)),
                                  (2, "b", "y", d(3), d(9)), (2, None, "a", d(3), d(9)), (None, "n", "n", d(3), d(9))], schema)
    columns = ["id", "v", "w", "ModifiedDate"]
    for history in (fold_by_timestamp(rows, "id", columns), apply_by_timestamp(None, rows, "id", columns)):
        assert sorted((r.id, r.v, r.w) for r in history.collect()) == [(1, "z", "x"), (2, "b", "y")]


def test_snapshot_run_keeps_rows_without_a_key_and_reports_conflicts(spark, scratch_dir):
    root, store = data_dir("odd"), f"{scratch_dir}/odd-snapshots"
    while jobs.fold_next_extract(spark, root, "address", store):
        pass
    address = read_source(spark, root, "address")
    kept = jobs.folded_beside(spark, store, "erp_address_history", "quarantine")
    assert _sorted(spark_rows(kept)) == _sorted(spark_rows(address.filter("AddressID is null")))
    reported = jobs.folded_beside(spark, store, "erp_address_history", "conflicts")
    several = (address.filter("AddressID is not null").distinct().groupBy("AddressID", "extracted_at").count().filter("count > 1"))
    assert _sorted(spark_rows(reported)) == _sorted(spark_rows(several)) and reported.count() > 0


def test_conflicting_rows_fail(spark):
    rows = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1)), (1, 2, dt.datetime(2024, 1, 1))],
                                 "id long, price int, extracted_at timestamp_ntz")
    with pytest.raises(Exception, match="two different rows"):
        fold_by_check(rows, "id", ["price"], ["id", "price"]).collect()
