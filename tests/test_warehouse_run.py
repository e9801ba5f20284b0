"""One run builds everything from stored histories, a second one changes nothing, and a stopped one goes on."""

import pytest

from stellate.plans import audit, erp, jobs, retail, warehouse
from stellate.sources.manifest import Manifest, files_state
from stellate.warehouse import main

from .helpers import data_dir, spark_rows

ROOT = "sf0.001"


def _rows(df):
    return sorted(map(str, spark_rows(df)))


@pytest.fixture(scope="module")
def finished(spark, scratch_dir):
    store = f"{scratch_dir}/warehouse-finished"
    return store, warehouse.run_warehouse(spark, data_dir(ROOT), store).collect()


def test_relations_hold_the_rows_of_their_queries(spark, finished):
    store, rows = finished
    assert len(rows) == 31 and [sum(r.layer == x for r in rows) for x in ("bronze", "silver", "gold")] == [12, 8, 11]
    manifest, root = Manifest(spark, store), data_dir(ROOT)
    for module in (retail, erp):
        for r in rows:
            query = getattr(module, r.relation, None)
            if r.layer != "bronze" and query:
                assert r.row_count == query(spark, root).count(), r.relation
    for name, query in (("retail_fact_sales", retail.retail_fact_sales), ("erp_dim_customers", erp.erp_dim_customers),
                        ("erp_product_history", erp.erp_product_history)):
        stored = spark.read.parquet(manifest.state(name))
        assert _rows(stored) == _rows(query(spark, root).select(stored.columns))
    assert spark.table("weblogs").count() == next(r.row_count for r in rows if r.relation == "weblogs")


def test_failed_rules_are_those_of_the_quality_report(spark, finished):
    from stellate.plans.checks import quality_report
    report = quality_report(spark, data_dir(ROOT)).collect()
    want = {f"retail_{m}": sum(r.model == m and not r.passed for r in report) for m in {r.model for r in report}}
    assert {r.relation: r.failed_rules for r in finished[1] if r.failed_rules is not None} == want


def test_a_second_run_builds_nothing(spark, finished, monkeypatch):
    store, rows = finished
    monkeypatch.setattr(Manifest, "record", lambda *args: pytest.fail("nothing is new"))
    assert sorted(warehouse.run_warehouse(spark, data_dir(ROOT), store).collect()) == sorted(rows)


def test_a_stopped_run_goes_on_without_lost_or_repeated_rows(spark, finished, scratch_dir, monkeypatch):
    store, record, done = f"{scratch_dir}/warehouse-stopped", Manifest.record, []
    for limit in (3, 9):
        with monkeypatch.context() as patch:
            def stop(self, relation, *rest, limit=limit):
                if len(done) >= limit:
                    raise RuntimeError("stopped for the test")
                record(self, relation, *rest)
                done.append(relation)
            patch.setattr(Manifest, "record", stop)
            with pytest.raises(RuntimeError, match="stopped for the test"):
                warehouse.run_warehouse(spark, data_dir(ROOT), store)
    assert sorted(warehouse.run_warehouse(spark, data_dir(ROOT), store).collect()) == sorted(finished[1])
    assert len(done) == len(set(done))


def test_extracts_are_looked_up_once_however_many_are_folded(spark, scratch_dir, monkeypatch):
    looked, times = [], jobs.extract_times
    monkeypatch.setattr(jobs, "extract_times", lambda rows: looked.append(found := times(rows)) or found)
    manifest = Manifest(spark, f"{scratch_dir}/warehouse-lookups")
    history = warehouse._fold_history(spark, data_dir(ROOT), "customers_data", manifest)
    assert len(looked) == 1 and len(looked[0]) > 1
    assert _rows(history) == _rows(retail.retail_customer_history(spark, data_dir(ROOT)).select(history.columns))


def test_one_pass_over_the_files_gives_their_state_and_row_count(spark, scratch_dir):
    path = f"{scratch_dir}/counted-files"
    spark.range(0).write.parquet(path)
    assert files_state(spark.read.parquet(path))[1] == 0
    spark.range(7).union(spark.range(7)).repartition(3).write.mode("append").parquet(path)
    before = files_state(spark.read.parquet(path))
    assert before[1] == 14 and files_state(spark.read.parquet(path)) == before
    spark.range(1).write.mode("append").parquet(path)
    after = files_state(spark.read.parquet(path))
    assert after[1] == 15 and after[0] != before[0]


def test_every_fold_writes_its_change_summary(spark, finished):
    written = None
    for source, (name, *_) in jobs.SNAPSHOTS.items():
        part = jobs.folded_beside(spark, f"{finished[0]}/histories", name, "changes")
        written = part if written is None else written.union(part)
    assert _rows(written) == _rows(audit.snapshot_change_summary(spark, data_dir(ROOT)))


def test_the_command_fails_when_a_rule_does(spark, finished, monkeypatch):
    monkeypatch.setattr("stellate.warehouse.build_session", lambda **_: spark)
    broken = any(r.failed_rules for r in finished[1])
    assert main([data_dir(ROOT), finished[0]]) == int(broken)
