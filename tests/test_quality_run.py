"""Column rules on hand-made rows, and the stored quality run with its exit status."""

from stellate import quality
from stellate.operators.quality import between, evaluate, in_set, no_upper, not_null, unique
from stellate.plans import jobs
from tests.helpers import data_dir


def test_each_rule_counts_its_failures(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "B", -1), (2, None, 11), (None, "c", None)], "k int, name string, n int")
    rules = [*not_null("k", "name"), unique("k"), between("n", 0, 10), in_set("name", ("a", "c")), no_upper("name")]
    got = [r.failures for r in evaluate(rows, rules).orderBy("_pos").collect()]
    assert got[:2] == [1, 1] and got[3:] == [2, 1, 1] and got[2] > 0
    good = spark.createDataFrame([(1, "a", 0), (2, "c", 10)], "k int, name string, n int")
    assert {r.failures for r in evaluate(good, rules).collect()} == {0}


def test_run_stores_models_once_and_reports_failure(spark, scratch_dir):
    root = data_dir("sf0.001")
    report, passed = jobs.run_quality_report(spark, root, f"{scratch_dir}/quality")
    assert report.count() == 54 and passed == (report.filter("failures > 0").count() == 0)
    assert quality.main([root, f"{scratch_dir}/quality-command"]) == (0 if passed else 1)
