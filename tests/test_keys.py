"""Gap-free keys equal a global row number, however the rows are dealt."""

import random

import pytest
from pyspark.sql import functions as F

from stellate.operators.keys import gap_free_key


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_keys_equal_a_global_row_number(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rng = random.Random(1)
        rows = [(rng.choice((None, 7, 7, 7, rng.randint(0, 50))), f"{i:04d}" if i % 9 else None, i) for i in range(900)]
        rows = [r for r in rows if r[1] is not None] + [(None, None, -1)]
        df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
        got = {r.c: r.k for r in gap_free_key(df, ["a", "b"], "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or ""))
    assert got == {r[2]: i for i, r in enumerate(order, 1)}


def test_the_input_is_computed_once_after_a_shuffle(spark):
    """Sampling the ranges reads the shuffled rows again, but nothing before them."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    df = spark.range(0, 500, 1, 4).mapInPandas(counted, "id long").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    keyed = gap_free_key(df, ["id"], "k")
    assert keyed.filter("k = id + 1").count() == 500 == keyed.count()
    assert seen.value == 500


def test_keys_of_an_empty_table(spark):
    assert gap_free_key(spark.createDataFrame([], "a int"), ["a"], "k").collect() == []
