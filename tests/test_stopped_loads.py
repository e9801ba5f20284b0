"""A load that stops between its rows and its log entry is repeated in full, and faults are not taken for emptiness."""

import os

import pytest
from pyspark.sql import functions as F

from stellate.plans import jobs
from stellate.sources.raw import read_source
from stellate.sources.sinks import read_if_stored

from .helpers import data_dir


def test_a_stopped_load_leaves_no_rows_and_is_resumed(spark, scratch_dir, monkeypatch):
    posts = read_source(spark, data_dir("sf0.001"), "social_media")
    early = posts.filter(F.col("loaded_at") < F.lit("2022-01-01").cast("timestamp_ntz"))
    whole, stopped = f"{scratch_dir}/whole", f"{scratch_dir}/stopped"
    for part in (early, posts):
        jobs.load_social_posts(spark, part, whole)
        with monkeypatch.context() as patch:
            def stop(*args):
                raise KeyboardInterrupt
            patch.setattr(jobs, "append_log", stop)
            with pytest.raises(KeyboardInterrupt):
                jobs.load_social_posts(spark, posts, stopped)
        jobs.load_social_posts(spark, part, stopped)
    a, b = (jobs.stored_social_posts(spark, x) for x in (whole, stopped))
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
    assert jobs.load_social_posts(spark, posts, stopped) == 0


def test_an_unreadable_store_raises(spark, scratch_dir):
    assert read_if_stored(spark, f"{scratch_dir}/nothing-here") is None
    os.makedirs(f"{scratch_dir}/broken")
    with open(f"{scratch_dir}/broken/part-0.parquet", "w") as file:
        file.write("deliberately corrupted for the test")
    with pytest.raises(Exception):
        read_if_stored(spark, f"{scratch_dir}/broken").count()
