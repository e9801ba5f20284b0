"""The corpus pipeline's stages on small, made-up documents: nulls, repeats, empty tables and clashing names."""

import re

import pytest

import corpus_pipeline as pipeline

from tests.helpers import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, component_id string"
LONG = " ".join(f"word{i}" for i in range(40))


def docs_of(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 5, "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_every_stage_takes_an_empty_table(spark, root):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs_of(spark, []), root).count() == 0, name


def test_one_of_each_group_stays_and_rows_without_an_id_too(spark, root):
    rows = [(3, LONG, "a"), (1, LONG + " more", "a"), (2, "other text", "a"), (2, "quite another", "a"), (2, "other text", "a"),
            (None, LONG, None), (4, None, "a"), (5, "", "a")]
    kept = pipeline.drop_near_duplicates(spark, docs_of(spark, rows), root)
    assert kept.columns == docs_of(spark, []).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, LONG), (1, LONG + " more"), (2, "other text"), (2, "quite another"), (4, ""), (5, "")]


def test_secrets_are_masked_and_rows_stay(spark, root):
    # an invented credential
    rows = [(1, "password = abcdefgh12345 end", "a"), (None, None, "a"), (2, "nothing here", None), (2, "nothing here", None)]
    out = pipeline.mask_secrets(spark, docs_of(spark, rows), root).collect()
    texts = {r.doc_id: r.text for r in out}
    assert len(out) == 4 and "abcdefgh12345" not in texts[1] and texts[2] == "nothing here"


def test_the_mix_takes_rows_without_or_with_shared_ids(spark, root):
    rows = [(None, f"{LONG} {i}", "a") for i in range(30)] + [(7, f"{LONG} {i} x", "b") for i in range(30)] + [(8, LONG, "b")] * 4
    rows += [(9, None, "b"), (10, "", None)]
    docs = docs_of(spark, rows)
    out = pipeline.mix(spark, docs, root)
    size = lambda found, source: sum(len(re.findall(r"\S+", r.text or "")) for r in found if r.source == source)
    got, all_ = out.collect(), docs.collect()
    assert out.columns == docs.columns and {r.copies for r in got} == {5}
    total = sum(size(all_, s) for s in "ab")
    # sources weigh 3 and 1 and share 150% of all words; neither goes beyond twice its own
    wanted = {"a": min(2 * size(all_, "a"), 1.5 * total * 3 / 4), "b": None}
    wanted["b"] = min(2 * size(all_, "b"), 1.5 * total - wanted["a"])
    assert all(abs(size(got, s) - wanted[s]) <= 45 for s in "ab")
    assert max(sum(r.text == t.text for r in got) for t in all_ if t.text and t.doc_id != 8) <= 2


def test_the_whole_pipeline_encodes_what_the_stages_keep(spark, root):
    out = pipeline.run(spark, root)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.count() > 0 and out.filter("n_tokens <> size(ids)").count() == 0
