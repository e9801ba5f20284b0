"""Quality rules against plain counts and a plain robust estimate, on small, made-up documents."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from stellate.llm.outliers import FEATURES, USUAL, chi2_limit, chi2_share, quality_verdicts, robust_estimates, text_statistics

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\n", "a", "a a", "a a a", "a a a a", "a b c a b c a", "é😀 ß\x85x y", "a\nb\na\r\na\n\n\na", "#*$%&|<>!",
             "ab c d a bc d ab c d"]
    texts += ["".join(rng.choice(("a", "b", "c", " ", " ", "\n", "#")) for _ in range(rng.randint(0, 120))) for _ in range(200)]
    texts.append(" ".join(str(i % 700) for i in range(1500)))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", text_statistics(F.col("text")).alias("s"))
    assert {r.id: tuple(r.s)[:5] for r in rows.collect()} == {i: counts(t) for i, t in enumerate(texts)}


def test_chi_squared_values():
    assert abs(chi2_share(9.487729, 4) - 0.95) < 1e-6
    assert abs(chi2_share(11.070498, 5) - 0.95) < 1e-6
    assert abs(chi2_limit(0.5, 4) - 3.356694) < 1e-5


def plain_estimate(x):
    """Concentration steps on exact halves, with the usual deviations added, then one step over all that fit."""
    mean, cov = np.median(x, axis=0), np.diag(np.square(USUAL))
    far = lambda: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    for _ in range(50):
        half = x[np.argsort(far())[: (len(x) + 1) // 2]]
        widened = 0.5 / chi2_share(chi2_limit(0.5, 4), 6)
        mean, cov = half.mean(axis=0), widened * np.cov(half.T, bias=True) + np.diag(np.square(USUAL))
    fits = x[far() <= chi2_limit(0.975, 4)]
    return fits.mean(axis=0), 0.975 / chi2_share(chi2_limit(0.975, 4), 6) * np.cov(fits.T, bias=True) + np.diag(np.square(USUAL))


def test_estimate_withstands_junk_and_equals_a_plain_one(spark):
    rng = np.random.default_rng(7)
    mix = rng.normal(size=(4, 4)) * 0.2
    clean, junk = rng.normal(size=(1400, 4)) @ mix + 1, rng.normal(size=(600, 4)) * 0.1 + 4
    x = np.concatenate([clean, junk])
    rows = spark.createDataFrame([("en", "a", *map(float, v)) for v in x] + [("en", "b", 1.0, 0.0, 0.0, 0.0)],
                                 "lang string, pool string, " + ", ".join(f"{f} double" for f in FEATURES))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {r.pool: r for r in robust_estimates(rows).collect()}
    mean, cov = plain_estimate(x)
    assert np.abs(np.array(got["a"].mean) - mean).max() < 0.02
    turn = np.zeros((4, 4))
    for (i, j), v in zip([(i, j) for i in range(4) for j in range(i, 4)], got["a"].turn, strict=True):
        turn[j, i] = v
    assert np.abs(np.linalg.inv(turn.T @ turn) / np.sqrt(np.outer(np.diag(cov), np.diag(cov))) - cov / np.sqrt(np.outer(np.diag(cov), np.diag(cov)))).max() < 0.05
    assert got["b"].mean == [1.0, 0.0, 0.0, 0.0]


def test_verdicts_reject_junk_and_keep_clean_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    rows, junk = [], set()
    for i in range(600):
        words = [word() for _ in range(rng.randint(60, 300))]
        if i % 5 == 0:
            junk.add(i)
            words = [w + "##" for w in words] if i % 2 else [w * 4 for w in words]
        rows.append((i, " ".join(words), ("en", "de", None)[i % 3], "s" if i % 7 else None))
    rows += [(1000, None, None, None), (1001, "", "en", "s"), (1002, "a b c " * 50, "en", "s"), (None, rows[1][1], "xx", "only"), rows[2]]
    docs = spark.createDataFrame([(*r, 5, True) for r in rows], "doc_id int, text string, lang string, source string, n int, kept boolean")
    got = quality_verdicts(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == junk | {1000, 1001, 1002}
    assert {r.doc_id for r in got if r.base_failed} == {1000, 1001, 1002}


def test_verdicts_of_an_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id int, text string, lang string, source string")).collect() == []
