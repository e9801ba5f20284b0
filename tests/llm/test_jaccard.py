"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from stellate.llm.jaccard import _boundary, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    links = [(i, j) for x, (i, a) in enumerate(sets) for j, b in sets[:x]
             if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    label, changed = {i: i for i, _ in rows}, True
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != label[j]
            label[i] = label[j] = low
    return {i: (len(s), label[i]) for i, s in sets}


def edited(rng, words, share):
    return [rng.choice("pqrstu") + str(rng.random())[2:5] if rng.random() < share else w for w in words]


def made_up_rows(seed):
    """Invented texts: templates with edited copies of every size, a passage that many share, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A  b\tc\nd", "İ ß K k", "x" * 300_000]
    for size in (5, 6, 7, 8, 9, 12, 16, 20, 25, 30, 40, 80, 200):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for share in (0, 0, 0.01, 0.02, 0.04, 0.08):
                texts.append(" ".join(edited(rng, base, share)))
            texts.append(" ".join(base[: -max(1, size // 6)]))
    for _ in range(40):
        texts.append(" ".join([word() for _ in range(rng.randint(3, 60))] + passage))
    big = [word() for _ in range(150)]
    texts += [" ".join(edited(rng, big, 0.02)) for _ in range(60)]
    rng.shuffle(texts)
    return [(1000 - 3 * i, t) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n int, sig string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df.repartition(5)).collect()}
        assert got == groups(rows)


def test_large_families_of_edited_copies_equal_all_pairs(spark, monkeypatch):
    """Copies of invented templates, many of them edited too much to link with the first one, and some edited again."""
    from stellate.llm import jaccard
    monkeypatch.setattr(jaccard, "FAMILY", 30)
    for seed in (3, 4):
        rng, texts = random.Random(seed), []
        for size in (70, 150):
            base = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(size)]
            again = edited(rng, base, 0.05)
            texts += [" ".join(edited(rng, base, rng.choice((0.01, 0.03, 0.05, 0.06)))) for _ in range(150)]
            texts += [" ".join(edited(rng, again, rng.choice((0.01, 0.03)))) for _ in range(40)]
            texts += [" ".join(edited(rng, base[rng.randint(0, size // 4) :], 0.02)) for _ in range(40)]
        rng.shuffle(texts)
        rows = [(7 + 2 * i, t) for i, t in enumerate(texts)]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        want = groups(rows)
        assert got == want and len({g for _, g in want.values()}) > 10


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()
                 if r.n_shingles)
    assert got == [(0, 2, 4), (4, 2, 4), (4, 2, 4)]


def test_boundary_takes_small_sets_as_pairs():
    assert _boundary([(4, 10), (8, 10), (500, 10)], 75) == 8
    assert _boundary([(500, 10)], 75) == 0
