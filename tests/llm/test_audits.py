"""Filter interactions and source divergence against plain computations on small, made-up documents."""

import itertools
import random
import re

from stellate.llm.divergence import source_divergence
from stellate.llm.filters import TEXT_FILTERS, interactions, text_cells

WORD = r"[^\x20\x09-\x0D]+"


def failures(rows):
    """The filters that each row fails, by their definitions."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        copies = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        out.append({f for f, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), copies), strict=True) if bad})
    return out


def expected_steps(rows, labels):
    fails, out, shapley = failures(rows), {}, {}
    for part in {s or "" for _, _, s in rows}:
        held = [(i, f) for (i, _, s), f in zip(rows, fails, strict=True) if (s or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                lost, before = [x for x in left if f in x[1]], left
                left = [x for x in left if f not in x[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(lost)
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(f in x[1] for x in held) - len(lost), sum(x[1] == {f} for x in held),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in lost), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in lost)]
                assert len(before) == len(left) + len(lost)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def made_up_documents(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t", "ONE", "é " * 60, "a|b", " ".join(f"w{i}" for i in range(50)), "x" * 200_000]
    for _ in range(40):
        words = [rng.choice(("Ab", "cd", "EF", "g#", "é", "h")) + str(rng.randint(0, rng.choice((3, 400)))) for _ in range(rng.randint(30, 90))]
        texts.append(" ".join(words).lower() if rng.random() < 0.5 else " ".join(words))
    texts += rng.choices(texts, k=25)
    rows = [(i * 7 % 101, t, rng.choice(("s1", "s2", "", None))) for i, t in enumerate(texts)]
    return rows + [rows[9], (None, texts[9], "s1"), (None, None, None)]


def test_filter_steps_equal_applying_the_filters_one_by_one(spark):
    rows = made_up_documents(3)
    labels = {i: (i % 2, int(i % 3 == 0)) for i, _, _ in rows if i is not None and i % 5}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, mask int, part string")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = interactions(text_cells(docs.repartition(4), marks), TEXT_FILTERS).collect()
    want = expected_steps(rows, labels)
    assert len(got) == len(want) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_filter_steps_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions(text_cells(docs, labels), TEXT_FILTERS).collect() == []


def expected_divergence(rows, least, top):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for lang in {r[1] or "" for r in rows}:
        docs = [(r[2] or "", terms(r[0])) for r in rows if (r[1] or "") == lang]
        kept = sorted({t for _, x in docs for t in x if sum(t in y for _, y in docs) >= least}, key=lambda t: t.encode())
        sources = {s for s, _ in docs}
        n = {(s, t): sum(x.count(t) for o, x in docs if s in (o, None)) for s in (*sources, None) for t in kept}
        size = {s: sum(n[s, t] for t in kept) for s in (*sources, None)}
        p = {(s, t): 1 + 1_000_000_000 * (n[s, t] + 5) // (size[s] + 5 * len(kept)) for s, t in n}
        for s in sources:
            pairs = sorted(((-sum(abs(p[s, t] - p[o, t]) for t in kept), o.encode()) for o in sources - {s}))
            ahead = sorted((p[None, t] - p[s, t], t.encode()) for t in kept if n[s, t] and p[s, t] > p[None, t])[:top]
            for part, found in (("pair", pairs), ("term", ahead)):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_sums_over_all_terms(spark):
    rng = random.Random(5)
    words = ["the", "The", "a1b", "ÉA", "éa", "日本", "x-y", "ß", *(f"{a}{b}" for a in "abcdefg" for b in "klmnop")]
    rows = [(None, None, None), ("", "en", "empty"), ("1 2 3", "xx", "s1"), ("q", "xx", "s2"), ("b " * 50_000, "en", "s1")]
    for i in range(150):
        lang, source = rng.choice(("en", "en", "de")), f"s{min(rng.randint(0, 6), rng.randint(0, 6))}"
        rows.append((" ".join(rng.choices(words[i % 3 * 6 :], k=rng.randint(0, 60))), lang, source))
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    for least, top in ((4, 5), (30, 50), (1000, 50)):
        got = source_divergence(docs.repartition(5), least, top)
        assert sorted(tuple(r) for r in got.collect()) == expected_divergence(rows, least, top)


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
