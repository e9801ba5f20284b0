"""Source mixing and near-duplicate vectors against plain computations."""

import random

import numpy as np
import pytest

from stellate.llm.mixing import mix_sources
from stellate.llm.vectors import near_vectors


def plain_targets(sizes, total, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, target, free = {s: weights[i % 3] for i, s in enumerate(names)}, {}, set(names)
    while free:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        free -= set(over)
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(9)
    names = [None, "", "b", "a", "é", "Z"]
    rows = [(i, "w " * rng.choice((1, 5, 20, 20, 20, rng.randint(1, 300))), names[min(5, int(rng.expovariate(0.6)))], 1) for i in range(1500)]
    rows += [(2000, None, "b", 1), (2001, "", "only empty", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got, size = mix_sources(df.repartition(4)).collect(), {}
    source = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 1500 else "").split()) and 0 <= r.copies <= 2
        size[source[r.doc_id]] = size.get(source[r.doc_id], 0) + r.size
    targets = plain_targets(size, 1.5 * sum(size.values()))
    for name, total in size.items():
        own = [r for r in got if source[r.doc_id] == name]
        assert all(r.source_size == total and r.target == pytest.approx(targets[name]) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - targets[name]) <= 20
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(df).collect())
    assert mix_sources(df.limit(0)).collect() == []


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 24))
    x = np.concatenate([b + rng.normal(size=(n, 24)) * 0.12 for b, n in zip(base, [1500, *[6] * 59], strict=True)])
    rows = [(3 * i + 1, v.tolist()) for i, v in enumerate(x)]
    odd = [(0, None), (2, [0.0] * 24), (5, [float("nan")] * 24), (8, [None, 1.0]), (11, [float("inf"), 1.0]), (14, [])]
    df = spark.createDataFrame([(i, v, 5) for i, v in rows + odd + rows[:3]], "vec_id long, embedding array<double>, links int")
    got = {r.vec_id: r for r in near_vectors(df.repartition(4)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)
    found = np.array([got[i].n_links for i, _ in rows])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert near_vectors(df.limit(0)).collect() == []
