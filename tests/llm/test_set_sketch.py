"""Near duplicates by shared word runs against brute force."""

import random
from itertools import combinations

import numpy as np

from retaillake.llm import set_sketch


def runs(text):
    w = (text or "").encode().lower().split()
    return set(zip(w, w[1:], strict=False)) or ({tuple(w)} if w else set())


def expected(rows):
    sets = [runs(r.text) for r in rows]
    least = [(r.doc_id is None, r.doc_id) for r in rows]
    links = [(i, j) for i, j in combinations(range(len(rows)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j], key=lambda x: (x[0], x[1] or 0))
                changed = True
    return sorted(((r.doc_id, len(s), root[1], r.doc_id == root[1]) for r, s, root in zip(rows, sets, least, strict=True)),
                  key=str)


def found(docs):
    return sorted((tuple(r) for r in set_sketch.near_duplicates(docs).collect()), key=str)


def test_odd_rows(clashing, no_docs):
    assert found(clashing) == expected(clashing.collect())
    assert set_sketch.near_duplicates(no_docs).count() == 0


def test_one_wide_group_with_members_below_the_bound(spark, monkeypatch):
    draw = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(f"x{i}" if draw.random() < draw.choice([0, .02, .1]) else w for w in base)) for i in range(150)]
    rows += [(200 + i, " ".join(draw.choices(base, k=40))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(docs.collect())
    assert found(docs) == want
    monkeypatch.setattr(set_sketch, "BLOCK_RUNS", 700)  # many small blocks
    assert found(docs.repartition(5)) == want


def test_equal_registers_and_likelihood_follow_the_similarity():
    draw = np.random.default_rng(2)
    for shared, missed in ((0.9, False), (0.8, False), (0.3, True)):
        pairs = []
        for _ in range(200):
            values = draw.integers(0, 1 << 63, 400).astype(np.uint64)
            own = round(400 * (1 - shared) / 2)
            pairs.append((np.sort(values[own:]), np.sort(values[:400 - own])))
        one, other = (set_sketch.registers([p[i] for p in pairs]) for i in (0, 1))
        assert abs((one == other).mean() - shared) < 0.02
        near = [set_sketch.may_be_similar(a, len(p[0]), b[None], np.array([len(p[1])]))[0]
                for a, b, p in zip(one, other, pairs, strict=True)]
        assert any(near) != missed and (missed or all(near))


def test_registers_of_a_union_are_the_greater_ones():
    a, b = (np.arange(i, i + 50, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in (0, 20))
    one, other, both = set_sketch.registers([a, b, np.union1d(a, b)])
    assert (np.maximum(one, other) == both).all()
