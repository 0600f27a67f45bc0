"""Exact and near duplicates, and repeated passages, against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from retaillake.llm import exact_dedup, repeated_passages, simhash
from retaillake.llm.components import components


def test_exact_groups(docs, no_docs):
    rows = docs.collect()
    members = defaultdict(list)
    for r in rows:
        members[r.text or ""].append(r.doc_id)
    want = Counter()
    for r in rows:
        ids = members[r.text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want[(r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256((r.text or "").encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_exact_dedup_keeps_one_whole_row_per_text(clashing, no_docs):
    kept = exact_dedup.drop_duplicates(clashing)
    assert kept.columns == clashing.columns
    got = kept.collect()
    assert len(got) == len({r.text or "" for r in clashing.collect()})
    assert set(got) <= set(clashing.collect())
    assert {r.doc_id for r in got} == {3, 4, 5, None, 7, 8}
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def test_fingerprint_counts_bits_of_all_runs():
    text = "One two\tthree FOUR two three four é"
    words = "one two three four two three four é".split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One TWO") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_golay_keys_meet_within_two_bits():
    draw = random.Random(3)
    ones = [draw.getrandbits(64) for _ in range(3000)]
    others = [x ^ sum(1 << b for b in draw.sample(range(64), i % 3)) for i, x in enumerate(ones)]
    keys = []
    for prints in (ones, others):
        found, rows = simhash.golay_keys(np.array(prints, np.uint64))
        keys.append(defaultdict(set))
        for key, row in zip(found.tolist(), rows.tolist(), strict=True):
            keys[-1][row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(ones)))


def test_similar_prints_and_components(spark):
    draw = random.Random(5)
    prints = [0, 1, 3, 7, (1 << 63) - 1] + [draw.getrandbits(63) for _ in range(50)]
    prints += [p ^ 1 << draw.randrange(63) for p in prints]
    prints = sorted(set(prints))
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    pairs = simhash.similar_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    assert {tuple(r) for r in pairs.collect()} == want
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in want:
            root[a] = root[b] = min(root[a], root[b])
    assert {r.node: r.root for r in components(pairs).collect()} == {p: r for p, r in root.items() if p != r}


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "x long, y long")
    assert {tuple(r) for r in components(path).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_near_dedup_keeps_one_of_each_group(clashing, no_docs):
    kept = simhash.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    # Texts without words share a fingerprint; rows alike in id and text stay together.
    assert Counter(r.doc_id for r in kept.collect()) == Counter({1: 1, 2: 1, 5: 1, 8: 1, None: 2})
    assert simhash.drop_near_duplicates(no_docs).count() == 0


PASSAGE = ("In the spring the river rises above its banks and floods the lower fields. "
           "Farmers move their sheep to the hills before the water comes. Nobody minds much. ")


def test_repeated_passage_stays_in_the_first_document(spark, docs, no_docs):
    own = ["This text stands alone and tells of nothing else than itself today.", "Another one has other words in it."]
    rows = [(1, own[0] + " " + PASSAGE), (2, PASSAGE + own[1]), (3, own[1]), (4, None), (5, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages.without_repeats(made).collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[0][1], 2: own[1], 3: own[1], 4: None, 5: ""}
    assert got[2].removed_sentences == 3
    assert repeated_passages.without_repeats(docs).count() == docs.count()
    assert repeated_passages.without_repeats(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_spans_depend_on_the_passage_alone(seed):
    draw = random.Random(seed)
    words = [chr(97 + i) * 3 for i in range(26)]
    parts = [" ".join(draw.choices(words, k=draw.randint(1, 30))) + ". " for _ in range(12)]
    around = ["Before it. "], ["After it."]
    inner = {h for _, _, h in repeated_passages.spans(parts)}
    outer = {h for _, _, h in repeated_passages.spans(around[0] + parts + around[1])}
    assert inner <= outer
    text = "".join(parts)
    assert repeated_passages.sentences(text) == parts


@pytest.mark.parametrize("seed", range(20))
def test_whole_sentences_of_a_passage_cut_at_both_ends_go(seed):
    draw = random.Random(seed)

    def words(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    whole = [words(draw.randint(1, 12)) + ". " for _ in range(draw.randint(1, 3))]
    rest = 50 - sum(len(p.split()) for p in whole)
    left = draw.randint(0, rest)
    passage = words(left) + " end. " + "".join(whole) + words(rest - left)
    first, second = (f"{words(5)}. {words(3)} {passage} {words(4)}. {words(6)}." for _ in range(2))
    known = {h for *_, h in repeated_passages.spans(repeated_passages.sentences(first))}
    assert repeated_passages.cut(first, set())[0] == first
    assert repeated_passages.cut(second, known)[0].split() == second.replace("".join(whole), "").split()
