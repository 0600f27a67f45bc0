"""The dataset's hash tree against a plain one built level by level."""

import hashlib
import zlib
from collections import defaultdict

from retaillake.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root, and for each digest the siblings before and after its path, from below."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, k in enumerate(at):
            run = k // 16 * 16
            paths[i].append(("".join(digests[run:k]), "".join(digests[k + 1:run + 16])))
            at[i] = k // 16
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], paths


def lower(text):
    return text and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    def leaf(r, text):
        values = (r.doc_id, r.source, r.lang, r.n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = defaultdict(list)
    for r in rows:
        seen = lower(r.text) if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.doc_id is not None else r.text
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), leaf(r, seen), r.doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(sources[s])]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    found = []
    for name, top in zip(names, tops, strict=True):
        for (*_, digest, seen, doc_id), path in zip(sorted(sources[name]), trees[name][1], strict=True):
            node = seen
            for before, after in path + top:
                node = sha(before + node + after)
            proof = sha("".join(a + b for a, b in path + top))
            found.append((doc_id, digest, trees[name][0], root, proof, node, node == root))
    return found


def check(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    got = merkle.dataset_manifest(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(docs.collect()), key=str)
    return got


def test_odd_rows(spark, clashing, scratch):
    got = check(spark, clashing.selectExpr("*", "length(text) n_chars", "1 tree", "2 position", "3 path"), scratch)
    assert len(got) == 10


def test_source_of_several_blocks_and_many_sources(spark, scratch):
    rows = [(i, f"Text {i}", "en", "big" if i < 4500 else f"s{i % 40}", 6) for i in range(4700)]
    got = check(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int"),
                scratch)
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark, no_docs, scratch):
    one = spark.createDataFrame([(5, "x", "en", "a", 1)], "doc_id long, text string, lang string, source string, n_chars int")
    only, = check(spark, one, scratch)
    assert only.leaf == only.subroot == only.root and only.verified
    no_docs.selectExpr("*", "1 n_chars").write.parquet(f"{scratch}/none/documents.parquet")
    assert merkle.dataset_manifest(spark, f"{scratch}/none").count() == 0
