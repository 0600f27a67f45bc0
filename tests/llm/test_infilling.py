"""Cuts, forms and restored texts of fill-in-the-middle documents."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from retaillake.llm import infilling


@pytest.mark.parametrize("seed", range(5))
def test_places_equal_joined_units(seed):
    draw = random.Random(seed)
    text = "".join(draw.choice("aé漢 \n\t") for _ in range(draw.choice([0, 1, 17, 300, 5000])))
    parts = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    units = infilling.UnitList(text)
    assert units.size == len(parts)
    for rank in {0, len(parts), *(draw.randint(0, len(parts)) for _ in range(50))}:
        assert units.place(rank) == len("".join(parts[:rank]))


def test_forms_follow_the_draws():
    text = " one two  three\nfour "
    seen = set()
    for doc_id in range(200):
        made, n, form, before, middle = infilling.rearrange(text, doc_id)
        digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
        one, other, change, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        assert n == 5 and form == ("plain" if change % 100 >= 50 else "spm" if order % 100 < 80 else "psm")
        seen.add(form)
        if form == "plain":
            assert (made, before, middle) == (text, None, None)
            continue
        units = [" one", " two", "  three", "\nfour", " "]
        a, b = sorted((one % 6, other % 6))
        p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        assert (before, middle) == (len(p), len(m))
        assert made == (f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}")
    assert seen == {"plain", "psm", "spm"}


def test_all_texts_come_back(spark, clashing, no_docs):
    made = infilling.with_gaps(clashing.withColumn("form", F.lit("mine")), rate=100)
    assert made.columns == [*clashing.columns, "form", "units", "_form", "prefix_chars", "middle_chars"]
    back = made.withColumn("text", infilling.restored(F.col("text"), F.col("_form"))).select(*clashing.columns)
    assert sorted(back.collect(), key=str) == sorted(clashing.collect(), key=str)
    marked = spark.createDataFrame([(1, "one <M> two"), (2, "a<"), (3, "<P")], "doc_id long, text string")
    got = infilling.with_gaps(marked, rate=100)
    assert {r.doc_id: r.form == "plain" for r in got.collect()} == {1: True, 2: False, 3: False}
    texts = got.select(infilling.restored(F.col("text"), F.col("form")).alias("text")).collect()
    assert {r.text for r in texts} == {"one <M> two", "a<", "<P"}
    assert infilling.with_gaps(no_docs).count() == 0


def test_digests_of_the_stored_table(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = infilling.infilling_texts(spark, scratch).collect()
    want = sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())
    assert sorted(r.restored_sha256 for r in got) == want
    assert all(r.output_sha256 == r.restored_sha256 for r in got if r.form == "plain")
