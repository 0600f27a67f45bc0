"""Laws of the text rules, checked on generated strings (made up for the tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retaillake.functions.text import canonical, title_case
from retaillake.schemas import PAYMENT_METHODS

WORDS = st.text(alphabet="abcXYZ '-\t\n  राहुल", min_size=0, max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=20))
def test_title_case_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v, v.upper(), v.lower()) for v in values], "v string, u string, l string")
    out = df.select(title_case("v").alias("a"), title_case(title_case("v")).alias("b"),
                    title_case("u").alias("c"), title_case("l").alias("d")).collect()
    for r in out:
        assert r["a"] == r["b"] == r["c"] == r["d"]


NOISE = st.text(alphabet=" ._-\t/", max_size=3)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(PAYMENT_METHODS), NOISE, NOISE, st.booleans()), min_size=1, max_size=20))
def test_vocabulary_ignores_case_spacing_and_punctuation(spark, cases):
    rows = []
    for member, pre, post, upper in cases:
        spelled = pre + "".join(ch + ("." if i % 2 else "") for i, ch in enumerate(member)) + post
        rows.append((member, spelled.upper() if upper else spelled.lower()))
    df = spark.createDataFrame(rows, "member string, raw string")
    for r in df.select("member", canonical(F.col("raw"), PAYMENT_METHODS).alias("c")).collect():
        assert r["c"] == r["member"]
