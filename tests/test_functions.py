"""Column functions on small values; names, e-mails and file names here are made up for the tests."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from retaillake.functions import draws
from retaillake.functions.batch import batch_date
from retaillake.functions.money import is_positive, to_money, with_selling_price
from retaillake.functions.text import canonical, email_is_valid, is_member, normalize_email, title_case
from retaillake.schemas import BRANDS, PAYMENT_METHODS


def _one(spark, value, expr_fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr_fn(F.col("v")).alias("r")).first()["r"]


def test_title_case(spark):
    assert _one(spark, " aSHA \t rao ", title_case) == "Asha Rao"
    assert _one(spark, "  ", title_case) is None
    assert _one(spark, None, title_case) is None
    assert _one(spark, "d'souza", title_case) == "D'souza"
    assert _one(spark, "ANNE-MARIE o'neil\n", title_case) == "Anne-marie O'neil"
    # Devanagari has no case and passes through.
    assert _one(spark, " राहुल  ", title_case) == "राहुल"


def test_title_case_is_idempotent(spark):
    values = [" aSHA \t rao ", "MUMBAI", "new delhi", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(title_case("v").alias("v"))
    twice = once.select(title_case("v").alias("v"))
    assert once.collect() == twice.collect()


def test_canonical_vocab(spark):
    assert _one(spark, " u.p.i ", lambda c: canonical(c, PAYMENT_METHODS)) == "UPI"
    assert _one(spark, "TECHMAX", lambda c: canonical(c, BRANDS)) == "TechMax"
    assert _one(spark, "Tech Max", lambda c: canonical(c, BRANDS)) == "TechMax"
    assert _one(spark, "credit_card", lambda c: canonical(c, PAYMENT_METHODS)) == "Credit Card"
    assert _one(spark, " Cash ", lambda c: canonical(c, PAYMENT_METHODS)) == "Cash"
    assert _one(spark, "\t", lambda c: canonical(c, PAYMENT_METHODS)) is None
    assert _one(spark, None, lambda c: is_member(c, PAYMENT_METHODS)) is False
    assert _one(spark, "net-banking", lambda c: is_member(c, PAYMENT_METHODS)) is True


def test_email(spark):
    assert _one(spark, " A.B@Example.COM ", normalize_email) == "a.b@example.com"
    assert _one(spark, " A.B@Example.COM ", lambda c: email_is_valid(normalize_email(c))) is True
    for bad in ["a@b", "a b@c.in", "a@@b.in", None, "ab.example.com", "a@b.c"]:
        assert _one(spark, bad, lambda c: email_is_valid(normalize_email(c))) is False, bad
    # A trailing newline is white space and is trimmed; an inner one is not.
    assert _one(spark, "a@b.in\n", lambda c: email_is_valid(normalize_email(c))) is True
    assert _one(spark, "a@b.in\nx", lambda c: email_is_valid(normalize_email(c))) is False


def test_money_and_positive(spark):
    values = [0.01, 0.0, -1.0, None, float("nan"), float("inf"), 101.35]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["p"] for r in df.select(is_positive(to_money("v")).alias("p")).collect()]
    assert got == [True, False, False, False, False, False, True]
    assert _one(spark, 101.35, to_money, "double") == decimal.Decimal("101.35")


def test_batch_date(spark):
    names = ["2024-01-29.parquet", "2024-02-30.parquet", "tmp.parquet", "2024-3-05.parquet",
             "2024-01-30.parquet\n", "x2024-01-01.parquet", None]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r["d"] for r in df.select(batch_date("v").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 29), None, None, None, None, None, None]


def test_draws_are_deterministic_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    out = df.select(
        draws.h(42, "t", F.col("k")).alias("h"),
        draws.uuid4_text(42, "u", F.col("k")).alias("u"),
        draws.uniform_int(1, 5, draws.h(42, "q", F.col("k"))).alias("q"),
        draws.pattern_code("TXN", 8, draws.h(42, "x", F.col("k"))).alias("x"),
        draws.date_between(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 30)),
                           draws.h(42, "d", F.col("k"))).alias("d"),
    )
    rows = out.collect()
    assert all(0 <= r["h"] < 2 ** 60 for r in rows)
    assert all(1 <= r["q"] <= 5 for r in rows)
    assert {r["q"] for r in rows} == {1, 2, 3, 4, 5}
    assert all(r["x"].startswith("TXN") and len(r["x"]) == 11 and r["x"][3:].isdigit() for r in rows)
    assert all(dt.date(2024, 1, 1) <= r["d"] <= dt.date(2024, 1, 30) for r in rows)
    import re

    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(r["u"]) for r in rows)
    assert len({r["u"] for r in rows}) == len(rows)
    again = out.repartition(7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_weighted_pick_frequencies(spark):
    n = 40000
    df = spark.range(n).select(
        draws.weighted_pick(["a", "b", "c", "d"], [85, 7, 5, 3], draws.h(1, "w", F.col("id"))).alias("v"))
    counts = {r["v"]: r["count"] for r in df.groupBy("v").count().collect()}
    for v, w in zip("abcd", [85, 7, 5, 3]):
        assert abs(counts[v] / n - w / 100) < 0.01


def test_selling_price_rounds_half_up(spark):
    one = spark.range(1).selectExpr("cast(101.35 as decimal(12,2)) as cost_price", "10L as margin_percent")
    assert str(with_selling_price(one).first()["selling_price"]) == "111.49"
