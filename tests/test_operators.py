"""Operators on small made-up frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retaillake.functions.draws import h
from retaillake.operators import dedupe
from retaillake.operators.dedupe import keep_one, key_hash, pick_survivors, repeated_hashes, repeated_keys
from retaillake.operators.sampling import attach_random_parent, dense_index, exact_sample, exact_size


def test_pick_survivors_independent_of_partitioning(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("k1", t, "b", 2), ("k1", t, "a", None), ("k1", t, "a", 1), ("k1", t + dt.timedelta(hours=1), "0", 0),
            ("k2", t, None, 5), ("k2", t, "z", 9)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, s string, n int")
    want = {("k1", t, "a", 1), ("k2", t, "z", 9)}
    for parts in (1, 3, 8):
        got = pick_survivors(df.repartition(parts), ["k"], ["ts", "s", "n"]).collect()
        assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("most", [4_000_000, 1])
def test_rows_of_single_keys_stay_where_they_are(spark, monkeypatch, most):
    monkeypatch.setattr(dedupe, "MOST_HASHES", most)
    # Every tenth key has two rows, and two rows have none.
    rows = spark.range(0, 1100, 1, 4).select(
        F.when(F.col("id") < 1098, F.when(F.col("id") < 1000, F.col("id")).otherwise((F.col("id") - 1000) * 10).cast("string")).alias("k"),
        F.col("id").alias("n"), F.spark_partition_id().alias("read_in"))
    got = keep_one(rows, ["k"], ["n"]).withColumn("left_in", F.spark_partition_id()).collect()
    assert sorted(map(str, (r[:3] for r in got))) == sorted(
        str(tuple(r)) for r in pick_survivors(rows, ["k"], ["n"]).collect())
    assert len(got) == 1001
    if most > 1:
        assert sum(r["read_in"] == r["left_in"] for r in got) >= 900


def test_repeated_hashes_are_found_without_a_hash_table(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,), ("c",), ("c",)], "k string")
    found = repeated_hashes(df, ["k"])
    # A table of groups would hold every key that a task meets; sorted rows can be spilled.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    want = df.where("k is null or k in ('a', 'c')").distinct().select(key_hash(["k"]))
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in want.collect())


def test_repeated_keys_counts_distinct_rows(spark):
    rows = [("k1", 1.0, dt.date(2024, 1, 1)), ("k1", 1.0, dt.date(2024, 1, 1)),
            ("k1", float("nan"), dt.date(2024, 1, 3)), ("k1", float("nan"), dt.date(2024, 1, 3)),
            ("k2", None, dt.date(2024, 1, 2)), ("k3", 1.0, dt.date(2024, 1, 2)), ("k3", None, dt.date(2024, 1, 2)),
            (None, 1.0, dt.date(2024, 1, 1)), (None, 1.0, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k string, v double, partition_date date")
    got = {r["k"]: (r["copies"], r["distinct_rows"], r["first_batch_date"], r["last_batch_date"])
           for r in repeated_keys(df, "k").collect()}
    assert got == {"k1": (4, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
                   "k3": (2, 2, dt.date(2024, 1, 2), dt.date(2024, 1, 2))}


@pytest.mark.parametrize("n,k", [(0, 0), (10, 0), (11, 1), (30, 2), (50, 2)])
def test_exact_size_rounds_half_even(n, k):
    assert exact_size(0.05, n) == k


@pytest.mark.parametrize("n", [0, 10, 11, 30, 50, 997])
def test_exact_sample_size(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("k"))
    got = exact_sample(df, h(7, "s", F.col("k")), ["k"], 0.05).collect()
    assert len(got) == exact_size(0.05, n)
    assert len({r["k"] for r in got}) == len(got)


def test_exact_sample_nests_and_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    small = {r["k"] for r in exact_sample(df, h(7, "s", F.col("k")), ["k"], 0.02).collect()}
    large = {r["k"] for r in exact_sample(df.repartition(5), h(7, "s", F.col("k")), ["k"], 0.08).collect()}
    again = {r["k"] for r in exact_sample(df.repartition(3), h(7, "s", F.col("k")), ["k"], 0.02).collect()}
    assert len(small) == 100 and len(large) == 400
    assert small <= large
    assert small == again


def test_dense_index_is_a_permutation(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    pos = sorted(r["_pos"] for r in dense_index(df, h(1, "r", F.col("k")), ["k"]).collect())
    assert pos == list(range(3000))


def test_attach_random_parent(spark):
    child = spark.range(500).select(F.col("id").cast("string").alias("c"))
    one = spark.createDataFrame([("p1", "only")], "pid string, label string")
    got = attach_random_parent(child, one, h(3, "pick", F.col("c")), h(3, "rank", F.col("pid")), ["pid", "label"],
                               {"pid": "pid", "label": "label"}).collect()
    assert len(got) == 500 and {r["pid"] for r in got} == {"p1"}
    many = spark.createDataFrame([(f"p{i}", str(i)) for i in range(20)], "pid string, label string")
    got = attach_random_parent(child, many, h(3, "pick", F.col("c")), h(3, "rank", F.col("pid")), ["pid", "label"],
                               {"pid": "pid", "label": "label"}).collect()
    assert len(got) == 500 and all(r["label"] == r["pid"][1:] for r in got)
    assert len({r["pid"] for r in got}) == 20
    empty = spark.createDataFrame([], "pid string, label string")
    with pytest.raises(ValueError):
        attach_random_parent(child, empty, h(3, "pick", F.col("c")), h(3, "rank", F.col("pid")), ["pid", "label"],
                             {"pid": "pid"})


def test_union_batches_by_name(spark):
    from retaillake.operators.batches import union_batches

    a = spark.createDataFrame([("k1", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "k2"), (2, "k2")], "v int, k string")
    c = spark.createDataFrame([("k3",)], "k string")
    got = sorted((r["k"], r["v"]) for r in union_batches(a, b, c).collect())
    assert got == [("k1", 1), ("k2", 2), ("k2", 2), ("k3", None)]


def test_rule_filters(spark):
    from retaillake.operators.rules import drop_null_keys, filter_by_status, orphans, require_reference

    child = spark.createDataFrame([("o1", "c1", "Delivered"), ("o2", "c2", " delivered "), ("o3", None, "Delivered"),
                                   (None, "c1", "Placed")], "order_id string, customer_id string, order_status string")
    parent = spark.createDataFrame([("c1",), ("c1",), (None,)], "customer_id string")
    assert [r["order_id"] for r in filter_by_status(child).collect()] == ["o1", "o3"]
    assert sorted(r["order_id"] or "" for r in drop_null_keys(child, "order_id").collect()) == ["o1", "o2", "o3"]
    assert sorted(r["order_id"] or "" for r in require_reference(child, parent, "customer_id").collect()) == ["", "o1"]
    assert sorted(r["order_id"] for r in orphans(child, parent, "customer_id").collect()) == ["o2", "o3"]
