"""Joins, keyed reductions, ordering operators, set operations and collection functions."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from lineflow.functions.collections import combine_lists, map_upsert, non_null_sum
from lineflow.operators.joins import right_join
from lineflow.operators.ordering import chunk_rows, position_within_key, running_total, with_position
from lineflow.operators.relational import (
    collect_by_key,
    global_sum,
    last_wins,
    max_record_by,
    multiset_except,
    multiset_intersect,
    sum_by_key,
    top_k,
    top_k_per_group,
)
from tests.conftest import multiset, plan_text, rows

LEFT = [("oak", 40), ("elm", 7), ("ash", 12), ("fir", 5)]
RIGHT = [("ash", 90), ("yew", 3), ("elm", -1)]


def pairs(spark):
    left = spark.createDataFrame(LEFT, "key string, lv int")
    right = spark.createDataFrame(RIGHT, "key string, rv int")
    return left, right


def test_joins(spark):
    left, right = pairs(spark)
    assert sorted(rows(left.join(right, "key", "inner"))) == [("ash", 12, 90), ("elm", 7, -1)]
    assert multiset(rows(left.join(right, "key", "left"))) == multiset(
        [("oak", 40, None), ("elm", 7, -1), ("ash", 12, 90), ("fir", 5, None)])
    got = right_join(left, right, ["key"]).select("key", "lv", "rv")
    assert multiset(rows(got)) == multiset([("ash", 12, 90), ("elm", 7, -1), ("yew", None, 3)])


def test_right_join_hot_key_and_repeats(spark):
    left = spark.createDataFrame([("u1", i) for i in range(50)] + [("u2", 99), (None, 7)], "key string, lv int")
    right = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u3", "c"), (None, "d")], "key string, name string")
    got = right_join(left, right, ["key"]).select("key", "lv", "name")
    expected = ([("u1", i, "a") for i in range(50)] + [("u1", i, "b") for i in range(50)]
                + [("u3", None, "c"), (None, None, "d")])
    assert multiset(rows(got)) == multiset(expected)


def test_union_then_reduce(spark):
    left, right = pairs(spark)
    both = left.unionByName(right.withColumnRenamed("rv", "lv"))
    assert dict(rows(collect_by_key(both, ["key"], "lv"))) == {
        "oak": [40], "elm": [-1, 7], "ash": [12, 90], "fir": [5], "yew": [3]}
    assert dict(rows(sum_by_key(both, ["key"], "lv"))) == {
        "oak": 40, "elm": 6, "ash": 102, "fir": 5, "yew": 3}


def test_last_wins_and_max_record(spark):
    df = spark.createDataFrame([("1", "old", 1), ("2", "x", 2), ("1", "new", 5), ("1", "mid", 3)],
                               "k string, v string, line_no bigint")
    assert sorted(rows(last_wins(df, ["k"], ["line_no"], ["v", "line_no"]))) == [("1", "new", 5), ("2", "x", 2)]
    people = spark.createDataFrame([("g", "test01", 16, 1), ("g", "test02", 26, 2), ("g", "test03", 26, 3)],
                                   "g string, name string, age int, seq int")
    assert rows(max_record_by(people, ["g"], ["age", "seq"], ["name", "age"])) == [("g", "test03", 26)]


def test_top_k_ties_to_smaller_key(spark):
    df = spark.createDataFrame([(5, Decimal("1.00")), (2, Decimal("3.00")), (9, Decimal("3.00")),
                                (1, Decimal("0.50")), (7, Decimal("2.00"))], "p int, total decimal(28,2)")
    got = rows(top_k(df, "p", "total", 3).orderBy("rank"))
    assert got == [(2, Decimal("3.00"), 1), (9, Decimal("3.00"), 2), (7, Decimal("2.00"), 3)]
    assert rows(top_k(df.limit(0), "p", "total", 3)) == []
    grouped = top_k_per_group(df.withColumn("g", F.col("p") % 2), ["g"], "p", "total", 1)
    assert sorted(rows(grouped.select("g", "p"))) == [(0, 2), (1, 9)]


def test_global_and_nested_sums(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "x int")
    assert rows(global_sum(df, "x")) == [(55,)]
    assert rows(global_sum(df.limit(0), "x", count="n")) == [(0, 0)]
    lists = spark.createDataFrame([([1, 2, 3],), ([4, 5, 6],), ([7, 8],), (None,), ([None, 2147483647, 1],)],
                                  "xs array<int>")
    assert rows(lists.agg(F.sum(non_null_sum("xs")))) == [(36 + 2147483648,)]


def test_with_position_brute_force(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "seq bigint, v int")
    got = {r["seq"]: r["position"] for r in
           with_position(df, [F.col("v").desc(), F.col("seq").asc()], "position", num_partitions=7).collect()}
    ordered = sorted(data, key=lambda t: (-t[1], t[0]))
    assert got == {seq: i + 1 for i, (seq, _) in enumerate(ordered)}


def test_running_total_brute_force(spark):
    rnd = random.Random(4)
    data = [(rnd.randint(0, 10**9), rnd.choice([1, -3, 2147483647, 999])) for _ in range(400)]
    data = list({s: (s, v) for s, v in data}.values())
    df = spark.createDataFrame(data, "seq bigint, v int")
    got = {r["seq"]: r["running_total"] for r in running_total(df, "v", [F.col("seq")], num_partitions=6).collect()}
    acc, expected = 0, {}
    for s, v in sorted(data):
        acc += v
        expected[s] = acc
    assert got == expected


def test_running_total_keeps_data_spread(spark):
    df = spark.createDataFrame([(i, 1) for i in range(100)], "seq bigint, v int")
    text = plan_text(running_total(df, "v", [F.col("seq")], num_partitions=4))
    assert "hashpartitioning(_part" in text
    # Only the one-row-per-range offsets table is gathered into one partition.
    assert text.count("SinglePartition") <= 1


def test_position_within_key_and_chunks(spark):
    data = [(1, p, x) for p, x in enumerate([50, 20, 20, 70, 10, 0, 30, 90, 60])]
    df = spark.createDataFrame(data, "k int, pos int, x int")
    got = sorted(rows(chunk_rows(df, ["k"], "x", [F.col("pos")], 4)))
    assert got == [(1, 0, [50, 20, 20, 70]), (1, 1, [10, 0, 30, 90]), (1, 2, [60])]
    no_key = spark.createDataFrame([(None, 1, 8), (None, 2, 6), (3, 1, 4)], "k int, pos int, x int")
    assert multiset(rows(chunk_rows(no_key, ["k"], "x", [F.col("pos")], 4))) == multiset(
        [(None, 0, [8, 6]), (3, 0, [4])])
    rnd = random.Random(9)
    many = [(rnd.choice([0, 0, 0, 1, 2]), i, rnd.randint(0, 9)) for i in range(300)]
    df2 = spark.createDataFrame(many, "k int, pos int, x int")
    pos = {(r["k"], r["pos"]): r["n"] for r in position_within_key(df2, ["k"], [F.col("pos")], "n",
                                                                       num_partitions=5).collect()}
    seen: dict[int, int] = {}
    for k, p, _ in many:
        seen[k] = seen.get(k, 0) + 1
        assert pos[(k, p)] == seen[k]


def test_set_operations(spark):
    a = spark.createDataFrame([(i,) for i in (10, 20, 30, 40)], "x int")
    b = spark.createDataFrame([(i,) for i in (5, 20, 40, 60, 80)], "x int")
    assert a.unionByName(b).count() == 9
    assert a.unionByName(b).distinct().count() == 7
    assert sorted(rows(a.intersect(b))) == [(20,), (40,)]
    assert sorted(rows(a.intersectAll(b))) == [(20,), (40,)]
    assert sorted(rows(a.exceptAll(b))) == [(10,), (30,)]
    m = spark.createDataFrame([(1,), (1,), (1,), (2,)], "x int")
    n = spark.createDataFrame([(1,), (1,), (3,)], "x int")
    assert rows(m.intersect(n)) == [(1,)]
    assert rows(m.intersectAll(n)) == [(1,), (1,)]
    assert sorted(rows(m.exceptAll(n))) == [(1,), (2,)]


def test_combine_lists_and_map_upsert(spark):
    df = spark.createDataFrame([([1, 2, 3], [1, 2, 3]), (None, [None]), ([], None)], "a array<int>, b array<int>")
    got = [r[0] for r in df.select(combine_lists(4, ["a", "b"], 5)).collect()]
    assert got == [[4, 1, 2, 3, 1, 2, 3, 5], [4, None, 5], [4, 5]]
    m = spark.createDataFrame([(1,)], "x int").select(
        F.create_map(F.lit("a"), F.lit(1), F.lit("b"), F.lit(2)).alias("m"))
    up = m.select(map_upsert(map_upsert("m", "c", F.lit(3)), "a", F.lit(9)).alias("m")).first()["m"]
    assert up == {"a": 9, "b": 2, "c": 3}


def test_hot_key_is_spread_over_tasks(spark):
    # One key holds a third of the rows; no task may receive that whole third.
    n_rows = 30_000
    data = [(i, "hot" if i % 3 == 0 else f"w{i % 997}") for i in range(n_rows)]
    df = spark.createDataFrame(data, "pos bigint, word string")
    out = position_within_key(df, ["word"], [F.col("pos")], "n", num_partitions=32)
    # Adaptive execution would merge these small partitions into one; measure without it.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = out.withColumn("p", F.spark_partition_id()).where(F.col("word") == "hot")
        hot_per_task = [r["count"] for r in tagged.groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(hot_per_task) > 1 and max(hot_per_task) <= (n_rows // 3) / 2
    hot = {r["pos"]: r["n"] for r in out.where(F.col("word") == "hot").collect()}
    assert hot == {i: i // 3 + 1 for i in range(0, n_rows, 3)}


def test_multiset_ops_spread_hot_value(spark):
    a = spark.createDataFrame([(1, 1)] * 50 + [(2, 2)] * 3 + [(None, 5)] * 2, "x int, y int")
    b = spark.createDataFrame([(1, 1)] * 40 + [(2, 2)] * 5 + [(None, 5)], "x int, y int")
    got = multiset(rows(multiset_intersect(a, b, chunk=7)))
    assert got == multiset([(1, 1)] * 40 + [(2, 2)] * 3 + [(None, 5)])
    assert multiset(rows(multiset_except(a, b, chunk=4))) == multiset([(1, 1)] * 10 + [(None, 5)])
    assert multiset(rows(a.intersectAll(b))) == got
