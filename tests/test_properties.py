"""Property tests: multiset laws of the set operations and partition-count independence."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineflow.operators.ordering import position_within_key, running_total, with_position
from lineflow.operators.relational import multiset_except, multiset_intersect

pairs = st.lists(st.tuples(st.integers(-2, 2), st.integers(-2, 2)), max_size=25)


def counter_of(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(pairs, pairs)
def test_multiset_laws(spark, a_rows, b_rows):
    schema = "first int, second int"
    a = spark.createDataFrame(a_rows, schema)
    b = spark.createDataFrame(b_rows, schema)
    ca, cb = Counter(a_rows), Counter(b_rows)
    assert counter_of(a.unionByName(b)) == ca + cb
    assert counter_of(a.unionByName(b).distinct()) == Counter(set(ca) | set(cb))
    assert counter_of(a.intersect(b)) == Counter(set(ca) & set(cb))
    assert counter_of(a.intersectAll(b)) == ca & cb
    assert counter_of(a.exceptAll(b)) == ca - cb
    assert counter_of(multiset_intersect(a, b, chunk=2)) == ca & cb
    assert counter_of(multiset_except(a, b, chunk=3)) == ca - cb


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-1000, 1000)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_ordered_results_do_not_depend_on_partitions(spark, values, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(data, "seq bigint, k int, v int")
    positions = {r["seq"]: r["p"] for r in
                 with_position(df, [F.col("v").desc(), F.col("seq")], "p", num_partitions=parts).collect()}
    assert positions == {seq: i + 1 for i, (seq, _, _) in enumerate(sorted(data, key=lambda t: (-t[2], t[0])))}
    totals = {r["seq"]: r["t"] for r in running_total(df, "v", [F.col("seq")], "t", num_partitions=parts).collect()}
    acc = 0
    for seq, _, v in data:
        acc += v
        assert totals[seq] == acc
    within = {r["seq"]: r["n"] for r in
              position_within_key(df, ["k"], [F.col("seq")], "n", num_partitions=parts).collect()}
    seen: Counter = Counter()
    for seq, k, _ in data:
        seen[k] += 1
        assert within[seq] == seen[k]
