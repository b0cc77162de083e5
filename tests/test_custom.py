"""Caller-supplied functions: flat map with per-task setup, combinable reduce, plan shape."""

from __future__ import annotations

import pandas as pd

from lineflow.operators.custom import custom_flat_map, custom_reduce_by_key
from tests.conftest import has_python_nodes


def _sum(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"word": [group["word"].iloc[0]], "n": [int(group["n"].sum())]})


def test_reduce_hot_key_of_copies_and_null_key(spark):
    rows = [("hot", 1)] * 3000 + [("a", 2), ("b", 3), ("a", 5), (None, 4)]
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(6)
    got = {r["word"]: r["n"] for r in custom_reduce_by_key(df, ["word"], _sum, "word string, n bigint").collect()}
    assert got == {"hot": 3000, "a": 7, "b": 3, None: 4}
    plain = custom_reduce_by_key(df, ["word"], _sum, "word string, n bigint", combinable=False)
    assert {r["word"]: r["n"] for r in plain.collect()} == got


def test_flat_map_setup_runs_per_task(spark):
    df = spark.createDataFrame([(i, f"x{i} y") for i in range(50)], "i int, s string").repartition(3)

    def setup():
        return {"suffix": "!"}

    def explode_words(batch: pd.DataFrame, resource) -> pd.DataFrame:
        out = [(i, w + resource["suffix"]) for i, s in zip(batch["i"], batch["s"]) for w in s.split(" ")]
        return pd.DataFrame(out, columns=["i", "w"])

    got = custom_flat_map(df, explode_words, "i int, w string", setup=setup)
    assert has_python_nodes(got)
    assert sorted((r["i"], r["w"]) for r in got.collect()) == sorted(
        [(i, f"x{i}!") for i in range(50)] + [(i, "y!") for i in range(50)])
