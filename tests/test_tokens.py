"""Tokenizer and token classes against a plain-Python statement of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineflow.functions.tokens import nested_tokens, split_tokens, token_class
from tests.conftest import has_python_nodes


def space_split(line: str) -> list[str]:
    """Split on single spaces, dropping trailing empty tokens ('' stays one token)."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", split_tokens("line").alias("t")).collect()
    return {r["i"]: r["t"] for r in got}


def test_split_rules(spark):
    cases = ["a b ", " a  b", "", "  ", "late rain ", "a\tb c", "x\n", "é 的  ", None]
    got = tokens_of(spark, cases)
    assert got[0] == ["a", "b"]
    assert got[1] == ["", "a", "", "b"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["late", "rain"]
    assert got[5] == ["a\tb", "c"]
    assert got[6] == ["x\n"]
    assert got[7] == ["é", "的"]
    assert got[8] is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\n", max_size=6), min_size=1, max_size=30))
def test_split_matches_rule(spark, lines):
    got = tokens_of(spark, lines)
    for i, line in enumerate(lines):
        assert got[i] == space_split(line)


def test_drop_empty(spark):
    df = spark.createDataFrame([(" a  b ",)], "line string")
    assert df.select(split_tokens("line", drop_empty=True)).first()[0] == ["a", "b"]


def test_nested_tokens(spark):
    df = spark.createDataFrame([(["a b c", "a b b"],), (["e f g", "f s d"],), (None,), (["", "x ", None],)],
                               "lines array<string>")
    got = [r[0] for r in df.select(nested_tokens("lines")).collect()]
    assert got == [["a", "b", "c", "a", "b", "b"], ["e", "f", "g", "f", "s", "d"], [], ["", "x"]]


def test_token_classes(spark):
    words = ["", "12", "123", "hadiip", "test", "HAD", "%s", "@123", "Hello", "a1", "é", "的", "abc\n", "0\n"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = dict(df.select("word", token_class("word").alias("b")).collect())
    assert got == {"": 0, "12": 0, "123": 0, "hadiip": 1, "test": 1, "HAD": 2, "%s": 3, "@123": 3,
                   "Hello": 3, "a1": 3, "é": 3, "的": 3, "abc\n": 3, "0\n": 3}


def test_token_class_modulo(spark):
    df = spark.createDataFrame([("abc",), ("ABC",), ("1",), ("?",)], "word string")
    got = dict(df.select("word", token_class("word", 2).alias("b")).collect())
    assert got == {"abc": 1, "ABC": 0, "1": 0, "?": 1}


def test_tokenizer_stays_in_codegen(spark):
    df = spark.createDataFrame([("a b",)], "line string").select(F.explode(split_tokens("line")))
    assert not has_python_nodes(df)
