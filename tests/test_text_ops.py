"""Word counts, exception tokens, stop words, classes and ranks on built lines."""

from __future__ import annotations

import os

import pytest

from lineflow.operators import text as T
from tests.conftest import plan_text


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")


def test_word_count_sample(spark):
    df = lines_df(spark, ["rain on rain on slate", "slate roof ", "Rain on a tin roof"])
    got = dict(T.word_count(df).collect())
    assert got == {"rain": 2, "on": 3, "slate": 2, "roof": 2, "Rain": 1, "a": 1, "tin": 1}


def test_word_count_keeps_empty_tokens(spark):
    df = lines_df(spark, ["", "  ", " a  b", "a b "])
    got = dict(T.word_count(df).collect())
    assert got == {"": 3, "a": 2, "b": 2}


def test_exception_tokens(spark):
    # Made-up log lines for the test.
    df = lines_df(spark, [
        "2025-03-01 ERROR [main] x - java.io.IOException: disk gone",
        "Caused by: Exception: bare Exception:xException: (IOException) IOException",
        "swallowed:java.io.IOException: again java.io.IOException:",
        "",
    ])
    got = dict(T.exception_token_count(df).collect())
    assert got == {"java.io.IOException:": 2, "swallowed:java.io.IOException:": 1}


STOP_SAMPLE = [
    "A river runs past the mill and the baker buys flour from the miller",
    "the miller is a patient man who keeps a ledger of every sack",
    "In winter the river freezes and the wheel of the mill is still",
    "children skate on the ice while the baker bakes bread for a feast",
    "the feast is held in the hall which is lit by a hundred candles",
    "a quiet town is a happy town say the old men of the hall",
]


def test_stop_words_exact_case(spark):
    stop = T.stop_words_from_lines(lines_df(spark, ["the", "", "a  an"]))
    assert sorted(r[0] for r in stop.collect()) == ["", "a", "an", "the"]
    tokens = T.tokenize(lines_df(spark, ["The the, the a  x"]), "line")
    kept = [r[0] for r in T.remove_stop_words(tokens, stop).collect()]
    assert sorted(kept) == ["The", "the,", "x"]


def test_stop_words_sample_counts(spark):
    lines = lines_df(spark, STOP_SAMPLE)
    stop = T.stop_words_from_lines(lines_df(spark, ["A a the is"]))
    tokens = T.tokenize(lines, "line")
    kept = T.remove_stop_words(tokens, stop)
    assert tokens.count() == sum(len(s.split(" ")) for s in STOP_SAMPLE)
    expected_kept = [w for s in STOP_SAMPLE for w in s.split(" ") if w not in {"A", "a", "the", "is"}]
    assert kept.count() == len(expected_kept)
    counts = dict(kept.groupBy("word").count().collect())
    assert counts == {w: expected_kept.count(w) for w in set(expected_kept)}


def test_stop_list_is_broadcast(spark):
    stop = T.stop_words_from_lines(lines_df(spark, ["the a"]))
    kept = T.remove_stop_words(T.tokenize(lines_df(spark, ["x the y"]), "line"), stop)
    assert "BroadcastHashJoin" in plan_text(kept)


def test_class_buckets_sample(spark):
    df = lines_df(spark, ["7 kites over 7 hills", "OVER %d #tag", "kites 2025"])
    got = {(r["bucket"], r["word"]): r["n"] for r in T.class_bucketed_word_count(df).collect()}
    assert got == {(0, "7"): 2, (0, "2025"): 1, (1, "kites"): 2, (1, "over"): 1, (1, "hills"): 1,
                   (2, "OVER"): 1, (3, "%d"): 1, (3, "#tag"): 1}


def test_word_running_count(spark):
    df = lines_df(spark, ["a b a", "", "b  a", "a"])
    got = [(r["line_no"], r["pos"], r["word"], r["n"]) for r in
           T.word_running_count(df, num_partitions=3).orderBy("line_no", "pos").collect()]
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "", 1),
                   (3, 0, "b", 2), (3, 1, "", 2), (3, 2, "a", 3), (4, 0, "a", 4)]


def test_word_running_count_hot_word_brute_force(spark):
    import random

    rnd = random.Random(5)
    lines = [" ".join(rnd.choice(["the"] * 8 + ["x", "y", ""]) for _ in range(rnd.randint(0, 6)))
             for _ in range(300)]
    df = lines_df(spark, lines)
    got = {(r["line_no"], r["pos"]): r["n"] for r in T.word_running_count(df, num_partitions=6).collect()}
    seen: dict[str, int] = {}
    expected = {}
    for i, line in enumerate(lines, start=1):
        toks = [""] if line == "" else line.split(" ")
        while line != "" and toks and toks[-1] == "":
            toks.pop()
        for p, w in enumerate(toks):
            seen[w] = seen.get(w, 0) + 1
            expected[(i, p)] = seen[w]
    assert got == expected
