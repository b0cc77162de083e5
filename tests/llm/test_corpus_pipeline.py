"""Every stage of the corpus pipeline on a small corpus with odd rows: nulls, repeated ids, clashing columns, no rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.conftest import write_tables
from tests.llm.test_texts import HEX, KEY, made_up_words

# Column names that the stages use themselves.
DOCS = "doc_id long, text string, lang string, copy string, found int, key string, kept boolean, row int, version string"
ITEM = "a baker sells 12 loaves and then sells 12 rolls so how many did Anna buy from him today"


@pytest.fixture
def folder(tmp_dir):
    return write_tables(tmp_dir, {"benchmark": ([{"item_id": 1, "text": ITEM}], {"item_id": pa.int64(), "text": pa.string()})})


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, lang, "c", 7, "k", False, 3, "v") for i, text, lang in rows], DOCS)


def texts(docs, columns=DOCS):
    assert columns is None or docs.columns == [c.split()[0] for c in columns.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


def prose(seed, n=60):
    return made_up_words(random.Random(seed), "ka lo mi tu re sa no pi", n)


def test_documents_of_unknown_language_go(spark, folder):
    known = [(i, prose(i), "aa") for i in range(40)] + [(None, prose(99), None), (3, prose(98), "aa")]
    other = [(100, None, "aa"), (101, "", None), (102, "12 !", "aa"), (103, "Привет как дела сегодня друг", None)]
    kept = corpus_pipeline.keep_known_languages(spark, corpus(spark, known + other), folder)
    assert texts(kept) == sorted(((i, text) for i, text, _ in known), key=repr)
    unlabelled = corpus(spark, [(1, "12", None)])
    assert texts(corpus_pipeline.keep_known_languages(spark, unlabelled, folder)) == [(1, "12")]


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(5, a, "x"), (2, a + " end", "x"), (7, b, "x"), (7, b + " " + c, "x"), (None, a, "x"), (None, c + " own", "x"), (None, c + " own", "x"),
            (8, None, "x"), (9, "", "x"), (None, None, "x")]
    kept = texts(corpus_pipeline.keep_one_of_each_group(spark, corpus(spark, rows), folder))
    assert kept == sorted([(2, a + " end"), (7, b + " " + c), (None, c + " own"), (8, None), (9, ""), (None, None)], key=repr)


def test_documents_with_benchmark_passages_go(spark, folder):
    rows = [(1, prose(1), "x"), (2, f"so {ITEM} end", "x"), (None, ITEM, "x"), (None, prose(2), "x"), (3, None, "x"), (1, prose(1), "x")]
    kept = texts(corpus_pipeline.drop_benchmark_leaks(spark, corpus(spark, rows), folder))
    assert kept == sorted([(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)], key=repr)


def test_secrets_are_replaced_and_all_documents_stay(spark, folder):
    rows = [(i, f"{prose(i)} {KEY} and {HEX}", "x") for i in range(20)] + [(None, None, "x"), (1, "", "x")]  # made-up keys
    clean = texts(corpus_pipeline.redact(spark, corpus(spark, rows), folder))
    assert len(clean) == 22 and all(KEY not in (text or "") and HEX not in (text or "") for _, text in clean)
    assert (0, f"{prose(0)} <secret> and <secret>") in clean and (None, None) in clean


def test_tokens_decode_to_the_text(spark, folder):
    rows = [(1, "Ünder é 🙂  x\n", "x"), (1, "Ünder é 🙂  x\n", "x"), (None, None, "x")]
    assert texts(corpus_pipeline.tokenize(spark, corpus(spark, rows), folder), None) == [(1, rows[0][1])] * 2 + [(None, "")]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, folder, name, stage):
    assert stage(spark, corpus(spark, []), folder).collect() == []
