"""From raw documents to token ids: the stages of corpus preparation, in order.

``run(spark, folder)`` applies them to ``documents.parquet`` in that folder.
Each stage's result is saved, so a lost job or executor repeats one stage at most.

Rows may have any further columns.  Each stage judges a row without a doc_id
by its text, as if that were its id; it comes after all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.llm.byte_bpe import encode_and_decode
from lineflow.llm.decontamination import find_leaks
from lineflow.llm.language import UNDETERMINED, is_held_out, language_of, learn_languages
from lineflow.llm.near_duplicates import near_duplicates
from lineflow.llm.secrets import label_strings, learn_randomness, redact_secrets
from lineflow.llm.storage import saved


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as one struct ``row``, which keeps its columns apart, with its ``key``: a doc_id or a text's own."""
    own = F.lit(2**62) + F.pmod(F.xxhash64("text"), F.lit(2**61))
    return docs.select(F.coalesce("doc_id", own).alias("key"), F.struct(*docs.columns).alias("row"))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("key").alias("doc_id"), "row.text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined: null and empty texts, those without any letter or of an unknown script.

    Without labelled documents no language is learned and all stay.
    """
    filters = learn_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    if not filters.languages:
        return docs
    found = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col("text"), filters).alias("found"))
    return found.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.share") > 0)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Rows that share a doc_id are versions of one document, of which the
    longest text stays.  Texts without words are in no group.
    """
    rows = _keyed(docs)
    kept = near_duplicates(_texts(rows)).filter("kept").select(F.col("doc_id").alias("key")).distinct()
    versions = Window.partitionBy("key").orderBy(F.desc_nulls_last(F.length("row.text")), F.xxhash64("row.text"))
    return rows.join(kept, "key", "left_semi").withColumn("version", F.row_number().over(versions)).filter(
        "version = 1").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; null and empty texts stay."""
    rows = _keyed(docs)
    leaks = find_leaks(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = saved(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaking-documents")
    return rows.join(found, "key", "left_anti").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, and a null text stays null."""
    clean = docs.withColumn("text", redact_secrets(F.col("text"), learn_randomness(label_strings(docs))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian uint32) of every document, and the text that they decode to; a null text is empty."""
    rank_file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return encode_and_decode(docs, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
