"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of template words are hashed and joined with those of
the benchmark.  Where a window has placeholders, the values behind them must
correspond: the same value in the item stands for the same value in the
document.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.expressions import bind
from lineflow.llm.storage import saved

WINDOW = 8
NAME, NUMBER, UNIT = "@", "#", "~"
SLOT = f"[{NAME}{NUMBER}{UNIT}]"
# Any capitalised word: a name may begin a sentence, and other first words only have to correspond like names.
NAMES = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"
# This many windows prove a passage of a long item, whatever their share.
LONG_PASSAGE = 23
NUMBERS = r"\p{N}+(?:[.,:/]\p{N}+)*"
UNITS = (r"(?<=#\s?)(?:%|°[cf]?|[€$£]|(?:km|cm|mm|m|kg|mg|g|lbs?|oz|ml|l|mph|hours?|minutes?|seconds?|days?|weeks?"
         r"|months?|years?|dollars?|euros?|cents?|miles?|feet|inch(?:es)?|met(?:er|re)s?|lit(?:er|re)s?)\b)")
PUNCTUATION = rf"[^\p{{L}}\s{NAME}{NUMBER}{UNIT}]+"


def _slotted(plain: Column) -> Column:
    """The lower-case text with placeholders for names, numbers and units; white space stays as it is."""
    slotted = F.lower(F.regexp_replace(F.regexp_replace(plain, NAMES, NAME), NUMBERS, NUMBER))
    return F.regexp_replace(slotted, UNITS, UNIT)


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation, with placeholders; words of punctuation alone are left out."""
    slotted = _slotted(F.regexp_replace(text, SLOT, ""))
    return F.array_remove(F.split(F.regexp_replace(slotted, PUNCTUATION, ""), r"\s+"), "")


def template_pairs(text: Column) -> Column:
    """The :func:`template_words` (``word``), each with the word of the text that it stands for (``raw``)."""
    plain = F.regexp_replace(text, SLOT, "")
    words = F.transform(F.split(_slotted(plain), r"\s+"), lambda w: F.regexp_replace(w, PUNCTUATION, ""))
    return F.filter(F.arrays_zip(F.split(plain, r"\s+").alias("raw"), words.alias("word")), lambda p: p["word"] != "")


def _windows(words: Column) -> Column:
    """The hash of every window of template words."""
    return bind(words, lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda at: F.xxhash64(F.slice(w, at, WINDOW)))))


def _slot_values(pairs: Column, at: Column) -> Column:
    """The lower-case words behind a window's placeholders, in order."""
    return F.transform(F.filter(F.slice(pairs, at + 1, WINDOW), lambda p: p["word"].rlike(SLOT)),
                       lambda p: F.lower(F.regexp_replace(p["raw"], r"[.,;:!?]+$", "")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.3,
               min_consistency: float = 0.8) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and a benchmark item (``item_id``, ``text``) that it contains.

    A pair is reported if the document has at least ``min_share`` of the
    item's windows, or a passage of 30 words, and at least ``min_consistency`` of the values behind
    placeholders correspond.  Windows with more than half placeholders prove
    nothing and don't count.  Null and empty texts, and items of fewer than
    eight words, match nothing; rows that repeat an id count as one text.
    Returns doc_id, item_id, matched_windows, item_windows, consistency.
    """
    items = benchmark.select("item_id", template_pairs(F.col("text")).alias("pairs"))
    items = items.select("item_id", "pairs", F.posexplode(_windows(F.col("pairs.word"))).alias("item_at", "window"))
    slots = _slot_values(F.col("pairs"), F.col("item_at"))
    items = items.select("item_id", "item_at", "window", slots.alias("item_values")).filter(
        F.size("item_values") * 2 <= WINDOW)
    # Saved, so that its real size decides whether the join broadcasts it.
    index = saved(items.select("window", "item_id", "item_at", "item_values"), "benchmark-windows")
    spans = docs.select("doc_id", F.posexplode(_windows(template_words(F.col("text")))).alias("doc_at", "window"))
    matches = saved(spans.join(index, "window"), "benchmark-matches")

    # Only documents with a match that has placeholders are read again.
    slotted = matches.filter(F.size("item_values") > 0)
    texts = docs.select("doc_id", "text").join(saved(slotted.select("doc_id").distinct(), "slotted-documents"), "doc_id")
    texts = texts.select("doc_id", template_pairs(F.col("text")).alias("pairs"))
    values = slotted.join(texts, "doc_id").select(
        "doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"),
        F.explode(F.arrays_zip("item_values", _slot_values(F.col("pairs"), F.col("doc_at")).alias("doc_values"))).alias("pair"))
    usual = (values.groupBy("doc_id", "item_id", "shift", "pair").count()
             .groupBy("doc_id", "item_id", "shift", "pair.item_values")
             .agg(F.max("count").alias("agreeing"), F.sum("count").alias("total"))
             .groupBy("doc_id", "item_id").agg((F.sum("agreeing") / F.sum("total")).alias("consistency")))

    sizes = index.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    found = (matches.groupBy("doc_id", "item_id").agg(F.countDistinct("item_at").alias("matched_windows"))
             .join(sizes, "item_id").filter(
                 F.col("matched_windows") >= F.least(min_share * F.col("item_windows"), F.lit(LONG_PASSAGE))))
    return (found.join(usual, ["doc_id", "item_id"], "left")
            .select("doc_id", "item_id", "matched_windows", "item_windows",
                    F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
            .filter(F.col("consistency") >= min_consistency))


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
