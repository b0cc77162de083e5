"""Language identification with bit-sliced Bloom filters of character trigrams.

Every language has a Bloom filter of its typical trigrams.  The filters lie
side by side: slot i holds a bit per language, 64 to a word, so the AND of a
trigram's slots answers for all languages at once.  A text's language is the
one whose bit is set most often, after the hits that its filter's fill alone
would give are taken away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SLOT_BITS = 18
# Odd multipliers; the top bits of key * multiplier are a trigram's slots.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
WORD_BITS = 64
BLOCK_CHARS = 1 << 20


def letter_table() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the lower-cased trigrams with a letter in the middle, in blocks of bounded size."""
    for at in range(0, len(text), BLOCK_CHARS):
        block = f" {text[at:at + BLOCK_CHARS]} ".lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(block, dtype="<u4")
        known = letters[codes]
        codes = np.where(known, codes, 32).astype(np.uint64)
        keys = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
        yield keys[known[1:-1]]


def slots(keys: np.ndarray) -> list[np.ndarray]:
    return [(keys * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in MULTIPLIERS]


@dataclass
class LanguageFilters:
    """``masks[i // 64]`` has bit i % 64 of every slot for ``languages[i]``; ``chance`` their false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, keys_by_language: dict[str, np.ndarray]) -> LanguageFilters:
        masks = np.zeros((-(-len(keys_by_language) // WORD_BITS), 1 << SLOT_BITS), dtype=np.uint64)
        fill = np.zeros(len(keys_by_language))
        for i, keys in enumerate(keys_by_language.values()):
            mask, bit = masks[i // WORD_BITS], np.uint64(1 << i % WORD_BITS)
            for slot in slots(keys):
                mask[slot] |= bit
            fill[i] = np.count_nonzero(mask & bit) / len(mask)
        return cls(list(keys_by_language), masks, fill ** len(MULTIPLIERS))

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float, float]:
        """The language with most trigrams, its lead over the next one, and its share of them beyond chance (0 to 1)."""
        total, hits = 0, np.zeros(len(self.languages))
        for keys in trigrams(text or "", letters):
            at = slots(keys)
            found = [np.bitwise_and.reduce([mask[slot] for slot in at]) for mask in self.masks]
            total += len(keys)
            hits += [np.count_nonzero(found[i // WORD_BITS] & np.uint64(1 << i % WORD_BITS)) for i in range(len(hits))]
        if not total or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        share = np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1)
        best, *rest = np.argsort(-share, kind="stable")
        return self.languages[best], float(share[best] - (share[rest[0]] if rest else 0)), float(share[best])


def learn_languages(labelled: DataFrame, texts_per_language: int = 2000, grams_per_language: int = 20_000,
                    typical: float = 0.4) -> LanguageFilters:
    """Filters from ``labelled`` rows (``doc_id``, ``text``, ``lang``).

    About ``texts_per_language`` whole texts of each language, chosen by a
    hash of their id, are counted.  A language's filter takes those of its
    ``grams_per_language`` most frequent trigrams whose share there is at
    least ``typical`` times the highest share in any language.  Rows without
    text or language are left out; without any rows there are no languages.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map([F.lit(x) for lang, count in sizes.items() for x in (lang, min(1.0, texts_per_language / count))])[
        F.col("lang")]
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in texts:
                    for keys in trigrams(text, letters):
                        grams, counts = np.unique(keys, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    totals = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(frequent))
              .filter(F.col("place") <= grams_per_language).toPandas())
    totals["share"] = totals["n"] / totals.groupby("lang")["n"].transform("sum")
    top = totals.groupby("gram")["share"].transform("max")
    kept = totals[totals["share"] >= typical * top]
    return LanguageFilters.build({
        lang: kept.loc[kept["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64) for lang in sizes})


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct (lang_pred, score, share) of a text; ``und`` and 0 if it is null or has no letter.

    A share of 0 means that no learned language has its trigrams, as in an unknown script.
    """
    @F.pandas_udf("lang_pred string, score double, share double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            yield pd.DataFrame([filters.predict(t, letters) for t in batch], columns=["lang_pred", "score", "share"])

    return identify(text)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that is never learned from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from those not held out.

    Every row is judged by its own text, those that repeat a doc_id too.
    """
    filters = learn_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       language_of(F.col("text"), filters).alias("found")).select(
                           "doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
