"""Draw documents that resemble a target set, by importance resampling over hashed features.

Features are runs of consecutive words, counted in buckets by their CRC-32.
A bucket's gain says how much more often the target has its features than
all documents do; a document's weight is the sum over its features.  Random
noise that depends on the id alone turns the highest scores into a weighted
draw without replacement.

Distinct features are hashed together: those of equal length form a matrix of
bytes, whose columns advance all checksums at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.storage import saved
from lineflow.llm.words import WORD_BYTES, pieces
from lineflow.operators.ordering import with_position

FEATURES_PER_BLOCK = 1 << 20


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32, by its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def crc_all(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of every feature."""
    codes, distinct = pd.factorize(np.array(features, dtype=object))
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(distinct), np.uint32)
    for members in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(members):
            continue
        length = int(lengths[members[0]])
        if length > 64 * len(members):  # a few very long features: columns of so few rows gain nothing
            found[members] = [zlib.crc32(feature) for feature in distinct[members]]
            continue
        matrix = np.frombuffer(b"".join(distinct[members]), np.uint8).reshape(len(members), length)
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[members] = ~crc
    return found[codes]


def _features(text: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Number of words and all features of each piece of a text; runs may begin in the piece before."""
    before: list[bytes] = []
    for piece in pieces(text.translate(WORD_BYTES)):
        words = before + piece.split()
        new = len(words) - len(before)
        found = words[len(before):]
        for length in range(2, longest + 1):
            first = max(0, len(before) - length + 1)
            found += [b" ".join(words[at:at + length]) for at in range(first, len(words) - length + 1)]
        yield new, found
        before = words[len(words) - longest + 1:] if longest > 1 else []


def _hashed(texts: Iterable[bytes | None], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number and number of words of each piece, and number of features; then every feature's bucket, in blocks."""
    rows: list[tuple[int, int, int]] = []
    held: list[bytes] = []
    for row, text in enumerate(texts):
        for words, found in _features(text or b"", longest):
            rows.append((row, words, len(found)))
            held += found
            if len(held) >= FEATURES_PER_BLOCK:
                yield np.array(rows), crc_all(held) % np.uint32(buckets)
                rows, held = [], []
    if held:
        yield np.array(rows), crc_all(held) % np.uint32(buckets)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task adds up its own first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in _hashed(batch["data"], longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    rows = docs.select(F.col("text").cast("binary").alias("data")).mapInPandas(count, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the source."""
    sources, targets = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * sources / ((s + 1) * targets)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight (sum of the features' gains) of every text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.zeros((len(batch), 3), np.int64)
            for rows, found in _hashed(batch["data"], longest, len(gains)):
                sums = np.r_[0, np.cumsum(gains[found])]
                ends = np.cumsum(rows[:, 2])
                np.add.at(total, rows[:, 0], np.c_[rows[:, 1:], sums[ends] - sums[ends - rows[:, 2]]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": total[:, 0],
                                "n_features": total[:, 1], "weight": total[:, 2]})

    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInPandas(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) that have ``min_words`` words, most like ``target`` (``text``).

    Features are runs of 1 to ``longest`` words.  Returns every row's doc_id,
    n_words, n_features, weight, score and rank: 1 for the highest score, ties
    to the smaller doc_id, null if not drawn.  A null text has no words.  Rows
    that repeat a doc_id are drawn each for itself; a null doc_id comes last
    among equal scores.  An empty target favours what is rare in ``docs``.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), "resampling-scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.filter(eligible).count() * percent // 100
    placed = with_position(scored, [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents, most like the benchmark's texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                    spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")
