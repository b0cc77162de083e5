"""Word counts and token filters over DataFrames of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.tokens import nested_tokens, split_tokens, token_class
from lineflow.operators.joins import broadcast_if_bounded
from lineflow.operators.ordering import position_within_key, range_bucket, with_position

EXCEPTION_MARKER = "Exception:"


def tokenize(lines: DataFrame, line: str = "line", keep: list[str] | None = None,
             word: str = "word", pos: str | None = None) -> DataFrame:
    """One row per space-separated token of ``line`` (see :func:`split_tokens`).

    ``keep`` columns are carried to every token; ``pos`` names an optional
    0-based token index within the line.
    """
    keep = keep or []
    if pos:
        return lines.select(*keep, F.posexplode(split_tokens(line)).alias(pos, word))
    return lines.select(*keep, F.explode(split_tokens(line)).alias(word))


def tokenize_nested(df: DataFrame, lines: str, keep: list[str] | None = None,
                    word: str = "word", pos: str = "pos") -> DataFrame:
    """Flatten an ``array<string>`` of lines and tokenize them, positions over the whole list."""
    keep = keep or []
    return df.select(*keep, F.posexplode(nested_tokens(lines)).alias(pos, word))


def word_count(lines: DataFrame, line: str = "line", word: str = "word", n: str = "n") -> DataFrame:
    """Occurrences of every token; partial counts are combined before the shuffle."""
    return tokenize(lines, line, word=word).groupBy(word).agg(F.count(F.lit(1)).alias(n))


def exception_token_count(lines: DataFrame, line: str = "line",
                          marker: str = EXCEPTION_MARKER) -> DataFrame:
    """Count tokens whose first ``marker`` occurrence starts after their first character.

    ``java.io.IOException:`` counts, a token starting with the marker does
    not.  Lines without the marker cannot hold such a token, so they are
    dropped before tokenizing.
    """
    hits = lines.where(F.col(line).contains(marker))
    tokens = tokenize(hits, line)
    counted = tokens.where(F.instr(F.col("word"), marker) > 1)
    return counted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def stop_words_from_lines(stop_lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct stop words: every token of every non-empty line of a stop-word file.

    Lines split like text lines, so a doubled space makes the empty token a
    stop word.
    """
    non_empty = stop_lines.where(F.col(line) != "")
    return tokenize(non_empty, line).select("word").distinct()


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word: str = "word",
                      max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Drop tokens equal (exactly, by case) to a stop word; duplicates are kept.

    The stop list is broadcast when it is proven to hold at most
    ``max_broadcast_rows`` words; a larger list takes a shuffled anti join.
    """
    stop = stop_words.select(F.col("word").alias(word)).distinct()
    stop = broadcast_if_bounded(stop, max_broadcast_rows)
    return tokens.join(stop, word, "left_anti")


def classify_tokens(lines: DataFrame, line: str = "line", buckets: int = 4) -> DataFrame:
    """Every distinct token with its class bucket."""
    distinct = tokenize(lines, line).select("word").distinct()
    return distinct.select("word", token_class("word", buckets).alias("bucket"))


def class_bucketed_word_count(lines: DataFrame, line: str = "line", buckets: int = 4) -> DataFrame:
    """Word count with each token's class bucket: (bucket, word, n)."""
    counts = word_count(lines, line)
    return counts.select(token_class("word", buckets).alias("bucket"), "word", "n")


def ranked_word_count(lines: DataFrame, line: str = "line",
                      num_partitions: int | None = None) -> DataFrame:
    """Word count with rank: n descending, ties by word in code-point order.

    The result is range partitioned and sorted in rank order, so writing it
    yields the ranked file set directly.
    """
    counts = word_count(lines, line)
    return with_position(counts, [F.col("n").desc(), F.col("word").asc()], "rank", num_partitions)


def word_running_count(lines: DataFrame, line: str = "line", line_no: str = "line_no",
                       num_partitions: int | None = None) -> DataFrame:
    """For each token occurrence, in (line_no, pos) order, the occurrences of its word so far.

    Lines are cut into balanced ranges of ``line_no`` before tokenizing, so a
    very frequent word is counted range by range instead of in one task.
    """
    ranged = range_bucket(lines.select(line_no, line), [F.col(line_no)], "_bucket", num_partitions)
    tokens = tokenize(ranged, line, keep=[line_no, "_bucket"], pos="pos")
    out = position_within_key(tokens, ["word"], [F.col(line_no), F.col("pos")], "n", bucket="_bucket")
    return out.select(line_no, F.col("pos").cast("int").alias("pos"), "word", "n")


def contains_filter(lines: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive substring)."""
    return lines.where(F.col(line).contains(needle))

