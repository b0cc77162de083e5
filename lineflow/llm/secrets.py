"""Secrets in text: known credential patterns plus strings that look random.

Random-looking strings are found by two character Markov models, one of
random strings and one of ordinary identifiers: a run of credential
characters is reported when its mean log-likelihood ratio is high enough.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.expressions import bind

# Groups: what leads to the value, the value.
ASSIGN = (r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
          r"([A-Za-z0-9+/_.=-]+)")
# A shorter run fails as a whole, so the least lengths can stand in the patterns.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
REDACTED = "<secret>"
# Characters are numbered from the space (0) to '~' (94).
FIRST_CHAR, CHARS = 32, 95

SPANS = "array<struct<start:long,kind:int,end:long>>"


def _pairs(token: Column) -> Column:
    """The numbers of a string's character pairs: first * CHARS + second."""
    codes = F.transform(F.split(token, ""), lambda c: F.greatest(
        F.lit(0), F.least(F.lit(CHARS - 1), F.ascii(c) - FIRST_CHAR)))
    return bind(codes, lambda c: F.zip_with(
        F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, F.size(c)), lambda a, b: a * CHARS + b))


def _transitions(counts: list[int], prior: float = 20.0, unseen: float = 0.01) -> list[float]:
    """The probability of each pair's second character after its first."""
    total = sum(counts)
    single = [(sum(counts[second::CHARS]) / max(1, total) + unseen / CHARS) / (1 + unseen) if total else 1 / CHARS
              for second in range(CHARS)]
    found = []
    for first in range(CHARS):
        row = counts[first * CHARS:(first + 1) * CHARS]
        found += [(n + prior * p) / (sum(row) + prior) for n, p in zip(row, single)]
    return found


def learn_randomness(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every character pair, from ``samples`` (``token``, ``is_random``).

    Positive values speak for a random string.  Rare pairs are smoothed with
    how often their second character occurs at all; what neither kind of
    sample has speaks for neither, and without samples every ratio is 0.
    """
    counts = (samples.filter("token is not null and is_random is not null")
              .select("is_random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("pair")
              .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")))
    seen = {row["pair"]: (row["random"], row["ordinary"]) for row in counts.collect()}  # at most CHARS ** 2 rows
    random, ordinary = (_transitions([seen.get(pair, (0, 0))[kind] for pair in range(CHARS ** 2)]) for kind in (0, 1))
    return [math.log(r / o) for r, o in zip(random, ordinary)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    return bind(_pairs(token), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.size(pairs))


def _found(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of a pattern's matches that ``keep`` accepts, from the lengths of the matches and the gaps."""
    def step(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        spans = F.concat(state["spans"], span)
        if keep is not None:
            spans = F.when(keep(pair["hit"]), spans).otherwise(state["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    def fold(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast(SPANS).alias("spans"))
        # Most texts have no match and are not split.
        return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(F.array().cast(SPANS))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), fold)


def _has_value(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGN, 2)) >= MIN_VALUE


def base_spans(text: Column) -> Column:
    """Spans (start, kind, end) of known credential patterns in code points, by start and kind."""
    return F.array_sort(F.concat(_found(text, ASSIGN, 0, _has_value), _found(text, ACCESS, 1), _found(text, HEX, 2)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_kind(kind: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind))


def scan_secrets(docs: DataFrame, ratios: list[float], threshold: float = 1.0) -> DataFrame:
    """Secrets of every text of ``docs`` (``doc_id``, ``text``; null is empty).

    Returns doc_id, the number of matches per base kind, base_sha256 (digest
    of the base spans' list) and spans: all spans, with the random-looking
    strings that no base span touches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    looks_random = _found(text, CANDIDATE, 3, lambda hit: randomness(hit, ratios) > threshold)
    found = docs.select("doc_id", base_spans(text).alias("base"), looks_random.alias("random"))
    new = F.filter("random", lambda r: ~F.exists(
        F.col("base"), lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    counts = [_count_kind(kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("base", new))).alias("spans"))


def redact_secrets(text: Column, ratios: list[float], threshold: float = 1.0) -> Column:
    """The text with every secret value replaced by ``<secret>``; what names an assigned value stays."""
    def replace(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        parts = F.zip_with(F.split(text, pattern, -1), hits,
                           lambda gap, hit: F.concat(gap, F.coalesce(new(hit), F.lit(""))))
        return F.array_join(parts, "")

    text = replace(text, ASSIGN, lambda hit: F.when(
        _has_value(hit), F.concat(F.regexp_extract(hit, ASSIGN, 1), F.lit(REDACTED))).otherwise(hit))
    text = F.regexp_replace(F.regexp_replace(text, ACCESS, REDACTED), HEX, REDACTED)
    return replace(text, CANDIDATE, lambda hit: F.when(randomness(hit, ratios) > threshold, REDACTED).otherwise(hit))


def label_strings(docs: DataFrame, texts: int = 20_000) -> DataFrame:
    """Labelled strings from about ``texts`` whole texts, chosen by a hash of their id.

    Values that the base patterns find are random strings; other words of 8
    or more letters, digits, dashes and underscores are ordinary ones.
    """
    share = min(1.0, texts / max(1, docs.count()))
    rows = docs.filter((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000) & F.col("text").isNotNull())
    secret = F.concat(F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    words = F.regexp_extract_all(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "text", ASSIGN, " "), ACCESS, " "), HEX, " "), F.lit(r"[A-Za-z0-9_-]{8,}"), F.lit(0))
    return rows.select(F.explode(secret).alias("token"), F.lit(True).alias("is_random")).unionByName(
        rows.select(F.explode(words).alias("token"), F.lit(False).alias("is_random")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan_secrets(docs, learn_randomness(label_strings(docs)))
