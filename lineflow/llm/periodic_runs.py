"""Stretches of words that repeat with a short period, such as a phrase said over and over.

Periods are searched by octave (from 2**k up to 2**(k+1)).  For each, a text
is laid out in overlapping tiles with a boundary every 2**k words.  A run of
four periods holds a boundary from which two periods follow, so the
Z-function of the text after each boundary shows every run of the octave.
Tiles are solved on their own, on any executor; what they find of a run is
stitched together by text and period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.storage import saved

REPEATS = 4
MIN_WORDS = 6
TILE = 1024
FRAME_BYTES = 1 << 22
SPACE = r"[\x20\x09-\x0D]+"
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def word_codes(text: bytes | None) -> np.ndarray:
    """A number for each word of a text, the same for equal words."""
    return pd.factorize(np.array((text or b"").split(), dtype=object))[0].astype(np.int32)


def likely_boundaries(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every octave's step and those boundaries after which the next two steps recur within the octave.

    Strings are compared by hash, which can only add boundaries.
    """
    step, hashes = 1, (codes.astype(np.uint64) + np.uint64(1)) * MIX[0]
    while REPEATS * step <= len(codes):
        hashes = hashes[:-step] * MIX[0] + hashes[step:] * MIX[1]  # of the 2 * step words from each place
        hashes ^= hashes >> np.uint64(31)
        rows = np.zeros(-(-len(hashes) // step) * step, np.uint64)
        rows[:len(hashes)] = hashes
        rows = rows.reshape(-1, step)
        yield step, np.flatnonzero((rows[1:] == rows[:-1, :1]).any(axis=1)) * step
        step *= 2


def tiles(codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Step, first word, words and boundaries (counted from the first word) of every tile that may show a run."""
    for step, found in likely_boundaries(codes):
        size = max(TILE, 8 * step)
        for members in np.split(found, np.flatnonzero(np.diff(found // size)) + 1):
            if len(members):
                first = max(0, int(members[0]) - step)
                yield step, first, codes[first:int(members[-1]) + 5 * step], members - first


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the start."""
    n, left, right = len(values), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve(step: int, codes: np.ndarray, boundaries: np.ndarray) -> list[tuple[int, int, int]]:
    """Period, start and end of stretches whose words equal those a period later, for the octave's smallest periods."""
    found: dict[int, list[list[int]]] = {}
    for at in boundaries.tolist():
        z = z_function(codes[at:at + 5 * step].tolist())
        reach = 0  # how far a smaller period goes
        for period in range(1, min(2 * step, len(z))):
            if period >= step and z[period] >= 2 * step and reach < 2 * period:
                before = codes[max(0, at - step):at]
                unequal = np.flatnonzero(before != codes[max(0, at - step) + period:at + period])
                start = at - len(before) + (int(unequal[-1]) + 1 if len(unequal) else 0)
                parts = found.setdefault(period, [])
                if parts and parts[-1][1] >= start:
                    parts[-1][1] = max(parts[-1][1], at + z[period])
                else:
                    parts.append([start, at + z[period]])
            reach = max(reach, period + z[period])
    return [(period, start, end) for period, parts in found.items() for start, end in parts]


def _list_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, rows, size = ["key", "step", "first", "codes", "boundaries"], [], 0
    for batch in batches:
        for key, data in zip(batch["key"], batch["data"]):
            for step, first, codes, boundaries in tiles(word_codes(data)):
                rows.append((key, step, first, codes.tobytes(), boundaries.astype(np.int32).tobytes()))
                size += codes.nbytes
                if size > FRAME_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
    yield pd.DataFrame(rows, columns=names)


def _solve_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(key, period, first + start, first + end)
                for key, step, first, codes, boundaries in batch.itertuples(index=False)
                for period, start, end in solve(step, np.frombuffer(codes, np.int32), np.frombuffer(boundaries, np.int32))]
        yield pd.DataFrame(rows, columns=["key", "period", "start", "end"])


def _texts_that(may_repeat: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keep the texts with (or without) a tile that may show a run."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [any(len(at) for _, at in likely_boundaries(word_codes(data))) for data in batch["data"]]
            yield batch[np.array(found, bool) == may_repeat].astype({"doc_id": "Int64"})

    return keep


def _stitched(parts: DataFrame) -> DataFrame:
    """Whole runs (key, start, length, period) from parts (key, period, start, end) that overlap or touch."""
    earlier = Window.partitionBy("key", "period").orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    joined = parts.distinct().withColumn("new", new).withColumn("run", F.sum(F.col("new").cast("int")).over(earlier))
    length = F.max("end") + F.col("period") - F.min("start")
    return joined.groupBy("key", "period", "run").agg(F.min("start").alias("start"), length.alias("length")).filter(
        F.col("length") >= F.greatest(F.lit(MIN_WORDS), REPEATS * F.col("period"))).select("key", "start", "length", "period")


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the words that no run contains after its first period."""
    for batch in batches:
        kept = []
        for data, runs in zip(batch.pop("data"), batch["runs"]):
            words = np.array(data.split(), dtype=object)
            change = np.zeros(len(words) + 1, np.int32)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept.append(b" ".join(words[np.cumsum(change[:-1]) == 0]))
        yield batch.assign(collapsed=kept)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (``doc_id``, ``text``) and leave one period of each.

    A run is a stretch of at least four periods and six words that no
    neighbouring word extends.  Words end at ASCII white space and are
    compared exactly.  Returns doc_id, runs (start, length and period in
    words, by start and period) and collapsed (the words left, joined by one
    space).  A null text is empty.  Each row is judged by its own text, those
    that repeat a doc_id too; the runs of equal texts are searched for once.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    # Most texts have no tile to solve and are never moved.
    odd, even = (texts.mapInPandas(_texts_that(kind), "doc_id long, data binary") for kind in (True, False))
    odd = saved(odd.withColumn("key", F.sha2("data", 256)), "repetitive-texts")
    laid = odd.select("key", "data").mapInPandas(
        _list_tiles, "key string, step int, first long, codes binary, boundaries binary")
    once = laid.groupBy("key", "step", "first").agg(F.first("codes").alias("codes"), F.first("boundaries").alias("boundaries"))
    parts = once.mapInPandas(_solve_tiles, "key string, period long, start long, end long")
    run = F.struct("start", "length", "period")
    runs = saved(_stitched(parts).groupBy("key").agg(F.array_sort(F.collect_list(run)).alias("runs")), "periodic-runs")
    none = F.array().cast(runs.schema["runs"].dataType)
    mended = odd.join(runs, "key", "left").select("doc_id", "data", F.coalesce("runs", none).alias("runs")).mapInPandas(
        _collapse, f"doc_id long, runs {runs.schema['runs'].dataType.simpleString()}, collapsed binary")
    joined = F.regexp_replace(F.regexp_replace(F.col("data").cast("string"), SPACE, " "), "^ | $", "")
    return even.select("doc_id", none.alias("runs"), joined.alias("collapsed")).unionByName(
        mended.withColumn("collapsed", F.col("collapsed").cast("string")))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, from :func:`collapse_runs`."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]),
                                                   F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
