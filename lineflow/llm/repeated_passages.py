"""Remove passages that repeat earlier text, byte for byte.

Every window of 100 bytes belongs to the least hash of the 24-byte strings
in it, so equal windows belong to the same hash.  Neighbouring windows of one
hash form a segment.  Segments that are equal as a whole are settled by their
digest; only where different segments share a hash, or one may repeat itself,
are the windows put in suffix order (see :mod:`lineflow.llm.suffix_order`).
A hash with very many different segments, as that of a common phrase, is split
by the least hashes of longer strings, and in the end by the digest of each
window, so that no task has to hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.llm.storage import saved
from lineflow.llm.suffix_order import repeats, words_at

LENGTH = 100
GRAM = 24
LONGER_GRAMS = (48, 96)
MAX_WINDOWS = 256
MAX_TOGETHER = 1000
PARTS = 1024
BLOCK = 1 << 18
MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = choose(values[:-span], values[span:]), span * 2
    rest = width - span
    return choose(values[:-rest], values[rest:]) if rest else values


def segments(text: bytes, gram: int = GRAM) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, least hash and possible inner repeats of each segment.

    The hashes are those of strings of ``gram`` bytes, a multiple of 8.  Long
    texts come in several blocks of bounded size.
    """
    per_window = LENGTH - gram + 1
    factors = [MULTIPLIERS[i % 3] ** np.uint64(2 * (i // 3) + 1) for i in range(gram // 8)]
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        words = words_at(np.frombuffer(text[at:at + BLOCK + LENGTH - 1], np.uint8))
        last = len(words) - gram + 8
        grams = sum(words[8 * i:8 * i + last] * m for i, m in enumerate(factors))
        grams = (grams ^ (grams >> np.uint64(32))) * MULTIPLIERS[0]
        least = _sliding(np.minimum, grams, per_window)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        counts = np.diff(np.r_[starts, len(least)])
        if counts.max() > MAX_WINDOWS:
            parts = -(-counts // MAX_WINDOWS)
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + inner * MAX_WINDOWS
            counts = np.minimum(np.repeat(counts, parts) - inner * MAX_WINDOWS, MAX_WINDOWS)
        # Where a least string occurs twice in a row, windows may repeat within their segment.
        edge = np.zeros(per_window - 1, np.uint64)
        chosen = grams[grams == _sliding(np.maximum, np.concatenate([edge, least, edge]), per_window)]
        twice = chosen[1:][chosen[1:] == chosen[:-1]]
        yield starts + at, counts, least[starts].view(np.int64), np.isin(least[starts], twice)


def _list_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The segments of all documents; of equal ones in a batch, all but the first are settled here."""
    for batch in batches:
        batch = batch.sort_values("doc")
        parts = []
        for doc, data in zip(batch["doc"], batch["data"]):
            for starts, counts, least, inner in segments(data):
                digests = np.fromiter((xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(
                    starts.tolist(), (starts + counts + LENGTH - 1).tolist())), np.uint64, len(starts))
                parts.append((np.full(len(starts), doc), starts, counts, least, inner, digests.view(np.int64)))
        if parts:
            doc, start, windows, least, inner, digest = map(np.concatenate, zip(*parts))
            found = pd.DataFrame({"doc": doc, "start": start, "windows": windows, "least": least, "inner": inner,
                                  "digest": digest})
            # The place of an earlier equal segment is smaller: same document or a smaller id.
            found["seen"] = found.duplicated(["least", "digest"]) & ~_repeated_row(batch, doc)
            yield found


def _repeated_row(batch: pd.DataFrame, doc: np.ndarray) -> np.ndarray:
    """Segments of documents whose id occurs more than once in the batch are left to the full comparison."""
    return np.isin(doc, batch.loc[batch["doc"].duplicated(keep=False), "doc"].to_numpy())


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in one hash's different segments that start earlier elsewhere."""
    rows = rows.sort_values(["doc", "start"])
    text = b"".join(rows["data"])
    sizes = rows["data"].str.len().to_numpy()
    counts = sizes - LENGTH + 1
    base = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(rows)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeats(text, base[row] + inner, LENGTH)
    at = np.flatnonzero(found)
    if not len(at):
        return pd.DataFrame({"doc": [], "start": [], "windows": []}, dtype="int64")
    first = np.r_[True, (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])]
    begin = at[first]
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[row[begin]],
                         "start": rows["start"].to_numpy()[row[begin]] + inner[begin],
                         "windows": np.diff(np.r_[np.flatnonzero(first), len(at)])})


def _window_digests(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Every window of the segments with its digest, in blocks of bounded size."""
    for at in range(0, len(rows), MAX_TOGETHER):
        part = rows.iloc[at:at + MAX_TOGETHER]
        counts = part["data"].str.len().to_numpy() - LENGTH + 1
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pd.DataFrame({
            "doc": np.repeat(part["doc"].to_numpy(), counts), "start": np.repeat(part["start"].to_numpy(), counts) + inner,
            "windows": 1, "window": [xxhash.xxh3_128_digest(data[i:i + LENGTH]) for data, n in zip(part["data"], counts.tolist())
                                     for i in range(n)]})


def _shorter_segments(rows: pd.DataFrame, gram: int) -> Iterator[pd.DataFrame]:
    """The segments cut up by the least hashes of strings of ``gram`` bytes, in blocks of bounded size."""
    for at in range(0, len(rows), MAX_TOGETHER):
        found = []
        for doc, first, data in rows.iloc[at:at + MAX_TOGETHER][["doc", "start", "data"]].itertuples(index=False):
            for starts, counts, least, inner in segments(data, gram):
                for start, windows, low, twice in zip(starts.tolist(), counts.tolist(), least.tolist(), inner.tolist()):
                    piece = data[start:start + windows + LENGTH - 1]
                    found.append((doc, first + start, windows, low, twice, xxhash.xxh3_64_intdigest(piece), piece))
        part = pd.DataFrame(found, columns=["doc", "start", "windows", "least", "inner", "digest", "data"])
        yield part.assign(digest=part["digest"].astype("uint64").to_numpy().view(np.int64))


COMPARED = "doc long, start long, windows int, least long, inner boolean, digest long, data binary, window binary"
COLUMNS = [column.split()[0] for column in COMPARED.split(", ")]


def _in_full(part: pd.DataFrame) -> pd.DataFrame:
    return part.assign(**{name: None for name in COLUMNS if name not in part})[COLUMNS]


def _comparer(gram: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compares the segments of a partition, which has whole hashes in order, many hashes at a time.

    Segments of ``common`` hashes aren't held: they are returned cut up by
    strings of ``gram`` bytes, or without it as single windows, to be
    compared by these.
    """
    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            common = batch[batch["common"]]
            yield from map(_in_full, _shorter_segments(common, gram) if gram else _window_digests(common))
            batch = batch[~batch["common"]]
            if batch.empty:
                continue
            held.append(batch)
            if sum(map(len, held)) >= 20_000:
                rows = pd.concat(held)
                done = rows["key"] != rows["key"].iloc[-1]
                if done.any():
                    yield _in_full(_compare(rows[done]))
                held = [rows[~done]]
        if held:
            yield _in_full(_compare(pd.concat(held)))

    return compare_all


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the bytes under the runs out of each text."""
    for batch in batches:
        rows = []
        for doc_id, data, runs in zip(batch["doc_id"], batch["data"], batch["runs"]):
            change = np.zeros(len(data) + 1, np.int32)
            for run in runs if runs is not None else ():
                change[run["start"]] += 1
                change[run["start"] + run["windows"] + LENGTH - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            rows.append((doc_id, len(data), len(data) - len(kept), spans, kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def _place() -> Column:
    """A document's place: its id; texts without one come first, by their hash."""
    return F.coalesce(F.col("doc_id"), F.lit(-2**62) - F.pmod(F.xxhash64("data"), F.lit(2**61)))


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """The ``windows`` (``doc``, ``start``, ``window``) of which an equal one starts earlier."""
    place, part = F.struct("doc", "start"), F.pmod(F.xxhash64("doc"), F.lit(PARTS))
    # First among a part of the documents, then among the parts' first ones; settled windows have a key of their own.
    near = Window.partitionBy("window", "part")
    windows = windows.withColumn("part", part).withColumn("seen", place > F.min(place).over(near))
    far = Window.partitionBy("window", "own")
    windows = windows.withColumn("own", F.when(F.col("seen"), F.xxhash64("doc", "start")))
    return windows.withColumn("seen", F.col("seen") | (place > F.min(place).over(far))).filter("seen")


def _judge(listed: DataFrame, max_together: int) -> DataFrame:
    """Segments that equal an earlier one (``seen``), and those that must be compared with others of their hash.

    A hash is ``common`` if more than ``max_together`` different segments share it.
    """
    # Settled segments need no partner; a key of their own spreads them evenly.
    key = F.when(F.col("seen"), F.xxhash64("doc", "start")).otherwise(F.col("least"))
    group, equal = Window.partitionBy("key"), Window.partitionBy("key", "digest")
    place = F.struct("doc", "start")
    return (listed.withColumn("key", key)
            .withColumn("mixed", F.col("inner") | (F.min("digest").over(group) != F.max("digest").over(group)))
            .withColumn("seen", F.col("seen") | (place > F.min(place).over(equal)))
            .withColumn("common", F.count_if(~F.col("seen")).over(group) > max_together)
            .filter("seen or mixed").drop("key", "mixed", "inner", "digest"))


def remove_repeats(docs: DataFrame, max_together: int = MAX_TOGETHER) -> DataFrame:
    """Cut every byte of ``docs`` (``doc_id``, ``text``) covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    strings don't cross documents and are judged on the input.  A null text
    is empty.  Rows that repeat a doc_id must repeat its text; neither is
    earlier than the other.  Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining bytes).

    At most ``max_together`` different segments of one hash are compared in one piece.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")).withColumn("doc", _place())
    listed = texts.filter(F.octet_length("data") >= LENGTH).select("doc", "data").mapInPandas(
        _list_segments, "doc long, start long, windows int, least long, inner boolean, digest long, seen boolean")
    judged = saved(_judge(listed, max_together), "segments")

    wanted = judged.filter("not seen").groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "least", "common")).alias("parts"))
    piece = F.expr(f"substring(data, cast(part.start as int) + 1, part.windows + {LENGTH - 1})")
    mixed = texts.select("doc", "data").join(wanted, "doc").select("doc", "data", F.explode("parts").alias("part")).select(
        "part.least", "part.common", "doc", "part.start", piece.alias("data"))
    run = ["doc", "start", "windows"]
    runs = judged.filter("seen").select(run)
    for gram in (*LONGER_GRAMS, None):
        # Common hashes are dealt out by document.
        key = F.when(F.col("common"), F.xxhash64("doc")).otherwise(F.col("least"))
        keyed = mixed.select(key.alias("key"), "common", "doc", "start", "data")
        compared = saved(keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_comparer(gram), COMPARED),
                         "compared-segments")
        runs = runs.unionByName(compared.filter("least is null and window is null").select(run))
        if gram is None:
            runs = runs.unionByName(_repeated_windows(compared.filter("window is not null")).select(run))
            break
        shorter = compared.filter("least is not null").drop("window").withColumn("seen", F.lit(False))
        if shorter.isEmpty():
            break
        judged = saved(_judge(shorter, max_together), "shorter-segments")
        runs = runs.unionByName(judged.filter("seen").select(run))
        mixed = judged.filter("not seen")
    runs = saved(runs.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs")), "repeated-runs")
    return texts.join(runs, "doc", "left").select("doc_id", "data", "runs").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what stays."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
