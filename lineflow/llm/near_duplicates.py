"""Near-duplicate documents by MinHash, with odd sketches to check candidates.

Documents are sets of five-word shingles.  Those that agree on all MinHash
values of a band are candidates.  The same MinHash values, folded into a
bitmap that keeps the parity of each bit, estimate a pair's similarity from
the number of bits in which two bitmaps differ; likely pairs are confirmed
on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.components import smallest_reachable
from lineflow.llm.storage import saved

SHINGLE = 5
# A pair with a similarity of 0.75 misses all 40 bands once in four million times.
BANDS, ROWS = 40, 4
SKETCH_WORDS = 8
# Of 300,000 simulated pairs with a similarity of 0.75 none differed in more than 112 bits.
MAX_DIFFERENCE = 120
# Large groups are compared by sketches of more values, which tell 0.75 from 0.65, and then by sketches
# that tell it from 0.70 (six standard deviations each): values, 64-bit words, most differing bits.
FINE_SKETCHES = {"fine": (1024, 64, 605), "finer": (4096, 256, 2115)}
BLOCK = 1 << 19

_random = np.random.default_rng(20240501)
MULTIPLIERS = _random.integers(1, 2**63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHINGLE_MULTIPLIERS = _random.integers(1, 2**63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FINE_MULTIPLIERS = _random.integers(1, 2**63, size=4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    if len(words) < SHINGLE:
        hashed = np.concatenate([hashed, np.full(SHINGLE - len(words), len(words), np.uint64)])
    last = len(hashed) - SHINGLE + 1
    total = np.zeros(last, np.uint64)
    for i, multiplier in enumerate(SHINGLE_MULTIPLIERS):
        total += hashed[i:i + last] * multiplier
    return np.unique(total ^ (total >> np.uint64(29)))


def min_hashes(hashes: np.ndarray, multipliers: np.ndarray = MULTIPLIERS) -> np.ndarray:
    """The smallest value of a non-empty set under every hash function."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    step = BLOCK // len(multipliers)
    for at in range(0, len(hashes), step):
        np.minimum(least, (hashes[at:at + step, None] * multipliers).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band from its MinHash values and its number."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = (key ^ row) * MIX
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def odd_sketch(least: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Bitmap of ``words`` 64-bit words: which bits an odd number of the MinHash values fall on."""
    salted = (least ^ (np.arange(1, len(least) + 1, dtype=np.uint64) * MIX)) * MULTIPLIERS[0]
    shift = np.uint64(65 - (64 * words).bit_length())
    bits = np.bincount((salted >> shift).astype(np.int64), minlength=64 * words) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, content (digest of the set, null if empty), bands and sketch of every text."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text)
                if len(found):
                    least = min_hashes(found)
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), digest, band_keys(least), odd_sketch(least)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, content binary, bands array<long>, sketch array<long>")


def _differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)


def _full_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and all shingles of the documents in ``ids``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [
                    shingles(t).view(np.int64) for t in part["text"]]})

    return texts.join(ids, "doc_id").select("doc_id", "text").mapInPandas(read, "doc_id long, shingles array<long>")


def _fine_sketches(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and the ``FINE_SKETCHES`` of the documents in ``ids``, which have words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least = [min_hashes(shingles(t), FINE_MULTIPLIERS) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                name: [odd_sketch(values[:n], words) for values in least] for name, (n, words, _) in FINE_SKETCHES.items()})

    return texts.join(ids, "doc_id").select("doc_id", "text").mapInPandas(
        sign, "doc_id long, fine array<long>, finer array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of sets whose similarity is at least ``percent``."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                           F.col("sketch").alias(f"sketch_{name}"))

    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    likely = saved(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter((smaller * 100 >= larger * percent) & (_differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= MAX_DIFFERENCE))
        .select("a", "b"), "likely-pairs")
    ids = saved(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-documents")

    full = saved(_full_sets(texts, ids), "likely-sets")
    both = (likely.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    total = F.size("set_a") + F.size("set_b")
    return (both.withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
            .filter(F.col("shared") * 100 >= (total - F.col("shared")) * percent).select("a", "b"))


def _split_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members (band, doc_id, root) of buckets that span several components."""
    placed = saved(members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")), "placed-members")
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return saved(placed.join(saved(split.select("band"), "split-buckets"), "band"), "split-members")


def _possible_links(placed: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Bucket members that can still have a link, with n_shingles and how many of them are ``common``.

    A shingle that no other of these documents has is in no intersection.  A
    document with too many of its own links with nothing in its buckets,
    however large they are.
    """
    own = _full_sets(texts, saved(placed.select("doc_id").distinct(), "split-documents")).select(
        "doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1").groupBy("doc_id").agg(
        F.count("*").alias("own"))
    sizes = sets.join(own, "doc_id", "left").select(
        "doc_id", "n_shingles", "bands", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("common"))
    sized = saved(placed.join(saved(sizes, "set-sizes"), "doc_id"), "sized-members")
    least = saved(sized.groupBy("band").agg(F.min("n_shingles").alias("least")), "bucket-sizes")
    union = F.greatest("least", "common") + F.col("n_shingles") - F.col("common")
    return saved(sized.join(least, "band").filter(F.col("common") * 100 >= union * percent).drop("least"), "possible-links")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near-duplicates of every document (``doc_id``, ``text``).

    Documents are linked if their shingle sets have a Jaccard similarity of
    at least ``percent``/100.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether
    that is its own).  Texts without words link with nothing.  Rows that
    repeat a doc_id are documents of one component; a null doc_id has a null
    component and is kept.

    Equal sets are one set from the start.  First, every member of a bucket
    is compared with its most central one, which joins groups of near copies
    of any size without listing their pairs.  In buckets that still span
    several components, members that can't link by their number of unshared
    shingles go, and the rest are compared across components by finer sketches.

    The bands and sketches are made for similarities of 0.75 or more; a lower
    ``percent`` raises ValueError.
    """
    if not 75 <= percent <= 100:
        raise ValueError(f"percent must be 75 to 100, not {percent}")
    signed = saved(signatures(docs), "signatures")
    known = signed.filter("content is not null and doc_id is not null")
    sets = saved(known.groupBy("content").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first")).select("content", "first.*"), "sets")
    # A repeated doc_id may stand for several sets: they belong together.
    repeated = known.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id")
    texts = docs.select("doc_id", "text")
    same = sets.select("content", F.col("doc_id").alias("first"))
    twins = known.join(repeated, "doc_id").join(same, "content").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    rows = sets.select(F.explode("bands").alias("band"), "doc_id")
    buckets = saved(rows.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "buckets")
    members = saved(rows.join(buckets, "band"), "bucket-members")
    # The text that copies were made from shares large buckets with most of them.
    central = saved(members.groupBy("doc_id").agg(F.sum("size").alias("weight")), "central-documents")
    leaders = saved(members.join(central, "doc_id").groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("b"))).alias("top")).select("band", (-F.col("top.b")).alias("b")),
        "leaders")
    stars = members.join(leaders, "band").filter("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = saved(_confirm(stars, sets, texts, percent).unionByName(twins), "links")
    roots = smallest_reachable(links)

    placed = _possible_links(_split_buckets(members, roots), sets, texts, percent)
    main = saved(placed.groupBy("band").agg(
        F.mode("root", True).alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
        .filter("low != high").select("band", "main"), "main-components")
    placed = saved(placed.join(main, "band"), "open-members")
    fine = _fine_sketches(texts, saved(placed.select("doc_id").distinct(), "open-documents"))
    placed = saved(placed.join(saved(fine, "fine-sketches"), "doc_id"), "open-members")
    other = placed.filter("root != main").select(
        "band", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "root", "n_shingles", "common", "bands", *FINE_SKETCHES)])
    new = (F.col("root") != F.col("root_b")) & ((F.col("root") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_b")))
    enough = F.least("common", "common_b") * (100 + percent) >= (F.col("n_shingles") + F.col("n_shingles_b")) * percent
    likely, closer = (_differing_bits(F.col(name), F.col(f"{name}_b")) <= most for name, (_, _, most) in FINE_SKETCHES.items())
    once = F.col("band") == F.array_min(F.array_intersect("bands", "bands_b"))  # of all bands that a pair shares
    pairs = placed.join(other, "band").filter(new & enough & likely & closer & once).select(
        F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    late = saved(_confirm(pairs, sets, texts, percent), "late-links")
    if not late.isEmpty():
        roots = smallest_reachable(links.unionByName(late))

    firsts = same.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "content", F.coalesce("root", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "content").join(saved(firsts, "components"), "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
