"""Exact top-k search by inner product over integer vectors.

Candidates are processed by descending length.  Vectors are rotated onto the
singular directions of all candidates, so the first few coordinates hold most
of an inner product; the Cauchy-Schwarz inequality bounds the rest, and only
candidates that can still enter a query's best k are computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.llm.storage import saved

LONGEST = 1024
BLOCK_ROWS, MAX_BLOCKS = 16_384, 4096
QUERY_ROWS = 4096
STEP = 1024
LEADING = 16
NOTHING = -np.iinfo(np.int64).max


def to_integers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of integers, short ones filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def singular_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, strongest first, from sums of products."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(products, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas().sort_values("cell")  # width ** 2 rows
    return np.linalg.eigh(cells["value"].to_numpy().reshape(width, width))[1][:, ::-1]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``left`` with every row of ``right``."""
    real_left, real_right = left.astype(float), right.astype(float)
    largest = np.abs(real_left).max(initial=0) * np.abs(real_right).max(initial=0) * left.shape[1]
    if largest < 2.0**53:  # exact in doubles, which are much faster
        return (real_left @ real_right.T).astype(np.int64)
    if largest < 2.0**62:
        return left @ right.T
    return (left.astype(object) @ right.T.astype(object)).astype(np.int64)  # fails if a product is no long


def keep_best(scores: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every row with their places; equal scores go by the smaller place."""
    chosen = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    last = np.take_along_axis(scores, chosen, axis=1).min(axis=1)
    tied = (last > NOTHING) & (np.count_nonzero(scores >= last[:, None], axis=1) > k)
    if tied.any():
        chosen[tied] = np.lexsort((places[tied], -scores[tied]), axis=1)[:, :k]
    return np.take_along_axis(scores, chosen, axis=1), np.take_along_axis(places, chosen, axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, block: np.ndarray,
                  block_ids: np.ndarray, directions: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``k`` best scores and their places in ``block``; NOTHING where there are fewer.

    ``block`` is ordered by id; ``least`` holds scores below which a query needs no candidate.
    """
    lengths = np.linalg.norm(block.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    turned, turned_queries = block @ directions, queries @ directions
    rest = np.linalg.norm(turned[:, LEADING:], axis=1)
    rest_queries = np.linalg.norm(turned_queries[:, LEADING:], axis=1)
    query_lengths = np.linalg.norm(queries.astype(float), axis=1)
    best, least = np.full((len(queries), k), NOTHING), least.copy()
    places = np.zeros((len(queries), k), np.int64)
    for at in range(0, len(order), STEP):
        some = order[at:at + STEP]
        slack = 1e-6 * (1 + query_lengths * lengths[some[0]])  # for rounding
        live = np.flatnonzero(query_lengths * lengths[some[0]] + slack >= least)
        if not len(live):
            break  # all later candidates are shorter
        bound = (turned_queries[live, :LEADING] @ turned[some, :LEADING].T
                 + rest_queries[live, None] * rest[some] + slack[live, None])
        possible = bound >= least[live, None]
        some, possible = some[possible.any(axis=0)], possible[:, possible.any(axis=0)]
        scores = np.where(possible & (query_ids[live, None] != block_ids[some]),
                          inner_products(queries[live], block[some]), NOTHING)
        best[live], places[live] = keep_best(
            np.hstack([best[live], scores]), np.hstack([places[live], np.broadcast_to(some, scores.shape)]), k)
        worst = best[live].min(axis=1)
        least[live] = np.where(worst > NOTHING, np.maximum(least[live], worst), least[live])
    return best, places


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector`` (array of long).  Scores are exact; the
    job fails if one does not fit a long.  Rows with a query's own id are no candidates for it; equal
    scores go by the smaller vec_id.  Null vectors or ids take no part,
    shorter vectors count as filled with zeros, and a repeated query counts
    once.  Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usable = "vec_id is not null and vector is not null"
    rows = vectors.select("vec_id", "vector").filter(usable).withColumn("length", length)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = "query_id long, vec_id long, score long"
    if not count or not width:
        return spark.createDataFrame([], found).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    directions = singular_directions(rows, width)

    blocks = min(MAX_BLOCKS, math.ceil(count / BLOCK_ROWS))
    rows = saved(rows.repartitionByRange(blocks, F.desc("length"), "vec_id")
                 .withColumn("block", F.spark_partition_id()), "vectors-by-length")
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toPandas().sort_values("vec_id")
    first, first_ids = matrix(longest["vector"], width), longest["vec_id"].to_numpy()

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[at:at + QUERY_ROWS]
                none = np.full(len(part), -np.inf)
                best = best_in_block(matrix(part["vector"], width), part["vec_id"].to_numpy(), none, first, first_ids,
                                     directions, k)[0].min(axis=1)
                yield part.assign(least=np.where(best > NOTHING, best, -np.inf))

    asked = queries.select("vec_id", "vector").filter(usable).distinct().withColumn("length", length)
    asked = saved(asked.mapInPandas(start, "vec_id long, vector array<long>, length double, least double"), "queries")
    groups = math.ceil(max(1, asked.count()) / QUERY_ROWS)

    # Queries go to the blocks whose longest vector could still matter.
    reach = F.array(*[F.struct(F.lit(r["block"]).alias("block"), F.lit(r["length"]).alias("length")) for r in
                      rows.groupBy("block").agg(F.max("length").alias("length")).collect()])
    sent = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.transform(F.filter(reach, lambda b: b["length"] * F.col("length") * (1 + 1e-6) + 1 >= F.col("least")),
                                       lambda b: b["block"])))
    shared = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        block = block.sort_values("vec_id")
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        best, places = best_in_block(matrix(asked["vector"], width), query_ids, asked["least"].to_numpy(),
                                     matrix(block["vector"], width), ids, directions, k)
        found = best > NOTHING
        return pd.DataFrame({"query_id": query_ids[np.nonzero(found)[0]], "vec_id": ids[places[found]], "score": best[found]})

    matches = sent.groupBy("block", "group").cogroup(shared.groupBy("block", "group")).applyInPandas(search, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        "vec_id", to_integers(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"))
