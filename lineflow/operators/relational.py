"""Keyed reductions, lookups and top-k over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_by_key(df: DataFrame, keys: list[str], value: Column | str, total: str = "total",
               cast: str | None = None) -> DataFrame:
    """Keyed sum (partial sums are combined map-side, so hot keys are cheap)."""
    v = _col(value)
    if cast:
        v = v.cast(cast)
    return df.groupBy(*keys).agg(F.sum(v).alias(total))


def global_sum(df: DataFrame, value: Column | str, total: str = "total",
               count: str | None = None) -> DataFrame:
    """One-row BIGINT sum (0 for no rows), optionally with the row count."""
    aggs = [F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.agg(*aggs)


def collect_by_key(df: DataFrame, keys: list[str], value: str, values: str = "values",
                   n: str | None = None) -> DataFrame:
    """Each key's values as one sorted list, repeats kept.

    The list is the output, so all values of a key end in one row; the
    collection is built map-side and merged per key.
    """
    out = df.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(values))
    if n:
        out = out.withColumn(n, F.size(values).cast("bigint"))
    return out


def last_wins(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: ``cols`` of the row with the greatest ``order``.

    ``max_by`` over a struct of the order columns is a partial aggregate, so
    a key with many rows is reduced before the shuffle.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in cols])


def max_record_by(df: DataFrame, keys: list[str], by: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the record with the greatest ``by`` (later fields break ties)."""
    return last_wins(df, keys, by, cols)


def top_k(df: DataFrame, key: str, metric: str, k: int = 3, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the greatest ``metric``, ties to the smaller ``key``, ranked 1..k.

    ``orderBy().limit(k)`` runs as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition reach the final step.
    """
    order = [F.col(metric).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], key: str, metric: str, k: int = 3,
                    rank: str = "rank") -> DataFrame:
    """Top ``k`` rows of every group by ``metric`` desc, ties to the smaller ``key``."""
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc(), F.col(key).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


# Copies of one row value emitted per task by the multiset operations.
COPIES_PER_CHUNK = 100_000


def _side_counts(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Per distinct row value: its count in ``a`` (m) and in ``b`` (n), combined map-side."""
    tagged = (a.select(*cols, F.lit(1).cast("bigint").alias("_a"), F.lit(0).cast("bigint").alias("_b"))
               .unionByName(b.select(*cols, F.lit(0).cast("bigint").alias("_a"),
                                     F.lit(1).cast("bigint").alias("_b"))))
    return tagged.groupBy(*cols).agg(F.sum("_a").alias("_m"), F.sum("_b").alias("_n"))


def _replicate(counts: DataFrame, cols: list[str], copies, chunk: int) -> DataFrame:
    """``copies`` rows of every value, generated in chunks spread over tasks.

    A value with many copies is split into chunks of at most ``chunk``
    copies; chunks are shuffled by (value, chunk id) before being expanded,
    so one hot value does not make one task emit all of its copies.
    """
    c = counts.select(*cols, copies.alias("_c")).where(F.col("_c") > 0)
    chunks = c.select(*cols, "_c", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.floor((F.col("_c") - 1) / chunk).cast("bigint")))
                      .alias("_chunk"))
    sized = chunks.withColumn("_k", F.least(F.lit(chunk).cast("bigint"), F.col("_c") - F.col("_chunk") * chunk))
    spread = sized.repartition(*[F.col(x) for x in cols], F.col("_chunk"))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_k"))).alias("_i")).drop("_i")


def multiset_intersect(a: DataFrame, b: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Rows of ``a`` and ``b`` with min(m, n) copies of a value seen m and n times."""
    cols = a.columns
    return _replicate(_side_counts(a, b, cols), cols, F.least("_m", "_n"), chunk)


def multiset_except(a: DataFrame, b: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Rows of ``a`` less those of ``b``: max(m - n, 0) copies of each value."""
    cols = a.columns
    return _replicate(_side_counts(a, b, cols), cols, F.greatest(F.col("_m") - F.col("_n"), F.lit(0)), chunk)
