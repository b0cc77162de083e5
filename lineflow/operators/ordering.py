"""Order-dependent operators that stay distributed.

A global position or running total computed with an unpartitioned window
moves every row to one task.  These operators instead range-partition the
rows on the sort key (Spark samples the key to balance the ranges), work
inside each range, and add a per-range offset taken from a table with one
row per range.  That table is bounded by the partition count, so
broadcasting it is safe at any data size.

Range bounds come from sampling, and a new evaluation of the same plan may
sample differently.  Every pass must see the same ranges, so the
range-tagged rows are checkpointed once (see :func:`lineflow.session.freeze`)
and all passes read that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.session import freeze

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def _by_range(df: DataFrame, order: list[Column | str], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``order``: into ``num_partitions`` ranges, or as many as
    adaptive execution finds right for the data (merged partitions are still
    contiguous ranges, in order)."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def _exclusive_prefix(df: DataFrame, part: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` over all earlier ``part`` rows (one row per range)."""
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return df.select(part, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint").alias(out))


def range_bucket(df: DataFrame, order: list[Column | str], name: str = "_bucket",
                 num_partitions: int | None = None, sort: bool = False) -> DataFrame:
    """Tag rows with the index of their balanced range of ``order``, checkpointed once.

    With ``sort`` the rows are also sorted by ``order`` inside each range.
    """
    ranged = _by_range(df, order, num_partitions)
    if sort:
        ranged = ranged.sortWithinPartitions(*order)
    return freeze(ranged.withColumn(name, F.spark_partition_id()))


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` should be a total order (unique keys).  Rows are range
    partitioned and sorted on it; the record number inside a range comes
    from ``monotonically_increasing_id`` and the range offset from a count
    per range.  No row ever leaves its range, and the result stays in
    position order, partition by partition, so it can be written as an
    ordered file set.
    """
    tagged = freeze(_by_range(df, order, num_partitions)
                      .sortWithinPartitions(*order)
                      .withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _RECORD_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _exclusive_prefix(counts, "_part", "_n", "_offset")
    positioned = tagged.join(F.broadcast(offsets), part == F.col("_part"), "left")
    position = (F.coalesce(F.col("_offset"), F.lit(0))
                + F.col("_rid").bitwiseAND(F.lit(_RECORD_MASK)) + 1)
    return positioned.withColumn(name, position.cast("bigint")).drop("_rid", "_part", "_offset")


def running_total(df: DataFrame, value: Column | str, order: list[Column | str],
                  name: str = "running_total", num_partitions: int | None = None) -> DataFrame:
    """Add the BIGINT sum of ``value`` over all rows at or before each row in ``order``."""
    value = F.col(value) if isinstance(value, str) else value
    ranged = range_bucket(df.withColumn("_v", F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))),
                          order, "_part", num_partitions)
    w = (Window.partitionBy("_part").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_v").over(w))
    totals = ranged.groupBy("_part").agg(F.sum("_v").alias("_t"))
    offsets = _exclusive_prefix(totals, "_part", "_t", "_offset")
    out = local.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
               .drop("_part", "_v", "_local", "_offset"))


def position_within_key(df: DataFrame, keys: list[str], order: list[Column | str],
                        name: str = "n", bucket: str | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row among the rows of its key, in ``order``.

    A hot key may hold a large share of all rows, so a window over the key
    alone could put that share in one task.  Rows are cut into balanced
    ranges of ``order`` first (``bucket``: an existing column made by
    :func:`range_bucket`, or one made here); the window then runs per (key,
    range), and the rows of the key in earlier ranges are added from a
    per-(key, range) count, whose groups hold at most one row per range.
    """
    if bucket is None:
        df = range_bucket(df, order, "_bucket", num_partitions)
        bucket = "_bucket"
    per = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_c"))
    w_before = (Window.partitionBy(*keys).orderBy(bucket)
                .rowsBetween(Window.unboundedPreceding, -1))
    before = per.select(*keys, bucket,
                        F.coalesce(F.sum("_c").over(w_before), F.lit(0)).alias("_before"))
    w_local = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_local", F.row_number().over(w_local))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, bucket)]  # a null key is a key too
    before = before.select("_before", *[F.col(c).alias(f"_{c}") for c in (*keys, bucket)])
    out = local.join(before, same, "inner").drop(*[f"_{c}" for c in (*keys, bucket)])
    out = out.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
    drop = ["_before", "_local"] + (["_bucket"] if bucket == "_bucket" else [])
    return out.drop(*drop)


def chunk_rows(df: DataFrame, keys: list[str], value: str, order: list[Column | str],
               size: int = 4, chunk: str = "chunk", values: str = "values",
               bucket: str | None = None) -> DataFrame:
    """Cut each key's rows, in ``order``, into consecutive groups of ``size``.

    One row per group: the key, the 0-based group number and the group's
    values in order.  Only the last group of a key may be shorter.  Group
    sizes are bounded by ``size`` whatever the key's share of the rows.
    """
    pos = position_within_key(df, keys, order, "_pos", bucket=bucket)
    pos = pos.withColumn(chunk, F.floor((F.col("_pos") - 1) / size).cast("bigint"))
    grouped = pos.groupBy(*keys, chunk).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col(value).alias("v")))).alias("_items"))
    return grouped.select(*keys, chunk, F.transform("_items", lambda s: s["v"]).alias(values))
