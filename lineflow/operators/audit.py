"""Audit of landed topics: lost offsets, repeated records and late ones.

A partition may hold a large share of all records, so it is cut into blocks
of offsets; each block is put in order by itself, and only its last offset
and latest time are carried to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 100_000
PARTITION = ["source", "topic", "kafka_partition"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per source, topic, kafka_partition and kafka_offset, with its ts and the number of copies."""
    return records.groupBy(*PARTITION, "kafka_offset").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))


def with_earlier(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Add to each of the :func:`distinct_records` the offset before it (``previous``) and the latest ts so far (``latest``)."""
    blocks = records.withColumn("block", F.floor(F.col("kafka_offset") / block_offsets))
    before = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy(*PARTITION, "block").agg(F.max("kafka_offset").alias("end"), F.max("ts").alias("top")).select(
        *PARTITION, "block", F.max("end").over(before).alias("end"), F.max("top").over(before).alias("top"))
    inside = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    latest = F.max("ts").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (blocks.withColumn("previous", F.lag("kafka_offset").over(inside)).withColumn("latest", latest)
            .join(carried, [*PARTITION, "block"])
            .withColumn("previous", F.coalesce("previous", "end"))
            .withColumn("latest", F.greatest("latest", "top")).drop("block", "end", "top"))


def missing_ranges(records: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets that no record has, from the result of :func:`with_earlier`."""
    return records.where(F.col("kafka_offset") - F.col("previous") > 1).select(
        *PARTITION, (F.col("previous") + 1).alias("first_offset"), (F.col("kafka_offset") - 1).alias("last_offset"))


def partition_audit(records: DataFrame) -> DataFrame:
    """Per partition: records, repeats, missing, late and max_late_us, from the result of :func:`with_earlier`.

    A record is late if one at a smaller offset has a later ts, by the
    greatest such difference.
    """
    lateness = F.greatest(F.unix_micros("latest") - F.unix_micros("ts"), F.lit(0))
    return records.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"), (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if(lateness > 0).alias("late"), F.max(F.coalesce(lateness, F.lit(0))).alias("max_late_us"))
