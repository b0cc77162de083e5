"""Parallelism of CPU-heavy per-row work on inputs that scan as too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan gives fewer.

    A table stored as one large row group is read by a single task, which
    then also does all the decoding or tokenizing.  Only such inputs are
    repartitioned (the default target is the cluster's default
    parallelism); a large table already scans as many splits and is
    returned unchanged, with no extra shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the partition count keep the plan as it is.
        return df
    return df.repartition(target) if current < target else df
