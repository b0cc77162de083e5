"""Joins with size-checked broadcasts and skew-safe outer joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    optimizer picks a shuffled join (and adaptive execution may still
    convert it once real sizes are known).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def right_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """``left RIGHT JOIN right`` that tolerates hot keys on the left side.

    Spark can split a skewed partition only on the preserved side of an
    outer join, and a right join's preserved side is the right one.  The
    join is therefore written as an inner join (which adaptive execution
    splits on either side) plus the right rows whose key has no left row,
    found against the distinct left keys (combined map-side, so a hot key
    costs one row).
    """
    matched = left.join(right, on, "inner")
    left_keys = left.select(*on).distinct()
    unmatched = right.join(left_keys, on, "left_anti")
    for c in left.columns:
        if c not in on:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    return matched.unionByName(unmatched)
