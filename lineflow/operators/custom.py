"""Caller-supplied per-row and per-key logic, run as Arrow-batched pandas code.

These are the only operators that leave the JVM; every other operator is
built from Spark expressions.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def custom_flat_map(df: DataFrame, fn: Callable[..., pd.DataFrame], schema: StructType | str,
                    setup: Callable[[], Any] | None = None) -> DataFrame:
    """Turn each row into zero or more rows with ``fn``.

    ``fn(batch)`` (or ``fn(batch, resource)`` when ``setup`` is given) maps a
    pandas batch of input rows to a pandas frame of output rows.  ``setup``
    runs once per task, for resources such as compiled patterns or clients.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup is not None else None
        for batch in batches:
            out = fn(batch, resource) if setup is not None else fn(batch)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def custom_reduce_by_key(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                         schema: StructType | str, combinable: bool = True) -> DataFrame:
    """Reduce all rows of each key with ``fn(group) -> rows``.

    When ``combinable`` (the default), ``fn`` must accept its own output as
    input, like a combiner: every input partition first reduces its own
    rows per key (batch by batch, then once more over the partial rows),
    and each key's partial results are then reduced in one final call.  A
    hot key thus costs one partial row per input partition, and the
    assignment of rows to reductions is deterministic, so a recomputed task
    gives the same partials.  With ``combinable=False`` each key is reduced
    in one call, so a key's rows must fit in one task's memory.
    """
    if not combinable:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out_cols = [f.name for f in struct.fields]

    def reduce_frame(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [fn(group)[out_cols] for _, group in frame.groupby(keys, sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True) if parts else frame.iloc[0:0][out_cols]

    def combine_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partials = [reduce_frame(batch) for batch in batches if len(batch)]
        if partials:
            yield reduce_frame(pd.concat(partials, ignore_index=True))

    partial = df.mapInPandas(combine_partition, struct)
    return partial.groupBy(*keys).applyInPandas(fn, struct)
