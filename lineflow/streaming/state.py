"""Custom keyed state: a caller's function folds each key's new rows into its state."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lineflow.streaming.runner import start_foreach_batch, write_batch_part

# fn(key, batches of new rows, state) -> output frames; called only for keys with new rows.
StateFn = Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]


def custom_keyed_state(df: DataFrame, keys: list[str], fn: StateFn, output_schema: StructType | str,
                       state_schema: StructType | str) -> DataFrame:
    """Apply ``fn`` per key with saved state, in update mode without timeout."""
    return df.groupBy(*keys).applyInPandasWithState(
        fn, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def start_keyed_state(df: DataFrame, keys: list[str], fn: StateFn, output_schema: StructType | str,
                      state_schema: StructType | str, checkpoint: str, changes: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`custom_keyed_state`, writing each batch's output rows under ``changes``."""
    out = custom_keyed_state(df, keys, fn, output_schema, state_schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch, changes, batch_id)

    return start_foreach_batch(out, checkpoint, "update", on_batch, trigger)


def partial_sums(df: DataFrame, key: str, value: str, schema: str) -> DataFrame:
    """The sum of ``value`` per ``key`` within each batch of rows, without a shuffle."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.dropna(subset=[value]).groupby(key, as_index=False)[value].sum()

    return df.select(key, value).mapInPandas(add, schema)


def running_total_state(key_col: str, value_col: str, total_col: str = "total"):
    """A state function keeping each key's running sum of ``value_col`` (as a decimal text state)."""
    from decimal import Decimal

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = Decimal(state.get[0]) if state.exists else Decimal(0)
        for batch in batches:
            total += batch[value_col].dropna().sum()
        state.update((str(total),))
        yield pd.DataFrame({key_col: [key[0]], total_col: [total]})

    return fold
