"""Array and map expressions: combining lists, upserting map entries, sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_as_empty(arr: Column | str, element_type: str = "int") -> Column:
    """The array, or an empty array when it is NULL."""
    return F.coalesce(_col(arr), F.array().cast(f"array<{element_type}>"))


def combine_lists(head, lists: list[Column | str], tail, element_type: str = "int") -> Column:
    """``[head] ++ lists... ++ [tail]``; NULL lists count as empty, NULL elements stay."""
    parts = [F.array(F.lit(head).cast(element_type))]
    parts += [null_as_empty(c, element_type) for c in lists]
    parts.append(F.array(F.lit(tail).cast(element_type)))
    return F.concat(*parts)


def map_upsert(m: Column | str, key: str, value: Column) -> Column:
    """Set ``m[key] = value``: replaced in place when present, appended otherwise.

    ``map_concat`` rejects duplicate keys, so an existing key is rewritten
    with ``transform_values`` instead.
    """
    m = _col(m)
    return F.when(F.map_contains_key(m, F.lit(key)),
                  F.transform_values(m, lambda k, v: F.when(k == F.lit(key), value).otherwise(v))
                  ).otherwise(F.map_concat(m, F.create_map(F.lit(key), value)))


def non_null_sum(arr: Column | str) -> Column:
    """BIGINT sum of the non-NULL elements (0 for a NULL or empty list)."""
    return F.aggregate(null_as_empty(arr), F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint")))
