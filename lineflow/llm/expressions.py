"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression named inside a lambda is otherwise computed again for every
    element that the lambda visits.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
