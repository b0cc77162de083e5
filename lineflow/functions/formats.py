"""Rendering rows as text lines and times as batch-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str, null_text: str = "null") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(null_text))


def tab_line(*cols: Column | str, null_text: str = "null") -> Column:
    """Fields joined by tabs; a NULL field is written as ``null_text``.

    ``concat_ws`` alone would skip NULLs and shift the following columns, so
    every field is coalesced first.
    """
    return F.concat_ws("\t", *[_text(c, null_text) for c in cols])


def tuple_line(*cols: Column | str, null_text: str = "null") -> Column:
    """``(a,b,c)`` rendering of the fields."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text(c, null_text) for c in cols]), F.lit(")"))


def kv_line(pairs: list[tuple[str, Column | str]], null_text: str = "null") -> Column:
    """``name=value`` pairs joined by commas, in the given order."""
    parts = [F.concat(F.lit(f"{name}="), _text(c, null_text)) for name, c in pairs]
    return F.concat_ws(",", *parts)


def format_record(style: str, cols: list[Column | str], names: list[str] | None = None,
                  null_text: str = "null") -> Column:
    """One text line per row in ``style`` ``"tab"``, ``"tuple"`` or ``"kv"``."""
    if style == "tab":
        return tab_line(*cols, null_text=null_text)
    if style == "tuple":
        return tuple_line(*cols, null_text=null_text)
    if style == "kv":
        if names is None or len(names) != len(cols):
            raise ValueError("kv style needs one name per column")
        return kv_line(list(zip(names, cols)), null_text=null_text)
    raise ValueError(f"unknown style {style!r}")


# Batch-time text: year/month/day, 24-hour time and milliseconds (truncated).
BATCH_TIME_PATTERN = "yyyy/MM/dd HH:mm:ss:SSS"


def batch_time(ts: Column | str) -> Column:
    """Render a timestamp as batch-time text in the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, BATCH_TIME_PATTERN)
