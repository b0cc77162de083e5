"""Decoding message columns into typed rows, with a choice of drop or fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.orders import (
    PRICE_TYPE,
    decoded_order_array,
    parse_key_count_csv,
    parse_order_csv,
)

ON_ERROR = ("drop", "fail")


def _check(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def _fail_on(bad, message: str):
    """A filter that keeps every row but raises when ``bad`` holds for one."""
    return F.when(bad, F.raise_error(F.lit(message))).isNull()


def with_decoded_orders(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                        price_type: str = PRICE_TYPE, text_id: bool = False) -> DataFrame:
    """``keep`` columns plus order_id, province_id, order_price and ``valid`` for every row.

    The decode runs once per message, as a generator: filters on ``valid``
    stay above it instead of being pushed down with a second parse.
    """
    return df.select(*(keep or []), F.inline(decoded_order_array(F.col(value), price_type, text_id)))


def decode_orders(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                  on_error: str = "drop", price_type: str = PRICE_TYPE, text_id: bool = False) -> DataFrame:
    """Typed JSON orders: ``keep`` columns plus order_id, province_id, order_price.

    Invalid messages are dropped, or fail the job with ``on_error="fail"``.
    With ``text_id`` a message needs a string as ``orderId``.
    """
    _check(on_error)
    keep = keep or []
    d = with_decoded_orders(df, value, keep, price_type, text_id)
    if on_error == "fail":
        d = d.where(_fail_on(~F.col("valid"), "undecodable JSON order message"))
    else:
        d = d.where(F.col("valid"))
    return d.select(*keep, "order_id", "province_id", "order_price")


def parse_csv_orders(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                     on_error: str = "drop", price_type: str = PRICE_TYPE,
                     with_id: bool = False) -> DataFrame:
    """Typed CSV orders: ``keep`` plus province_id and order_price (and order_id).

    Guarded messages are always skipped; bad ones are dropped or fail the job.
    """
    _check(on_error)
    keep = keep or []
    d = df.withColumn("_order", parse_order_csv(value, price_type)).where(~F.col("_order.guarded"))
    if on_error == "fail":
        d = d.where(_fail_on(F.col("_order.bad"), "malformed CSV order message"))
    else:
        d = d.where(~F.col("_order.bad"))
    cols = ["_order.order_id"] if with_id else []
    return d.select(*keep, *cols, "_order.province_id", "_order.order_price")


def parse_key_counts(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                     on_error: str = "drop") -> DataFrame:
    """Typed key/count rows: ``keep`` plus province (exact text) and count."""
    _check(on_error)
    keep = keep or []
    d = df.withColumn("_kc", parse_key_count_csv(value)).where(~F.col("_kc.guarded"))
    if on_error == "fail":
        d = d.where(_fail_on(F.col("_kc.bad"), "malformed key/count message"))
    else:
        d = d.where(~F.col("_kc.bad"))
    return d.select(*keep, "_kc.province", "_kc.count")


def split_fields(line: str = "line", sep: str = "\t"):
    """Array of the fields of a delimited line (all kept, empty ones included)."""
    return F.split(F.col(line), sep, -1)


def strict_int(field, what: str):
    """The field as INT; a value that is not a valid integer fails the job."""
    value = field.try_cast("int")
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"not an integer in {what}: "),
                                                          F.coalesce(field, F.lit("NULL")))))\
            .otherwise(value)
