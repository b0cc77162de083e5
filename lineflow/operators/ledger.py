"""The order ledger: one current row per order id, from a topic that repeats and resends records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators.records import decode_orders
from lineflow.sources.keyed import PARTS, KeyedTable

LEDGER_SCHEMA = ("order_id string, province_id int, order_price decimal(18,2), ts timestamp, kafka_partition int, "
                 "kafka_offset bigint, topic string")
# Of two records of an order, the later one counts.
RECENCY = ["ts", "kafka_partition", "kafka_offset", "topic"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """The latest row of every order id; a much repeated id is reduced in each task first."""
    newest = F.max(F.struct(*RECENCY, "province_id", "order_price")).alias("newest")
    return orders.groupBy("order_id").agg(newest).select(
        "order_id", *[F.col(f"newest.{name}") for name in ("province_id", "order_price", *RECENCY)])


def order_ledger(spark: SparkSession, path: str, parts: int = PARTS) -> KeyedTable:
    """The ledger stored at ``path``."""
    return KeyedTable(spark, path, LEDGER_SCHEMA, ["order_id"], parts)


def merge_orders(ledger: KeyedTable, records: DataFrame) -> None:
    """Take landed topic records into the ledger; undecodable ones and those without a text id are left out.

    Batches may come in any order, overlap and be repeated.
    """
    ledger.merge(decode_orders(records, keep=RECENCY, text_id=True), latest_orders)
