"""Counter-feed jobs: projection, filter, total order, running total and batch-time text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.formats import batch_time
from lineflow.operators.ordering import running_total, with_position
from lineflow.sources.tables import read_table


def counter_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value doubled in 64 bits, paired with the constant 1."""
    feed = read_table(spark, data_dir, "counter_feed")
    return feed.select("seq", (F.col("count_field").cast("bigint") * 2).alias("doubled"),
                       F.lit(1).cast("int").alias("one"))


COUNTER_DOUBLED_SQL = "SELECT seq, 2 * CAST(count_field AS BIGINT) AS doubled, 1 AS one FROM counter_feed"


def counter_at_least_ten(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Rows with count_field >= ``threshold``, flagged when even (the filter reaches the scan)."""
    feed = read_table(spark, data_dir, "counter_feed").where(F.col("count_field") >= threshold)
    return feed.select("seq", "count_field", (F.pmod(F.col("count_field"), F.lit(2)) == 0).alias("even"))


COUNTER_AT_LEAST_TEN_SQL = """SELECT seq, count_field, count_field % 2 = 0 AS even
FROM counter_feed WHERE count_field >= 10"""


def counter_sorted_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its 1-based position by count_field descending, then seq ascending."""
    feed = read_table(spark, data_dir, "counter_feed").select("seq", "count_field")
    return with_position(feed, [F.col("count_field").desc(), F.col("seq").asc()], "position")


COUNTER_SORTED_DESC_SQL = """SELECT seq, count_field,
  row_number() OVER (ORDER BY count_field DESC, seq) AS position FROM counter_feed"""


def counter_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BIGINT running total of count_field after every row, in seq order."""
    feed = read_table(spark, data_dir, "counter_feed").select("seq", "count_field")
    return running_total(feed, "count_field", [F.col("seq")], "running_total")


COUNTER_RUNNING_TOTAL_SQL = """SELECT seq, count_field,
  CAST(sum(count_field) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
  AS running_total FROM counter_feed"""


def batch_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record times as ``yyyy/MM/dd HH:mm:ss:SSS`` text in the session time zone."""
    feed = read_table(spark, data_dir, "counter_feed")
    return feed.select("seq", batch_time("ts").alias("batch_time"))


BATCH_TIME_FORMAT_SQL = """SELECT seq, strftime(timezone('UTC', ts), '%Y/%m/%d %H:%M:%S:')
  || lpad(CAST(CAST(floor(microsecond(ts) / 1000) AS INTEGER) % 1000 AS VARCHAR), 3, '0') AS batch_time
FROM counter_feed"""
