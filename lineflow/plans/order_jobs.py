"""Batch jobs over the landed order topics (JSON and CSV) and key/count messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.formats import kv_line, tab_line, tuple_line
from lineflow.functions import orders as order_messages
from lineflow.functions.orders import encode_order_json
from lineflow.operators import audit, ledger, prices, revenue
from lineflow.operators.records import decode_orders, parse_csv_orders, parse_key_counts, with_decoded_orders
from lineflow.operators.relational import max_record_by, top_k
from lineflow.plans.common import CSV_ORDERS_SQL, VALID_ORDER_JSON_SQL, VALID_ORDERS_SQL, output_dir, save_result
from lineflow.operators.partitioning import spread
from lineflow.sources.tables import read_table
from lineflow.sources.topics import publish_to_kafka

ENVELOPE_KEYS = ["kafka_partition", "kafka_offset"]


def _json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed JSON order topic, spread over the cores when it scans as too few splits."""
    return spread(read_table(spark, data_dir, "order_json"))


def parse_order_json(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed orders from the JSON topic; undecodable messages dropped (or failing the job)."""
    raw = _json_topic(spark, data_dir)
    return decode_orders(raw, "value", keep=ENVELOPE_KEYS, on_error=on_error)


PARSE_ORDER_JSON_SQL = f"""SELECT kafka_partition, kafka_offset, order_id, province_id, order_price
FROM ({VALID_ORDERS_SQL})"""


def parse_order_csv(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed orders from ``id,province,price`` messages; the id is discarded."""
    raw = read_table(spark, data_dir, "order_csv")
    return parse_csv_orders(raw, "value", keep=ENVELOPE_KEYS, on_error=on_error)


PARSE_ORDER_CSV_SQL = f"""SELECT kafka_partition, kafka_offset, province_id, order_price
FROM ({CSV_ORDERS_SQL})"""


def parse_key_count_csv(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed (province, count) rows from ``province,count`` messages; the key stays exact."""
    raw = read_table(spark, data_dir, "count_csv")
    return parse_key_counts(raw, "value", keep=ENVELOPE_KEYS, on_error=on_error)


KEY_COUNTS_SQL = """SELECT kafka_partition, kafka_offset, f[1] AS province,
  TRY_CAST(trim(f[2]) AS INTEGER) AS count
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM count_csv
      WHERE value IS NOT NULL AND value <> '' AND NOT regexp_full_match(value, ',+'))
WHERE len(f) = 2 AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL"""

PARSE_KEY_COUNT_CSV_SQL = KEY_COUNTS_SQL


def order_json_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split the JSON order topic into accepted orders and a quarantine of undecodable messages.

    One scan and one decode write both tables, as the two partitions of one
    dataset: ``status=accepted`` holds (kafka_partition, kafka_offset,
    order_id, province_id, order_price), ``status=quarantine`` the raw
    (kafka_partition, kafka_offset, msg_key, value).  Returns the quarantine.
    """
    out = output_dir(spark, "order_json_validation", output)
    raw = _json_topic(spark, data_dir)
    d = with_decoded_orders(raw, "value", keep=[*ENVELOPE_KEYS, "msg_key", "value"])
    ok = F.col("valid")
    tagged = d.select(
        *ENVELOPE_KEYS,
        F.when(~ok, F.col("msg_key")).alias("msg_key"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.col("order_id")).alias("order_id"),
        F.when(ok, F.col("province_id")).alias("province_id"),
        F.when(ok, F.col("order_price")).alias("order_price"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("status"))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out)
    return read_quarantine(spark, out)


def _read_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    """The rows of one status, which may have no folder of its own."""
    return spark.read.schema(
        "kafka_partition int, kafka_offset bigint, msg_key string, value string, reason string, order_id string, "
        "province_id int, order_price decimal(18,2), status string").parquet(output).where(F.col("status") == status)


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    return _read_status(spark, output, "accepted").select(*ENVELOPE_KEYS, "order_id", "province_id", "order_price")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return _read_status(spark, output, "quarantine").select(*ENVELOPE_KEYS, "msg_key", "value")


ORDER_JSON_QUARANTINE_SQL = f"""SELECT kafka_partition, kafka_offset, msg_key, value
FROM order_json WHERE NOT {VALID_ORDER_JSON_SQL}"""


def province_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (DECIMAL(28,2)) and order count per province and UTC day of the JSON topic."""
    orders = decode_orders(_json_topic(spark, data_dir), "value", keep=["ts"])
    return (orders.groupBy(_utc_day("ts").alias("day"), "province_id")
                  .agg(F.sum("order_price").alias("total"), F.count(F.lit(1)).alias("orders")))


def _utc_day(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


PROVINCE_DAILY_REVENUE_SQL = f"""SELECT CAST(timezone('UTC', ts) AS DATE) AS day, province_id,
  CAST(sum(order_price) AS DECIMAL(28,2)) AS total, count(*) AS orders
FROM ({VALID_ORDERS_SQL}) GROUP BY 1, 2"""


def top_provinces_by_revenue(spark: SparkSession, data_dir: str, k: int = 3,
                             on_error: str = "drop") -> DataFrame:
    """The ``k`` provinces with the highest CSV-order revenue, ranked, ties to the smaller id."""
    orders = parse_csv_orders(read_table(spark, data_dir, "order_csv"), "value", on_error=on_error)
    totals = orders.groupBy("province_id").agg(F.sum("order_price").alias("total"))
    return top_k(totals, "province_id", "total", k).select("province_id", "total", "rank")


TOP_PROVINCES_BY_REVENUE_SQL = f"""SELECT province_id, total,
  CAST(row_number() OVER (ORDER BY total DESC, province_id) AS INTEGER) AS rank
FROM (SELECT province_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total
      FROM ({CSV_ORDERS_SQL}) GROUP BY 1)
QUALIFY rank <= 3"""


def top_provinces_by_order_count(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` provinces with the most valid JSON orders, ranked, ties to the smaller id."""
    orders = decode_orders(_json_topic(spark, data_dir), "value")
    counts = orders.groupBy("province_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "province_id", "n", k).select("province_id", "n", "rank")


TOP_PROVINCES_BY_ORDER_COUNT_SQL = f"""SELECT province_id, n,
  CAST(row_number() OVER (ORDER BY n DESC, province_id) AS INTEGER) AS rank
FROM (SELECT province_id, count(*) AS n FROM ({VALID_ORDERS_SQL}) GROUP BY 1)
QUALIFY rank <= 3"""


def largest_order_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the valid JSON order with the highest price; the later record wins ties.

    "Later" is the greatest (ts, kafka_partition, kafka_offset).
    """
    orders = decode_orders(_json_topic(spark, data_dir), "value",
                           keep=["ts", "kafka_partition", "kafka_offset"])
    cols = ["order_id", "order_price", "ts", "kafka_partition", "kafka_offset"]
    picked = max_record_by(orders, ["province_id"],
                           ["order_price", "ts", "kafka_partition", "kafka_offset"], cols)
    return picked.select("province_id", *cols)


LARGEST_ORDER_PER_PROVINCE_SQL = f"""SELECT province_id, order_id, order_price, ts, kafka_partition, kafka_offset
FROM ({VALID_ORDERS_SQL})
QUALIFY row_number() OVER (PARTITION BY province_id
  ORDER BY order_price DESC, ts DESC, kafka_partition DESC, kafka_offset DESC) = 1"""


def format_order_lines(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """CSV orders rendered as tab-joined, tuple and name=value lines.

    The key is the message key (``null`` when missing), the province in
    decimal and the price with exactly two decimals.
    """
    raw = read_table(spark, data_dir, "order_csv")
    orders = parse_csv_orders(raw, "value", keep=[*ENVELOPE_KEYS, "msg_key"], on_error=on_error)
    key, prov, price = F.col("msg_key"), F.col("province_id"), F.col("order_price").cast("decimal(18,2)")
    return orders.select(
        *ENVELOPE_KEYS,
        tab_line(key, prov, price).alias("tab_line"),
        tuple_line(key, prov, price).alias("tuple_line"),
        kv_line([("key", key), ("provinceId", prov), ("orderPrice", price)]).alias("kv_line"))


FORMAT_ORDER_LINES_SQL = f"""SELECT kafka_partition, kafka_offset,
  coalesce(msg_key, 'null') || chr(9) || CAST(province_id AS VARCHAR) || chr(9) || CAST(order_price AS VARCHAR) AS tab_line,
  '(' || coalesce(msg_key, 'null') || ',' || CAST(province_id AS VARCHAR) || ',' || CAST(order_price AS VARCHAR) || ')' AS tuple_line,
  'key=' || coalesce(msg_key, 'null') || ',provinceId=' || CAST(province_id AS VARCHAR) || ',orderPrice=' || CAST(order_price AS VARCHAR) AS kv_line
FROM ({CSV_ORDERS_SQL})"""


def encode_csv_orders(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Accepted CSV orders as JSON order messages: key = the id field, value = the JSON order."""
    orders = parse_csv_orders(read_table(spark, data_dir, "order_csv"), "value",
                              on_error=on_error, with_id=True)
    return orders.select(F.col("order_id").alias("key"),
                         encode_order_json("order_id", "province_id", "order_price").alias("value"))


def order_json_publish(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None,
                       topic: str = "sale-orders-json", outbox: str | None = None,
                       on_error: str = "drop") -> DataFrame:
    """Encode accepted CSV orders as JSON messages keyed by order id and publish them.

    With ``bootstrap_servers`` the messages go to the Kafka ``topic`` and each
    write waits for all in-sync replicas.  Without a broker they are written
    to an ``outbox`` table of (key, value) rows for a later publisher.
    Returns the published messages.
    """
    messages = encode_csv_orders(spark, data_dir, on_error)
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
        return messages
    path = output_dir(spark, "order_json_outbox", outbox)
    messages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ORDER_JSON_PUBLISH_SQL = f"""SELECT order_id AS key,
  '{{"orderId":' || to_json(order_id) || ',"provinceId":' || CAST(province_id AS VARCHAR)
  || ',"orderPrice":' || CAST(order_price AS VARCHAR) || '}}' AS value
FROM ({CSV_ORDERS_SQL})"""


RECORD_IDENTITY = ["topic", "kafka_partition", "kafka_offset"]


def order_totals_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per province, counting each topic record once.

    Landing after a consumer restart repeats records verbatim under the same
    identity (topic, partition, offset).  Only valid orders are kept before
    the de-duplication, so the shuffle on the identity carries the few
    decoded columns rather than the raw messages.
    """
    orders = decode_orders(_json_topic(spark, data_dir), "value", keep=["topic", *ENVELOPE_KEYS])
    once = orders.dropDuplicates(RECORD_IDENTITY)
    return once.groupBy("province_id").agg(F.sum("order_price").alias("total"),
                                           F.count(F.lit(1)).alias("orders"))


ORDER_TOTALS_EXACTLY_ONCE_SQL = f"""SELECT province_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total, count(*) AS orders
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset,
        CAST(json_extract_string(value, '$.provinceId') AS INTEGER) AS province_id,
        CAST(json_extract_string(value, '$.orderPrice') AS DECIMAL(18,2)) AS order_price
      FROM order_json WHERE {VALID_ORDER_JSON_SQL})
GROUP BY province_id"""


def csv_order_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split the CSV order topic into accepted orders and a quarantine with the reason.

    One scan and one parse write both tables as the two partitions of one
    dataset: ``status=accepted`` holds (kafka_partition, kafka_offset,
    order_id, province_id, order_price); ``status=quarantine`` the raw
    (kafka_partition, kafka_offset, msg_key, value) with ``reason``:
    ``guarded`` for NULL, blank or short messages, ``malformed`` for extra
    fields or bad numbers.  Returns the quarantine.
    """
    out = output_dir(spark, "csv_order_validation", output)
    raw = read_table(spark, data_dir, "order_csv")
    parsed = raw.withColumn("_o", order_messages.parse_order_csv("value"))
    ok = ~F.col("_o.guarded") & ~F.col("_o.bad")
    reason = F.when(F.col("_o.guarded"), F.lit("guarded")).when(F.col("_o.bad"), F.lit("malformed"))
    tagged = parsed.select(
        *ENVELOPE_KEYS,
        F.when(~ok, F.col("msg_key")).alias("msg_key"),
        F.when(~ok, F.col("value")).alias("value"),
        reason.alias("reason"),
        F.when(ok, F.col("_o.order_id")).alias("order_id"),
        F.col("_o.province_id").alias("province_id"),
        F.col("_o.order_price").alias("order_price"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("status"))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out)
    return _read_status(spark, out, "quarantine").select(*ENVELOPE_KEYS, "msg_key", "value", "reason")


CSV_ORDER_QUARANTINE_SQL = """SELECT kafka_partition, kafka_offset, msg_key, value,
  CASE WHEN value IS NULL OR regexp_full_match(value, '[\\x00-\\x20]*') OR len(f) < 3 THEN 'guarded'
       ELSE 'malformed' END AS reason
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM order_csv)
WHERE value IS NULL OR regexp_full_match(value, '[\\x00-\\x20]*') OR len(f) <> 3
   OR TRY_CAST(trim(f[2]) AS INTEGER) IS NULL OR TRY_CAST(trim(f[3]) AS DECIMAL(18,2)) IS NULL"""


def order_ledger(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Take the landed JSON orders into the ledger at ``path`` (a new one by default) and return it.

    One row per order id, from its latest record, so that repeated records
    and resent orders count once.
    """
    stored = ledger.order_ledger(spark, path or output_dir(spark, "order_ledger", None))
    ledger.merge_orders(stored, _json_topic(spark, data_dir))
    return stored.read().drop("topic")


ORDER_LEDGER_SQL = f"""SELECT order_id, province_id, order_price, ts, kafka_partition, kafka_offset FROM (
  SELECT json_extract_string(value, '$.orderId') AS order_id,
    CAST(json_extract_string(value, '$.provinceId') AS INTEGER) AS province_id,
    CAST(json_extract_string(value, '$.orderPrice') AS DECIMAL(18,2)) AS order_price, ts, kafka_partition, kafka_offset, topic
  FROM order_json WHERE {VALID_ORDER_JSON_SQL} AND json_type(value, '$.orderId') = 'VARCHAR')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC) = 1"""


def province_price_quantiles(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Number of orders and typical to extreme prices (p50, p90, p99) per UTC day and province.

    The orders are read once, to write one small summary per hour and
    province at ``summaries``; the answer comes from these, as it can for any
    other period of whole hours (``lineflow.operators.prices.price_quantiles``).
    """
    path = output_dir(spark, "province_price_quantiles", summaries)
    prices.hourly_prices(decode_orders(_json_topic(spark, data_dir), keep=["ts"])).write.parquet(path)
    return prices.price_quantiles(spark.read.parquet(path), [_utc_day("hour").alias("day"), "province_id"],
                                  {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def province_revenue_between(spark: SparkSession, data_dir: str, summary: str | None = None) -> DataFrame:
    """Orders and revenue of one province over one stretch of time, for every question of the counter feed.

    A feed row with a count of at least 1 asks for province 1 + seq modulo 34
    and as many minutes before its time.  The orders are taken into the
    summary at ``summary`` (a new one by default), which gives all answers
    and can give any others (``lineflow.operators.revenue``).
    """
    stored = revenue.revenue_summary(spark, output_dir(spark, "province_revenue", summary))
    revenue.add_orders(stored, decode_orders(_json_topic(spark, data_dir), keep=["ts"]))
    end = F.unix_micros("ts")
    questions = read_table(spark, data_dir, "counter_feed").where("count_field >= 1").select(
        "seq", (F.pmod("seq", F.lit(34)) + 1).cast("int").alias("province_id"),
        (end - F.col("count_field").cast("bigint") * 60_000_000).alias("start"), end.alias("end"))
    return revenue.revenue_between(stored.read(), questions).select("seq", "province_id", "orders", "total")


PROVINCE_REVENUE_BETWEEN_SQL = f"""WITH orders AS MATERIALIZED ({VALID_ORDERS_SQL}),
questions AS (SELECT seq, CAST(1 + (seq % 34 + 34) % 34 AS INTEGER) AS province_id, epoch_us(ts) AS until,
  epoch_us(ts) - CAST(count_field AS BIGINT) * 60000000 AS since FROM counter_feed WHERE count_field >= 1)
SELECT seq, q.province_id, count(o.ts) AS orders, CAST(coalesce(sum(order_price), 0) AS DECIMAL(28,2)) AS total
FROM questions q LEFT JOIN orders o ON o.province_id = q.province_id AND epoch_us(o.ts) >= since AND epoch_us(o.ts) < until
GROUP BY seq, q.province_id"""


TOPIC_TABLES = ["order_json", "order_csv", "count_csv"]


def topic_landing_audit(spark: SparkSession, data_dir: str, missing: str | None = None) -> DataFrame:
    """Records, repeats, lost offsets and lateness of every partition of the landed topics.

    Writes the lost offsets as a table at ``missing``, one row per unbroken
    range, for a job that fetches them again.
    """
    landed = None
    for name in TOPIC_TABLES:
        rows = read_table(spark, data_dir, name).select(F.lit(name).alias("source"), "topic", *ENVELOPE_KEYS, "ts")
        landed = rows if landed is None else landed.unionByName(rows)
    records = save_result(audit.with_earlier(audit.distinct_records(landed)), spark, "landed-records")
    audit.missing_ranges(records).write.parquet(output_dir(spark, "missing-offsets", missing))
    return audit.partition_audit(records)


TOPIC_LANDING_AUDIT_SQL = """WITH landed AS (
  SELECT 'order_json' AS source, topic, kafka_partition, kafka_offset, ts FROM order_json
  UNION ALL SELECT 'order_csv', topic, kafka_partition, kafka_offset, ts FROM order_csv
  UNION ALL SELECT 'count_csv', topic, kafka_partition, kafka_offset, ts FROM count_csv),
records AS (SELECT source, topic, kafka_partition, kafka_offset, min(ts) AS ts, count(*) AS copies FROM landed GROUP BY ALL),
late AS (SELECT *, greatest(0, epoch_us(max(ts) OVER (PARTITION BY source, topic, kafka_partition ORDER BY kafka_offset
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts)) AS late_us FROM records)
SELECT source, topic, kafka_partition, count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
  max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing, count(CASE WHEN late_us > 0 THEN 1 END) AS late,
  coalesce(max(late_us), 0) AS max_late_us
FROM late GROUP BY source, topic, kafka_partition"""
