"""Jobs over application log files: whole entries, incidents, and the orders taken during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineflow.operators import logs
from lineflow.operators.records import decode_orders
from lineflow.plans.common import VALID_ORDERS_SQL, save_result, tokens_sql
from lineflow.sources.tables import read_table


def log_entry_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log entry with its stack trace, ready for searching and counting."""
    return logs.assemble_entries(read_table(spark, data_dir, "log_lines"))


_HEADER_SQL = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ([A-Z]+) "
               r"\[([^\]]*)\] ([^ \t]+) - ")

LOG_ENTRY_ASSEMBLY_SQL = f"""WITH marked AS (
  SELECT *, count(CASE WHEN regexp_matches(line, '{_HEADER_SQL}') THEN 1 END)
    OVER (PARTITION BY path ORDER BY line_no) AS entry FROM log_lines)
SELECT path, min(line_no) AS line_no, arg_min(ts, line_no) AS ts,
  CASE WHEN entry > 0 THEN regexp_extract(arg_min(line, line_no), '{_HEADER_SQL}', 1) END AS level,
  CASE WHEN entry > 0 THEN regexp_extract(arg_min(line, line_no), '{_HEADER_SQL}', 2) END AS thread,
  CASE WHEN entry > 0 THEN regexp_extract(arg_min(line, line_no), '{_HEADER_SQL}', 3) END AS logger,
  count(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM marked GROUP BY path, entry"""


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fault in the logs, by exceptions and stack trace, with its count, reach and first appearance."""
    return logs.error_groups(read_table(spark, data_dir, "log_lines"))


ERROR_GROUPS_SQL = f"""WITH marked AS (
  SELECT *, count(CASE WHEN regexp_matches(line, '{_HEADER_SQL}') THEN 1 END)
    OVER (PARTITION BY path ORDER BY line_no) AS entry, starts_with(line, chr(9) || 'at ') AS frame FROM log_lines),
parts AS (
  SELECT *, CASE WHEN frame THEN [string_split(substr(line, 5), '(')[1]]
    ELSE list_filter(string_split(line, ' '), lambda w: strpos(w, 'Exception:') > 1) END AS parts FROM marked),
entries AS (
  SELECT path, entry, arg_min(ts, line_no) AS ts, array_to_string(flatten(list(parts ORDER BY line_no)), chr(10)) AS signature
  FROM parts GROUP BY path, entry HAVING bool_or(NOT frame AND len(parts) > 0))
SELECT signature, count(*) AS entries,
  count(DISTINCT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END) AS nodes,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM entries GROUP BY signature"""


def exception_incidents(spark: SparkSession, data_dir: str, quiet_minutes: int = 10) -> DataFrame:
    """When each log node's outages began and ended, how many failures they had and which dominated."""
    return logs.exception_incidents(read_table(spark, data_dir, "log_lines"), quiet_minutes)


EXCEPTION_INCIDENTS_SQL = f"""WITH failures AS (
  SELECT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS node, line_no, ts,
    list_filter({tokens_sql()}, lambda w: strpos(w, 'Exception:') > 1) AS names FROM log_lines),
gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY node ORDER BY ts, line_no) > INTERVAL 10 MINUTE, true) AS new
  FROM failures WHERE len(names) > 0),
numbered AS (SELECT *, count(CASE WHEN new THEN 1 END) OVER (PARTITION BY node ORDER BY ts, line_no) AS incident FROM gaps),
spans AS (SELECT node, incident, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures FROM numbered GROUP BY 1, 2),
words AS (SELECT node, incident, word, count(*) AS n
  FROM (SELECT node, incident, unnest(names) AS word FROM numbered) GROUP BY 1, 2, 3),
top AS (SELECT *, row_number() OVER (PARTITION BY node, incident ORDER BY n DESC, word) AS place FROM words)
SELECT node, started_at, ended_at, failures, word AS top_exception
FROM spans JOIN top USING (node, incident) WHERE place = 1"""


def orders_during_incidents(spark: SparkSession, data_dir: str, quiet_minutes: int = 10) -> DataFrame:
    """Orders and revenue while each incident of a log node lasted, and outside it."""
    found = exception_incidents(spark, data_dir, quiet_minutes).select("node", "started_at", "ended_at")
    orders = decode_orders(read_table(spark, data_dir, "order_json"), keep=["ts"]).select("ts", "order_price")
    # Both feed several joins; prices per moment are all that is needed of the orders.
    return logs.orders_in_periods(save_result(found, spark, "incidents"), save_result(orders, spark, "order-prices"))


ORDERS_DURING_INCIDENTS_SQL = f"""WITH orders AS ({VALID_ORDERS_SQL}), incidents AS ({EXCEPTION_INCIDENTS_SQL}),
joined AS (
  SELECT node, started_at, ended_at, count(o.ts) AS n, coalesce(sum(order_price), 0) AS price
  FROM incidents LEFT JOIN orders o ON o.ts BETWEEN started_at AND ended_at GROUP BY ALL),
total AS (SELECT count(*) AS all_orders, coalesce(sum(order_price), 0) AS all_price FROM orders)
SELECT node, started_at, ended_at, n, CAST(price AS DECIMAL(28,2)), all_orders - n, CAST(all_price - price AS DECIMAL(28,2))
FROM joined, total"""
