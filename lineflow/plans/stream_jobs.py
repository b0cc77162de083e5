"""Streaming jobs replayed over landed tables.

Each job reads its table as a stream of files, runs until everything
present has been processed (``availableNow``), and returns what its sink
holds at the end.  A new job keeps its state in one partition per core
(the number is fixed in its checkpoint from then on).  Pass ``trigger=DEFAULT_TRIGGER`` (and a ``work`` folder)
to run the same job continuously; a restarted job resumes from the
checkpoint under ``work``.  A continuous job is not waited for: it returns its
running ``StreamingQuery``, whose ``stop`` ends it.  Replays run as long as they
need unless ``timeout_s`` is given.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from lineflow.functions.tokens import token_class
from lineflow.operators.records import parse_csv_orders
from lineflow.plans import login_jobs
from lineflow.plans.common import CSV_ORDERS_SQL, VALID_ORDERS_SQL, tokens_sql
from lineflow.session import run_dir
from lineflow.sources.kv import DirectoryHash, HashClient, directory_factory
from lineflow.sources.tables import stream_table
from lineflow.sources.topics import topic_records
from lineflow.streaming import lines as L
from lineflow.streaming import orders as O
from lineflow.streaming import serving
from lineflow.streaming.runner import (
    REPLAY_TRIGGER,
    cores,
    latest_per_key,
    read_result,
    replayed,
    shuffle_partitions,
    start_file_sink,
)
from lineflow.streaming.state import partial_sums, running_total_state, start_keyed_state

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or run_dir(spark, job)


def _source(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    # JSON decoding is the CPU-heavy step, so the JSON topic is spread over
    # the cores when its files scan as too few splits.
    return stream_table(spark, data_dir, table, max_files, spread=(table == "order_json"))


# --- order topic ------------------------------------------------------------------------------


def order_totals_to_kv(spark: SparkSession, data_dir: str,
                       client_factory: Callable[[], HashClient] | None = None,
                       hash_name: str = "province_order_totals", work: str | None = None,
                       trigger: dict | None = None, max_files: int | None = None,
                       timeout_s: float | None = None) -> DataFrame:
    """All-time revenue per province from the JSON order stream, upserted into a hash each batch.

    Without ``client_factory`` the hash is a :class:`DirectoryHash` under
    the work folder, which every machine of a cluster must have mounted.
    Returns the final (province_id, total).
    """
    work = _work(spark, "order_totals_to_kv", work)
    factory = client_factory or directory_factory(f"{work}/hash")
    with shuffle_partitions(spark, cores(spark)):
        q = O.totals_to_kv(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint",
                           f"{work}/totals", factory, hash_name, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/totals", "province_id int, total decimal(28,2)")


def read_directory_hash(work: str, hash_name: str = "province_order_totals") -> dict[str, str]:
    """Fields of the default local hash written by :func:`order_totals_to_kv`."""
    return DirectoryHash(f"{work}/hash").read_all(hash_name)


ORDER_TOTALS_SQL = f"""SELECT province_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total
FROM ({VALID_ORDERS_SQL}) GROUP BY province_id"""


def order_totals_exactly_once_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                     trigger: dict | None = None, max_files: int | None = None,
                                     timeout_s: float | None = None) -> DataFrame:
    """Streaming revenue and order count per province, each topic record counted once."""
    work = _work(spark, "order_totals_exactly_once", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.exactly_once_totals(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint",
                                  f"{work}/totals", trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/totals", "province_id int, total decimal(28,2), orders bigint")


def province_hourly_revenue_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                   trigger: dict | None = None, max_files: int | None = None,
                                   timeout_s: float | None = None) -> DataFrame:
    """Revenue and order count per province and UTC hour, each hour written once when closed."""
    work = _work(spark, "province_hourly_revenue", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.hourly_revenue(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint",
                             f"{work}/history", trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/history", "window_start timestamp, window_end timestamp, province_id int, "
                                                 "total decimal(28,2), orders bigint")


def silent_provinces(spark: SparkSession, data_dir: str, minutes: int = 2, work: str | None = None,
                     trigger: dict | None = None, max_files: int | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """Every time a province had no order for more than ``minutes``, with the order after which it fell silent.

    A silence is reported once late orders can no longer break it, about three hours after it began.
    """
    work = _work(spark, "silent_provinces", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.silences(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint", f"{work}/silences",
                       minutes, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/silences", "province_id int, silent_since timestamp")


SILENT_PROVINCES_SQL = f"""WITH orders AS (SELECT DISTINCT province_id, ts FROM ({VALID_ORDERS_SQL})),
following AS (SELECT *, lead(ts) OVER (PARTITION BY province_id ORDER BY ts) AS next FROM orders)
SELECT province_id, ts AS silent_since FROM following
WHERE (next IS NULL OR next > ts + INTERVAL 2 MINUTE)
  AND epoch_us(ts) // 120000000 * 120000000 + 240000000 <= (SELECT max(epoch_us(ts)) FROM order_json) - 10680000000"""


def derby_memory_url(name: str | None = None) -> str:
    """An in-process Derby database that lives as long as this JVM (no server)."""
    return f"jdbc:derby:memory:{name or 'lineflow_' + uuid.uuid4().hex[:8]};create=true"


def order_window_top3_to_jdbc(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                              table: str = "PROVINCE_TOP3", jdbc_properties: dict | None = None,
                              work: str | None = None, trigger: dict | None = None,
                              max_files: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Top three provinces by revenue in each 5-second window taken every 10 seconds.

    After every batch the JDBC ``table`` holds (province_id, total) of the
    newest closed non-empty window.  Without ``jdbc_url`` an in-process
    Derby database is used.  Returns every closed window's leaderboard.
    """
    work = _work(spark, "order_window_top3", work)
    if jdbc_url is None and not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("pass jdbc_url: an in-process database is only shared by a local-mode session")
    url = jdbc_url or derby_memory_url()
    props = jdbc_properties or ({"driver": DERBY_DRIVER} if url.startswith("jdbc:derby:") else {})
    with shuffle_partitions(spark, cores(spark)):
        q = O.gap_window_top_k_to_jdbc(_source(spark, data_dir, "order_json", max_files),
                                       f"{work}/checkpoint", f"{work}/history", url, table, props,
                                       trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return _history(spark, f"{work}/history", "total")


def _history(spark: SparkSession, path: str, metric: str) -> DataFrame:
    value = "total decimal(28,2)" if metric == "total" else "n bigint"
    return read_result(spark, path, "window_start timestamp, window_end timestamp, province_id int, "
                                    f"{value}, rank int")


def order_sliding_top_k(spark: SparkSession, data_dir: str, k: int = 3, work: str | None = None,
                        trigger: dict | None = None, max_files: int | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Top ``k`` provinces by revenue over 150-second windows sliding every 10 seconds."""
    return _window_job(spark, data_dir, "order_sliding_top_k", "150 seconds", "10 seconds", "total",
                       k, work, trigger, max_files, timeout_s)


def order_sliding_top_k_by_count(spark: SparkSession, data_dir: str, k: int = 3,
                                 work: str | None = None, trigger: dict | None = None,
                                 max_files: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Top ``k`` provinces by order count over 150-second windows sliding every 10 seconds."""
    return _window_job(spark, data_dir, "order_sliding_top_k_by_count", "150 seconds", "10 seconds", "n",
                       k, work, trigger, max_files, timeout_s)


def order_tumbling_top_k(spark: SparkSession, data_dir: str, k: int = 3, work: str | None = None,
                         trigger: dict | None = None, max_files: int | None = None,
                         timeout_s: float | None = None) -> DataFrame:
    """Top ``k`` provinces by revenue in consecutive 10-second windows."""
    return _window_job(spark, data_dir, "order_tumbling_top_k", "10 seconds", None, "total",
                       k, work, trigger, max_files, timeout_s)


def _window_job(spark, data_dir, job, length, slide, metric, k, work, trigger, max_files, timeout_s):
    work = _work(spark, job, work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.window_top_k(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint",
                           f"{work}/history", length, slide, metric, k, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return _history(spark, f"{work}/history", metric)


_US = 1_000_000
_CLOSED = f"(SELECT epoch_us(max(ts)) - {3 * 3600 * _US} FROM order_json)"


def _window_sql(windows: str, metric_sql: str, metric: str) -> str:
    return f"""SELECT make_timestamp(start_us) AS window_start, make_timestamp(end_us) AS window_end,
  province_id, {metric}, CAST(row_number() OVER (PARTITION BY start_us ORDER BY {metric} DESC, province_id) AS INTEGER) AS rank
FROM (SELECT start_us, end_us, province_id, {metric_sql} AS {metric}
      FROM ({windows}) WHERE end_us <= {_CLOSED} GROUP BY start_us, end_us, province_id)
QUALIFY rank <= 3"""


_ORDERS_US = f"(SELECT epoch_us(ts) AS t, province_id, order_price FROM ({VALID_ORDERS_SQL}))"

ORDER_SLIDING_TOP_K_SQL = _window_sql(
    f"SELECT (t // {10 * _US} - i) * {10 * _US} AS start_us, (t // {10 * _US} - i) * {10 * _US} + {150 * _US} AS end_us, "
    f"province_id, order_price FROM {_ORDERS_US}, range(0, 15) r(i)",
    "CAST(sum(order_price) AS DECIMAL(28,2))", "total")
ORDER_SLIDING_TOP_K_BY_COUNT_SQL = _window_sql(
    f"SELECT (t // {10 * _US} - i) * {10 * _US} AS start_us, (t // {10 * _US} - i) * {10 * _US} + {150 * _US} AS end_us, "
    f"province_id, order_price FROM {_ORDERS_US}, range(0, 15) r(i)",
    "count(*)", "n")
ORDER_TUMBLING_TOP_K_SQL = _window_sql(
    f"SELECT t // {10 * _US} * {10 * _US} AS start_us, t // {10 * _US} * {10 * _US} + {10 * _US} AS end_us, "
    f"province_id, order_price FROM {_ORDERS_US}",
    "CAST(sum(order_price) AS DECIMAL(28,2))", "total")
ORDER_WINDOW_TOP3_SQL = _window_sql(
    f"SELECT (t // {10 * _US} + 1) * {10 * _US} - {5 * _US} AS start_us, (t // {10 * _US} + 1) * {10 * _US} AS end_us, "
    f"province_id, order_price FROM {_ORDERS_US} WHERE t % {10 * _US} >= {5 * _US}",
    "CAST(sum(order_price) AS DECIMAL(28,2))", "total")


def order_cumulative_top_k(spark: SparkSession, data_dir: str, k: int = 3, work: str | None = None,
                           trigger: dict | None = None, max_files: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """All-time top ``k`` provinces by revenue, re-ranked and replaced after every batch."""
    work = _work(spark, "order_cumulative_top_k", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.cumulative_top_k(_source(spark, data_dir, "order_json", max_files), f"{work}/checkpoint",
                               f"{work}/leaderboard", k, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/leaderboard", "province_id int, total decimal(28,2), rank int")


def order_live_serving(spark: SparkSession, data_dir: str,
                       client_factory: Callable[[], HashClient] | None = None, jdbc_url: str | None = None,
                       jdbc_properties: dict | None = None, work: str | None = None, trigger: dict | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Province totals and the latest top-three leaderboard, both served from the order topic by one job.

    Returns all that was served, or the running :class:`~lineflow.streaming.serving.OrderServing`
    for an endless ``trigger``.  ``OrderServing`` itself takes any stream.
    """
    work = _work(spark, "order_live_serving", work)
    if not (client_factory and jdbc_url) and not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("pass client_factory and jdbc_url on a cluster")
    url = jdbc_url or derby_memory_url()
    props = jdbc_properties or ({"driver": DERBY_DRIVER} if url.startswith("jdbc:derby:") else {})
    job = serving.OrderServing(lambda: _source(spark, data_dir, "order_json", max_files), work,
                               client_factory or directory_factory(f"{work}/hash"), "province_order_totals",
                               url, "PROVINCE_TOP3", props)
    with shuffle_partitions(spark, cores(spark)):
        job.start(trigger or REPLAY_TRIGGER)
    if trigger and not trigger.get("availableNow"):
        return job
    job.wait()
    return job.served(spark)


ORDER_LIVE_SERVING_SQL = f"""SELECT 'total' AS output, NULL::TIMESTAMP AS window_end, province_id, total, NULL::INTEGER AS rank
FROM ({ORDER_TOTALS_SQL})
UNION ALL SELECT 'leaderboard', window_end, province_id, total, rank FROM ({ORDER_WINDOW_TOP3_SQL})"""


PROVINCE_HOURLY_REVENUE_SQL = f"""SELECT make_timestamp(start_us) AS window_start,
  make_timestamp(start_us + {3600 * _US}) AS window_end, province_id,
  CAST(sum(order_price) AS DECIMAL(28,2)) AS total, count(*) AS orders
FROM (SELECT t // {3600 * _US} * {3600 * _US} AS start_us, province_id, order_price FROM {_ORDERS_US})
WHERE start_us + {3600 * _US} <= {_CLOSED}
GROUP BY start_us, province_id"""


ORDER_CUMULATIVE_TOP_K_SQL = f"""SELECT province_id, total,
  CAST(row_number() OVER (ORDER BY total DESC, province_id) AS INTEGER) AS rank
FROM ({ORDER_TOTALS_SQL}) QUALIFY rank <= 3"""


def kafka_topic_source(spark: SparkSession, data_dir: str, work: str | None = None,
                       trigger: dict | None = None, max_files: int | None = None,
                       timeout_s: float | None = None) -> DataFrame:
    """The JSON order topic as consumer records (topic, partition, offset, key, value, ts).

    Against a broker, :func:`lineflow.sources.topics.kafka_stream` gives the
    same columns with the per-partition trigger cap and latest starting
    offsets; here the landed topic is replayed.
    """
    work = _work(spark, "kafka_topic_source", work)
    records = topic_records(_source(spark, data_dir, "order_json", max_files))
    with shuffle_partitions(spark, cores(spark)):
        q = start_file_sink(records, f"{work}/checkpoint", f"{work}/records", trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return spark.read.parquet(f"{work}/records")


KAFKA_TOPIC_SOURCE_SQL = """SELECT topic, kafka_partition, kafka_offset, msg_key AS key, value, ts FROM order_json"""


# --- CSV orders and key/count messages -----------------------------------------------------------


def csv_order_totals(spark: SparkSession, data_dir: str, on_error: str = "drop", print_rows: bool = True,
                     work: str | None = None, trigger: dict | None = None, max_files: int | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """All-time revenue per province from CSV orders, printing every province under a batch-time header."""
    work = _work(spark, "csv_order_totals", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.csv_totals(_source(spark, data_dir, "order_csv", max_files), f"{work}/checkpoint",
                         f"{work}/totals", on_error, print_rows, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/totals", "province_id int, total decimal(28,2)")


CSV_ORDER_TOTALS_SQL = f"""SELECT province_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total
FROM ({CSV_ORDERS_SQL}) GROUP BY province_id"""


def csv_changed_order_totals(spark: SparkSession, data_dir: str, on_error: str = "drop",
                             work: str | None = None, trigger: dict | None = None,
                             max_files: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """All-time revenue per province, each batch emitting only the provinces it touched.

    Returns the sink's final content: the newest emitted total of every province.
    """
    work = _work(spark, "csv_changed_order_totals", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.csv_changed_totals(_source(spark, data_dir, "order_csv", max_files), f"{work}/checkpoint",
                                 f"{work}/changes", on_error, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return latest_per_key(spark, f"{work}/changes", ["province_id"]).select("province_id", "total")


def key_count_totals(spark: SparkSession, data_dir: str, on_error: str = "drop", work: str | None = None,
                     trigger: dict | None = None, max_files: int | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """All-time BIGINT total per province name from ``province,count`` messages."""
    work = _work(spark, "key_count_totals", work)
    with shuffle_partitions(spark, cores(spark)):
        q = O.key_count_totals(_source(spark, data_dir, "count_csv", max_files), f"{work}/checkpoint",
                               f"{work}/totals", on_error, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return spark.read.parquet(f"{work}/totals").select("province", "total")


KEY_COUNT_TOTALS_SQL = """SELECT province, CAST(sum(count) AS BIGINT) AS total FROM (
SELECT f[1] AS province, TRY_CAST(trim(f[2]) AS INTEGER) AS count
FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM count_csv
      WHERE value IS NOT NULL AND value <> '' AND NOT regexp_full_match(value, ',+'))
WHERE len(f) = 2 AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL) GROUP BY province"""


def custom_keyed_state_totals(spark: SparkSession, data_dir: str, work: str | None = None,
                              trigger: dict | None = None, max_files: int | None = None,
                              timeout_s: float | None = None) -> DataFrame:
    """Running revenue per province kept by a caller-style state function over CSV orders.

    The function is called only for provinces with new orders in a batch and
    emits their updated totals; returns the newest total of every province.
    """
    work = _work(spark, "custom_keyed_state", work)
    orders = parse_csv_orders(_source(spark, data_dir, "order_csv", max_files), "value")
    # Summed per batch of rows before the shuffle, so a busy province sends few rows to its state.
    orders = partial_sums(orders, "province_id", "order_price", "province_id int, order_price decimal(28,2)")
    with shuffle_partitions(spark, cores(spark)):
        q = start_keyed_state(orders.select("province_id", "order_price"), ["province_id"],
                              running_total_state("province_id", "order_price"),
                              "province_id int, total decimal(28,2)", "total string",
                              f"{work}/checkpoint", f"{work}/changes", trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return latest_per_key(spark, f"{work}/changes", ["province_id"]).select("province_id", "total")


# --- line, counter and request streams ---------------------------------------------------------


def stream_error_lines(spark: SparkSession, data_dir: str, needle: str = "error", console_rows: int | None = None,
                       work: str | None = None, trigger: dict | None = None,
                       max_files: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Log lines containing ``error`` (case-sensitive), emitted once each and printed per batch.

    Every matching line of a batch is printed (``console_rows`` limits the
    printout, not the output).
    """
    work = _work(spark, "stream_error_lines", work)
    with shuffle_partitions(spark, cores(spark)):
        q = L.error_lines(_source(spark, data_dir, "log_lines", max_files), f"{work}/checkpoint",
                          f"{work}/matches", needle, ["line_no", "line"], console_rows,
                          trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return read_result(spark, f"{work}/matches", "line_no bigint, line string")


STREAM_ERROR_LINES_SQL = "SELECT line_no, line FROM log_lines WHERE contains(line, 'error')"


def stream_word_count(spark: SparkSession, data_dir: str, work: str | None = None,
                      trigger: dict | None = None, max_files: int | None = None,
                      timeout_s: float | None = None) -> DataFrame:
    """Running word count over the text lines; returns every word's final count."""
    work = _work(spark, "stream_word_count", work)
    with shuffle_partitions(spark, cores(spark)):
        q = L.word_counts(_source(spark, data_dir, "text_lines", max_files), f"{work}/checkpoint",
                          f"{work}/changes", trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return latest_per_key(spark, f"{work}/changes", ["word"]).select("word", "n")


STREAM_WORD_COUNT_SQL = f"""SELECT word, count(*) AS n
FROM (SELECT unnest({tokens_sql()}) AS word FROM text_lines) GROUP BY word"""


def class_bucketed_word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                     trigger: dict | None = None, max_files: int | None = None,
                                     timeout_s: float | None = None) -> DataFrame:
    """Running word counts per token class, one sorted output per class after every batch."""
    work = _work(spark, "class_bucketed_word_count_stream", work)
    with shuffle_partitions(spark, cores(spark)):
        q = serving.class_word_counts(_source(spark, data_dir, "text_lines", max_files), work,
                                      trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return serving.word_classes(spark, work).read().select(token_class("word").alias("bucket"), "word", "n")


def stream_running_sum(spark: SparkSession, data_dir: str, work: str | None = None,
                       trigger: dict | None = None, max_files: int | None = None,
                       timeout_s: float | None = None) -> DataFrame:
    """Cumulative BIGINT sum and count of the counter stream, logging the total after every batch."""
    work = _work(spark, "stream_running_sum", work)
    with shuffle_partitions(spark, cores(spark)):
        q = L.running_sum(_source(spark, data_dir, "counter_feed", max_files), f"{work}/checkpoint",
                          f"{work}/log", f"{work}/totals", "count_field", trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return spark.read.parquet(f"{work}/totals").select("total", "n")


STREAM_RUNNING_SUM_SQL = """SELECT CAST(coalesce(sum(count_field), 0) AS BIGINT) AS total, count(*) AS n
FROM counter_feed"""


def _requests(spark, data_dir, job, suffix, work, trigger, max_files, timeout_s):
    work = _work(spark, job, work)
    with shuffle_partitions(spark, cores(spark)):
        q = L.request_response(_source(spark, data_dir, "drpc_requests", max_files), f"{work}/checkpoint",
                               f"{work}/answers", suffix, trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return spark.read.parquet(f"{work}/answers").select("request_id", "result")


def request_suffix_exclaim(spark: SparkSession, data_dir: str, work: str | None = None,
                           trigger: dict | None = None, max_files: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Answer each request with its argument plus ``!``, keeping the correlation id."""
    return _requests(spark, data_dir, "request_suffix_exclaim", "!", work, trigger, max_files, timeout_s)


def request_suffix_double(spark: SparkSession, data_dir: str, work: str | None = None,
                          trigger: dict | None = None, max_files: int | None = None,
                          timeout_s: float | None = None) -> DataFrame:
    """Answer each request with its argument plus ``!!``, keeping the correlation id."""
    return _requests(spark, data_dir, "request_suffix_double", "!!", work, trigger, max_files, timeout_s)


REQUEST_SUFFIX_EXCLAIM_SQL = "SELECT request_id, arg || '!' AS result FROM drpc_requests"
REQUEST_SUFFIX_DOUBLE_SQL = "SELECT request_id, arg || '!!' AS result FROM drpc_requests"



def login_enrichment_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                            trigger: dict | None = None, max_files: int | None = None,
                            timeout_s: float | None = None) -> DataFrame:
    """Login enrichment over a stream of new login lines, each enriched login written once.

    The side files are reduced to their last line per key once, as static
    lookups (broadcast when provably small), and every batch of login lines
    is joined with them: known users only, sex label or NULL.
    """
    work = _work(spark, "login_enrichment_stream", work)
    users, sexes = login_jobs.static_lookups(spark, data_dir)
    logins = login_jobs.login_fields(_source(spark, data_dir, "login_lines", max_files))
    enriched = (logins.join(users, "user_id", "inner").join(sexes, "sex_id", "left")
                      .select("id", "name", "sex", "time"))
    with shuffle_partitions(spark, cores(spark)):
        q = start_file_sink(enriched, f"{work}/checkpoint", f"{work}/enriched", trigger=trigger or REPLAY_TRIGGER)
    if not replayed(q, trigger, timeout_s):
        return q
    return spark.read.parquet(f"{work}/enriched").select("id", "name", "sex", "time")
