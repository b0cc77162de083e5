"""Streaming jobs over several batches: per-batch output, restart, windows and sinks."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lineflow.streaming import lines as L
from lineflow.streaming.runner import REPLAY_TRIGGER, await_done, latest_per_key
from tests.conftest import multiset, rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TOPIC = pa.schema([("kafka_offset", pa.int64()), ("kafka_partition", pa.int32()), ("topic", pa.string()),
                   ("msg_key", pa.string()), ("value", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])


class Feed:
    """A folder of landed topic files; each file added is one micro-batch."""

    def __init__(self, folder: str):
        self.folder = folder
        self.n = 0
        self.offset = 0
        os.makedirs(folder, exist_ok=True)

    def add(self, values, seconds=None):
        recs = []
        for i, v in enumerate(values):
            ts = EPOCH + dt.timedelta(seconds=seconds[i] if seconds else 1_000_000 + self.offset)
            recs.append({"kafka_offset": self.offset, "kafka_partition": 0, "topic": "t", "msg_key": None,
                         "value": v, "ts": ts})
            self.offset += 1
        pq.write_table(pa.Table.from_pylist(recs, schema=TOPIC), f"{self.folder}/batch-{self.n:04d}.parquet")
        self.n += 1

    def add_records(self, recs):
        """Add a batch of explicit (offset, value, seconds) records, e.g. repeats of earlier ones."""
        rows = [{"kafka_offset": o, "kafka_partition": 0, "topic": "t", "msg_key": None, "value": v,
                 "ts": EPOCH + dt.timedelta(seconds=sec)} for o, v, sec in recs]
        pq.write_table(pa.Table.from_pylist(rows, schema=TOPIC), f"{self.folder}/batch-{self.n:04d}.parquet")
        self.n += 1

    def stream(self, spark):
        schema = spark.read.parquet(self.folder).schema
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(self.folder)


def run(query):
    await_done(query, 600)


def json_order(p, price):
    return '{"orderId":"x","provinceId":%d,"orderPrice":%s}' % (p, price)


WINDOW_SECONDS = [1002, 1005, 1009, 1010, 1017]
WINDOW_PRICES = ["1", "2", "4", "8", "16"]
CLOSER = 1017 + 4 * 3600  # a later record that moves the watermark past every window


def window_feed(tmp_dir):
    feed = Feed(f"{tmp_dir}/in")
    feed.add([json_order(1, p) for p in WINDOW_PRICES] + [json_order(2, "1")],
             seconds=WINDOW_SECONDS + [CLOSER])
    return feed


def window_totals(spark, history, province=1):
    df = spark.read.parquet(history).where(F.col("province_id") == province)
    return sorted((int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()), r[3]) for r in
                  df.select("window_end", "window_start", "province_id", df.columns[3]).collect())


def lines_feed(tmp_dir, batches):
    folder = f"{tmp_dir}/lines"
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
    n = 0
    for b, lines in enumerate(batches):
        recs = [{"line_no": n + i, "line": s} for i, s in enumerate(lines)]
        n += len(lines)
        pq.write_table(pa.Table.from_pylist(recs, schema=schema), f"{folder}/b-{b:03d}.parquet")
    return folder


def stream_of(spark, folder):
    return spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_word_count_stream_with_restart(spark, tmp_dir):
    folder = lines_feed(tmp_dir, [["salt bread salt", "bread tea"]])
    run(L.word_counts(stream_of(spark, folder), f"{tmp_dir}/ck", f"{tmp_dir}/c", REPLAY_TRIGGER))
    lines_feed(tmp_dir, [["salt bread salt", "bread tea"], ["tea jam ", ""]])
    run(L.word_counts(stream_of(spark, folder), f"{tmp_dir}/ck", f"{tmp_dir}/c", REPLAY_TRIGGER))
    final = dict(rows(latest_per_key(spark, f"{tmp_dir}/c", ["word"])))
    assert final == {"salt": 2, "bread": 2, "tea": 2, "jam": 1, "": 1}
    second = {r["word"] for r in spark.read.parquet(f"{tmp_dir}/c").where("batch_id = 1").collect()}
    assert second == {"tea", "jam", ""}


def test_error_lines_and_running_sum(spark, tmp_dir):
    folder = lines_feed(tmp_dir, [["an error here", "ERROR only", "terror"], ["errors", "fine"]])
    run(L.error_lines(stream_of(spark, folder), f"{tmp_dir}/ck", f"{tmp_dir}/m", keep=["line_no", "line"],
                      console_rows=0, trigger=REPLAY_TRIGGER))
    assert sorted(rows(spark.read.parquet(f"{tmp_dir}/m").select("line_no", "line"))) == [
        (0, "an error here"), (2, "terror"), (3, "errors")]
    feed_dir = f"{tmp_dir}/counter"
    os.makedirs(feed_dir)
    schema = pa.schema([("seq", pa.int64()), ("count_field", pa.int32())])
    for b, vals in enumerate([[1, 2, 3], [4, 2147483647]]):
        pq.write_table(pa.Table.from_pylist([{"seq": b * 10 + i, "count_field": v} for i, v in enumerate(vals)],
                                            schema=schema), f"{feed_dir}/b{b}.parquet")
    run(L.running_sum(stream_of(spark, feed_dir), f"{tmp_dir}/ck2", f"{tmp_dir}/log", f"{tmp_dir}/tot",
                      trigger=REPLAY_TRIGGER))
    assert rows(spark.read.parquet(f"{tmp_dir}/tot")) == [(2147483657, 5)]
    log = spark.read.text(f"{tmp_dir}/log").orderBy("batch_id").collect()
    assert [(r["batch_id"], r["value"]) for r in log] == [(0, "6"), (1, "2147483657")]


def test_request_response(spark, tmp_dir):
    folder = f"{tmp_dir}/req"
    os.makedirs(folder)
    schema = pa.schema([("request_id", pa.int64()), ("arg", pa.string())])
    pq.write_table(pa.Table.from_pylist([{"request_id": 1, "arg": "hello"}, {"request_id": 2, "arg": ""},
                                         {"request_id": 3, "arg": None}, {"request_id": 4, "arg": "的 "}],
                                        schema=schema), f"{folder}/r.parquet")
    run(L.request_response(stream_of(spark, folder), f"{tmp_dir}/ck", f"{tmp_dir}/out", "!!", REPLAY_TRIGGER))
    assert multiset(rows(spark.read.parquet(f"{tmp_dir}/out"))) == multiset(
        [(1, "hello!!"), (2, "!!"), (3, None), (4, "的 !!")])


def test_word_count_on_rocksdb_state(spark, tmp_dir):
    from lineflow.session import ROCKSDB_STATE_CONF

    key, value = next(iter(ROCKSDB_STATE_CONF.items()))
    folder = lines_feed(tmp_dir, [["a b a", "c"], ["a  "]])
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        run(L.word_counts(stream_of(spark, folder), f"{tmp_dir}/ck", f"{tmp_dir}/c", REPLAY_TRIGGER))
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    assert dict(rows(latest_per_key(spark, f"{tmp_dir}/c", ["word"]))) == {"a": 3, "b": 1, "c": 1}


def test_job_restart_on_same_work_folder_adds_nothing(spark, tmp_dir):
    import os as _os

    from lineflow.plans import stream_jobs
    from tests.conftest import data_root

    data = _os.path.join(data_root(), "sf0.001")
    work = f"{tmp_dir}/work"
    first = sorted(rows(stream_jobs.order_totals_to_kv(spark, data, work=work)))
    again = sorted(rows(stream_jobs.order_totals_to_kv(spark, data, work=work)))
    assert first == again and len(first) > 0
    hashed = stream_jobs.read_directory_hash(work)
    assert hashed == {str(p): f"{t:.2f}" for p, t in first}


def test_totals_are_served_from_the_work_folder_on_a_cluster(spark, tmp_dir, monkeypatch):
    """Without a client of the caller's own, the hash lies in the shared work folder, whatever the master."""
    from lineflow.plans import stream_jobs

    feed = Feed(f"{tmp_dir}/order_json.parquet")
    feed.add([json_order(1, 2), json_order(2, 0.5), json_order(1, 3), "{"])
    setting = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: (
        "spark://cluster:7077" if key == "spark.master" else setting(conf, key, *default)))
    got = stream_jobs.order_totals_to_kv(spark, tmp_dir, work=f"file:{tmp_dir}/work")
    assert sorted(rows(got)) == [(1, Decimal("5.00")), (2, Decimal("0.50"))]
    assert stream_jobs.read_directory_hash(f"{tmp_dir}/work") == {"1": "5.00", "2": "0.50"}
    with pytest.raises(ValueError, match="mounted"):
        stream_jobs.order_totals_to_kv(spark, tmp_dir, work="hdfs://store/work")


def test_continuous_job_starts_stops_and_resumes(spark, tmp_dir):
    """A job with an endless trigger returns its running query; a replay afterwards adds only what is new."""
    import pyarrow as pa

    from lineflow.plans import stream_jobs
    from tests.conftest import write_tables

    records = [{"seq": i, "count_field": 5, "ts": None} for i in range(6)]
    schema = {"seq": pa.int64(), "count_field": pa.int32(), "ts": pa.timestamp("us", tz="UTC")}
    os.makedirs(f"{tmp_dir}/data")
    data = write_tables(f"{tmp_dir}/data", {"counter_feed": (records, schema)})
    query = stream_jobs.stream_running_sum(spark, data, work=f"{tmp_dir}/w", trigger={"processingTime": "1 second"})
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert rows(stream_jobs.stream_running_sum(spark, data, work=f"{tmp_dir}/w")) == [(30, 6)]


def test_leaderboards_of_topics_without_valid_orders(spark, tmp_dir):
    from lineflow.plans import stream_jobs
    from tests.conftest import write_tables
    from tests.test_jobs import topic_table

    data = write_tables(tmp_dir, {"order_json": topic_table([(None, "{")])})
    assert rows(stream_jobs.order_totals_to_kv(spark, data)) == []
    assert rows(stream_jobs.order_cumulative_top_k(spark, data)) == []
