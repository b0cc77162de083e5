"""Revenue over any time, the landing audit, error groups and ranked search, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lineflow.operators import audit, logs, revenue
from tests.conftest import plan_text, rows

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_revenue_of_random_times_equals_a_direct_sum(spark, tmp_dir):
    rnd = random.Random(4)
    base = int(START.timestamp()) * 10**6
    # Some orders before 1970, on the edges of blocks and at one same moment.
    moments = [base + rnd.randint(0, 10**12) for _ in range(400)] + [base + (i << 24) for i in range(40)] + [base] * 5 + [-5, 0]
    orders = [(m, rnd.randint(1, 2), Decimal(rnd.randint(-50, 900)) / 100) for m in moments]
    table = spark.createDataFrame(orders, "m long, province_id int, order_price decimal(18,2)").selectExpr(
        "timestamp_micros(m) as ts", "province_id", "order_price")
    summary = revenue.revenue_summary(spark, f"{tmp_dir}/summary", parts=4)
    early = "ts < timestamp'2025-03-04 00:00:00'"
    revenue.add_orders(summary, table.where(f"not {early}"))
    revenue.add_orders(summary, table.where(early))

    edges = [*moments[:60], *moments[-50:], *(m + 1 for m in moments[:20]), -2**62, 2**62]
    questions = [(i, rnd.randint(1, 3), rnd.choice(edges), rnd.choice(edges)) for i in range(300)]
    found = revenue.revenue_between(summary.read(), spark.createDataFrame(questions, "id int, province_id int, start long, end long"))
    got = {r["id"]: (r["orders"], r["total"]) for r in found.collect()}
    for i, province, start, end in questions:
        inside = [price for m, p, price in orders if p == province and start <= m < end]
        assert got[i] == (len(inside), sum(inside, Decimal(0))), (start, end)
    assert "CartesianProduct" not in plan_text(found) and "NestedLoop" not in plan_text(found)


def test_audit_carries_over_blocks_of_offsets(spark):
    seconds = {0: 10, 1: 50, 5: 20, 6: 49, 17: 60, 18: 50}  # offsets 2-4 and 7-16 are lost
    landed = [("t", "a", 0, o, START + dt.timedelta(seconds=s)) for o, s in [*seconds.items(), (5, 20)]]
    records = audit.with_earlier(audit.distinct_records(spark.createDataFrame(
        landed, "source string, topic string, kafka_partition int, kafka_offset long, ts timestamp")), block_offsets=4)
    assert rows(audit.partition_audit(records)) == [("t", "a", 0, 6, 1, 13, 3, 30_000_000)]
    assert sorted(rows(audit.missing_ranges(records))) == [("t", "a", 0, 2, 4), ("t", "a", 0, 7, 16)]


def test_error_groups_by_names_and_frames(spark):
    header = "2025-03-01 00:00:00,000 ERROR [main] app.Main - "
    trace = [header + "x.IoException: disk", "\tat a.B.c(B.java:1)", "\tat a.B.d", "Caused by: y.NetException: off"]
    files = {"n1/a.log": ["\tat lost.frame(X)", *trace, header + "fine"], "n1/b.log": trace,
             "n2/a.log": [trace[0], trace[1], header + "Exception: starts the token"]}
    lines = [(path, 10 * i + k, line, START + dt.timedelta(seconds=10 * i + k))
             for i, (path, content) in enumerate(files.items()) for k, line in enumerate(content)]
    found = logs.error_groups(spark.createDataFrame(lines, "path string, line_no long, line string, ts timestamp"))
    got = {r["signature"]: (r["entries"], r["nodes"], (r["last_seen"] - r["first_seen"]).seconds) for r in found.collect()}
    assert got == {"x.IoException:\na.B.c\na.B.d\ny.NetException:": (2, 1, 9), "x.IoException:\na.B.c": (1, 1, 0)}
