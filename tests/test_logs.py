"""Log entries, incidents and orders during them, on small hand-made logs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lineflow.operators.logs import assemble_entries, exception_incidents, orders_in_periods
from tests.conftest import plan_text

LINES = "path string, line_no long, ts timestamp, line string"
T0 = dt.datetime(2025, 3, 1, 23, 55)


def log(spark, lines):
    """Log lines from (path, seconds after T0, text), numbered in order."""
    return spark.createDataFrame([(p, i, T0 + dt.timedelta(seconds=s), text) for i, (p, s, text) in enumerate(lines)], LINES)


def test_entries_run_on_over_blocks(spark):
    head = "2025-03-01 23:55:00,001 WARN [main one] a.B - "
    lines = [("/n/a", 0, "\tat lost.Frame"), ("/n/a", 0, ""), ("/n/a", 1, head + "x"), ("/n/b", 1, "only text"),
             *[("/n/a", 2, f"\tat f{i}") for i in range(9)], ("/n/a", 3, head.replace(" WARN", "  WARN")), ("/n/a", 4, head)]
    for block in (2, 3, 100):
        got = {r["line_no"]: r for r in assemble_entries(log(spark, lines), block).collect()}
        assert sorted(got) == [0, 2, 3, 14]
        assert tuple(got[0])[3:] == (None, None, None, 2, "\tat lost.Frame\n")
        assert tuple(got[2])[3:7] == ("WARN", "main one", "a.B", 11) and got[2]["text"].split("\n")[1:3] == ["\tat f0", "\tat f1"]
        assert got[3]["text"] == "only text" and got[14]["lines"] == 1
        assert sum(r["lines"] for r in got.values()) == len(lines)
    assert assemble_entries(log(spark, lines).limit(0)).collect() == []


def test_incidents_end_after_more_than_the_quiet_time(spark):
    lines = [("/n/a", 0, "b.XException: a.YException:"), ("/n/b", 600, "a.YException: Exception:no"), ("/n/a", 599, "b.XException:"),
             ("/m/a", 5, "c.ZException: x"), ("/m/a", 606, "c.ZException:"), ("plain", 0, "d.WException:"), ("/m/a", 300, "Exception: none")]
    got = sorted(tuple(r) for r in exception_incidents(log(spark, lines)).collect())
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 5, 600, 606)]
    assert got == [("", at[0], at[0], 1, "d.WException:"), ("/m", at[1], at[1], 1, "c.ZException:"),
                   ("/m", at[3], at[3], 1, "c.ZException:"), ("/n", at[0], at[2], 3, "a.YException:")]


def test_a_microsecond_more_than_the_quiet_time_splits(spark):
    times = [T0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=20, microseconds=1)]
    lines = spark.createDataFrame([("/n/a", i, t, "x.YException:") for i, t in enumerate(times)], LINES)
    assert sorted((r["started_at"], r["failures"]) for r in exception_incidents(lines).collect()) == [(times[0], 2), (times[2], 1)]


def test_orders_in_periods_match_a_nested_loop(spark):
    rnd = random.Random(1)
    orders = [(T0 + dt.timedelta(seconds=rnd.randint(0, 9000)), Decimal(rnd.randint(0, 999)) / 100) for _ in range(400)]
    periods = []
    for i in range(30):
        start = rnd.choice(orders)[0] if i % 2 else T0 + dt.timedelta(seconds=rnd.randint(0, 9000))
        periods.append((f"n{i}", start, start + dt.timedelta(seconds=rnd.choice((0, 30, 900, 5000)))))
    found = orders_in_periods(spark.createDataFrame(periods, "node string, started_at timestamp, ended_at timestamp"),
                              spark.createDataFrame(orders, "ts timestamp, order_price decimal(18,2)"))
    assert not any(node in plan_text(found) for node in ("CartesianProduct", "BroadcastNestedLoopJoin"))
    inside = {node: [price for ts, price in orders if a <= ts <= b] for node, a, b in periods}
    total = sum(price for _, price in orders)
    assert {r["node"]: tuple(r)[3:] for r in found.collect()} == {
        node: (len(p), sum(p), 400 - len(p), total - sum(p)) for node, p in inside.items()}
    none = spark.createDataFrame([], "ts timestamp, order_price decimal(18,2)")
    assert tuple(orders_in_periods(found.select("node", "started_at", "ended_at").limit(1), none).first())[3:] == (0, 0, 0, 0)
