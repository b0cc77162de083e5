"""Price quantiles from hourly summaries, against exact ones."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from lineflow.operators.prices import hourly_prices, price_quantiles
from lineflow.plans.common import VALID_ORDERS_SQL
from lineflow.plans.order_jobs import province_price_quantiles
from tests.conftest import data_root, duck


def check(row_values, exact, q):
    below, upto = sum(v < row_values for v in exact) / len(exact), sum(v <= row_values for v in exact) / len(exact)
    assert below <= q + 0.01 and upto >= q - 0.01 and min(exact) <= row_values <= max(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_quantiles_are_within_a_hundredth(spark, folder):
    data = os.path.join(data_root(), folder)
    exact = defaultdict(list)
    for day, province, price in duck(
            f"SELECT CAST(timezone('UTC', ts) AS DATE), province_id, order_price FROM ({VALID_ORDERS_SQL})", data):
        exact[day, province].append(price)
    got = province_price_quantiles(spark, data).collect()
    assert {(r["day"], r["province_id"]): r["orders"] for r in got} == {key: len(prices) for key, prices in exact.items()}
    for r in got:
        assert r["p50"] <= r["p90"] <= r["p99"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            check(r[name], exact[r["day"], r["province_id"]], q)


def test_large_groups_merged_over_hours(spark):
    rnd = random.Random(3)
    start = dt.datetime(2025, 3, 1, 23)
    orders = [(start + dt.timedelta(minutes=rnd.randint(0, 299)), rnd.randint(1, 2), Decimal(int(rnd.expovariate(1) * 10_000) - 500) / 100)
              for _ in range(60_000)]
    summaries = hourly_prices(spark.createDataFrame(orders, "ts timestamp, province_id int, order_price decimal(18,2)"))
    assert summaries.count() == 10
    row = price_quantiles(summaries, [], {f"q{i}": i / 20 for i in range(1, 20)}).first()
    assert row["orders"] == 60_000
    prices = [price for _, _, price in orders]
    for i in range(1, 20):
        check(row[f"q{i}"], prices, i / 20)
