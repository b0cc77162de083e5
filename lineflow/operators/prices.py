"""Order prices per province and hour as small mergeable summaries, which answer any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rank error of a sketch of this size is about 0.002; with fewer prices it is exact.
SKETCH_SIZE = 2000
HOUR = 3_600_000_000


def hour_of(ts: Column | str) -> Column:
    """The UTC hour in which ``ts`` lies."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR) * HOUR)


def hourly_prices(orders: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per UTC hour and province of ``orders`` (``ts``, ``province_id``, ``order_price``).

    Returns hour, province_id, orders (their number) and prices: a KLL sketch
    of the prices in cents.  Each task sketches its own orders first.
    """
    cents = (F.col("order_price") * 100).cast("bigint")
    return orders.groupBy(hour_of("ts").alias("hour"), "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_bigint(cents, size).alias("prices"))


def price_quantiles(summaries: DataFrame, by: list[Column | str], quantiles: dict[str, float]) -> DataFrame:
    """The number of orders and quantiles of their prices for every group of ``summaries``, from nothing else.

    ``quantiles`` names the result columns, such as ``{"p50": 0.5}``.
    """
    merged = summaries.groupBy(*by).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("prices").alias("prices"))
    for name, q in quantiles.items():
        cents = F.kll_sketch_get_quantile_bigint("prices", F.lit(float(q)))
        merged = merged.withColumn(name, (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
    return merged.drop("prices")
