"""What was sold between any two moments, from stored sums over blocks of time.

Sums are kept per moment and per block of 16.8 seconds, and of 16 times that,
and so on.  A stretch of time is covered by the largest blocks that fit, so
an answer adds up a few dozen sums however long the time is; only its first
and last block are looked at moment by moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.sources.keyed import PARTS, KeyedTable

# A block of level s spans 2**s microseconds; level 0 holds the moments themselves.
LEVELS = list(range(24, 61, 4))
# Rows are stored by spans of 2**36 microseconds (19 hours), so that new orders rewrite only their own days.
SPAN = 36
SCHEMA = "span bigint, level int, block bigint, province_id int, orders bigint, total decimal(28,2)"
LONGEST = 1 << 61


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("span", "level", "block", "province_id").agg(
        F.sum("orders").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("total"))


def revenue_summary(spark: SparkSession, path: str, parts: int = PARTS) -> KeyedTable:
    """The summary stored at ``path``."""
    return KeyedTable(spark, path, SCHEMA, ["span"], parts)


def add_orders(summary: KeyedTable, orders: DataFrame) -> None:
    """Take ``orders`` (``ts``, ``province_id``, ``order_price``) into the summary; each row counts once per call."""
    moments = orders.groupBy("province_id", F.unix_micros("ts").alias("micros")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_price").alias("total"))
    level = F.explode(F.array(*map(F.lit, [0, *LEVELS]))).alias("level")
    blocks = moments.select("*", level).withColumn("block", F.expr("shiftright(micros, level)"))
    span = F.when(F.col("level") <= SPAN, F.shiftright("micros", SPAN))  # larger blocks share one place
    summary.merge(blocks.select(span.alias("span"), "level", "block", "province_id", "orders", "total"), _add_up)


def _covering_blocks(start: Column, end: Column) -> Column:
    """The largest whole blocks between ``start`` and ``end``, as structs of level and block."""
    def blocks(level: int, first: Column, last: Column) -> Column:
        """Blocks ``first`` to ``last``, the latter not included."""
        return F.when(first < last, F.transform(F.sequence(first, last - 1), lambda block: F.struct(
            F.lit(level).alias("level"), block.alias("block")))).otherwise(F.array())

    parts = []
    for level in LEVELS:
        first, last = -F.shiftright(-start, level), F.shiftright(end, level)
        if level == LEVELS[-1]:
            parts.append(blocks(level, first, last))
            continue
        # Blocks of the next level take the middle, if there are any.
        inner_first, inner_last = -F.shiftright(-start, level + 4), F.shiftright(end, level + 4)
        middle = inner_first < inner_last
        parts.append(blocks(level, first, F.when(middle, inner_first * 16).otherwise(last)))
        parts.append(blocks(level, F.when(middle, inner_last * 16).otherwise(last), last))
    return F.flatten(F.array(*parts))


def revenue_between(summary: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``orders`` and ``total`` to each of ``questions`` (``province_id``, ``start`` and ``end`` in microseconds).

    ``start`` belongs to the time, ``end`` does not.  Both are 0 where
    nothing was sold.  Further columns stay; together with the others they
    must tell the questions apart, as equal ones are answered as one.
    """
    keys = questions.columns
    edge = LEVELS[0]
    start, end = F.greatest("start", F.lit(-LONGEST)), F.least("end", F.lit(LONGEST))
    asked = questions.select(*keys, start.alias("_start"), end.alias("_end"))
    whole = asked.select(*keys, F.inline(_covering_blocks(F.col("_start"), F.col("_end"))))
    inside = whole.join(summary, ["province_id", "level", "block"]).select(*keys, "orders", "total")

    # The blocks in which the time begins and ends, unless they are covered whole.
    first, last = -F.shiftright(-F.col("_start"), edge), F.shiftright("_end", edge)
    ends = F.array_distinct(F.array(F.shiftright("_start", edge), F.shiftright("_end", edge)))
    partial = asked.where("_start < _end").withColumn("_first", first).withColumn("_last", last).select(
        "*", F.explode(ends).alias("_edge")).where("_edge < _first or _edge >= _last")
    moments = summary.where("level = 0").select("province_id", "orders", "total", F.col("block").alias("_at"),
                                                F.shiftright("block", edge).alias("_edge"))
    edges = partial.join(moments, ["province_id", "_edge"]).where("_at >= _start and _at < _end").select(
        *keys, "orders", "total")

    none = questions.select(*keys, F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(28,2)").alias("total"))
    return none.unionByName(inside).unionByName(edges).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("total"))
