"""Whole entries and incidents from application log lines (``path``, ``line_no``, ``line``, ``ts``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.tokens import split_tokens
from lineflow.operators.text import EXCEPTION_MARKER

# "2025-03-01 00:04:10,800 WARN [thread] logger - message"; groups: level, thread, logger.
ENTRY_START = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ([A-Z]+) \[([^\]]*)\] ([^ \t]+) - "
BLOCK_LINES = 100_000


def log_node(path: Column | str = "path") -> Column:
    """The folder of a log file, '' for a path without one."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def with_entry(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``entry``, the line_no of the header of each line's entry; null before a file's first header.

    A file is cut into blocks of ``block_lines`` line numbers, each read by
    itself; only the last header of each block is carried to the next ones.
    """
    header = F.when(F.col("line").rlike(ENTRY_START), F.col("line_no"))
    blocks = lines.select("path", "line_no", "ts", "line", header.alias("header"),
                          F.floor(F.col("line_no") / block_lines).alias("block"))
    last = blocks.groupBy("path", "block").agg(F.max("header").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("path", "block", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("path", "block").orderBy("line_no")
    return (blocks.withColumn("inside", F.max("header").over(so_far)).join(carried, ["path", "block"])
              .withColumn("entry", F.coalesce("inside", "carried")))


def assemble_entries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per log entry: its header line and all lines up to the next header of the same file.

    Lines before a file's first header form one entry without level, thread
    and logger.  Returns path, line_no and ts of the first line, level,
    thread, logger, lines and text (the lines joined by newlines).
    """
    placed = with_entry(lines, block_lines)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line", "ts")))
    first = F.col("parts")[0]
    field = [F.when(F.col("entry").isNotNull(), F.regexp_extract(first["line"], ENTRY_START, i)).alias(name)
             for i, name in enumerate(("level", "thread", "logger"), 1)]
    return placed.groupBy("path", "entry").agg(parts.alias("parts")).select(
        "path", first["line_no"].alias("line_no"), first["ts"].alias("ts"), *field,
        F.size("parts").cast("bigint").alias("lines"), F.array_join("parts.line", "\n").alias("text"))


def error_groups(lines: DataFrame, marker: str = EXCEPTION_MARKER) -> DataFrame:
    """Log entries with exceptions, grouped by these and their stack frames.

    The signature lists an entry's exception names (tokens whose first
    ``marker`` starts after their first character) and frames in order.
    Returns signature, entries, nodes (log nodes that had it), first_seen and
    last_seen.
    """
    frame = F.startswith(F.col("line"), F.lit("\tat "))
    names = F.filter(split_tokens("line"), lambda word: F.instr(word, marker) > 1)
    parts = F.when(frame, F.array(F.regexp_extract("line", r"(?s)\A\tat ([^(]*)", 1))).otherwise(names)
    placed = with_entry(lines).select("path", "entry", "line_no", "ts", parts.alias("parts"),
                                      (~frame & (F.size(parts) > 0)).alias("named"))
    listed = F.array_sort(F.collect_list(F.when(F.size("parts") > 0, F.struct("line_no", "parts"))))
    entries = placed.groupBy("path", "entry").agg(
        F.min_by("ts", "line_no").alias("ts"), F.max("named").alias("named"), listed.alias("listed")).where("named")
    # Added up per node first, so that a frequent fault leaves one row for each.
    by_node = entries.groupBy(F.array_join(F.flatten("listed.parts"), "\n").alias("signature"), log_node().alias("node")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return by_node.groupBy("signature").agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("nodes"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def exception_incidents(lines: DataFrame, quiet_minutes: int = 10, marker: str = EXCEPTION_MARKER) -> DataFrame:
    """Failures of each log node, grouped into incidents that more than ``quiet_minutes`` separate.

    A failure is a line with a token whose first ``marker`` starts after its
    first character.  Returns node, started_at, ended_at, failures and
    top_exception: the most frequent such token, ties to the first.

    Failures are first added up per node and period of ``quiet_minutes``.
    Within a period no two can be that far apart, so only periods are put in
    order, however many failures a node has.
    """
    quiet = quiet_minutes * 60_000_000
    names = F.filter(split_tokens("line"), lambda word: F.instr(word, marker) > 1)
    found = lines.where(F.col("line").contains(marker)).select(
        log_node().alias("node"), "ts", F.posexplode(names).alias("place", "word"))
    periods = found.groupBy("node", F.floor(F.unix_micros("ts") / quiet).alias("period"), "word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") == 0).alias("failures"),
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_period = Window.partitionBy("node").orderBy("period")
    before = F.max("last").over(by_period.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(Window.partitionBy("node", "period"))
    new = F.coalesce(F.unix_micros("begins") - F.unix_micros("before") > quiet, F.lit(True))
    numbered = periods.withColumn("before", before).withColumn("begins", begins).withColumn(
        "incident", F.max(F.when(new, F.col("period"))).over(by_period))
    words = numbered.groupBy("node", "incident", "word").agg(
        F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"))
    return words.groupBy("node", "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("failures").alias("failures"),
        F.min(F.struct((-F.col("n")).alias("n"), "word")).alias("top")).select(
        "node", "started_at", "ended_at", "failures", F.col("top.word").alias("top_exception"))


def orders_in_periods(periods: DataFrame, orders: DataFrame, bin_minutes: int = 10) -> DataFrame:
    """Orders (``ts``, ``order_price``) inside and outside each of ``periods`` (``started_at``, ``ended_at``, both inclusive).

    Adds orders_inside, revenue_inside, orders_outside and revenue_outside.
    Time is cut into bins: a period takes the sums of the bins that it covers
    whole, and only its first and last bin are compared order by order.
    """
    width = bin_minutes * 60_000_000

    def bin_of(ts: Column | str) -> Column:
        return F.floor(F.unix_micros(ts) / width)

    moments = orders.groupBy(bin_of("ts").alias("bin"), "ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_price").alias("price"))
    bins = orders.groupBy(bin_of("ts").alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum("order_price").alias("price"))
    total = bins.agg(F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), _revenue(F.sum("price")).alias("price")))

    first, last = bin_of("started_at"), bin_of("ended_at")
    keys = periods.columns
    covered = periods.where(last - first > 1).select(
        *keys, F.explode(F.sequence(first + 1, last - 1)).alias("bin")).join(bins, "bin")
    edges = periods.select(*keys, F.explode(F.array_distinct(F.array(first, last))).alias("bin")).join(moments, "bin").where(
        F.col("ts").between(F.col("started_at"), F.col("ended_at")))
    parts = covered.select(*keys, "n", "price").unionByName(edges.select(*keys, "n", "price")).unionByName(
        periods.select(*keys, F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("decimal(28,2)").alias("price")))
    inside = parts.groupBy(*keys).agg(F.sum("n").alias("orders_inside"), _revenue(F.sum("price")).alias("revenue_inside"))
    return inside.withColumn("total", total.scalar()).select(
        *keys, "orders_inside", "revenue_inside", (F.col("total.n") - F.col("orders_inside")).alias("orders_outside"),
        _revenue(F.col("total.price") - F.col("revenue_inside")).alias("revenue_outside"))


def _revenue(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")
