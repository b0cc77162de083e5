"""Starting, awaiting and reading back streaming queries."""

from __future__ import annotations

import contextlib
import datetime as dt
from typing import Callable, Iterator
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Production trigger: one micro-batch every five seconds.  Replays of landed
# data use availableNow, which reads everything present and stops.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def start_foreach_batch(df: DataFrame, checkpoint: str, output_mode: str,
                        on_batch: Callable[[DataFrame, int], None],
                        trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and a checkpoint for offsets and state."""
    writer = (df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", checkpoint)
                .foreachBatch(on_batch)
                .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_file_sink(df: DataFrame, checkpoint: str, path: str, fmt: str = "parquet",
                    trigger: dict | None = None) -> StreamingQuery:
    """Start an append-mode query into an exactly-once file sink."""
    return (df.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint).option("path", path)
              .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with a finite trigger; raise on failure or after ``timeout_s``.

    Without ``timeout_s`` it waits as long as the query runs.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def replayed(query: StreamingQuery, trigger: dict | None, timeout_s: float | None = None) -> bool:
    """Wait for a replay to end; False, at once, for a query whose trigger has no end."""
    if trigger and not (trigger.get("availableNow") or trigger.get("once")):
        return False
    await_done(query, timeout_s)
    return True


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a query has written to ``path``; no rows if it has written none yet.

    Any other failure to open it is raised.
    """
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(empty.columns)  # without the batch folders' column
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def write_snapshot(batch: DataFrame, path: str) -> None:
    """Replace a table with the batch (complete-mode results, absolute values)."""
    batch.write.mode("overwrite").parquet(path)


def write_batch_part(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch under ``path/batch_id=N``; a replayed batch overwrites its own part."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key across the parts written by :func:`write_batch_part`."""
    parts = spark.read.parquet(path)
    cols = [c for c in parts.columns if c not in keys and c != "batch_id"]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_row")
    return parts.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def batch_time_text(spark: SparkSession, when: dt.datetime | None = None) -> str:
    """Batch-time text (yyyy/MM/dd HH:mm:ss:SSS) in the session time zone."""
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone", "UTC"))
    when = (when or dt.datetime.now(dt.timezone.utc)).astimezone(zone)
    return when.strftime("%Y/%m/%d %H:%M:%S:") + f"{when.microsecond // 1000:03d}"



@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle (and state) partitions for queries started inside the block.

    A streaming query copies the session's settings when it starts and keeps
    its state partition count in its checkpoint, so the session value is
    restored as soon as the block ends.
    """
    key = "spark.sql.shuffle.partitions"
    if not n:
        yield
        return
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def cores(spark: SparkSession) -> int | None:
    """The cluster's default parallelism, if the session exposes it."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None
