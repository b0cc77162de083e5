"""Line, counter and request streams: filter, word count, running sum, request/response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineflow.operators.text import contains_filter, tokenize
from lineflow.sources.sinks import print_batch
from lineflow.streaming.runner import (
    start_file_sink,
    start_foreach_batch,
    write_batch_part,
    write_snapshot,
)


def error_lines(lines: DataFrame, checkpoint: str, output: str, needle: str = "error",
                keep: list[str] | None = None, console_rows: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Lines containing ``needle`` (case-sensitive), appended to ``output`` and printed.

    Each batch prints its matches (at most ``console_rows`` when given, like
    a console sink's preview); every match is written once under ``output``.
    """
    keep = keep or ["line"]
    matches = contains_filter(lines, needle).select(*keep)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_part(batch, output, batch_id)
            if console_rows != 0:
                print_batch(batch, f"-- batch {batch_id} --", num_rows=console_rows)
        finally:
            batch.unpersist()

    return start_foreach_batch(matches, checkpoint, "append", on_batch, trigger)


def word_counts(lines: DataFrame, checkpoint: str, changes: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Running word count; each batch reports the words it saw with their counts so far.

    The state holds every word ever seen; for a large vocabulary run it with
    :data:`lineflow.session.ROCKSDB_STATE_CONF`.
    """
    counts = tokenize(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch, changes, batch_id)

    return start_foreach_batch(counts, checkpoint, "update", on_batch, trigger)


def running_sum(feed: DataFrame, checkpoint: str, log: str, snapshot: str, value: str = "count_field",
                trigger: dict | None = None) -> StreamingQuery:
    """Cumulative BIGINT sum and row count; after every batch the total is appended to a log.

    The log is one text part per batch (``log/batch_id=N``, zero-padded so names sort in batch order), holding the
    total so far; the newest part is the final total.
    """
    totals = feed.agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("total"),
                      F.count(F.lit(1)).alias("n"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_snapshot(batch, snapshot)
            (batch.select(F.col("total").cast("string").alias("value"))
                  .write.mode("overwrite").text(f"{log}/batch_id={batch_id:012d}"))
        finally:
            batch.unpersist()

    return start_foreach_batch(totals, checkpoint, "complete", on_batch, trigger)


def request_response(requests: DataFrame, checkpoint: str, output: str, suffix: str = "!",
                     trigger: dict | None = None) -> StreamingQuery:
    """Answer each request with its argument plus ``suffix``, keeping the correlation id."""
    answers = requests.select("request_id", F.concat(F.col("arg"), F.lit(suffix)).alias("result"))
    return start_file_sink(answers, checkpoint, output, trigger=trigger)
