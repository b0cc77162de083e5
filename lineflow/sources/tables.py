"""Landed tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    """Read table ``name`` as a stream of its files (a replayable file source).

    A table that is a single Parquet file is streamed from its folder with
    a file-name filter, since a file path itself cannot be streamed.  With
    ``spread``, a table whose files scan as fewer splits than the cluster
    has cores is round-robined over the cores in every batch, for
    CPU-heavy decoding; a large table is left as it is.
    """
    path = table_path(data_dir, name)
    static = spark.read.parquet(path)
    schema = static.schema
    spread_to = _spread_target(static) if spread else None
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        stream = reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    else:
        stream = reader.parquet(path)
    return stream.repartition(spread_to) if spread_to else stream


def _spread_target(static: DataFrame) -> int | None:
    """Cores to spread over when the table scans as fewer splits than that, else None."""
    try:
        target = static.sparkSession.sparkContext.defaultParallelism
        return target if static.rdd.getNumPartitions() < target else None
    except Exception:
        return None
