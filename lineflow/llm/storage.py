"""Saved intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineflow.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Cuts the lineage (a lost executor re-reads files instead of recomputing)
    and gives the planner the table's real size, so it decides by bytes
    whether a join may broadcast it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
