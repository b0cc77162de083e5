"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineflow.session import run_dir
from lineflow.sources.tables import read_table
from lineflow.sources.text import text_scan

__all__ = ["save_result", "input_lines", "output_dir", "tokens_sql", "VALID_ORDER_JSON_SQL", "VALID_ORDERS_SQL", "CSV_ORDERS_SQL"]


def save_result(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write a job's result as a Parquet table in a new run folder and return that table.

    The result is computed once; its text outputs are then written from the
    table, and a lost executor re-reads table files instead of recomputing
    the job.
    """
    path = f"{run_dir(spark, job)}/result"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_lines(spark: SparkSession, data_dir: str | None, table: str,
                paths: str | list[str] | None) -> DataFrame:
    """Lines to process: the text files at ``paths`` when given, else the landed ``table``."""
    if paths:
        return text_scan(spark, paths)
    if data_dir is None:
        raise ValueError(f"give data_dir (with table {table!r}) or input paths")
    return read_table(spark, data_dir, table)


def output_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """The caller's output folder, or a new one for this run of ``job``."""
    return given or f"{run_dir(spark, job)}/output"


# DuckDB form of the line tokenizer: a space split that keeps leading and
# interior empty tokens, drops trailing ones, gives [''] for an empty line
# and nothing for an all-space line.
def tokens_sql(col: str = "line") -> str:
    return (f"(CASE WHEN {col} = '' THEN [''] "
            f"WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END)")


# DuckDB form of the JSON order check: an object whose provinceId is a JSON
# integer within INT and whose orderPrice is a JSON number.
VALID_ORDER_JSON_SQL = """coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
  AND json_type(value, '$.provinceId') IN ('UBIGINT', 'BIGINT')
  AND TRY_CAST(json_extract_string(value, '$.provinceId') AS INTEGER) IS NOT NULL
  AND json_type(value, '$.orderPrice') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND TRY_CAST(json_extract_string(value, '$.orderPrice') AS DECIMAL(18,2)) IS NOT NULL
  ELSE false END, false)"""

VALID_ORDERS_SQL = f"""SELECT kafka_partition, kafka_offset, ts,
  json_extract_string(value, '$.orderId') AS order_id,
  CAST(json_extract_string(value, '$.provinceId') AS INTEGER) AS province_id,
  CAST(json_extract_string(value, '$.orderPrice') AS DECIMAL(18,2)) AS order_price
FROM order_json WHERE {VALID_ORDER_JSON_SQL}"""

# DuckDB form of the CSV order parser: trailing commas dropped, three fields,
# trimmed INT province and DECIMAL(18,2) price.
CSV_ORDERS_SQL = """SELECT kafka_partition, kafka_offset, msg_key, f[1] AS order_id,
  TRY_CAST(trim(f[2]) AS INTEGER) AS province_id,
  TRY_CAST(trim(f[3]) AS DECIMAL(18,2)) AS order_price
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM order_csv
      WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[\\x00-\\x20]*'))
WHERE len(f) = 3 AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(f[3]) AS DECIMAL(18,2)) IS NOT NULL"""
