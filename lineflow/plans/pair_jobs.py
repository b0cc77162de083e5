"""Integer-pair jobs: strict sort, arithmetic, sums, chunks and multiset operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.formats import tab_line
from lineflow.operators.ordering import chunk_rows, with_position
from lineflow.operators.records import strict_int
from lineflow.operators.relational import global_sum, multiset_except, multiset_intersect
from lineflow.plans.common import input_lines, output_dir
from lineflow.sources.sinks import write_lines
from lineflow.sources.tables import read_table

FILE_A = "/pairs/a.txt"
FILE_B = "/pairs/b.txt"


def pair_fields(lines: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """``first<TAB>second`` lines as INT (first, second); further fields ignored.

    With ``strict`` a field that is not a valid integer fails the job
    instead of becoming NULL.
    """
    fields = F.split(F.col("line"), "\t", -1)
    first, second = F.get(fields, 0), F.get(fields, 1)
    if strict:
        first, second = strict_int(first, "first field"), strict_int(second, "second field")
    else:
        first, second = first.try_cast("int"), second.try_cast("int")
    return lines.select(*(keep or []), first.alias("first"), second.alias("second"))


def pair_sort_job(spark: SparkSession, data_dir: str | None, output: str | None = None,
                  input_paths: str | list[str] | None = None) -> DataFrame:
    """Distinct integer pairs in numeric order of first, then second, written one per line.

    Reading is strict: a bad integer fails the job.  Returns (first, second,
    position) with the 1-based position in the written order.
    """
    lines = input_lines(spark, data_dir, "int_pairs", input_paths)
    pairs = pair_fields(lines, strict=True).distinct()
    ordered = with_position(pairs, [F.col("first"), F.col("second")], "position")
    write_lines(ordered, tab_line("first", "second"), output_dir(spark, "pair_sort", output))
    return ordered.select("first", "second", "position")


_PAIRS_SQL = """(SELECT path, line_no, CAST(string_split(line, chr(9))[1] AS INTEGER) AS first,
  CAST(string_split(line, chr(9))[2] AS INTEGER) AS second FROM int_pairs)"""

PAIR_SORT_SQL = f"""SELECT first, second, row_number() OVER (ORDER BY first, second) AS position
FROM (SELECT DISTINCT first, second FROM {_PAIRS_SQL})"""


def pair_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: a, b and their 64-bit sum, difference, product and truncating quotient.

    The quotient rounds toward zero and is NULL when b is 0.
    """
    p = pair_fields(read_table(spark, data_dir, "int_pairs"), keep=["line_no"])
    a, b = F.col("first").cast("bigint"), F.col("second").cast("bigint")
    return p.select("line_no", F.col("first").alias("a"), F.col("second").alias("b"),
                    (a + b).alias("sum_ab"), (a - b).alias("diff"), (a * b).alias("product"),
                    F.when(b != 0, F.expr("CAST(first AS BIGINT) div CAST(second AS BIGINT)")).alias("quotient"))


PAIR_ARITHMETIC_SQL = f"""SELECT line_no, first AS a, second AS b,
  CAST(first AS BIGINT) + second AS sum_ab, CAST(first AS BIGINT) - second AS diff,
  CAST(first AS BIGINT) * second AS product,
  CASE WHEN second <> 0 THEN CAST(trunc(CAST(first AS DOUBLE) / second) AS BIGINT) END AS quotient
FROM {_PAIRS_SQL}"""


def pair_second_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIGINT sum of the second field over all lines, and the number of lines."""
    p = pair_fields(read_table(spark, data_dir, "int_pairs"))
    return global_sum(p, "second", "total", count="lines")


PAIR_SECOND_TOTAL_SQL = f"""SELECT CAST(coalesce(sum(second), 0) AS BIGINT) AS total, count(*) AS lines
FROM {_PAIRS_SQL}"""


def pair_value_chunks(spark: SparkSession, data_dir: str, size: int = 4) -> DataFrame:
    """Each first value's second values, in line order, cut into consecutive chunks of ``size``."""
    p = pair_fields(read_table(spark, data_dir, "int_pairs"), keep=["line_no"])
    return chunk_rows(p, ["first"], "second", [F.col("line_no")], size, "chunk", "values")


PAIR_VALUE_CHUNKS_SQL = f"""SELECT first, chunk, list(second ORDER BY line_no) AS values
FROM (SELECT first, second, line_no,
        CAST((row_number() OVER (PARTITION BY first ORDER BY line_no) - 1) // 4 AS BIGINT) AS chunk
      FROM {_PAIRS_SQL})
GROUP BY first, chunk"""


def _file_pairs(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    lines = read_table(spark, data_dir, "int_pairs").where(F.col("path") == path)
    return pair_fields(lines)


def pair_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of both files, every repeat kept."""
    return _file_pairs(spark, data_dir, FILE_A).unionByName(_file_pairs(spark, data_dir, FILE_B))


def pair_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs found in either file."""
    return pair_union_all(spark, data_dir).distinct()


def pair_intersect_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs found in both files."""
    return _file_pairs(spark, data_dir, FILE_A).intersect(_file_pairs(spark, data_dir, FILE_B))


def pair_intersect_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset intersection: min(m, n) copies of a pair seen m and n times.

    Copies of a much-repeated pair are generated in chunks over many tasks.
    """
    return multiset_intersect(_file_pairs(spark, data_dir, FILE_A), _file_pairs(spark, data_dir, FILE_B))


def pair_except_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset difference: max(m - n, 0) copies of a pair seen m times in a and n in b."""
    return multiset_except(_file_pairs(spark, data_dir, FILE_A), _file_pairs(spark, data_dir, FILE_B))


def _side(path: str) -> str:
    return f"(SELECT first, second FROM {_PAIRS_SQL} WHERE path = '{path}')"


PAIR_UNION_ALL_SQL = f"SELECT * FROM {_side(FILE_A)} UNION ALL SELECT * FROM {_side(FILE_B)}"
PAIR_UNION_DISTINCT_SQL = f"SELECT * FROM {_side(FILE_A)} UNION SELECT * FROM {_side(FILE_B)}"
PAIR_INTERSECT_DISTINCT_SQL = f"SELECT * FROM {_side(FILE_A)} INTERSECT SELECT * FROM {_side(FILE_B)}"
PAIR_INTERSECT_ALL_SQL = f"SELECT * FROM {_side(FILE_A)} INTERSECT ALL SELECT * FROM {_side(FILE_B)}"
PAIR_EXCEPT_ALL_SQL = f"SELECT * FROM {_side(FILE_A)} EXCEPT ALL SELECT * FROM {_side(FILE_B)}"
