"""Jobs over rows of integer lists and text-line lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.collections import combine_lists, map_upsert, non_null_sum, null_as_empty
from lineflow.operators.text import tokenize_nested
from lineflow.plans.common import tokens_sql
from lineflow.sources.tables import read_table

HEAD, TAIL = 4, 5


def list_combine(spark: SparkSession, data_dir: str, head: int = HEAD, tail: int = TAIL) -> DataFrame:
    """``[head] ++ nums ++ more ++ [tail]`` per row, its length, third element and joined text."""
    lists = read_table(spark, data_dir, "number_lists")
    items = combine_lists(head, ["nums", "more"], tail)
    return lists.select("list_id", items.alias("items")).select(
        "list_id", "items",
        F.size("items").cast("int").alias("n_items"),
        F.get(F.col("items"), 2).alias("third"),
        F.array_join(F.col("items"), ",", "null").alias("joined"))


LIST_COMBINE_SQL = """SELECT list_id, items, CAST(len(items) AS INTEGER) AS n_items, items[3] AS third,
  array_to_string(list_transform(items, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') AS joined
FROM (SELECT list_id, list_concat([4], coalesce(nums, []), coalesce(more, []), [5]) AS items FROM number_lists)"""


def list_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: a map of list lengths, with 'lines' added and 'nums' replaced, its keys and one lookup.

    m0 = {nums: length of nums, more: length of more}; then 'lines' = length
    of lines is added and 'nums' becomes the count of non-NULL elements of
    nums.  NULL lists count as empty.
    """
    lists = read_table(spark, data_dir, "number_lists")
    m0 = F.create_map(F.lit("nums"), F.size(null_as_empty("nums")),
                      F.lit("more"), F.size(null_as_empty("more")))
    m = map_upsert(m0, "lines", F.size(null_as_empty("lines", "string")))
    m = map_upsert(m, "nums", F.size(F.filter(null_as_empty("nums"), lambda x: x.isNotNull())))
    return lists.select("list_id", m.alias("m")).select(
        "list_id", "m", F.array_sort(F.map_keys("m")).alias("keys"),
        F.try_element_at("m", F.lit("nums")).alias("nums_value"))


LIST_MAP_UPSERT_SQL = """SELECT list_id,
  MAP {'nums': CAST(len(list_filter(coalesce(nums, []), lambda x: x IS NOT NULL)) AS INTEGER),
       'more': CAST(len(coalesce(more, [])) AS INTEGER),
       'lines': CAST(len(coalesce(lines, [])) AS INTEGER)} AS m,
  ['lines', 'more', 'nums'] AS keys,
  CAST(len(list_filter(coalesce(nums, []), lambda x: x IS NOT NULL)) AS INTEGER) AS nums_value
FROM number_lists"""


def nested_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each row's non-NULL list elements, summed over the table (BIGINT), and the non-NULL lists."""
    lists = read_table(spark, data_dir, "number_lists")
    return lists.agg(F.coalesce(F.sum(non_null_sum("nums")), F.lit(0).cast("bigint")).alias("total"),
                     F.count("nums").alias("lists"))


NESTED_SUM_SQL = """SELECT CAST(coalesce(sum(list_sum(list_filter(coalesce(nums, []), lambda x: x IS NOT NULL))), 0) AS BIGINT)
  AS total, count(nums) AS lists FROM number_lists"""


def tokenize_nested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each row's list of lines, positions counted over the whole list."""
    lists = read_table(spark, data_dir, "number_lists")
    return tokenize_nested(lists, "lines", keep=["list_id"]).select(
        "list_id", F.col("pos").cast("int").alias("pos"), "word")


TOKENIZE_NESTED_LINES_SQL = f"""SELECT list_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT list_id, flatten(list_transform(lines, lambda l: coalesce({tokens_sql('l')}, []::VARCHAR[]))) AS t
      FROM number_lists WHERE lines IS NOT NULL AND len(lines) > 0)"""
