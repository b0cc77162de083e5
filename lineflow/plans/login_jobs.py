"""Login-log jobs: enrichment from side files, raw joins, per-user lists and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.formats import tab_line
from lineflow.operators.joins import broadcast_if_bounded, right_join
from lineflow.operators.relational import collect_by_key, last_wins
from lineflow.plans.common import input_lines, output_dir, save_result
from lineflow.sources.sinks import write_lines
from lineflow.sources.tables import read_table
from lineflow.sources.text import delimited_fields, numbered_lines, routed_lines

USER_FILE = "userinfo.txt"
SEX_FILE = "sex.txt"

# Lookups at or below this many keys are broadcast to every task.
LOOKUP_BROADCAST_ROWS = 2_000_000


def side_file(lookup_lines: DataFrame, file_name: str, key: str, value: str) -> DataFrame:
    """Non-empty lines of one routed side file as (key, value, line_no)."""
    return delimited_fields(routed_lines(lookup_lines, file_name), [key, value],
                            keep=["line_no"], skip_empty=True)


def lookup_last_line(lookup_lines: DataFrame, file_name: str, key: str, value: str,
                     order: list[str] | None = None) -> DataFrame:
    """A side file reduced to one row per key: the value of its last line.

    "Last" is the greatest ``order`` (default: line_no).
    """
    order = order or ["line_no"]
    lines = routed_lines(lookup_lines, file_name).where(F.col("line") != "")
    fields = F.split(F.col("line"), "\t", -1)
    rows = lines.select(*order, F.get(fields, 0).alias(key), F.get(fields, 1).alias(value))
    keep = [value] + [c for c in order if c != value]
    return last_wins(rows, [key], order, keep)


def login_fields(login_lines: DataFrame) -> DataFrame:
    """Tab-separated login lines as text fields id, user_id, sex_id, time (more ignored)."""
    return delimited_fields(login_lines, ["id", "user_id", "sex_id", "time"])


def static_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The user and sex lookups of the landed side files, one row per key, size-checked for broadcast."""
    lookups = read_table(spark, data_dir, "lookup_lines")
    users = lookup_last_line(lookups, USER_FILE, "user_id", "name").select("user_id", "name")
    sexes = lookup_last_line(lookups, SEX_FILE, "sex_id", "sex").select("sex_id", "sex")
    return broadcast_if_bounded(users, LOOKUP_BROADCAST_ROWS), broadcast_if_bounded(sexes, LOOKUP_BROADCAST_ROWS)


def login_enrichment_job(spark: SparkSession, data_dir: str | None, output: str | None = None,
                         login_paths: str | list[str] | None = None,
                         side_paths: str | list[str] | None = None) -> DataFrame:
    """Enrich logins with user names and sex labels, keeping only logins of known users.

    Logins come from ``login_paths`` or the landed login_lines table, side
    files from ``side_paths`` or the landed lookup_lines table.
    Lookups come from the side files ``userinfo.txt`` (required) and
    ``sex.txt`` (optional), routed by base name, each reduced to its last
    line per key so logins never multiply.  An unknown sex code gives NULL,
    written as ``null`` in the tab-joined output lines.
    """
    if side_paths:
        # Side files read from disk: lines are numbered within each file and
        # a later file (by path) wins over an earlier one.
        lookups, order = numbered_lines(spark, side_paths), ["path", "line_no"]
    else:
        lookups, order = read_table(spark, data_dir, "lookup_lines"), ["line_no"]
    # The reduced lookups are cached: the size check and the join then share
    # one reduction, and the cache is dropped once the result table is saved.
    user_table = lookup_last_line(lookups, USER_FILE, "user_id", "name", order).select("user_id", "name").persist()
    sex_table = lookup_last_line(lookups, SEX_FILE, "sex_id", "sex", order).select("sex_id", "sex").persist()
    try:
        users = broadcast_if_bounded(user_table, LOOKUP_BROADCAST_ROWS)
        sexes = broadcast_if_bounded(sex_table, LOOKUP_BROADCAST_ROWS)
        logins = login_fields(input_lines(spark, data_dir, "login_lines", login_paths))
        enriched = (logins.join(users, "user_id", "inner")
                          .join(sexes, "sex_id", "left")
                          .select("id", "name", "sex", "time"))
        enriched = save_result(enriched, spark, "login_enrichment")
    finally:
        user_table.unpersist()
        sex_table.unpersist()
    write_lines(enriched, tab_line("id", "name", "sex", "time"),
                output_dir(spark, "login_enrichment", output))
    return enriched


_SIDE_SQL = """(SELECT string_split(line, chr(9))[1] AS k, string_split(line, chr(9))[2] AS v, line_no
  FROM lookup_lines WHERE split_part(path, '/', -1) = '{name}' AND line <> '')"""

LOGINS_SQL = """(SELECT string_split(line, chr(9))[1] AS id, string_split(line, chr(9))[2] AS user_id,
  string_split(line, chr(9))[3] AS sex_id, string_split(line, chr(9))[4] AS time FROM login_lines)"""

LOGIN_ENRICHMENT_SQL = f"""WITH users AS (SELECT k, arg_max(v, line_no) AS v FROM {_SIDE_SQL.format(name=USER_FILE)} GROUP BY k),
sexes AS (SELECT k, arg_max(v, line_no) AS v FROM {_SIDE_SQL.format(name=SEX_FILE)} GROUP BY k)
SELECT l.id, u.v AS name, s.v AS sex, l.time
FROM {LOGINS_SQL} l JOIN users u ON l.user_id = u.k LEFT JOIN sexes s ON l.sex_id = s.k"""


def _login_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited_fields(read_table(spark, data_dir, "login_lines"), ["login_id", "user_id"])


def _user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = read_table(spark, data_dir, "lookup_lines")
    return side_file(lookups, USER_FILE, "user_id", "name").select("user_id", "name")


def login_user_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins joined with every raw user line of the same user id (repeats multiply)."""
    joined = _login_pairs(spark, data_dir).join(_user_lines(spark, data_dir), "user_id", "inner")
    return joined.select("user_id", "login_id", "name")


def login_user_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the inner join, plus logins of unknown users with a NULL name."""
    joined = _login_pairs(spark, data_dir).join(_user_lines(spark, data_dir), "user_id", "left")
    return joined.select("user_id", "login_id", "name")


def login_user_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the inner join, plus user lines without any login (NULL login_id)."""
    joined = right_join(_login_pairs(spark, data_dir), _user_lines(spark, data_dir), ["user_id"])
    return joined.select("user_id", "login_id", "name")


_USER_LINES_SQL = f"(SELECT k AS user_id, v AS name FROM {_SIDE_SQL.format(name=USER_FILE)})"
_LOGIN_PAIRS_SQL = """(SELECT string_split(line, chr(9))[1] AS login_id,
  string_split(line, chr(9))[2] AS user_id FROM login_lines)"""

LOGIN_USER_INNER_JOIN_SQL = f"""SELECT u.user_id, l.login_id, u.name
FROM {_LOGIN_PAIRS_SQL} l JOIN {_USER_LINES_SQL} u ON l.user_id = u.user_id"""
LOGIN_USER_LEFT_JOIN_SQL = f"""SELECT l.user_id, l.login_id, u.name
FROM {_LOGIN_PAIRS_SQL} l LEFT JOIN {_USER_LINES_SQL} u ON l.user_id = u.user_id"""
LOGIN_USER_RIGHT_JOIN_SQL = f"""SELECT u.user_id, l.login_id, u.name
FROM {_LOGIN_PAIRS_SQL} l RIGHT JOIN {_USER_LINES_SQL} u ON l.user_id = u.user_id"""


def user_login_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user id's login ids as one list sorted by code point, repeats kept, with its length."""
    return collect_by_key(_login_pairs(spark, data_dir), ["user_id"], "login_id", "ids", n="n")


USER_LOGIN_IDS_SQL = f"""SELECT user_id, list_sort(list(login_id)) AS ids, count(*) AS n
FROM {_LOGIN_PAIRS_SQL} GROUP BY user_id"""


def user_lookup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user side file reduced to one row per user id; the greatest line_no wins."""
    lookups = read_table(spark, data_dir, "lookup_lines")
    return lookup_last_line(lookups, USER_FILE, "user_id", "name").select("user_id", "name", "line_no")


USER_LOOKUP_LAST_WINS_SQL = f"""SELECT k AS user_id, arg_max(v, line_no) AS name, max(line_no) AS line_no
FROM {_SIDE_SQL.format(name=USER_FILE)} GROUP BY k"""
