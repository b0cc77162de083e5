"""Word and token jobs over text lines and application log lines."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions.formats import tab_line
from lineflow.operators import search
from lineflow.operators import text as T
from lineflow.operators.custom import custom_flat_map, custom_reduce_by_key
from lineflow.operators.partitioning import spread
from lineflow.plans.common import input_lines, output_dir, save_result, tokens_sql
from lineflow.sources.sinks import write_bucketed_lines, write_lines
from lineflow.sources.tables import read_table
from lineflow.sources.text import text_scan


def ranked_word_count_job(spark: SparkSession, data_dir: str | None, output: str | None = None,
                          input_paths: str | list[str] | None = None) -> DataFrame:
    """Count the words of text lines and write ``(word,n)`` lines, most frequent first.

    Lines come from the text files at ``input_paths`` or the landed
    text_lines table.  Returns (word, n, rank); rank follows n descending,
    then word.  The output folder must not exist yet.
    """
    ranked = T.ranked_word_count(input_lines(spark, data_dir, "text_lines", input_paths))
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    write_lines(ranked, line, output_dir(spark, "ranked_word_count", output))
    return ranked.select("word", "n", "rank")


RANKED_WORD_COUNT_SQL = f"""SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM (SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql()}) AS word FROM text_lines) GROUP BY word)"""


def exception_count_job(spark: SparkSession, data_dir: str | None, output: str | None = None,
                        input_paths: str | list[str] | None = None) -> DataFrame:
    """Count exception tokens in log lines and write ``token<TAB>n`` lines.

    Lines come from the log files at ``input_paths`` or the landed
    log_lines table.

    A token counts when its first ``Exception:`` starts after its first
    character (``java.io.IOException:`` counts, ``Exception:`` does not).
    """
    lines = input_lines(spark, data_dir, "log_lines", input_paths)
    counts = save_result(T.exception_token_count(lines), spark, "exception_count")
    write_lines(counts, tab_line("word", "n"), output_dir(spark, "exception_count", output))
    return counts


EXCEPTION_COUNT_SQL = f"""SELECT word, count(*) AS n
FROM (SELECT unnest({tokens_sql()}) AS word FROM log_lines)
WHERE strpos(word, 'Exception:') > 1 GROUP BY word"""


def stopword_count_job(spark: SparkSession, data_dir: str | None, filtered_output: str | None = None,
                       output: str | None = None, input_paths: str | list[str] | None = None,
                       stop_words_path: str | None = None) -> DataFrame:
    """Remove stop words from the text lines, keep the filtered tokens, then count them.

    Two stages, as the filtered tokens are an output of their own: the
    remaining tokens are saved as a table, written one per line to
    ``filtered_output``, and counted from the table (``word<TAB>n`` lines), as
    a text reader may change a token.
    """
    stop = T.stop_words_from_lines(input_lines(spark, data_dir, "stop_words", stop_words_path))
    tokens = T.tokenize(input_lines(spark, data_dir, "text_lines", input_paths), "line")
    kept = T.remove_stop_words(tokens, stop)
    kept = save_result(kept, spark, "stopword_tokens")
    write_lines(kept, "word", output_dir(spark, "stopword_filtered", filtered_output))
    counts = save_result(kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")), spark, "stopword_count")
    write_lines(counts, tab_line("word", "n"), output_dir(spark, "stopword_count", output))
    return counts


STOPWORD_COUNT_SQL = f"""WITH stop AS (
  SELECT DISTINCT unnest({tokens_sql()}) AS word FROM stop_words WHERE line <> ''),
tokens AS (SELECT unnest({tokens_sql()}) AS word FROM text_lines)
SELECT word, count(*) AS n FROM tokens WHERE word NOT IN (SELECT word FROM stop) GROUP BY word"""


def class_bucketed_word_count(spark: SparkSession, data_dir: str | None, output: str | None = None,
                              input_paths: str | list[str] | None = None) -> DataFrame:
    """Word count split into four token classes, one output folder per class sorted by word.

    Classes: ASCII digits or empty (0), ASCII lower case (1), ASCII upper
    case (2), anything else (3).
    """
    counts = save_result(T.class_bucketed_word_count(input_lines(spark, data_dir, "text_lines", input_paths)),
                         spark, "class_bucketed_word_count")
    write_bucketed_lines(counts, "bucket", ["word"], tab_line("word", "n"),
                         output_dir(spark, "class_bucketed_word_count", output))
    return counts


_CLASS_SQL = """(CASE WHEN regexp_full_match(word, '[0-9]*') THEN 0
  WHEN regexp_full_match(word, '[a-z]+') THEN 1
  WHEN regexp_full_match(word, '[A-Z]+') THEN 2 ELSE 3 END)"""

CLASS_BUCKETED_WORD_COUNT_SQL = f"""SELECT CAST({_CLASS_SQL} AS INTEGER) AS bucket, word, n
FROM (SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql()}) AS word FROM text_lines) GROUP BY word)"""


def classify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of the text lines with its class (0 to 3)."""
    return T.classify_tokens(read_table(spark, data_dir, "text_lines"))


CLASSIFY_TOKENS_SQL = f"""SELECT word, CAST({_CLASS_SQL} AS INTEGER) AS bucket
FROM (SELECT DISTINCT unnest({tokens_sql()}) AS word FROM text_lines)"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token of the application log lines."""
    return T.word_count(read_table(spark, data_dir, "log_lines"))


WORD_COUNT_SQL = f"""SELECT word, count(*) AS n
FROM (SELECT unnest({tokens_sql()}) AS word FROM log_lines) GROUP BY word"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every text line: line_no, 0-based pos, word."""
    lines = read_table(spark, data_dir, "text_lines")
    return T.tokenize(lines, "line", keep=["line_no"], pos="pos").select(
        "line_no", F.col("pos").cast("int").alias("pos"), "word")


TOKENIZE_LINES_SQL = f"""SELECT line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_no, {tokens_sql()} AS t FROM text_lines)"""


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in (line_no, pos) order, its word's occurrences so far."""
    return T.word_running_count(read_table(spark, data_dir, "text_lines"))


WORD_RUNNING_COUNT_SQL = f"""SELECT line_no, pos, word,
  row_number() OVER (PARTITION BY word ORDER BY line_no, pos) AS n
FROM ({TOKENIZE_LINES_SQL})"""


def scan_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every text file below ``root`` as (path below root with a leading '/', line)."""
    return text_scan(spark, root, root=root)


def text_search_index(spark: SparkSession, data_dir: str | None, output: str | None = None,
                      input_paths: str | list[str] | None = None) -> DataFrame:
    """Index every token of the text lines by file and line; returns the stored index.

    ``lineflow.operators.search.find_word`` looks a word up in ``output``.
    """
    path = output_dir(spark, "text_search_index", output)
    search.write_index(input_lines(spark, data_dir, "text_lines", input_paths), path)
    return search.read_index(spark, path)


TEXT_SEARCH_INDEX_SQL = f"""SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no, unnest({tokens_sql()}) AS word FROM text_lines) GROUP BY word, path"""


def text_search_answers(spark: SparkSession, data_dir: str, index: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` text files that match each search request best, ranked by relevance.

    Searches the stored index at ``index``, or one written first from the text lines.
    """
    postings = text_search_index(spark, data_dir) if index is None else search.read_index(spark, index)
    requests = read_table(spark, data_dir, "drpc_requests").select("request_id", F.col("arg").alias("text"))
    found = search.best_files(postings, read_table(spark, data_dir, "text_lines"), requests, k)
    return requests.join(found.hint("merge"), "text").select("request_id", "rank", "path", "score")


TEXT_SEARCH_ANSWERS_SQL = """WITH words AS MATERIALIZED (
  SELECT path, word, count(*) AS f FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY path, word),
lengths AS (SELECT path, coalesce(sum(f), 0) AS len FROM (SELECT DISTINCT path FROM text_lines) LEFT JOIN words USING (path) GROUP BY path),
sizes AS (SELECT count(*) AS files, avg(len) AS mean FROM lengths),
holding AS (SELECT word, count(*) AS d FROM words GROUP BY word),
asked AS (SELECT DISTINCT request_id, unnest(string_split(arg, ' ')) AS word FROM drpc_requests),
scores AS (
  SELECT request_id, path, round(sum(ln(1 + (files - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM asked JOIN words USING (word) JOIN holding USING (word) JOIN lengths USING (path), sizes GROUP BY request_id, path)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, path) AS INTEGER) AS rank, path, score
FROM scores QUALIFY rank <= 10"""


# --- caller-supplied functions ---------------------------------------------------------------


def _compile_space_splitter():
    return re.compile(" ")


def _tokens_of_batch(batch: pd.DataFrame, splitter) -> pd.DataFrame:
    """Space-split tokens of each line (trailing empty tokens dropped), with positions."""
    line_nos, positions, words = [], [], []
    for line_no, line in zip(batch["line_no"], batch["line"]):
        if line is None:
            continue
        parts = splitter.split(line)
        if line != "":
            while parts and parts[-1] == "":
                parts.pop()
        line_nos.extend([line_no] * len(parts))
        positions.extend(range(len(parts)))
        words.extend(parts)
    return pd.DataFrame({"line_no": pd.Series(line_nos, dtype="int64"),
                         "pos": pd.Series(positions, dtype="int32"),
                         "word": pd.Series(words, dtype="object")})


def custom_flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the text lines produced by a caller-style flat-map function.

    The function gets a splitter built once per task and turns each line
    into zero or more (line_no, pos, word) rows; the result equals the
    built-in tokenizer's.
    """
    lines = spread(read_table(spark, data_dir, "text_lines").select("line_no", "line"))
    return custom_flat_map(lines, _tokens_of_batch, "line_no bigint, pos int, word string",
                           setup=_compile_space_splitter)


def _sum_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Reducer: total of the ``n`` column of a word's rows (accepts its own output)."""
    return pd.DataFrame({"word": [group["word"].iloc[0]], "n": [int(group["n"].sum())]})


def custom_reduce_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception-token counts of the log lines, reduced per token by a caller-style function.

    Each counted token becomes (word, 1); the reducer sums a word's values.
    It accepts its own output, so each input partition first reduces its
    own rows per word and the partial counts are reduced once more, which
    keeps a very frequent token from loading one task.
    """
    lines = read_table(spark, data_dir, "log_lines")
    hits = T.tokenize(lines.where(F.col("line").contains(T.EXCEPTION_MARKER)), "line")
    pairs = hits.where(F.instr("word", T.EXCEPTION_MARKER) > 1).select("word", F.lit(1).cast("bigint").alias("n"))
    return custom_reduce_by_key(pairs, ["word"], _sum_counts, "word string, n bigint")



# An application log entry starts with its date, time with milliseconds and level:
# "2025-03-01 00:04:10,800 WARN [thread] class - message".
LOG_ENTRY_PATTERN = r"^(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2},\d{3} (\S+) "


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries per node, day and level.

    The node is the folder of the log file, the day and level come from the
    entry's own header; continuation lines (stack frames, ``Caused by``,
    empty lines) are not entries and are not counted.  An impossible date
    counts under a null day, a path without a folder under a null node.
    """
    lines = read_table(spark, data_dir, "log_lines").where(F.col("line").rlike(LOG_ENTRY_PATTERN))
    node = F.try_element_at(F.split(F.col("path"), "/"), F.lit(-2))
    day = F.regexp_extract("line", LOG_ENTRY_PATTERN, 1).try_cast("date")
    level = F.regexp_extract("line", LOG_ENTRY_PATTERN, 2)
    return (lines.groupBy(node.alias("node"), day.alias("day"), level.alias("level"))
                 .agg(F.count(F.lit(1)).alias("n")))


LOG_LEVEL_COUNTS_SQL = """SELECT string_split(path, '/')[-2] AS node,
  CAST(regexp_extract(line, '^(\\d{4}-\\d{2}-\\d{2}) \\d{2}:\\d{2}:\\d{2},\\d{3} (\\S+) ', 1) AS DATE) AS day,
  regexp_extract(line, '^(\\d{4}-\\d{2}-\\d{2}) \\d{2}:\\d{2}:\\d{2},\\d{3} (\\S+) ', 2) AS level,
  count(*) AS n
FROM log_lines WHERE regexp_matches(line, '^(\\d{4}-\\d{2}-\\d{2}) \\d{2}:\\d{2}:\\d{2},\\d{3} (\\S+) ')
GROUP BY 1, 2, 3"""


def exception_count_by_node_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception tokens per log node and UTC hour, to see where and when failures cluster.

    Tokens count as in :func:`exception_count_job`; the node is the folder of
    the log file and the hour is the start of the UTC hour in which the line
    was written.
    """
    lines = read_table(spark, data_dir, "log_lines").where(F.col("line").contains(T.EXCEPTION_MARKER))
    node = F.try_element_at(F.split(F.col("path"), "/"), F.lit(-2))
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("bigint") * 3_600_000_000)
    tokens = T.tokenize(lines.select(node.alias("node"), hour.alias("hour"), "line"), "line", keep=["node", "hour"])
    counted = tokens.where(F.instr(F.col("word"), T.EXCEPTION_MARKER) > 1)
    return counted.groupBy("node", "hour", "word").agg(F.count(F.lit(1)).alias("n"))


EXCEPTION_COUNT_BY_NODE_HOUR_SQL = f"""SELECT node, make_timestamp(hour_us) AS hour, word, count(*) AS n
FROM (SELECT string_split(path, '/')[-2] AS node, (epoch_us(ts) // 3600000000) * 3600000000 AS hour_us,
        unnest({tokens_sql()}) AS word FROM log_lines)
WHERE strpos(word, 'Exception:') > 1 GROUP BY 1, 2, 3"""


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each text file, ties by word in code-point order.

    Counts are combined map-side per (file, word); the per-file ranking keeps
    only ``k`` rows per file in each partition before its shuffle, so a file
    with a huge vocabulary is not sorted whole in one task.
    """
    tokens = T.tokenize(read_table(spark, data_dir, "text_lines"), "line", keep=["path"])
    counts = tokens.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("path", "word", "n", "rank")


TOP_WORDS_PER_FILE_SQL = f"""SELECT path, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT path, word, n, row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS rank
  FROM (SELECT path, word, count(*) AS n
        FROM (SELECT path, unnest({tokens_sql()}) AS word FROM text_lines) GROUP BY path, word))
WHERE rank <= 3"""
