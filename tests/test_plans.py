"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

from lineflow.operators import text as T
from lineflow.plans import counter_jobs, login_jobs, order_jobs, pair_jobs, text_jobs
from lineflow.sources.tables import read_table
from tests.conftest import data_root, has_python_nodes, plan_text


def sf(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_lookups_are_broadcast(spark):
    lookups = read_table(spark, sf(), "lookup_lines")
    users = login_jobs.lookup_last_line(lookups, login_jobs.USER_FILE, "user_id", "name")
    logins = login_jobs.login_fields(read_table(spark, sf(), "login_lines"))
    from lineflow.operators.joins import broadcast_if_bounded

    joined = logins.join(broadcast_if_bounded(users, 1000), "user_id")
    assert "BroadcastHashJoin" in plan_text(joined)
    # Above the bound the side is left to the optimizer (no forced broadcast hint).
    unbounded = broadcast_if_bounded(users, 10)
    assert "broadcast" not in plan_text(unbounded, "extended").lower().split("== physical plan ==")[0]


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = counter_jobs.counter_at_least_ten(spark, sf())
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(count_field), GreaterThanOrEqual(count_field,10)]" in text
    assert "ReadSchema: struct<seq:bigint,count_field:int>" in text
    pairs = pair_jobs._file_pairs(spark, sf(), pair_jobs.FILE_A)
    assert "EqualTo(path,/pairs/a.txt)" in plan_text(pairs)


def test_keyed_aggregates_combine_before_the_shuffle(spark):
    for df in (T.word_count(read_table(spark, sf(), "log_lines")),
               order_jobs.largest_order_per_province(spark, sf()),
               order_jobs.province_daily_revenue(spark, sf())):
        text = plan_text(df)
        assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2
        assert "partial_" in text


def test_top_k_uses_distributed_limit(spark):
    text = plan_text(order_jobs.top_provinces_by_order_count(spark, sf()))
    assert "TakeOrderedAndProject" in text


def test_only_custom_operators_run_python(spark):
    jvm_only = [text_jobs.word_count(spark, sf()), text_jobs.tokenize_lines(spark, sf()),
                order_jobs.parse_order_json(spark, sf()), order_jobs.parse_order_csv(spark, sf()),
                login_jobs.login_user_right_join(spark, sf()), counter_jobs.counter_running_total(spark, sf()),
                pair_jobs.pair_value_chunks(spark, sf())]
    for df in jvm_only:
        assert not has_python_nodes(df)
    assert has_python_nodes(text_jobs.custom_flat_map_tokens(spark, sf()))
    assert has_python_nodes(text_jobs.custom_reduce_exception_counts(spark, sf()))


def test_positions_never_gather_rows_in_one_task(spark):
    df = counter_jobs.counter_sorted_desc(spark, sf())
    text = plan_text(df)
    # The only single-partition step is the per-range offsets table, which is broadcast.
    assert text.count("SinglePartition") <= 1
    assert "BroadcastExchange" in text


def test_exception_lines_filtered_before_tokenizing(spark):
    df = T.exception_token_count(read_table(spark, sf(), "log_lines"))
    text = plan_text(df)
    generate = text.index("Generate")
    line_filter = text.index("Contains(line#")
    # The formatted plan lists parents first: the line filter sits below the tokenizer.
    assert generate < line_filter


def test_top_words_per_file_limits_before_the_shuffle(spark):
    text = plan_text(text_jobs.top_words_per_file(spark, sf()))
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") != text.rindex("WindowGroupLimit")  # partial and final
