"""Whole jobs on small built tables: login enrichment, pair sort, validation, orders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pytest

from lineflow.plans import login_jobs, order_jobs, pair_jobs, text_jobs
from tests.conftest import line_table, multiset, rows, write_tables

# Side files and logins of a small club, made up for this test.
SEX = [("/cache/sex.txt", "1\tfemale"), ("/cache/sex.txt", "2\tmale"), ("/cache/sex.txt", ""),
       ("/cache/sex.txt", "2\tman")]
USERS = [("/cache/userinfo.txt", "11\tAlma Reyes"), ("/cache/userinfo.txt", "12\tTomás"), ("/cache/userinfo.txt", ""),
         ("/cache/userinfo.txt.bak", "31\tNobody"), ("/cache/userinfo.txt", "20\t Bo"),
         ("/cache/old/Sex.txt", "7\tX"), ("/cache/userinfo.txt", "11\tAlma Ortiz\tmarried")]
LOGINS = [("/logs/login/club.log", s) for s in [
    "101\t12\t1\t8.05", "102\t11\t2\t8.40", "103\t31\t1\t9.00", "104\t20\t7\t11.15", "105\t012\t2\t12.30",
    "106\t11\t\t13.00", "107\t20\t2\t23.59\tlate"]]


@pytest.fixture
def login_dir(tmp_dir):
    return write_tables(tmp_dir, {"lookup_lines": line_table(SEX + USERS), "login_lines": line_table(LOGINS)})


def test_login_enrichment(spark, login_dir, tmp_dir):
    out = os.path.join(tmp_dir, "enriched")
    got = login_jobs.login_enrichment_job(spark, login_dir, output=out)
    assert multiset(rows(got)) == multiset([
        ("101", "Tomás", "female", "8.05"), ("102", "Alma Ortiz", "man", "8.40"), ("104", " Bo", None, "11.15"),
        ("106", "Alma Ortiz", None, "13.00"), ("107", " Bo", "man", "23.59")])
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in os.listdir(out)
                   if p.startswith("part-"))
    assert sorted(text.split("\n")[:-1]) == [
        "101\tTomás\tfemale\t8.05", "102\tAlma Ortiz\tman\t8.40", "104\t Bo\tnull\t11.15",
        "106\tAlma Ortiz\tnull\t13.00", "107\t Bo\tman\t23.59"]


def test_login_raw_joins(spark, login_dir):
    inner = rows(login_jobs.login_user_inner_join(spark, login_dir))
    assert ("11", "102", "Alma Reyes") in inner and ("11", "102", "Alma Ortiz") in inner
    assert len(inner) == 5 + 2  # five logins of known users, two of them by user 11, who has two lines
    left = rows(login_jobs.login_user_left_join(spark, login_dir))
    assert ("31", "103", None) in left and ("012", "105", None) in left
    right = rows(login_jobs.login_user_right_join(spark, login_dir))
    assert len(right) == len(inner)
    last = sorted(rows(login_jobs.user_lookup_last_wins(spark, login_dir)))
    assert last[0] == ("11", "Alma Ortiz", len(SEX) + len(USERS))
    ids = dict((u, (i, n)) for u, i, n in rows(login_jobs.user_login_ids(spark, login_dir)))
    assert ids["11"] == (["102", "106"], 2)


def test_pair_sort_job(spark, tmp_dir):
    sample = [(4, 100), (4, -9), (12, 3), (0, 0), (-5, 8), (12, 3), (4, 7), (100, 2), (-2147483648, 5), (2147483647, -1)]
    lines = [("/pairs/a.txt", f"{a}\t{b}") for a, b in sample] + [("/pairs/b.txt", "12\t3\textra")]
    data = write_tables(tmp_dir, {"int_pairs": line_table(lines)})
    out = os.path.join(tmp_dir, "sorted")
    got = pair_jobs.pair_sort_job(spark, data, output=out)
    expected = sorted(set(sample))
    assert sorted(rows(got), key=lambda r: r[2]) == [(a, b, i + 1) for i, (a, b) in enumerate(expected)]
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert text.split("\n")[:-1] == [f"{a}\t{b}" for a, b in expected]
    with pytest.raises(Exception):
        pair_jobs.pair_sort_job(spark, data, output=out)


def test_pair_sort_job_fails_on_bad_integer(spark, tmp_dir):
    data = write_tables(tmp_dir, {"int_pairs": line_table([("/pairs/a.txt", "1\t2"), ("/pairs/a.txt", "x\t3")])})
    with pytest.raises(Exception, match="not an integer"):
        pair_jobs.pair_sort_job(spark, data, output=os.path.join(tmp_dir, "o")).collect()


def test_pair_arithmetic_and_chunks(spark, tmp_dir):
    lines = [("/pairs/a.txt", s) for s in ["7\t-2", "-7\t2", "5\t0", "-2147483648\t-1", "2147483647\t2147483647"]]
    data = write_tables(tmp_dir, {"int_pairs": line_table(lines)})
    got = sorted(rows(pair_jobs.pair_arithmetic(spark, data)))
    assert got[0] == (1, 7, -2, 5, 9, -14, -3)
    assert got[1] == (2, -7, 2, -5, -9, -14, -3)
    assert got[2][-1] is None
    assert got[3][-1] == 2147483648
    assert got[4][3:6] == (4294967294, 0, 4611686014132420609)


TOPIC = {"kafka_offset": pa.int64(), "kafka_partition": pa.int32(), "topic": pa.string(),
         "msg_key": pa.string(), "value": pa.string(), "ts": pa.timestamp("us", tz="UTC")}


def topic_table(values, topic="t", start=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), step_s=1):
    recs = [{"kafka_offset": i, "kafka_partition": 0, "topic": topic, "msg_key": k, "value": v,
             "ts": start + dt.timedelta(seconds=i * step_s)} for i, (k, v) in enumerate(values)]
    return recs, TOPIC


def test_order_json_validation_split(spark, tmp_dir):
    vals = [("a", '{"orderId":"a","provinceId":1,"orderPrice":2.5}'), ("b", '{"orderId":"b","provinceId":"1"}'),
            (None, None), ("c", "{bad"), ("d", '{"orderId":"d","provinceId":2,"orderPrice":1}')]
    data = write_tables(tmp_dir, {"order_json": topic_table(vals + vals[:2])})
    out = os.path.join(tmp_dir, "validated")
    quarantine = order_jobs.order_json_validation(spark, data, output=out)
    accepted = order_jobs.read_accepted(spark, out)
    assert quarantine.count() + accepted.count() == 7
    assert sorted(r["msg_key"] or "" for r in quarantine.collect()) == ["", "b", "b", "c"]
    assert sorted((r["order_id"], r["province_id"], r["order_price"]) for r in accepted.collect()) == [
        ("a", 1, Decimal("2.50")), ("a", 1, Decimal("2.50")), ("d", 2, Decimal("1.00"))]


def test_order_rollups(spark, tmp_dir):
    vals = [(None, '{"provinceId":%d,"orderPrice":%s}' % (p, price))
            for p, price in [(1, "0.10")] * 10 + [(2, "0.50"), (2, "0.50"), (3, "1.00"), (4, "1.00")]]
    data = write_tables(tmp_dir, {"order_json": topic_table(vals, step_s=6000)})
    assert sorted(rows(order_jobs.top_provinces_by_order_count(spark, data))) == [(1, 10, 1), (2, 2, 2), (3, 1, 3)]
    daily = {(r["day"], r["province_id"]): (r["total"], r["orders"])
             for r in order_jobs.province_daily_revenue(spark, data).collect()}
    assert sum(v[0] for k, v in daily.items() if k[1] == 1) == Decimal("1.00")
    assert sum(v[1] for v in daily.values()) == 14
    largest = {r["province_id"]: r["kafka_offset"] for r in order_jobs.largest_order_per_province(spark, data).collect()}
    assert largest[1] == 9 and largest[2] == 11


def test_csv_top_provinces_and_publish(spark, tmp_dir):
    vals = [("o1", "o1,1,10.50"), (None, "o2,2,3.50"), (None, "o3,1,0.50"), ("o4", "o4,2,20.50"),
            (None, "o5,3,1.50"), (None, "o6,4,1.50"), (None, "bad,x,1"), (None, None), (None, "o7,5,1.50,")]
    data = write_tables(tmp_dir, {"order_csv": topic_table(vals)})
    got = rows(order_jobs.top_provinces_by_revenue(spark, data).orderBy("rank"))
    assert got == [(2, Decimal("24.00"), 1), (1, Decimal("11.00"), 2), (3, Decimal("1.50"), 3)]
    msgs = order_jobs.order_json_publish(spark, data, outbox=os.path.join(tmp_dir, "outbox"))
    decoded = msgs.selectExpr("key", "from_json(value, 'orderId string, provinceId int, orderPrice decimal(18,2)') AS o")
    assert sorted((r["key"], r["o"]["orderId"], r["o"]["provinceId"], r["o"]["orderPrice"]) for r in decoded.collect()) == [
        ("o1", "o1", 1, Decimal("10.50")), ("o2", "o2", 2, Decimal("3.50")), ("o3", "o3", 1, Decimal("0.50")),
        ("o4", "o4", 2, Decimal("20.50")), ("o5", "o5", 3, Decimal("1.50")), ("o6", "o6", 4, Decimal("1.50")),
        ("o7", "o7", 5, Decimal("1.50"))]
    lines = rows(order_jobs.format_order_lines(spark, data).select("tab_line").orderBy("tab_line"))
    assert lines[0] == ("null\t1\t0.50",) and ("o1\t1\t10.50",) in lines


def test_text_file_scan_round_trip(spark, tmp_dir):
    root = os.path.join(tmp_dir, "root")
    files = {"/corpus/a.txt": ["x y", "", "  ", "tab\there", "ü 的\r"], "/corpus/sub/b.txt": ["only"]}
    for path, lines in files.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(s + "\n" for s in lines))
    got = multiset(rows(text_jobs.scan_text_files(spark, root)))
    assert got == multiset([(p, s) for p, ls in files.items() for s in ls])


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel.lstrip("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(s + "\n" for s in lines))


def test_jobs_read_files_like_tables(spark, tmp_dir, login_dir):
    files = os.path.join(tmp_dir, "files")
    write_files(files, {"logs/login.log": [s for _, s in LOGINS],
                        "side/cache/sex.txt": [s for p, s in SEX],
                        "side/cache/userinfo.txt": [s for p, s in USERS if p == "/cache/userinfo.txt"],
                        "side/cache/userinfo.txt.bak": ["31\tNobody"]})
    from_files = login_jobs.login_enrichment_job(
        spark, None, output=os.path.join(tmp_dir, "o1"), login_paths=os.path.join(files, "logs"),
        side_paths=os.path.join(files, "side"))
    from_tables = login_jobs.login_enrichment_job(spark, login_dir, output=os.path.join(tmp_dir, "o2"))
    assert multiset(rows(from_files)) == multiset(rows(from_tables))
    text = os.path.join(tmp_dir, "text")
    write_files(text, {"a.txt": ["b a c b", "a b d"], "sub/b.txt": ["c e e", ""]})
    ranked = text_jobs.ranked_word_count_job(spark, None, output=os.path.join(tmp_dir, "o3"), input_paths=text)
    assert sorted(rows(ranked), key=lambda r: r[2]) == [
        ("b", 3, 1), ("a", 2, 2), ("c", 2, 3), ("e", 2, 4), ("", 1, 5), ("d", 1, 6)]


def test_on_error_fail_stops_jobs_with_bad_rows(spark, tmp_dir):
    vals = [(None, "o1,1,1.00"), (None, "o2,x,1.00")]
    data = write_tables(tmp_dir, {"order_csv": topic_table(vals),
                                  "order_json": topic_table([(None, '{"provinceId":"1","orderPrice":1}')])})
    with pytest.raises(Exception, match="malformed CSV order"):
        order_jobs.top_provinces_by_revenue(spark, data, on_error="fail").collect()
    with pytest.raises(Exception, match="undecodable JSON"):
        order_jobs.parse_order_json(spark, data, on_error="fail").collect()
    assert rows(order_jobs.top_provinces_by_revenue(spark, data)) == [(1, Decimal("1.00"), 1)]


def test_csv_order_validation_split(spark, tmp_dir):
    vals = [("k1", "o1,1,1.50"), (None, "o2,2"), (None, None), ("k4", "o4,x,1.00"), (None, "o5,3,2.00,")]
    data = write_tables(tmp_dir, {"order_csv": topic_table(vals)})
    out = os.path.join(tmp_dir, "validated")
    quarantine = order_jobs.csv_order_validation(spark, data, output=out)
    assert sorted((r["kafka_offset"], r["reason"]) for r in quarantine.collect()) == [
        (1, "guarded"), (2, "guarded"), (3, "malformed")]
    accepted = spark.read.parquet(f"{out}/status=accepted").select("kafka_offset", "province_id", "order_price")
    assert sorted(rows(accepted)) == [(0, 1, Decimal("1.50")), (4, 3, Decimal("2.00"))]


def test_validation_of_clean_bad_and_empty_topics(spark, tmp_dir):
    good, bad = (None, '{"orderId":"a","provinceId":1,"orderPrice":2}'), (None, "{")
    for name, values, n_bad in [("clean", [good], 0), ("bad", [bad], 1), ("empty", [], 0)]:
        folder = os.path.join(tmp_dir, name)
        os.makedirs(folder)
        csv = [(k, "o1,1,1.00" if v == good[1] else "x") for k, v in values]
        data = write_tables(folder, {"order_json": topic_table(values), "order_csv": topic_table(csv)})
        out = os.path.join(folder, "json")
        assert order_jobs.order_json_validation(spark, data, output=out).count() == n_bad
        assert order_jobs.read_accepted(spark, out).count() == len(values) - n_bad
        assert order_jobs.csv_order_validation(spark, data, output=os.path.join(folder, "csv")).count() == n_bad


def test_log_queries_accept_odd_lines(spark, tmp_dir):
    when = dt.datetime(2025, 3, 1, 5, 30, tzinfo=dt.timezone.utc)
    lines = [("/logs/n1/a.log", "2025-03-01 05:30:00,001 WARN [t] c - x"), ("bare.log", "2025-13-45 05:30:00,001 WARN [t] c - x"),
             ("/logs/n1/a.log", "Caused by: my.OddException: y"), ("bare.log", "my.OddException:")]
    records = [{"path": p, "line_no": i, "line": s, "ts": when} for i, (p, s) in enumerate(lines)]
    data = write_tables(tmp_dir, {"log_lines": (records, {"path": pa.string(), "line_no": pa.int64(), "line": pa.string(),
                                                         "ts": pa.timestamp("us", tz="UTC")})})
    assert multiset(rows(text_jobs.log_level_counts(spark, data))) == multiset([
        ("n1", dt.date(2025, 3, 1), "WARN", 1), (None, None, "WARN", 1)])
    found = {(r["node"], r["word"], r["n"]) for r in text_jobs.exception_count_by_node_hour(spark, data).collect()}
    assert found == {("n1", "my.OddException:", 1), (None, "my.OddException:", 1)}


def test_a_byte_order_mark_stays_part_of_its_word(spark, tmp_dir):
    data = write_tables(tmp_dir, {"text_lines": line_table([("a.txt", "\ufeffword word the")]),
                                  "stop_words": line_table([("s.txt", "the")])})
    assert multiset(rows(text_jobs.stopword_count_job(spark, data))) == multiset([("\ufeffword", 1), ("word", 1)])
