"""Message decoders: JSON orders, CSV orders, key/count messages, rendering and encoding."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lineflow.functions.formats import batch_time, format_record
from lineflow.functions.orders import decode_order_json, encode_order_json
from lineflow.operators.records import decode_orders, parse_csv_orders, parse_key_counts


def values_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "kafka_offset bigint, value string")


JSON_CASES = [
    ('{"orderId":"a","provinceId":11,"orderPrice":12.5}', ("a", 11, Decimal("12.50"))),
    ('{ "provinceId": 3,\n  "orderPrice": 0.10, "orderId": "b" }', ("b", 3, Decimal("0.10"))),
    ('{"orderId":"c","provinceId":1,"orderPrice":2,"note":"x","extra":{"y":[1]}}', ("c", 1, Decimal("2.00"))),
    ('{"orderId":"ordé-1☃","provinceId":34,"orderPrice":1}', ("ordé-1☃", 34, Decimal("1.00"))),
    ('{"provinceId":5,"orderPrice":7.25}', (None, 5, Decimal("7.25"))),
    ('{"orderId":"q","provinceId":"11","orderPrice":12.5}', None),
    ('{"orderId":"q","provinceId":11,"orderPrice":"12.5"}', None),
    ('{"orderId":"q","provinceId":11}', None),
    ('{"orderId":"q","provinceId":null,"orderPrice":1}', None),
    ('{"orderId":"q","provinceId":11.0,"orderPrice":1}', None),
    ('{"orderId":"q","provinceId":3000000000,"orderPrice":1}', None),
    ('{"orderId":"q","ProvinceId":11,"orderPrice":1}', None),
    ('{"orderId":"q","provinceId":11,"orderPr', None),
    ('{"provinceId":1,"orderPrice":2,"note":"cut sh', None),
    ('{"provinceId":1,"orderPrice":2,}', None),
    ('[1,2]', None),
    ('', None),
    (None, None),
]


def test_decode_order_json_cases(spark):
    df = values_df(spark, [v for v, _ in JSON_CASES])
    got = {r["kafka_offset"]: r for r in df.select("kafka_offset", decode_order_json("value").alias("o"))
           .select("kafka_offset", "o.*").collect()}
    for i, (_, expected) in enumerate(JSON_CASES):
        r = got[i]
        if expected is None:
            assert r["valid"] is False, JSON_CASES[i]
        else:
            assert r["valid"] is True and (r["order_id"], r["province_id"], r["order_price"]) == expected


def test_decode_orders_drop_and_fail(spark):
    df = values_df(spark, [v for v, _ in JSON_CASES])
    kept = decode_orders(df, keep=["kafka_offset"])
    assert kept.count() == sum(1 for _, e in JSON_CASES if e is not None)
    with pytest.raises(Exception):
        decode_orders(df, on_error="fail").collect()
    good = values_df(spark, ['{"provinceId":1,"orderPrice":1}'])
    assert decode_orders(good, on_error="fail").count() == 1


CSV_CASES = [
    # value, expected (province, price), "guarded" or "bad"
    ("o,1,2.5", (1, Decimal("2.50"))),
    ("o,1,2.5,", (1, Decimal("2.50"))),
    ("o,1,2.5,,", (1, Decimal("2.50"))),
    ("o, 7,9.99", (7, Decimal("9.99"))),
    (None, "guarded"),
    ("", "guarded"),
    ("   ", "guarded"),
    ("o,1", "guarded"),
    ("o,1,", "guarded"),
    ("o,1,2.5,x", "bad"),
    ("o,x,2.5", "bad"),
    ("o,1,abc", "bad"),
    ("o,99999999999,1.00", "bad"),
]


def test_parse_csv_orders(spark):
    df = values_df(spark, [v for v, _ in CSV_CASES])
    got = {r["kafka_offset"]: (r["province_id"], r["order_price"])
           for r in parse_csv_orders(df, keep=["kafka_offset"]).collect()}
    assert got == {i: e for i, (_, e) in enumerate(CSV_CASES) if isinstance(e, tuple)}


def test_parse_csv_orders_fail_mode(spark):
    guarded_only = values_df(spark, [v for v, e in CSV_CASES if e != "bad"])
    assert parse_csv_orders(guarded_only, on_error="fail").count() == 4
    with pytest.raises(Exception):
        parse_csv_orders(values_df(spark, ["o,1,2.5", "o,x,2.5"]), on_error="fail").collect()
    with pytest.raises(ValueError):
        parse_csv_orders(guarded_only, on_error="ignore")


KEY_COUNT_CASES = [
    ("a,1", ("a", 1)), ("a,1,", ("a", 1)), (" prov07,115", (" prov07", 115)), ("省07,3", ("省07", 3)),
    ("Prov07,-4", ("Prov07", -4)), ("p, 5", ("p", 5)), (",5", ("", 5)),
    (",", "guarded"), (",,", "guarded"),
    (None, "bad"), ("", "bad"), ("a", "bad"), ("a,x", "bad"), ("a,1,2", "bad"), ("a,99999999999", "bad"),
]


def test_parse_key_counts(spark):
    df = values_df(spark, [v for v, _ in KEY_COUNT_CASES])
    got = {r["kafka_offset"]: (r["province"], r["count"])
           for r in parse_key_counts(df, keep=["kafka_offset"]).collect()}
    assert got == {i: e for i, (_, e) in enumerate(KEY_COUNT_CASES) if isinstance(e, tuple)}
    with pytest.raises(Exception):
        parse_key_counts(df, on_error="fail").collect()
    only_guarded = values_df(spark, [",", "a,1"])
    assert parse_key_counts(only_guarded, on_error="fail").count() == 1


def test_format_record_keeps_null_fields(spark):
    df = spark.createDataFrame([(None, 3, Decimal("1.50")), ("k", None, Decimal("2.00"))],
                               "k string, p int, m decimal(18,2)")
    cols = ["k", "p", "m"]
    got = df.select(format_record("tab", cols).alias("t"), format_record("tuple", cols).alias("u"),
                    format_record("kv", cols, ["key", "provinceId", "orderPrice"]).alias("v")).collect()
    assert [tuple(r) for r in got] == [
        ("null\t3\t1.50", "(null,3,1.50)", "key=null,provinceId=3,orderPrice=1.50"),
        ("k\tnull\t2.00", "(k,null,2.00)", "key=k,provinceId=null,orderPrice=2.00")]


def test_encode_decode_round_trip(spark):
    rows = [("id-1", 3, Decimal("0.10")), ("ordé☃\"q", 11, Decimal("123456.78")), ("x", -2, Decimal("-1.05"))]
    df = spark.createDataFrame(rows, "order_id string, province_id int, order_price decimal(18,2)")
    enc = df.select(encode_order_json("order_id", "province_id", "order_price").alias("value"))
    back = enc.select(decode_order_json("value").alias("o")).select("o.*").collect()
    assert sorted((r["order_id"], r["province_id"], r["order_price"]) for r in back) == sorted(rows)
    assert all(r["valid"] for r in back)


def test_batch_time_truncates_millis(spark):
    df = spark.createDataFrame([("2025-03-01 00:00:00.123456",), ("2025-12-31 23:59:59.999999",)], "s string")
    got = [r[0] for r in df.select(batch_time(F.to_timestamp("s"))).collect()]
    assert got == ["2025/03/01 00:00:00:123", "2025/12/31 23:59:59:999"]


def test_csv_trailing_commas_only_at_the_very_end(spark):
    df = values_df(spark, ["o,1,2.5,\n", "o,1,2.5,", ",\n", "a,1,\n"])
    got = {r["kafka_offset"] for r in parse_csv_orders(df, keep=["kafka_offset"]).collect()}
    assert got == {1}
    kc = {r["kafka_offset"]: r["province"] for r in parse_key_counts(values_df(spark, [",\n", ",,", "a,1,\n"]),
                                                                     keep=["kafka_offset"]).collect()}
    assert kc == {}


def test_json_order_is_one_strict_object(spark):
    good = '{"orderId":"a","provinceId":3,"orderPrice":1.5}'
    bad = [f"{good} xyz", good + good, good.replace('"', "'"), f"{good}] x", f"{good}],[{good}", f"[{good}]", good + "}",
           good + ',"x":1', good + ',"x":{}', good + f',"message":{good}', good + ',"only message":1}', good + ',"message":{}},{"a":{}',
           f'{{}},"x":{good}', "{}"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([good, f" {good}\n", *bad])], "i int, v string")
    from lineflow.functions.orders import decode_order_json

    valid = [r["valid"] for r in df.orderBy("i").select(decode_order_json("v")["valid"].alias("valid")).collect()]
    assert valid == [True, True] + [False] * len(bad)


def test_json_order_ids_can_be_limited_to_text(spark):
    df = values_df(spark, ['{"orderId":"7","provinceId":1,"orderPrice":1}', '{"orderId":7,"provinceId":1,"orderPrice":1}',
                           '{"orderId":null,"provinceId":1,"orderPrice":1}', '{"provinceId":1,"orderPrice":1}'])
    assert [r["order_id"] for r in decode_orders(df, text_id=True).collect()] == ["7"]
    assert decode_orders(df).count() == 4
