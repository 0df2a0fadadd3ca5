"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillflow.functions.json_fields import json_object
from rillflow.operators import products as product_ops
from rillflow.operators import weblogs as log_ops
from rillflow.operators.messages import decode_order_location, decode_orders, decode_web_events, route_messages
from rillflow.operators.orders import revenue_by_city
from rillflow.operators.words import word_count
from rillflow.plans.orders import order_topic_routing
from rillflow.schemas import ENVELOPE


def _lines(spark, values, file_name="a.log"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


# Made-up access-log lines for the test (one junk line included).
LOG = [
    "1 -- Timestamp : 2025-01-01 10:00:00.000001 - User_id : u1 -- Action : go_to -- Page : home",
    "2 -- Timestamp : 2025-01-01 10:02:00.000001 - User_id : u1 -- Action : go_to -- Page : home",
    "3 -- Timestamp : 2025-01-01 10:07:00.000001 - User_id : u1 -- Action : close -- Page : faq",
    "4 -- Timestamp : 2025-01-01 10:08:00.000001 - User_id : u2 -- Action : close -- Page : cart",
    "5 -- Timestamp : 2025-01-01 10:09:00.000001 - User_id : u2 -- Action : go_to -- Page : home",
    "6 -- Timestamp : 2025-01-01 10:10:00.000001 - User_id : u3 -- Action : go_to -- Page : home",
    "7 -- Timestamp : 2025-01-01 10:11:00 - User_id : u4 -- Action : close -- Page : home",
    "garbage",
]


def test_web_log_report(spark):
    lines = _lines(spark, LOG)
    arrival = F.struct("file_name", "line_no")
    report = log_ops.session_report(log_ops.per_user_sessions(log_ops.parse_web_log(lines), arrival))
    assert report.collect()[0].asDict() == {"num_logs": 7, "unique_users": 4, "avg_duration_s": 120.0}
    durations = dict(log_ops.session_durations(
        log_ops.session_bounds(log_ops.parse_web_log(lines), arrival)).collect())
    assert durations == {"u1": 300.0, "u2": -60.0}
    audit = log_ops.ingest_audit(lines).collect()[0]
    assert (audit.lines_total, audit.lines_accepted) == (8, 7)


def test_web_log_report_empty(spark):
    lines = _lines(spark, [])
    report = log_ops.session_report(log_ops.per_user_sessions(
        log_ops.parse_web_log(lines), F.struct("file_name", "line_no"))).collect()[0]
    assert (report.num_logs, report.unique_users, report.avg_duration_s) == (0, 0, 0.0)


def test_parse_is_lenient_and_positional(spark):
    # Made-up access-log lines for the test.
    odd = [
        "  12 -- Timestamp : 2026-03-04 10:11:12.345678 - User_id : usr-1 -- Action : GO_TO -- Page : Home -- Ref : x  ",
        "x7 -- Timestamp : 2026-1-4 10:11:12.3 - User_id :  -- Action : close -- Page : faq",
        "8 -- Timestamp : t - Userid : u -- Action : a -- Page : p",
        "9 -- Timestamp : t - User_id : u -- Action : a",
        "\t10 -- Timestamp : t - User_id : café -- Action : scroll : share -- Page : pa : ge\t",
        "",
    ]
    rows = log_ops.parse_web_log(_lines(spark, odd)).orderBy("line_no").collect()
    got = [(r.seq, r.timestamp, r.user_id, r.action, r.page) for r in rows]
    assert got == [
        (12, "2026-03-04 10:11:12.345678", "usr-1", "GO_TO", "Home"),
        (None, "2026-1-4 10:11:12.3", "", "close", "faq"),
        (10, "t", "café", "scroll", "pa"),
    ]


def test_markers_need_strict_time_and_user(spark):
    # Made-up access-log lines for the test.
    odd = [
        "1 -- Timestamp : 2026-03-04 10:11:12.3 - User_id : a -- Action : go_to -- Page : home",
        "2 -- Timestamp : 2026-3-04 10:11:12.3 - User_id : a -- Action : close -- Page : home",
        "3 -- Timestamp : 2026-02-30 10:11:12.3 - User_id : a -- Action : close -- Page : home",
        "4 -- Timestamp : 2026-03-04 10:11:12.1234567 - User_id : a -- Action : close -- Page : home",
        "5 -- Timestamp : 2026-03-04 10:11:13.5 - User_id :  -- Action : close -- Page : home",
        "6 -- Timestamp : 2026-03-04 10:11:14.000001 - User_id : a -- Action : Close -- Page : home",
        "7 -- Timestamp : 2026-03-04 10:11:15.25 - User_id : a -- Action : close -- Page : x",
    ]
    marks = log_ops.session_markers(log_ops.parse_web_log(_lines(spark, odd))).orderBy("line_no").collect()
    assert [(m.line_no, m.marker, m.ts) for m in marks] == [
        (1, "start", dt.datetime(2026, 3, 4, 10, 11, 12, 300000)),
        (7, "end", dt.datetime(2026, 3, 4, 10, 11, 15, 250000)),
    ]


def test_bounds_follow_arrival_not_time(spark):
    # Made-up access-log lines for the test.
    odd = [
        "1 -- Timestamp : 2026-03-04 10:05:00.5 - User_id : u -- Action : go_to -- Page : home",
        "2 -- Timestamp : 2026-03-04 10:01:00.5 - User_id : u -- Action : go_to -- Page : home",
        "3 -- Timestamp : 2026-03-04 09:00:00.5 - User_id : u -- Action : close -- Page : home",
    ]
    lines = _lines(spark, odd[:2], "b.log").unionByName(_lines(spark, odd[2:], "c.log"))
    bounds = log_ops.session_bounds(log_ops.parse_web_log(lines), F.struct("file_name", "line_no"))
    row = bounds.collect()[0]
    assert row.session_start == dt.datetime(2026, 3, 4, 10, 1, 0, 500000)
    assert row.session_end == dt.datetime(2026, 3, 4, 9, 0, 0, 500000)


def _products(spark):
    # Made-up crawled product rows for the test.
    rows = [("a", 80.0, "$100", 10), ("a", 80.0, "$100", 5), ("b", 600.0, "$1,200", 15),
            ("c", 40.0, "", 99), ("d", 10.0, "$0", None), ("e", 30.0, "$25", 1),
            ("f", 20.0, "N/A", 2), ("g", 20.0, "$30", 2)]
    df = spark.createDataFrame(rows, "url string, selling_price double, original_price string, reviews_count int")
    return df.withColumn("name", F.col("url"))


def test_product_rankings(spark):
    df = _products(spark)
    top = product_ops.top_popular_cheap(product_ops.reviews_by_product(df)).collect()
    assert [(r["rank"], r.url, r.total_reviews) for r in top] == [
        (1, "c", 99), (2, "a", 15), (3, "b", 15), (4, "f", 2), (5, "g", 2)]
    top = product_ops.top_discount(product_ops.discount_by_product(df)).collect()
    assert [(r["rank"], r.url, r.total_discount) for r in top] == [
        (1, "b", 50.0), (2, "a", 40.0), (3, "g", 33.33), (4, "d", 0.0), (5, "e", -20.0)]


def test_price_text(spark):
    texts = ["$45", "$1,200", "", None, "$0", "N/A", "USD 45", " $45 ", "$", "1e2", "$1,2,3.5", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "original_price string")
    got = [r.original_price_clean for r in product_ops.clean_price(df).collect()]
    assert got == [45.0, 1200.0, None, None, 0.0, None, None, 45.0, None, 100.0, 123.5, None]


def test_discount_null_selling_price_and_rounding(spark):
    df = spark.createDataFrame([("u", "n", None, "$10"), ("u", "n", 1.01, "$200"), ("v", "n", 5.0, "$0")],
                               "url string, name string, selling_price double, original_price string")
    rows = product_ops.discount_rows(df).collect()
    assert [r.discount_percentage for r in rows] == [None, 99.5, 0.0]
    totals = dict((r.url, r.total_discount) for r in product_ops.discount_by_product(df).collect())
    assert totals == {"u": 99.5, "v": 0.0}


def _envelope(spark, values, topic="orders"):
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v, topic, 0, i,
             dt.datetime(2026, 3, 1, 0, 0, i), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    return df.select(F.lit(None).cast("binary").alias("key"), *[c for c in ENVELOPE.fieldNames() if c != "key"])


def test_revenue_keeps_null_groups(spark):
    # Made-up order messages for the test, including broken ones.
    values = ['{"country": "UK", "city": "Leeds", "amount": 10.25}',
              '{"country": "UK", "city": "Leeds", "amount": 5.5}',
              '{"country": "UK", "city": "Leeds", "amount": "zz"}',
              '{"country": "India", "city": "Pune", "customer_id": 1}',
              "oops"]
    got = set(tuple(r) for r in revenue_by_city(decode_order_location(_envelope(spark, values))).collect())
    assert got == {("UK", "Leeds", 15.75), ("India", "Pune", None), (None, None, None)}


def test_order_decode_types_and_dirt(spark):
    # Made-up order messages for the test, including invalid UTF-8 bytes.
    values = ['{"order_id": "ab", "amount": 12, "city": "Caf\\u00e9 ", "country": 5}',
              '{"order_id": "cd", "amount": "1,250.00", "city": null, "extra": [1]}',
              "[1, 2, 3]", "null", "", None, b"\xff\xfe{bad", '{"amount": true}', '{"amount": 1.5e3}']
    rows = decode_orders(_envelope(spark, values)).orderBy("offset").collect()
    assert [(r.order_id, r.amount, r.city, r.country) for r in rows] == [
        ("ab", 12.0, "Café ", None), ("cd", None, None, None), (None, None, None, None),
        (None, None, None, None), (None, None, None, None), (None, None, None, None),
        (None, None, None, None), (None, None, None, None), (None, 1500.0, None, None)]


def test_only_whole_objects_count_and_last_member_wins(spark):
    # Made-up messages for the test: text after an object, several objects, repeated members.
    values = ['{"order_id": "a"} junk', '{"order_id": "a"},{"order_id": "b"}', '{"order_id": "a"}] junk',
              '{"order_id": "a", "order_id": "b"}', ' {"order_id": "c"}\n']
    rows = decode_orders(_envelope(spark, values)).orderBy("offset").collect()
    assert [r.order_id for r in rows] == [None, None, None, "b", "c"]


def test_web_event_objects(spark):
    values = [json.dumps({"timestamp": "t", "user_id": None, "action": 3, "page": "p"}),
              "{truncated", "[]", None, b"\xff\xfeusr\x80"]
    rows = decode_web_events(_envelope(spark, values, "web-events")).orderBy("offset").collect()
    assert [(r.is_event, r.timestamp, r.user_id, r.action, r.page) for r in rows] == [
        (True, "t", None, None, "p"), (False, None, None, None, None), (False, None, None, None, None),
        (False, None, None, None, None), (False, None, None, None, None)]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("A a",), (None,), ("",), ("x\ty\n",)], "value string")
    got = dict(tuple(r) for r in word_count(df).collect())
    assert got == {"a": 2, "b": 1, "A": 1, "": 3, "x\ty\n": 1}


def test_report_writes_audit(spark, tmp_dir):
    from rillflow.plans.weblogs import session_report_from_lines

    report = session_report_from_lines(_lines(spark, LOG), f"{tmp_dir}/audit").collect()[0]
    assert (report.num_logs, report.unique_users, report.avg_duration_s) == (7, 4, 120.0)
    audit = spark.read.parquet(f"{tmp_dir}/audit").collect()[0]
    assert (audit.lines_total, audit.lines_accepted) == (8, 7)


def test_huge_amount_falls_back_to_double_sum(spark):
    values = ['{"country": "A", "city": "B", "amount": 1e40}',
              '{"country": "A", "city": "B", "amount": 1.5}',
              '{"country": "A", "city": "C", "amount": 0.105}',
              '{"country": "A", "city": "C", "amount": 0.1}']
    got = {r.city: r.total_amount for r in revenue_by_city(decode_order_location(_envelope(spark, values))).collect()}
    assert got["B"] == 1e40
    assert got["C"] == 0.21


def test_only_one_whole_json_object_counts(spark):
    texts = {'{"a":1}': True, ' {"a":[[{}],[{}]]}\n': True, '{"a":"],["}': True, '{"a":1}],[{}': False,
             '{"a":1,"b":2,"b":3,"c":[1]}': True, '{"a":"]","b":{"c":1,"c":2}}': True, '{"a":1,"a":2,"b":[]} ]': False,
             '{"a":1}},{"b":{}': False, '{"a":1},{"b":2}': False, '{"a":1} x}': False, '[{"a":1}]': False, '{"a":1': False, "": False}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(rows.select("text", json_object("text", ["a"]).isNotNull()).collect()) == texts


def test_repeated_members_keep_an_object_whole(spark):
    values = ['{"order_id":"a","city":"x","city":"y","tags":[1]}', '{"customer_id":{"n":1,"n":2},"tags":["]"]}',
              '{"order_id":null,"order_id":"b","note":"]"}', '{"order_id":"c","tags":[1]} x']
    assert [r.city for r in decode_order_location(_envelope(spark, values)).collect()] == ["y", None, None, None]
    routes = {r.offset: r.route for r in route_messages(_envelope(spark, values)).collect()}
    assert [route for _, route in sorted(routes.items())] == ["order", "customer", "order", "reject"]


def _expected_routes(messages):
    seen, routes = set(), {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        try:
            record = None if m["value"] is None else json.loads(m["value"].decode("utf-8"))
        except ValueError:
            record = None
        record = record if isinstance(record, dict) else {}
        route = ("tombstone" if m["value"] is None else "order" if record.get("order_id") is not None
                 else "customer" if record.get("customer_id") is not None else "reject")
        same = m["topic"], m["key"], m["value"]
        routes[m["topic"], m["partition"], m["offset"]] = route, m["value"] is not None and same in seen
        seen.add(same)
    return routes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_are_routed_once(spark, data_root, tmp_dir, scale):
    expected = _expected_routes(pq.read_table(f"{data_root}/{scale}/order_messages.parquet").to_pylist())
    routed = order_topic_routing(spark, f"{data_root}/{scale}", tmp_dir + "/out").collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in routed} == expected
    for table, route in ("orders", "order"), ("customers", "customer"):
        assert spark.read.parquet(f"{tmp_dir}/out/{table}").count() == list(expected.values()).count((route, False))
