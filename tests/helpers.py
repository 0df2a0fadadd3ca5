"""Comparison helpers: multiset equality of rows with a float tolerance."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("order_messages", "web_event_messages", "text_messages", "web_log_lines",
          "product_rows", "product_files", "customer_rows", "bus_positions")


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), places)
    return v


def as_multiset(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_rows, oracle_rows, places=6):
    left, right = as_multiset(spark_rows, places), as_multiset(oracle_rows, places)
    only_left, only_right = left - right, right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} rows only in oracle, e.g. {list(only_right)[:3]}")
