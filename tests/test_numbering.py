"""Gap-free numbering in arrival order without a single-task window."""

import datetime as dt

from pyspark.sql import functions as F

from rillflow.operators.numbering import number_rows


def test_numbers_follow_order_with_hot_key(spark):
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(300):
        # A third of the rows share one arrival time; ties are broken by partition, offset.
        ts = base if i % 3 == 0 else base + dt.timedelta(seconds=(i * 7919) % 1000)
        rows.append((ts, i % 5, 10_000 - i))
    df = spark.createDataFrame(rows, "arrival_ts timestamp, partition int, offset bigint")
    numbered = number_rows(df, ["arrival_ts", "partition", "offset"], num_ranges=7).collect()
    got = sorted((r.seq, r.arrival_ts, r.partition, r.offset) for r in numbered)
    assert [g[0] for g in got] == list(range(1, 301))
    assert [g[1:] for g in got] == sorted(rows)


def test_numbering_empty(spark):
    df = spark.createDataFrame([], "arrival_ts timestamp, partition int, offset bigint")
    assert number_rows(df, ["arrival_ts", "partition", "offset"]).count() == 0


def test_numbering_keeps_range_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("k"))
    numbered = number_rows(df, ["k"], num_ranges=4)
    assert numbered.rdd.getNumPartitions() == 4
    per_part = numbered.select(F.spark_partition_id().alias("p"), "seq", "k").collect()
    assert all(r.seq == r.k + 1 for r in per_part)
