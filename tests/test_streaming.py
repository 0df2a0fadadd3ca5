"""Streaming jobs: stream equals batch, restarts neither lose nor repeat."""

import glob
import json
import os
import shutil
import sys

from pyspark.sql import functions as F

from rillflow.operators.messages import decode_order_location
from rillflow.operators.orders import revenue_by_city
from rillflow.plans import orders, products, streams, web_topic
from rillflow.plans.streams import order_landing, revenue_from_folder
from rillflow.session import read_table
from rillflow.sinks.tables import KeyedTable
from rillflow.sinks.topics import publish
from rillflow.sources.topics import topic_stream_scan
from tests.helpers import assert_same_rows


def _publish_orders(spark, path, n, start):
    # Made-up orders for the test.
    rows = []
    for i in range(start, start + n):
        city = ["Osaka", "Leeds", "Pune", None][i % 4]
        rows.append((f"{i:08x}", json.dumps({"order_id": f"{i:08x}", "amount": round(i * 1.01, 2),
                                            "country": "X", "city": city})))
    publish(spark.createDataFrame(rows, "key string, value string"), "orders", path=path,
            num_partitions=3)


def test_revenue_stream_resumes_after_restart(spark, tmp_dir):
    topic = f"{tmp_dir}/topic"
    work = f"{tmp_dir}/work"
    _publish_orders(spark, topic, 50, 0)
    first = {(r.city, r.total_amount) for r in revenue_from_folder(spark, topic, work, 1).collect()}
    _publish_orders(spark, topic, 70, 50)
    final = {(r.country, r.city, r.total_amount) for r in revenue_from_folder(spark, topic, work, 1).collect()}
    batch = {tuple(r) for r in revenue_by_city(decode_order_location(spark.read.parquet(topic))).collect()}
    assert final == batch
    assert first != {(c, t) for _, c, t in final}
    versions = [d for d in os.listdir(f"{work}/table") if d.startswith("version=")]
    assert len(versions) >= 2


def test_landing_is_exactly_once(spark, tmp_dir):
    topic = f"{tmp_dir}/topic"
    _publish_orders(spark, topic, 40, 0)
    order_landing(spark, topic_stream_scan(spark, path=topic, max_files_per_trigger=1), f"{tmp_dir}/w")
    _publish_orders(spark, topic, 10, 40)
    landed = order_landing(spark, topic_stream_scan(spark, path=topic), f"{tmp_dir}/w")
    assert landed.count() == 50
    assert landed.select("partition", "offset").distinct().count() == 50


def test_merge_replay_is_idempotent(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t", ("k1", "k2"))
    table.merge(spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, v int"), 0)
    changed = spark.createDataFrame([("a", None, 5), ("c", "y", 7)], "k1 string, k2 string, v int")
    table.merge(changed, 1)
    once = sorted(map(tuple, table.read().collect()), key=str)
    table.merge(changed, 1)
    assert sorted(map(tuple, table.read().collect()), key=str) == once
    assert once == sorted([("a", None, 5), ("b", "x", 2), ("c", "y", 7)], key=str)


def test_publish_keeps_key_order(spark, tmp_dir):
    rows = [(f"u{i % 3}", f"{i}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, value string, n int")
    publish(df, "t", path=f"{tmp_dir}/topic", num_partitions=4, order_by=("n",))
    stored = spark.read.parquet(f"{tmp_dir}/topic").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition", "offset").collect()
    for key in ("u0", "u1", "u2"):
        mine = sorted((r.offset, int(r.value)) for r in stored if r.key == key)
        assert len({r.partition for r in stored if r.key == key}) == 1
        assert [v for _, v in mine] == sorted(v for _, v in mine)


def test_stream_equals_batch_on_tables(spark, sf001):
    from rillflow.plans import orders, streams
    batch = sorted(map(tuple, orders.revenue_by_city(spark, sf001).collect()), key=str)
    stream = sorted(map(tuple, streams.streaming_revenue_by_city(spark, sf001).collect()), key=str)
    upsert = sorted(map(tuple, streams.revenue_by_city_upsert(spark, sf001).collect()), key=str)
    assert batch == stream == upsert
    assert read_table(spark, sf001, "order_messages").count() > 0


def test_processing_time_trigger_catches_up(spark, sf001):
    from rillflow.plans import orders, streams
    batch = sorted(map(tuple, orders.revenue_by_city(spark, sf001).collect()), key=str)
    stream = streams.streaming_revenue_by_city(spark, sf001, trigger="1 second")
    assert sorted(map(tuple, stream.collect()), key=str) == batch


def test_revenue_sinks_agree(spark, sf001):
    from rillflow.plans import streams
    memory = sorted(map(tuple, streams.streaming_revenue_by_city(spark, sf001).collect()), key=str)
    table = sorted(map(tuple, streams.streaming_revenue_by_city(spark, sf001, sink="table").collect()), key=str)
    assert memory == table and len(memory) > 0


def test_failed_publish_fails_the_job(spark, tmp_dir):
    import pytest

    blocker = f"{tmp_dir}/not-a-folder"
    with open(blocker, "w", encoding="utf-8") as handle:
        handle.write("a plain file where the topic folder's parent should be\n")
    messages = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(Exception):
        publish(messages, "t", path=f"{blocker}/topic", num_partitions=2)


def test_unordered_publishes_never_reuse_offsets(spark, tmp_dir):
    # More input tasks than shuffle partitions: offsets must still stay unique.
    many = spark.range(0, 400, 1, numPartitions=40).selectExpr("cast(id % 3 as string) as key",
                                                              "cast(id as string) as value")
    for _ in range(2):
        publish(many, "t", path=f"{tmp_dir}/topic", num_partitions=2)
    stored = spark.read.parquet(f"{tmp_dir}/topic")
    assert stored.count() == 800
    assert stored.select("partition", "offset").distinct().count() == 800


def _waves(spark, tables, table, path, waves=3):
    """Append a stored topic to ``path`` in arrival waves (one write each)."""
    env = spark.read.parquet(f"{tables}/{table}.parquet")
    lo_hi = env.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    tagged = env.join(F.broadcast(lo_hi), "partition").withColumn(
        "_wave", F.least(F.floor((F.col("offset") - F.col("lo")) / (F.col("hi") - F.col("lo") + 1) * waves),
                         F.lit(waves - 1)))
    for i in range(waves):
        tagged.filter(F.col("_wave") == i).drop("_wave", "lo", "hi").coalesce(1).write.mode("append").parquet(path)


def test_session_report_stream_over_many_batches(spark, sf001, tmp_dir):
    from rillflow.plans.streams import session_report_stream
    from rillflow.plans.web_topic import topic_session_report

    _waves(spark, sf001, "web_event_messages", f"{tmp_dir}/topic")
    source = topic_stream_scan(spark, path=f"{tmp_dir}/topic", max_files_per_trigger=1)
    streamed = session_report_stream(spark, source, f"{tmp_dir}/work").collect()
    batch = topic_session_report(spark.read.parquet(f"{sf001}/web_event_messages.parquet")).collect()
    assert streamed == batch
    versions = [d for d in os.listdir(f"{tmp_dir}/work/report") if d.startswith("version=")]
    assert len(versions) >= 2


def test_revenue_upsert_over_many_batches(spark, sf001, tmp_dir):
    from rillflow.plans.streams import run_revenue

    _waves(spark, sf001, "order_messages", f"{tmp_dir}/topic")
    source = topic_stream_scan(spark, path=f"{tmp_dir}/topic", max_files_per_trigger=1)
    merged = run_revenue(spark, source, f"{tmp_dir}/work", mode="update").collect()
    batch = revenue_by_city(decode_order_location(spark.read.parquet(f"{sf001}/order_messages.parquet")))
    assert sorted(map(tuple, merged), key=str) == sorted(map(tuple, batch.collect()), key=str)
    keys = [(r.country, r.city) for r in merged]
    assert len(keys) == len(set(keys))


def test_consumer_stops_midway_and_resumes(spark, tmp_dir):
    from rillflow.plans.customers import consume_topic

    rows = [(f"k{i}", f"v{i}") for i in range(200)]
    messages = spark.createDataFrame(rows, "key string, value string").repartition(4)
    publish(messages, "t", path=f"{tmp_dir}/topic", num_partitions=2)
    first = consume_topic(spark, "t", f"{tmp_dir}/topic", f"{tmp_dir}/table", f"{tmp_dir}/ck",
                          max_files_per_trigger=1, stop_after=1).count()
    assert 0 < first < 200
    final = consume_topic(spark, "t", f"{tmp_dir}/topic", f"{tmp_dir}/table", f"{tmp_dir}/ck")
    assert sorted(map(tuple, final.collect())) == sorted(rows)


def test_console_sink_returns_result(spark, sf001):
    # The console output itself goes to the JVM's standard output.
    from rillflow.plans import streams
    shown = sorted(map(tuple, streams.streaming_revenue_by_city(spark, sf001, sink="console").collect()), key=str)
    memory = sorted(map(tuple, streams.streaming_revenue_by_city(spark, sf001).collect()), key=str)
    assert shown == memory


def _bucket_files(path):
    return set(glob.glob(f"{path}/version=*/*/*.parquet"))


def test_merge_leaves_other_buckets_alone(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t", ["k"], buckets=8)
    expected = {}
    for batch in range(5):
        rows = [(k, 100 * batch + k) for k in (range(40) if batch == 0 else [batch, 50 + batch])]
        before = _bucket_files(f"{tmp_dir}/t")
        touched = table.merge(spark.createDataFrame(rows, "k int, v int"), batch).select("_bucket").distinct().count()
        expected |= dict(rows)
        assert {tuple(row) for row in table.read().collect()} == set(expected.items())
        assert table.read().count() == len(expected)
        if batch:
            # Files of the state before stay for a replay; only the touched buckets get new ones.
            assert touched <= 2 and len(_bucket_files(f"{tmp_dir}/t") - before) == touched
    assert len(_bucket_files(f"{tmp_dir}/t")) <= 8 + 2


def test_keyed_jobs_over_several_batches_equal_batch_results(spark, sf001, tmp_dir):
    tables = f"{tmp_dir}/tables"
    for name in ("product_rows", "order_messages", "web_event_messages"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for stream, batch in [(streams.streaming_reviews_by_product, products.reviews_by_product),
                          (streams.streaming_discount_by_product, products.discount_by_product),
                          (streams.revenue_by_city_upsert, orders.revenue_by_city),
                          (streams.streaming_web_session_report, web_topic.web_topic_session_report)]:
        name = {products: "product_rows", orders: "order_messages"}.get(sys.modules[batch.__module__], "web_event_messages")
        files, folder = sorted(glob.glob(f"{tables}/{name}.parquet/*.parquet")), f"{tmp_dir}/{stream.__name__}"
        os.makedirs(f"{folder}/{name}.parquet")
        for file in files:
            shutil.copy(file, f"{folder}/{name}.parquet")
            result = stream(spark, folder, f"{folder}-work")
        assert len(files) == 3
        assert_same_rows(map(tuple, result.collect()), map(tuple, batch(spark, sf001).select(*result.columns).collect()), 2)
