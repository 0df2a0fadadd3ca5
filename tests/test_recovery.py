"""Restarts, failures and watched folders of the streaming jobs."""

import glob
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from rillflow.plans import streams, weblogs
from rillflow.sinks import topics
from rillflow.sinks.tables import KeyedTable, ResultTable
from rillflow.sources.topics import topic_bounded_scan
from rillflow.streaming.queries import KeepRunning, await_all, start_with_handler

# A made-up access-log line for the test.
LINE = "1 -- Timestamp : 2026-03-01 10:00:00.5 - User_id : {} -- Action : go_to -- Page : home\n"


def test_log_files_are_read_at_any_depth(spark, tmp_dir):
    for depth, folder in enumerate(["logs", "logs/a", "logs/a/b", "logs/a/b/c"]):
        os.makedirs(f"{tmp_dir}/{folder}", exist_ok=True)
        with open(f"{tmp_dir}/{folder}/file{depth}.log", "w", encoding="utf-8") as file:
            file.write(LINE.format(f"u{depth}"))
    landed = streams.web_log_stream_landing(spark, f"{tmp_dir}/logs", f"{tmp_dir}/work")
    assert {row.user_id for row in landed.collect()} == {"u0", "u1", "u2", "u3"}
    assert weblogs.web_log_files_report(spark, f"{tmp_dir}/logs", audit_dir=f"{tmp_dir}/audit").first().unique_users == 4


def test_rerun_without_new_messages_keeps_the_result(spark, sf001, tmp_dir):
    first = sorted(map(str, streams.streaming_revenue_by_city(spark, sf001, tmp_dir).collect()))
    assert first and first == sorted(map(str, streams.streaming_revenue_by_city(spark, sf001, tmp_dir).collect()))


def _files(path):
    return glob.glob(f"{path}/**/*.parquet", recursive=True)


def test_restarts_leave_no_old_versions_behind(spark, tmp_dir):
    expected = {}
    for batch in range(12):
        # A new object each time, as after a restart.
        keyed, whole = KeyedTable(spark, f"{tmp_dir}/keyed", ["k"], buckets=4), ResultTable(spark, f"{tmp_dir}/whole")
        rows = [(k, batch) for k in range(batch, batch + 20)]
        for _ in range(1 + batch % 2):
            # Every second micro-batch runs twice, as after a failure between its write and its commit.
            keyed.merge(spark.createDataFrame(rows, "k int, v int"), batch)
            whole.replace(spark.createDataFrame(rows, "k int, v int").coalesce(1), batch)
        expected |= dict(rows)
        assert {tuple(row) for row in keyed.read().collect()} == set(expected.items())
        assert keyed.read().count() == len(expected)
        assert sorted(map(tuple, whole.read().collect())) == rows
    assert len(_files(f"{tmp_dir}/keyed")) <= 3 * 4
    assert len(_files(f"{tmp_dir}/whole")) <= 3


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_dir):
    for table, write in ((KeyedTable(spark, f"{tmp_dir}/keyed", ["k"]), "merge"), (ResultTable(spark, f"{tmp_dir}/whole"), "replace")):
        assert table.read() is None
        getattr(table, write)(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
        broken = spark.range(1, 50).selectExpr("int(id) as k", "if(id = 40, raise_error('stop'), 'c') as v")
        with pytest.raises(Exception, match="stop"):
            getattr(table, write)(broken, 1)
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
        getattr(table, write)(spark.createDataFrame([(2, "d")], "k int, v string"), 1)
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "d")][write == "replace":]


def test_kafka_messages_with_and_without_order(spark):
    messages = spark.createDataFrame([("a", "2", 2), ("b", "1", 1), ("a", "1", 1)], "key string, value string, place int")
    for order_by in ((), ("place",)):
        rows = [(bytes(r.key), bytes(r.value)) for r in topics.kafka_messages(messages, order_by).collect()]
        assert sorted(rows) == [(b"a", b"1"), (b"a", b"2"), (b"b", b"1")]
    assert [value for key, value in rows if key == b"a"] == [b"1", b"2"]


def test_offsets_stay_unique_after_an_interrupted_publish(spark, tmp_dir):
    messages = spark.createDataFrame([(str(i), "x") for i in range(20)], "key string, value string")
    broken = messages.selectExpr("key", "if(key = '7', raise_error('stop'), value) AS value")
    for frame in (messages, broken, messages):
        try:
            topics.publish(frame, "t", path=f"{tmp_dir}/topic")
        except Exception:
            assert frame is broken
    stored = spark.read.parquet(f"{tmp_dir}/topic")
    assert stored.count() == stored.select("partition", "offset").distinct().count() == 40


def test_publishers_at_the_same_time_share_no_offsets(spark, tmp_dir):
    def publish(number):
        rows = [(f"{number}-{i}", str(i)) for i in range(50)]
        topics.publish(spark.createDataFrame(rows, "key string, value string"), "t", path=f"{tmp_dir}/topic", num_partitions=2)
        return rows

    with ThreadPoolExecutor(6) as pool:
        sent = [row for rows in pool.map(publish, range(12)) for row in rows]
    stored = topic_bounded_scan(spark, "t", path=f"{tmp_dir}/topic")
    assert sorted(map(tuple, stored.selectExpr("string(key)", "string(value)").collect())) == sorted(sent)
    assert stored.select("offset").distinct().count() == len(sent)


@pytest.mark.parametrize("trigger", [None, "1 second"])
def test_one_failed_query_stops_all(spark, sf001, tmp_dir, trigger):
    def fail(batch, batch_id):
        raise ValueError("broken branch")

    rows = streams._table_stream(spark, sf001, "order_messages")
    queries = [start_with_handler(rows, handler, "append", f"{tmp_dir}/{name}", trigger)
               for name, handler in (("good", lambda batch, batch_id: None), ("bad", fail))]
    with pytest.raises(Exception, match="broken branch"):
        await_all(queries, trigger)
    assert not any(query.isActive for query in queries)


def test_csv_folder_job_keeps_running_until_stopped(spark, tmp_dir):
    folder, schema = f"{tmp_dir}/in", "id bigint, note string"
    os.makedirs(f"{folder}/below")

    def add(name, text):
        with open(f"{tmp_dir}/unfinished", "w", encoding="utf-8", newline="") as file:
            file.write("id,note\n" + text)
        os.rename(f"{tmp_dir}/unfinished", f"{folder}/{name}")

    def landed():
        rows = spark.read.schema(schema).parquet(f"{tmp_dir}/work/table") if os.path.exists(f"{tmp_dir}/work/table/_spark_metadata/0") else None
        return {tuple(row) for row in rows.collect()} if rows else set()

    def wait_for(count):
        deadline = time.monotonic() + 60
        while len(landed()) < count and time.monotonic() < deadline:
            time.sleep(0.3)
        assert len(landed()) == count

    add("below/a", '1,x\n2,"a ""b""\nc"\n')
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(streams.csv_folder_landing, spark, folder, schema, f"{tmp_dir}/work", KeepRunning("0 seconds"))
        try:
            wait_for(2)
            add("b", '3,""\n')
            wait_for(3)
            assert not job.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert {tuple(row) for row in job.result(60).collect()} == {(1, "x"), (2, 'a "b"\nc'), (3, None)}
