"""Publishing keyed messages to a topic.

With ``kafka_options`` messages go to Kafka through Spark's Kafka sink; a
failed delivery fails the write (delivery is at least once). Messages are
hash-partitioned by key across tasks and sorted by ``order_by`` within each
task, so one producer sends all messages of a key, in order, and Kafka's key
partitioner keeps them in one topic partition.

Otherwise they are appended as parquet envelope files to a stored topic
folder that ``topic_stream_scan``/``topic_bounded_scan`` read. There, the
messages are range-partitioned on ``(partition, *order_by)`` and sorted within
each range, and ``monotonically_increasing_id`` (range index in the high bits,
position in the low bits) gives offsets that rise along that order: each
partition's offsets follow ``order_by``, so a key keeps its order, while a key
holding a large share of the messages is still spread over many tasks.
Offsets have gaps. Each publish first reserves a span of offsets that begins where
the one before it ends, and writes into a folder of its own. So a publish never scans
the topic's history, and several may run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow import fs
from rillflow.operators.numbering import arrange


RESERVED = "_offsets"
#: Most tasks that write messages without an order. Each publish reserves offsets for as many.
MAX_TASKS = 1 << 14


def _partition_of(key, num_partitions: int):
    return F.pmod(F.xxhash64(F.coalesce(key, F.lit(""))), F.lit(num_partitions)).cast("int")


def _max_ranges(spark) -> int:
    """Most tasks an unnumbered range repartition can produce in this session."""
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, int(initial)) if initial else shuffle


def reserve_offsets(spark, path: str, count: int) -> tuple[int, int]:
    """Reserve ``count`` offsets of a topic folder; returns the number of the reservation and its first offset.

    Reservations are numbered files that hold where they end. One that another
    publisher takes first is left to it, and the next one tried.
    """
    place = lambda number: f"{path.rstrip('/')}/{RESERVED}/{number:012d}"
    below, above = -1, 0
    while fs.exists(spark, place(above)):
        below, above = above, 2 * above + 1
    while above - below > 1:
        middle = (below + above) // 2
        below, above = (middle, above) if fs.exists(spark, place(middle)) else (below, middle)
    while True:
        if above:
            first = int(fs.read_text(spark, place(above - 1)))
        elif fs.exists(spark, path):
            stored = spark.read.schema("offset bigint").option("recursiveFileLookup", True).parquet(path)
            first = stored.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
        else:
            first = 0
        if fs.claim(spark, place(above), str(first + count)):
            return above, first
        above += 1


def kafka_messages(messages: DataFrame, order_by=()) -> DataFrame:
    """Key and value as bytes. With ``order_by``, all messages of a key lie in one
    task, in order; without it they stay where they are."""
    if order_by:
        tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        messages = messages.repartition(tasks, "key").sortWithinPartitions(*order_by)
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, topic: str, *, path: str | None = None,
            kafka_options: dict | None = None, num_partitions: int = 8,
            order_by=(), in_order: bool = False) -> None:
    """Send ``(key, value)`` text messages to ``topic``.

    ``order_by`` columns of ``messages`` fix the order of messages within a key;
    without them messages keep no particular order. With ``in_order`` the messages are taken as already arranged on
    ``order_by`` (see ``rillflow.operators.numbering.arrange``): offsets rising
    along that global order also rise within every key and partition.
    """
    if kafka_options is not None:
        (kafka_messages(messages, order_by).write.format("kafka").options(**kafka_options).option("topic", topic).save())
        return
    spark = messages.sparkSession
    ranges = _max_ranges(spark) if order_by else MAX_TASKS
    keyed = messages.select("key", "value", *order_by,
                            _partition_of(F.col("key"), num_partitions).alias("partition"))
    if order_by and not in_order:
        keyed = arrange(keyed, ["partition", *order_by])
    elif not order_by:
        # Without an order to keep, offsets only need to be unique: the rows stay
        # where they are (no shuffle, no task holding a hot key's partition), in
        # at most `ranges` tasks so that the offset span below covers them.
        keyed = keyed.coalesce(ranges)
    ranged = keyed.withColumn("_pos", F.monotonically_increasing_id())
    # The offsets are reserved before any message is written, so that a publish
    # after an interrupted one never uses them again. Positions stay below (number
    # of ranges) << 33, and AQE only merges ranges.
    number, first = reserve_offsets(spark, path, ranges << 33)
    envelope = ranged.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), "partition", (F.col("_pos") + first).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    envelope.write.parquet(f"{path.rstrip('/')}/publish={number}")
