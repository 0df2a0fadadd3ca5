"""Streaming jobs: running aggregates, keyed upserts and landing tables.

Each job reads an unbounded source (a topic, or a watched folder), keeps its
progress and aggregate state in a checkpoint under ``work_dir``, and writes a
result table there. ``trigger=None`` runs until everything available now is
processed and stops; with a processing-time trigger (``"30 seconds"``) the job
runs on that interval until it has caught up, then stops; with
``KeepRunning("30 seconds")`` it goes on until its queries are stopped. Running it again on
the same ``work_dir`` resumes from the committed position, so restarts neither
lose nor double count messages. Late events always count: no grouping key involves time, so
there is no watermark and no state expires.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.numbers import rounded_decimal_sum
from rillflow.functions.text import utf8_text
from rillflow.operators import products as product_ops
from rillflow.operators import weblogs as log_ops
from rillflow.operators.messages import decode_order_location, decode_orders
from rillflow.operators.words import tokenize_words
from rillflow.plans.web_topic import events_from_envelope, numbered_events, topic_arrival
from rillflow.schemas import PRODUCT
from rillflow.session import listing_by_core, new_work_dir, stream_path, table_path
from rillflow.sinks.tables import BUCKET, BUCKETS, KeyedTable, ResultTable, read_appended, read_landed
from rillflow.sources.csv_splits import csv_rows
from rillflow.sources.product_feed import accepted_products, classify_feed, rejected_records, stream_feed
from rillflow.sources.files import csv_stream, number_lines, text_line_stream
from rillflow.sources.topics import topic_stream_scan
from rillflow.streaming.queries import (await_all, console, drain, finish,
                                        start_with_handler, stream_append, stream_complete,
                                        stream_update)

# Trigger intervals for continuous runs: revenue and rankings refresh every 30
# seconds, word counts every 10 seconds.
REVENUE_TRIGGER = "30 seconds"
WORD_COUNT_TRIGGER = "10 seconds"
RANKINGS_TRIGGER = "30 seconds"


def _topic(spark, topic=None, path=None, kafka_options=None, max_files_per_trigger=None):
    return topic_stream_scan(spark, topic, path=path, kafka_options=kafka_options,
                             max_files_per_trigger=max_files_per_trigger)


def _table_stream(spark, tables_dir, name):
    """A stored table followed as a stream (every row once, in file order)."""
    return _topic(spark, path=table_path(tables_dir, name))


def _source(spark, tables_dir, table, topic, kafka_options):
    """The topic from Kafka when ``kafka_options`` are given, else the stored table."""
    if kafka_options:
        return _topic(spark, topic, kafka_options=kafka_options)
    return _table_stream(spark, tables_dir, table)


# Orders ---------------------------------------------------------------------

def revenue_stream(envelope: DataFrame) -> DataFrame:
    """Running revenue per (country, city) over an order-topic stream."""
    return (decode_order_location(envelope).groupBy("country", "city")
            .agg(rounded_decimal_sum("amount").alias("total_amount")))


def run_revenue(spark: SparkSession, envelope: DataFrame, work_dir: str, mode: str = "complete",
                trigger: str | None = None, sink: str = "table", buckets: int = BUCKETS) -> DataFrame:
    """Run the revenue aggregate into a result table under ``work_dir``.

    ``complete`` rewrites the whole table at every trigger; ``update`` merges
    only the changed (country, city) totals into a keyed table of ``buckets``. A run without
    new messages returns the table as the last run left it. ``sink="console"``
    prints each trigger's whole result as well.
    """
    agg = revenue_stream(envelope)
    if mode == "complete":
        table = ResultTable(spark, f"{work_dir}/table")
        query = stream_complete(agg, table.replace, f"{work_dir}/checkpoint", trigger)
    else:
        table = KeyedTable(spark, f"{work_dir}/table", ("country", "city"), buckets)
        query = stream_update(agg, table.merge, f"{work_dir}/checkpoint", trigger)
    shown = [console(agg, "complete", f"{work_dir}/checkpoint-console", trigger)] if sink == "console" else []
    await_all([query, *shown], trigger)
    return _or_empty(spark, table.read(), agg.schema)


def _outside(watched: str, work_dir: str) -> str:
    """``work_dir``, checked not to lie inside the watched folder (the stream
    would otherwise read its own output as new input)."""
    inside = work_dir.rstrip("/").startswith(watched.rstrip("/") + "/")
    if inside or work_dir.rstrip("/") == watched.rstrip("/"):
        raise ValueError(f"work folder {work_dir} lies inside the watched folder {watched}")
    return work_dir


def _or_empty(spark, df, schema):
    """The result table, or an empty frame when no micro-batch has run yet."""
    return df if df is not None else spark.createDataFrame([], schema)


def streaming_revenue_by_city(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              kafka_options: dict | None = None,
                              trigger: str | None = None, sink: str = "table",
                              topic: str = "orders") -> DataFrame:
    """Running revenue per country and city, whole result emitted each trigger.

    The result is kept in a versioned table under ``work_dir``; ``sink="console"``
    prints it as well.
    With ``kafka_options`` the order ``topic`` is read from Kafka instead of the
    stored ``order_messages`` table.
    With ``trigger`` (for example ``REVENUE_TRIGGER``) the query runs on that
    interval until it has caught up with the topic, then stops.
    """
    work_dir = work_dir or new_work_dir(spark, "streaming-revenue")
    source = _source(spark, tables_dir, "order_messages", topic, kafka_options)
    return run_revenue(spark, source, work_dir, "complete", trigger, sink)


def revenue_by_city_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           kafka_options: dict | None = None, topic: str = "orders",
                           trigger: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Keyed revenue table kept current by merging each micro-batch's changes."""
    work_dir = work_dir or new_work_dir(spark, "revenue-upsert")
    source = _source(spark, tables_dir, "order_messages", topic, kafka_options)
    return run_revenue(spark, source, work_dir, "update", trigger, buckets=buckets)


def revenue_from_folder(spark: SparkSession, topic_dir: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue job over a stored topic folder; call again on the same
    ``work_dir`` to resume after new files arrived."""
    source = _topic(spark, path=topic_dir, max_files_per_trigger=max_files_per_trigger)
    return run_revenue(spark, source, work_dir, "complete")


def order_landing(spark: SparkSession, envelope: DataFrame, work_dir: str,
                  trigger: str | None = None) -> DataFrame:
    """Append every order message as a typed row (plus its timestamp) to a table."""
    rows = decode_orders(envelope, keep=("topic", "partition", "offset", "timestamp"))
    finish(stream_append(rows, f"{work_dir}/table", f"{work_dir}/checkpoint", trigger), trigger)
    return read_appended(spark, f"{work_dir}/table", rows.schema)


def order_stream_landing(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         kafka_options: dict | None = None, topic: str = "orders",
                         trigger: str | None = None) -> DataFrame:
    """Decoded orders appended from the order topic stream, each message once."""
    work_dir = work_dir or new_work_dir(spark, "order-landing")
    return order_landing(spark, _source(spark, tables_dir, "order_messages", topic, kafka_options),
                         work_dir, trigger)


def streaming_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         trigger: str | None = None, kafka_options: dict | None = None,
                         topic: str = "orders") -> DataFrame:
    """Running count of space-separated tokens in the order topic's values
    (continuous runs use ``WORD_COUNT_TRIGGER``)."""
    work_dir = work_dir or new_work_dir(spark, "streaming-word-count")
    source = _source(spark, tables_dir, "order_messages", topic, kafka_options)
    values = source.select(utf8_text("value").alias("value"))
    counts = tokenize_words(values, "value").groupBy("word").count()
    table = ResultTable(spark, f"{work_dir}/table")
    finish(stream_complete(counts, table.replace, f"{work_dir}/checkpoint", trigger), trigger)
    return _or_empty(spark, table.read(), counts.schema)


def micro_batch_report(spark: SparkSession, topic_dir: str, work_dir: str,
                       trigger: str = "1 second", max_files_per_trigger: int = 1) -> DataFrame:
    """Group arrivals into micro-batches on a processing-time trigger and report
    each batch: its id, messages, decoded orders and their summed amount, with
    the time it took and the messages processed per second."""
    report, timings = (ResultTable(spark, f"{work_dir}/{name}") for name in ("report", "timings"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        orders = decode_orders(batch)
        stats = orders.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count(F.lit(1)).alias("messages"),
            F.count("order_id").alias("orders"),
            rounded_decimal_sum("amount").alias("total_amount"))
        report.append(stats, batch_id)
        duration = round(1000 * (time.monotonic() - began))
        timings.append(spark.createDataFrame([(batch_id, duration)], "batch_id bigint, duration_ms bigint"), batch_id)

    source = _topic(spark, path=topic_dir, max_files_per_trigger=max_files_per_trigger)
    drain(start_with_handler(source, handle, "append", f"{work_dir}/checkpoint", trigger))
    batches, times = (spark.read.parquet(f"{work_dir}/{name}/batch=*") for name in ("report", "timings"))
    return batches.join(times, "batch_id").withColumn(
        "processed_rows_per_second", F.try_divide(F.col("messages") * 1000, "duration_ms"))


# Web events -------------------------------------------------------------------

def streaming_unique_users(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           kafka_options: dict | None = None, topic: str = "web-events",
                           trigger: str | None = None) -> DataFrame:
    """Running exact count of distinct users; seen users are the stream state."""
    work_dir = work_dir or new_work_dir(spark, "streaming-unique-users")
    events = events_from_envelope(_source(spark, tables_dir, "web_event_messages", topic, kafka_options))
    users = events.filter(F.col("user_id").isNotNull()).select("user_id").dropDuplicates()
    counts = users.groupBy().agg(F.count(F.lit(1)).alias("unique_users"))
    table = ResultTable(spark, f"{work_dir}/table")
    finish(stream_complete(counts, table.replace, f"{work_dir}/checkpoint", trigger), trigger)
    result = table.read()
    if result is None:
        return spark.createDataFrame([(0,)], "unique_users bigint")
    return result


def streaming_web_session_report(spark: SparkSession, tables_dir: str,
                                 work_dir: str | None = None, kafka_options: dict | None = None,
                                 topic: str = "web-events",
                                 trigger: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Event count, unique users and mean session kept current over the stream.

    Per-user state (event count, last start, last end by arrival) is the
    streaming aggregate. Each micro-batch merges the changed users into a keyed
    table of ``buckets``, sums up the buckets it touched, and adds up the sums of
    all buckets to a new version of the report table (one row).
    """
    work_dir = work_dir or new_work_dir(spark, "streaming-web-sessions")
    return session_report_stream(
        spark, _source(spark, tables_dir, "web_event_messages", topic, kafka_options), work_dir, trigger, buckets)


def session_report_stream(spark: SparkSession, envelope: DataFrame, work_dir: str,
                          trigger: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The streaming web report over any web-event envelope stream (see
    ``streaming_web_session_report``); resumes on the same ``work_dir``."""
    events = events_from_envelope(envelope)
    per_user = log_ops.per_user_sessions(events, topic_arrival())
    users = KeyedTable(spark, f"{work_dir}/users", ("user_id",), buckets)
    sums = KeyedTable(spark, f"{work_dir}/sums", ("group",), buckets=1)
    report = ResultTable(spark, f"{work_dir}/report")

    def handle(changed: DataFrame, batch_id: int) -> None:
        touched = users.merge(changed, batch_id).withColumnRenamed(BUCKET, "group")
        sums.merge(log_ops.session_sums(touched, "group"), batch_id)
        if (total := sums.read()) is not None:
            report.replace(log_ops.report_from_sums(total), batch_id)

    finish(stream_update(per_user, handle, f"{work_dir}/checkpoint", trigger), trigger)
    latest = report.read()
    if latest is None:
        return spark.createDataFrame([(0, 0, 0.0)],
                                     "num_logs bigint, unique_users bigint, avg_duration_s double")
    return latest


def streaming_event_numbering(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              kafka_options: dict | None = None, topic: str = "web-events",
                              trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web events numbered from 1 without gaps as they arrive; events keep the numbers they have.

    Each micro-batch is numbered in arrival order, from where the one before it ended.
    """
    work_dir = work_dir or new_work_dir(spark, "event-numbering")
    source = (_topic(spark, topic, kafka_options=kafka_options) if kafka_options else
              _topic(spark, path=table_path(tables_dir, "web_event_messages"), max_files_per_trigger=max_files_per_trigger))
    events, reached = (ResultTable(spark, f"{work_dir}/{name}") for name in ("events", "reached"))
    schema = "topic string, partition int, offset bigint, seq bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = reached.read()
        last = known.first() if known is not None else None
        # A micro-batch that runs again starts where it started before.
        before = 0 if last is None else last.before if last.batch_id == batch_id else last.total
        numbered = numbered_events(batch, columns=("topic", "partition", "offset"))
        events.append(numbered.select("topic", "partition", "offset", (F.col("seq") + before).alias("seq")), batch_id)
        total = before + read_landed(spark, f"{work_dir}/events", schema, batch_id).count()
        reached.replace(spark.createDataFrame([(batch_id, before, total)], "batch_id bigint, before bigint, total bigint"), batch_id)

    finish(start_with_handler(source, handle, "append", f"{work_dir}/checkpoint", trigger), trigger)
    return read_landed(spark, f"{work_dir}/events", schema)


def web_log_stream_landing(spark: SparkSession, log_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           trigger: str | None = None) -> DataFrame:
    """Parse log files as they arrive and append the events to a table.

    Every micro-batch also records lines read and lines accepted in an audit
    table (``<work_dir>/audit``). Files are taken from any depth below ``log_dir``.
    """
    work_dir = _outside(log_dir, work_dir or new_work_dir(spark, "web-log-landing"))
    events_table = ResultTable(spark, f"{work_dir}/events")
    audit_table = ResultTable(spark, f"{work_dir}/audit")

    def handle(lines: DataFrame, batch_id: int) -> None:
        lines = number_lines(lines, log_dir).persist()
        events = log_ops.parse_web_log(lines).select(
            "file_name", "line_no", "seq", "timestamp", "user_id", "action", "page")
        events_table.append(events, batch_id)
        audit_table.append(log_ops.ingest_audit(lines).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        lines.unpersist()

    lines = text_line_stream(spark, log_dir, max_files_per_trigger)
    finish(start_with_handler(lines, handle, "append", f"{work_dir}/checkpoint", trigger), trigger)
    return read_landed(spark, f"{work_dir}/events",
                       "file_name string, line_no bigint, seq bigint, timestamp string, "
                       "user_id string, action string, page string")


# CSV folders ---------------------------------------------------------------------

def csv_folder_landing(spark: SparkSession, folder: str, schema, work_dir: str | None = None,
                       trigger: str | None = None, max_files_per_trigger: int | None = None,
                       in_splits: bool = False, **options) -> DataFrame:
    """Append the rows of CSV files to a table as the files arrive in a folder.

    The caller gives the columns (``schema``) and, as ``options``, whatever
    ``csv_stream`` needs to know about the files. With ``in_splits`` many tasks read a
    large file, also when its fields hold line ends; of the options only ``header`` then applies.
    """
    work_dir = _outside(folder, work_dir or new_work_dir(spark, "csv-landing"))
    if in_splits:
        table = ResultTable(spark, f"{work_dir}/table")
        finish(start_with_handler(text_line_stream(spark, folder, max_files_per_trigger),
                                  lambda lines, batch_id: table.append(csv_rows(lines, schema, **options), batch_id),
                                  "append", f"{work_dir}/checkpoint", trigger), trigger)
        return read_landed(spark, f"{work_dir}/table", schema)
    rows = csv_stream(spark, folder, schema, max_files_per_trigger=max_files_per_trigger, **options)
    finish(stream_append(rows, f"{work_dir}/table", f"{work_dir}/checkpoint", trigger), trigger)
    return read_appended(spark, f"{work_dir}/table", rows.schema)


# Products ------------------------------------------------------------------------

def _product_rows_stream(spark, tables_dir):
    return spark.readStream.schema(PRODUCT).parquet(stream_path(table_path(tables_dir, "product_rows")))


def streaming_reviews_by_product(spark: SparkSession, tables_dir: str,
                                 work_dir: str | None = None,
                                 trigger: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Review totals per product merged into a keyed table as rows stream in."""
    work_dir = work_dir or new_work_dir(spark, "streaming-reviews")
    agg = product_ops.reviews_by_product(_product_rows_stream(spark, tables_dir))
    table = KeyedTable(spark, f"{work_dir}/table", ("url", "name", "selling_price"), buckets)
    finish(stream_update(agg, table.merge, f"{work_dir}/checkpoint", trigger), trigger)
    return _or_empty(spark, table.read(), agg.schema)


def streaming_discount_by_product(spark: SparkSession, tables_dir: str,
                                  work_dir: str | None = None,
                                  trigger: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Summed discount per product merged into a keyed table as rows stream in."""
    work_dir = work_dir or new_work_dir(spark, "streaming-discount")
    agg = product_ops.discount_by_product(_product_rows_stream(spark, tables_dir))
    table = KeyedTable(spark, f"{work_dir}/table", ("url", "name"), buckets)
    finish(stream_update(agg, table.merge, f"{work_dir}/checkpoint", trigger), trigger)
    return _or_empty(spark, table.read(), agg.schema)


def product_feed_stream_landing(spark: SparkSession, feed_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                trigger: str | None = None) -> DataFrame:
    """Append accepted feed records to a product table as files arrive; rejected
    records go to a quarantine folder (``<work_dir>/quarantine``)."""
    work_dir = _outside(feed_dir, work_dir or new_work_dir(spark, "feed-landing"))
    products = ResultTable(spark, f"{work_dir}/products")
    quarantine = ResultTable(spark, f"{work_dir}/quarantine")

    def handle(classified: DataFrame, batch_id: int) -> None:
        classified.persist()
        products.append(accepted_products(classified), batch_id)
        quarantine.append(rejected_records(classified), batch_id)
        classified.unpersist()

    classified = classify_feed(stream_feed(spark, feed_dir, max_files_per_trigger))
    with listing_by_core(spark):
        finish(start_with_handler(classified, handle, "append", f"{work_dir}/checkpoint", trigger), trigger)
    schema = "file_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT.fields)
    return read_landed(spark, f"{work_dir}/products", schema)


def _start_ranking(spark: SparkSession, name: str, totals: DataFrame, keys, order, k: int, work_dir: str,
                   trigger: str | None, buckets: int):
    """Keep the first ``k`` of ``totals`` current; returns the query and the table of the ranking.

    Changed totals go to a keyed table. Only the buckets they touch are ranked again;
    the ranking is taken from the first ``k`` rows that are stored for every bucket.
    Products never leave, so a bucket's stored rows are replaced, never fewer.
    """
    everything = KeyedTable(spark, f"{work_dir}/{name}-totals", keys, buckets)
    firsts = KeyedTable(spark, f"{work_dir}/{name}-firsts", ("group", "place"), buckets=1)
    ranking = ResultTable(spark, f"{work_dir}/{name}")

    def handle(changed: DataFrame, batch_id: int) -> None:
        touched = everything.merge(changed, batch_id).withColumnRenamed(BUCKET, "group")
        place = F.row_number().over(Window.partitionBy("group").orderBy(*order))
        firsts.merge(touched.withColumn("place", place).where(F.col("place") <= k), batch_id)
        if (stored := firsts.read()) is not None:
            ranking.replace(product_ops.top_k(stored.drop("group", "place"), order, k), batch_id)

    return stream_update(totals, handle, f"{work_dir}/checkpoint-{name}", trigger), ranking


def streaming_product_rankings(spark: SparkSession, feed_dir: str, work_dir: str | None = None,
                               k: int = 5, trigger: str | None = None,
                               max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Watch the feed folder and keep both top-k rankings current.

    Continuous runs pass ``trigger=RANKINGS_TRIGGER``. One query parses the
    feed and lands its records in a table. Three more follow that table: the two
    rankings (written whole at every trigger) and the quarantine of rejected
    records. The job waits on all of them; a failure of any stops
    the others and is raised. ``k`` and ``buckets`` must stay the same for a ``work_dir``.
    """
    work_dir = _outside(feed_dir, work_dir or new_work_dir(spark, "streaming-rankings"))
    parsed = classify_feed(stream_feed(spark, feed_dir, max_files_per_trigger))
    with listing_by_core(spark):
        landing = stream_append(parsed, f"{work_dir}/records", f"{work_dir}/checkpoint-records", trigger)
        if trigger is None:
            finish(landing, trigger)
    classified = spark.readStream.schema(parsed.schema).parquet(f"{work_dir}/records")
    accepted = accepted_products(classified)
    popular_query, popular = _start_ranking(
        spark, "popular_cheap", product_ops.reviews_by_product(accepted), ("url", "name", "selling_price"),
        product_ops.popular_cheap_order(), k, work_dir, trigger, buckets)
    discount_query, discount = _start_ranking(
        spark, "discount", product_ops.discount_by_product(accepted), ("url", "name"), product_ops.discount_order(), k, work_dir, trigger, buckets)
    quarantine = stream_append(rejected_records(classified), f"{work_dir}/quarantine", f"{work_dir}/checkpoint-quarantine", trigger)
    queries = [landing, popular_query, discount_query, quarantine]
    await_all(queries, trigger)
    cols = {"selling_price": "double", "total_reviews": "bigint", "total_discount": "double"}
    result = spark.createDataFrame([], RANKINGS_SCHEMA)
    for label, table in (("popular_cheap", popular), ("discount", discount)):
        df = table.read()
        if df is None:
            continue
        result = result.unionByName(df.select(
            F.lit(label).alias("ranking"), "rank", "url", "name",
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()]))
    return result


RANKINGS_SCHEMA = ("ranking string, rank int, url string, name string, selling_price double, "
                   "total_reviews bigint, total_discount double")
