"""Web analytics jobs over the web-event topic.

Arrival order of topic events is (timestamp, partition, offset) of the
envelope; an event is a message whose value is a JSON object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators import weblogs as ops
from rillflow.functions.text import strip_ws
from rillflow.operators.messages import decode_web_events
from rillflow.operators.numbering import arrange, number_rows
from rillflow.operators.pinning import pin_columns
from rillflow.session import new_work_dir, read_table, shared_root
from rillflow.sinks.files import text_export
from rillflow.sinks.topics import publish
from rillflow.sources.topics import topic_bounded_scan
from rillflow.schemas import WEB_EVENT_FIELDS

WEB_TOPIC_TABLE = "web_event_messages"
ARRIVAL = ("arrival_ts", "partition", "offset")


def topic_arrival():
    return F.struct(*ARRIVAL)


def events_from_envelope(envelope: DataFrame) -> DataFrame:
    """JSON-object messages as events, with their arrival coordinates."""
    return pin_columns(decode_web_events(envelope, arrival=True)).filter("is_event").drop("is_event")


def _envelope(spark, tables_dir, kafka_options=None, topic="web-events"):
    """The web-event topic: drained from Kafka with ``kafka_options``, else the
    stored table."""
    if kafka_options:
        return topic_bounded_scan(spark, topic, kafka_options=kafka_options)
    return read_table(spark, tables_dir, WEB_TOPIC_TABLE)


def web_event_json_decode(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                          topic: str = "web-events") -> DataFrame:
    """Every web-event message decoded into the four event fields."""
    return decode_web_events(_envelope(spark, tables_dir, kafka_options, topic)).drop("is_event")


def topic_session_report(envelope: DataFrame, arrival=None) -> DataFrame:
    """Event count, unique users and mean session duration of a drained topic."""
    events = events_from_envelope(envelope)
    return ops.session_report(ops.per_user_sessions(events, arrival if arrival is not None else topic_arrival()))


def web_topic_session_bounds(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                             topic: str = "web-events") -> DataFrame:
    """Per user, last start and last end from the topic in arrival order."""
    return ops.session_bounds(events_from_envelope(_envelope(spark, tables_dir, kafka_options, topic)),
                              topic_arrival())


def web_topic_session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user session length in seconds from the topic."""
    return ops.session_durations(web_topic_session_bounds(spark, tables_dir))


def web_topic_session_report(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                             topic: str = "web-events") -> DataFrame:
    """Drain the topic once and report events, unique users and mean session."""
    return topic_session_report(_envelope(spark, tables_dir, kafka_options, topic))


def page_funnel(events: DataFrame, pages: tuple[str, ...]) -> DataFrame:
    """(step, page, users, share): how many users reach each page after the ones before it.

    A user reaches a page with the earliest event on it that is later than the
    event that reached the page before. Arrival order and repeats change nothing.
    """
    shared_root(events.sparkSession)
    timed = pin_columns(ops.with_markers(events.where(F.col("page").isin(*pages)))).where("ts is not null and user_id != ''")
    visits = timed.groupBy("user_id", "page", "ts").agg(F.lit(0)).select("user_id", "page", "ts").checkpoint()
    reached, counts = None, []
    for step, page in enumerate(pages, 1):
        here = visits.where(F.col("page") == page)
        if reached is not None:
            here = here.join(reached, "user_id").where(F.col("ts") > F.col("before"))
        reached = here.groupBy("user_id").agg(F.min("ts").alias("before"))
        counts.append(reached.agg(F.lit(step).alias("step"), F.lit(page).alias("page"), F.count("*").alias("users")))
    # One row per page. Users never rise from page to page, so the largest number is that of the first.
    first = F.max("users").over(Window.partitionBy())
    return reduce(DataFrame.union, counts).withColumn("share", F.try_divide("users", first))


def web_checkout_funnel(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                        topic: str = "web-events", pages: tuple[str, ...] = ("home", "cart", "checkout")) -> DataFrame:
    """How many users get from the home page to the cart and on to the checkout."""
    return page_funnel(events_from_envelope(_envelope(spark, tables_dir, kafka_options, topic)), pages)


def web_unique_users_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null users in the topic."""
    events = events_from_envelope(_envelope(spark, tables_dir))
    return events.agg(F.approx_count_distinct("user_id", rsd).cast("double")
                      .alias("unique_users_estimate"))


def numbered_events(envelope: DataFrame, columns=None) -> DataFrame:
    """Events numbered 1..n in arrival order (no single-task window).

    The envelopes are arranged on their raw arrival columns first, so the
    JSON decoding runs once, inside each range. ``columns`` limits what is
    numbered (and so checkpointed) to the columns the caller needs.
    """
    arranged = arrange(envelope, ["timestamp", "partition", "offset"])
    events = events_from_envelope(arranged)
    if columns is not None:
        events = events.select(*dict.fromkeys([*ARRIVAL, *columns]))
    return number_rows(events, list(ARRIVAL), in_order=True)


def web_event_numbering(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                        topic: str = "web-events") -> DataFrame:
    """Web events numbered from 1 without gaps in arrival order."""
    numbered = numbered_events(_envelope(spark, tables_dir, kafka_options, topic),
                               columns=("topic", "partition", "offset"))
    return numbered.select("topic", "partition", "offset", "seq")


def export_lines(envelope: DataFrame) -> DataFrame:
    """Numbered events formatted as access-log lines, in seq order."""
    numbered = numbered_events(envelope)
    line = ops.log_line(F.col("seq"), *[F.col(c) for c in WEB_EVENT_FIELDS])
    return numbered.select("seq", line.alias("line"), *WEB_EVENT_FIELDS)


def web_log_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the topic's events as numbered log lines (files in seq order) and
    return ``(seq, line)``."""
    lines = export_lines(_envelope(spark, tables_dir))
    text_export(lines, out_dir or new_work_dir(spark, "web-log-export"))
    return lines.select("seq", "line")


def web_log_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose exported line does not parse back to the same fields.

    Each line is parsed next to the event it came from (no join): a line that
    the parser drops, or whose fields differ from the event's stripped fields,
    is reported. Only events whose text holds the line's own separators, edge
    white space or nulls can appear.
    """
    lines = export_lines(_envelope(spark, tables_dir))
    parsed = pin_columns(ops.parse_web_log(lines.select(
        "seq", "line", *[F.col(c).alias("_orig_" + c) for c in WEB_EVENT_FIELDS],
        F.col("line").alias("value")), keep_rejected=True, prefix="_back_"))
    same = F.col("_back_accepted")
    for c in WEB_EVENT_FIELDS:
        same = same & F.col("_back_" + c).eqNullSafe(strip_ws(F.col("_orig_" + c)))
    return parsed.filter(~same).select("seq", "line")


def web_log_topic_publish(spark: SparkSession, tables_dir: str, topic: str = "web-events",
                          topic_dir: str | None = None, kafka_options: dict | None = None,
                          num_partitions: int = 6, audit_dir: str | None = None) -> DataFrame:
    """Parse the access log and publish each event keyed by user, keeping each
    user's line order; returns the published ``(key, value)`` texts (from the
    stored topic folder when publishing to a folder).

    With ``audit_dir`` the lines read and lines published are counted on the
    publishing job itself (``observe``) and written there as one row.
    """
    read, published = Observation("lines_read"), Observation("lines_published")
    lines = arrange(read_table(spark, tables_dir, "web_log_lines"), ["file_name", "line_no"])
    lines = lines.observe(read, F.count(F.lit(1)).alias("n"))
    events = ops.parse_web_log(lines)
    messages = events.select(
        F.col("user_id").cast("string").alias("key"),
        F.to_json(F.struct(*WEB_EVENT_FIELDS)).alias("value"), "file_name", "line_no")
    messages = messages.observe(published, F.count(F.lit(1)).alias("n"))
    topic_dir = topic_dir or new_work_dir(spark, "topic-" + topic)
    publish(messages, topic, path=topic_dir, kafka_options=kafka_options,
            num_partitions=num_partitions, order_by=("file_name", "line_no"), in_order=True)
    if audit_dir:
        spark.createDataFrame([(read.get["n"], published.get["n"])],
                              "lines_total bigint, lines_published bigint") \
            .write.mode("overwrite").parquet(audit_dir)
    if kafka_options is not None:
        return messages.select("key", "value")
    stored = topic_bounded_scan(spark, topic, path=topic_dir)
    return stored.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


def web_log_via_topic_report(spark: SparkSession, tables_dir: str,
                             num_partitions: int = 6) -> DataFrame:
    """The whole web job: parse the log, publish events per user, drain the
    topic and report event count, unique users and mean session duration.

    Lines read against lines published are counted while publishing and kept
    in ``<work folder>/audit``. Each user's events sit in one topic partition
    in line order, so the drained arrival order per user is the partition
    offset order.
    """
    work_dir = new_work_dir(spark, "web-log-via-topic")
    topic_dir = f"{work_dir}/topic"
    web_log_topic_publish(spark, tables_dir, "web-events", topic_dir, None, num_partitions,
                          audit_dir=f"{work_dir}/audit")
    drained = topic_bounded_scan(spark, "web-events", path=topic_dir)
    return topic_session_report(drained, F.struct("partition", "offset"))


# DuckDB SQL for the same results, used as an independent check. Arrival order
# is (timestamp, partition, offset) of the envelope.
def _member_sql(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{name}') END")


WEB_EVENT_JSON_DECODE_SQL = f"""
SELECT "topic", "partition", "offset", {_member_sql('timestamp')} AS timestamp,
       {_member_sql('user_id')} AS user_id, {_member_sql('action')} AS action,
       {_member_sql('page')} AS page
FROM (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
      FROM (SELECT *, try(decode(value)) AS t FROM web_event_messages))
"""

_TOPIC_EVENTS_SQL = f"""
SELECT "topic", "partition", "offset", "timestamp" AS arrival_ts, {_member_sql('timestamp')} AS timestamp,
       {_member_sql('user_id')} AS user_id, {_member_sql('action')} AS action,
       {_member_sql('page')} AS page
FROM (SELECT *, try(decode(value)) AS j FROM web_event_messages)
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
"""

_EVENT_TIME_SQL = """
CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:[0-5]\\d\\.\\d{1,6}')
     THEN try_strptime(split_part(timestamp, '.', 1) || '.' || rpad(split_part(timestamp, '.', 2), 6, '0'),
                       '%Y-%m-%d %H:%M:%S.%f') END"""

_TOPIC_MARKERS_SQL = f"""
SELECT *, CASE WHEN usable AND action = 'go_to' AND page = 'home' THEN 'start'
               WHEN usable AND action = 'close' THEN 'end' END AS marker
FROM (SELECT *, ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> '' AS usable
      FROM (SELECT *, {_EVENT_TIME_SQL} AS ts FROM ({_TOPIC_EVENTS_SQL})))
"""

WEB_TOPIC_SESSION_BOUNDS_SQL = f"""
SELECT user_id,
       arg_max(ts, ("arrival_ts", "partition", "offset")) FILTER (WHERE marker = 'start') AS session_start,
       arg_max(ts, ("arrival_ts", "partition", "offset")) FILTER (WHERE marker = 'end') AS session_end
FROM ({_TOPIC_MARKERS_SQL}) WHERE marker IS NOT NULL GROUP BY user_id
"""

WEB_TOPIC_SESSION_DURATIONS_SQL = f"""
SELECT user_id, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_s
FROM ({WEB_TOPIC_SESSION_BOUNDS_SQL})
WHERE session_start IS NOT NULL AND session_end IS NOT NULL
"""

WEB_TOPIC_SESSION_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({_TOPIC_EVENTS_SQL})) AS num_logs,
       (SELECT count(DISTINCT user_id) FROM ({_TOPIC_EVENTS_SQL})) AS unique_users,
       (SELECT round(coalesce(avg(duration_s), 0.0), 2) FROM ({WEB_TOPIC_SESSION_DURATIONS_SQL})) AS avg_duration_s
"""

WEB_CHECKOUT_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, page, ts FROM ({_TOPIC_MARKERS_SQL}) WHERE usable),
     a AS (SELECT user_id, min(ts) AS t FROM e WHERE page = 'home' GROUP BY 1),
     b AS (SELECT user_id, min(ts) AS t FROM e JOIN a USING (user_id) WHERE page = 'cart' AND ts > t GROUP BY 1),
     c AS (SELECT user_id, min(ts) AS t FROM e JOIN b USING (user_id) WHERE page = 'checkout' AND ts > t GROUP BY 1),
     n AS (SELECT 1 AS step, 'home' AS page, count(*) AS users FROM a UNION ALL SELECT 2, 'cart', count(*) FROM b
           UNION ALL SELECT 3, 'checkout', count(*) FROM c)
SELECT step, page, users, users / nullif((SELECT count(*) FROM a), 0) AS share FROM n
"""

WEB_UNIQUE_USERS_SQL = f"SELECT count(DISTINCT user_id) AS unique_users FROM ({_TOPIC_EVENTS_SQL})"

WEB_EVENT_NUMBERING_SQL = f"""
SELECT "topic", "partition", "offset",
       row_number() OVER (ORDER BY "arrival_ts", "partition", "offset") AS seq
FROM ({_TOPIC_EVENTS_SQL})
"""

WEB_LOG_EXPORT_SQL = f"""
SELECT seq, CAST(seq AS VARCHAR) || ' -- Timestamp : ' || coalesce(timestamp, '') || ' - User_id : '
            || coalesce(user_id, '') || ' -- Action : ' || coalesce(action, '') || ' -- Page : '
            || coalesce(page, '') AS line
FROM (SELECT *, row_number() OVER (ORDER BY "arrival_ts", "partition", "offset") AS seq
      FROM ({_TOPIC_EVENTS_SQL}))
"""
