"""Reports on web users that are kept current from stored summaries.

Old events are never read again: a micro-batch adds to the summaries of the days or
hours that it touches, however late its events are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.times import event_time
from rillflow.operators.pinning import pin_columns
from rillflow.operators.weblogs import parse_web_log
from rillflow.plans.web_topic import WEB_TOPIC_TABLE, events_from_envelope
from rillflow.plans.weblogs import LOG_LINES_TABLE, WEB_MARKERS_SQL
from rillflow.session import new_work_dir, stream_path, table_path
from rillflow.sinks.tables import BUCKET, BUCKETS, KeyedTable
from rillflow.sources.topics import topic_stream_scan
from rillflow.streaming.queries import finish, start_with_handler, stream_update

SPANS = (1, 7, 28)
#: Binary logarithm of a sketch's registers: 32 KB a day at most, with a standard error of 0.4 %.
SKETCH_SIZE = 16


def user_sketches(events: DataFrame) -> DataFrame:
    """(day, users): a HyperLogLog sketch of the users of each UTC day, by the events' own times."""
    timed = pin_columns(events.where("user_id <> ''").select("user_id", event_time("timestamp").alias("ts"))).where("ts is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return timed.groupBy(day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def active_users(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated distinct users in the spans of days that end with each day of ``sketches``."""
    reaching = sketches.select(F.col("day").alias("active"), "users", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    within = reaching.select(F.date_add("active", F.col("ago")).alias("day"), "users", "ago").join(sketches.select("day"), "day")
    return within.groupBy("day").agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < span, F.col("users")))).cast("double")
                                       .alias(f"users_{span}d") for span in spans])


def web_active_users(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: str | None = None,
                     kafka_options: dict | None = None, topic: str = "web-events", spans: tuple[int, ...] = SPANS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Active web users per day and over the last days, from one stored sketch per day.

    Events join the sketch of their own day. Sketches count a user once however often
    they are merged, so re-sent messages and repeated micro-batches change nothing.
    """
    work_dir = work_dir or new_work_dir(spark, "active-users")
    source = (topic_stream_scan(spark, topic, kafka_options=kafka_options) if kafka_options else
              topic_stream_scan(spark, path=table_path(tables_dir, WEB_TOPIC_TABLE), max_files_per_trigger=max_files_per_trigger))
    days = KeyedTable(spark, f"{work_dir}/days", ("day",), buckets=1)

    def handle(events: DataFrame, batch_id: int) -> None:
        new, stored = user_sketches(events), days.read()
        if stored is not None:
            new = new.union(stored.join(new.select("day"), "day", "left_semi")).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
        days.merge(new, batch_id)

    finish(start_with_handler(events_from_envelope(source), handle, "append", f"{work_dir}/checkpoint", trigger), trigger)
    stored = days.read()
    return active_users(stored if stored is not None else spark.createDataFrame([], "day date, users binary"), spans)


def web_page_visits(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: str | None = None,
                    max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Views and users per page and hour of the access log; late lines correct the hour they belong to.

    Equal lines of a file are retries of its writer and count once. The stream keeps the
    views of each user per page and hour in a keyed table. A user lies in one bucket of
    it, so the sums of the buckets add up; only touched buckets are summed again.
    """
    work_dir = work_dir or new_work_dir(spark, "page-visits")
    reader = spark.readStream.schema("file_name string, line_no bigint, value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_path(table_path(tables_dir, LOG_LINES_TABLE))).where(F.col("value").contains("go_to"))
    events = parse_web_log(lines.select("file_name", "value", F.unhex(F.sha2("value", 256)).alias("digest")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(event_time("timestamp")) / 3600) * 3600)
    views = (events.where("action = 'go_to'").select("file_name", "digest", hour.alias("hour"), "page", "user_id")
             .dropDuplicates(["file_name", "digest"]).groupBy("hour", "page", "user_id").agg(F.count("*").alias("views")))
    users = KeyedTable(spark, f"{work_dir}/users", ("hour", "page", "user_id"), buckets)
    sums = KeyedTable(spark, f"{work_dir}/sums", ("group", "hour", "page"), buckets)

    def handle(changed: DataFrame, batch_id: int) -> None:
        touched = users.merge(changed, batch_id)
        sums.merge(touched.groupBy(F.col(BUCKET).alias("group"), "hour", "page").agg(
            F.sum("views").alias("views"), F.count_if(F.col("user_id") != "").alias("users")), batch_id)

    finish(stream_update(views, handle, f"{work_dir}/checkpoint", trigger), trigger)
    stored = sums.read()
    if stored is None:
        return spark.createDataFrame([], "hour timestamp, page string, views bigint, users bigint")
    return stored.groupBy("hour", "page").agg(F.sum("views").alias("views"), F.sum("users").alias("users"))


# DuckDB SQL for the same results, used as an independent check.
WEB_PAGE_VISITS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, page, count(*) AS views, count(DISTINCT nullif(user_id, '')) AS users
FROM ({WEB_MARKERS_SQL}) JOIN (SELECT file_name, min(line_no) AS line_no FROM web_log_lines GROUP BY file_name, value) USING (file_name, line_no)
WHERE action = 'go_to' GROUP BY 1, 2
"""
