"""How late records reach their topics, so that streaming jobs know how long to wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_fields import json_object, string_value
from rillflow.functions.text import utf8_text
from rillflow.functions.times import event_time, seconds_between
from rillflow.operators.messages import message_digest
from rillflow.operators.pinning import pin_columns
from rillflow.operators.running import with_running
from rillflow.plans.orders import ORDER_TOPIC_TABLE
from rillflow.plans.sales import order_time
from rillflow.plans.web_topic import WEB_TOPIC_TABLE
from rillflow.session import read_table

PERCENTS = (50, 95, 99)


def record_delays(envelope: DataFrame, member: str, parse, required: tuple[str, ...] = ()) -> DataFrame:
    """(topic, day, delay_s) of every record whose time member ``parse`` understands.

    Messages with equal key and value are one record, which arrives with the earliest.
    ``required`` members must not be null.
    """
    parsed = pin_columns(envelope.select("topic", "timestamp", message_digest().alias("digest"),
                                         json_object(utf8_text("value"), (member,), required).alias("_json")))
    present = parsed.where(" and ".join(["_json is not null", *(f"_json.`{name}` is not null" for name in required)]))
    named = present.select("topic", "timestamp", "digest", string_value(F.col("_json")[member]).alias("_text"))
    timed = pin_columns(named.select("topic", "timestamp", "digest", parse("_text").alias("happened"))).where("happened is not null")
    return (timed.groupBy("topic", "digest", "happened").agg(F.min("timestamp").alias("arrived"))
            .select("topic", F.date_from_unix_date(F.floor(F.unix_seconds("happened") / 86400).cast("int")).alias("day"),
                    seconds_between("happened", "arrived").alias("delay_s")))


def delay_report(delays: DataFrame, percents: tuple[int, ...] = PERCENTS, num_ranges: int | None = None) -> DataFrame:
    """Records and delay percentiles per topic and day.

    A percentile is the smallest delay that so many percent of the day's records don't
    exceed. The delays are sorted in ranges, so that a day with very many records
    spreads over many tasks.
    """
    ranked = with_running(delays.select(F.struct("topic", "day").alias("group"), "delay_s"), "group", ["delay_s"],
                          counted={"place": F.lit(True)}, num_ranges=num_ranges)
    sizes = delays.groupBy(F.struct("topic", "day").alias("group")).agg(F.count("*").alias("records"))
    reached = [F.min(F.when(F.col("place") * 100 >= F.col("records") * percent, F.col("delay_s"))).alias(f"p{percent}_s") for percent in percents]
    return (ranked.join(sizes, "group").groupBy("group", "records").agg(*reached, F.max("delay_s").alias("max_s"))
            .select("group.topic", "group.day", "records", *[f"p{percent}_s" for percent in percents], "max_s"))


def topic_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late orders and web events reach their topics, per day of the event."""
    orders = record_delays(read_table(spark, tables_dir, ORDER_TOPIC_TABLE), "order_date", order_time, ("order_id",))
    events = record_delays(read_table(spark, tables_dir, WEB_TOPIC_TABLE), "timestamp", event_time)
    return delay_report(orders.union(events))


# DuckDB SQL for the same result, used as an independent check.
def _delays_sql(table: str, member: str, pattern: str, time: str, condition: str) -> str:
    return f"""
SELECT topic, happened, min(timestamp) AS arrived FROM (
  SELECT topic, key, value, timestamp, CASE WHEN regexp_full_match(t, '{pattern}') THEN {time} END AS happened
  FROM (SELECT *, CASE WHEN json_type(j, '$.{member}') = 'VARCHAR' THEN json_extract_string(j, '$.{member}') END AS t
        FROM (SELECT *, try(decode(value)) AS j FROM {table}) WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND {condition}))
WHERE happened IS NOT NULL GROUP BY topic, key, value, happened"""


_SECOND = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:[0-5]\\d"
_FRACTION = _SECOND + "\\.\\d{1,6}"
TOPIC_DELAY_SQL = f"""
SELECT topic, CAST(happened AS DATE) AS day, count(*) AS records, quantile_disc(d, 0.5) AS p50_s, quantile_disc(d, 0.95) AS p95_s,
       quantile_disc(d, 0.99) AS p99_s, max(d) AS max_s
FROM (SELECT topic, happened, (epoch_us(arrived) - epoch_us(happened)) / 1e6 AS d FROM (
  {_delays_sql(ORDER_TOPIC_TABLE, 'order_date', _SECOND, "try_strptime(t, '%Y-%m-%d %H:%M:%S')", "json_extract_string(j, '$.order_id') IS NOT NULL")}
  UNION ALL
  {_delays_sql(WEB_TOPIC_TABLE, 'timestamp', _FRACTION,
               "try_strptime(split_part(t, '.', 1) || '.' || rpad(split_part(t, '.', 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')", "true")}))
GROUP BY 1, 2
"""
