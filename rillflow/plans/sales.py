"""Sales reports over single orders: messages that were sent again count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_fields import json_object, typed_members
from rillflow.functions.numbers import rounded_decimal_sum
from rillflow.functions.text import strip_ws, utf8_text
from rillflow.functions.times import feed_time
from rillflow.operators.messages import message_digest
from rillflow.operators.pinning import pin_columns
from rillflow.plans.orders import ORDER_TOPIC_TABLE
from rillflow.session import new_work_dir, read_table, table_path
from rillflow.sinks.tables import BUCKETS, KeyedTable
from rillflow.sources.topics import topic_stream_scan
from rillflow.streaming.queries import finish, stream_update


def single_orders(envelope: DataFrame, *names: str) -> DataFrame:
    """The text members ``names`` and ``amount`` of every order, once for all copies of its message.

    An order is a JSON object with a non-null ``order_id``. Copies are told by a
    digest, so the bytes of a message needn't be shuffled or kept as stream state.
    """
    parsed = pin_columns(envelope.select(message_digest().alias("digest"),
                                         json_object(utf8_text("value"), (*names, "amount"), ("order_id",)).alias("_json")))
    orders = parsed.where("_json.order_id is not null")
    return typed_members(orders, "_json", [*((name, "string") for name in names), ("amount", "number")], keep=("digest",))


def order_time(order_date: str) -> Column:
    """An order's date, written ``yyyy-MM-dd HH:mm:ss``, as a UTC time; else null."""
    return F.when(F.length(order_date) == len("yyyy-MM-dd HH:mm:ss"), feed_time(order_date))


def market(name: str) -> Column:
    """A country or city for comparison: without edge white space, in lower case, null when blank."""
    return F.nullif(F.lower(strip_ws(name)), F.lit("")).alias(name)


def city_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, active customers, orders and revenue of every city that has customers or orders."""
    place = ["country", "city"]
    customers = (read_table(spark, tables_dir, "customer_rows")
                 .select(*map(market, place), "customer_id", (F.lower("is_active") == "true").alias("active"))
                 .dropna(subset=place).groupBy(*place, "customer_id").agg(F.max("active").alias("active"))
                 .groupBy(*place).agg(F.count("*").alias("customers"), F.count_if("active").alias("active_customers")))
    orders = (single_orders(read_table(spark, tables_dir, ORDER_TOPIC_TABLE), *place)
              .select(*map(market, place), "amount", "digest").dropna(subset=place).dropDuplicates(["digest"])
              .groupBy(*place).agg(F.count("*").alias("orders"), rounded_decimal_sum("amount").alias("revenue")))
    joined = customers.join(orders, place, "full").na.fill(0)
    return joined.withColumn("revenue_per_customer", F.when(F.col("customers") > 0, F.col("revenue") / F.col("customers")))


def streaming_sales_by_hour(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            trigger: str | None = None, kafka_options: dict | None = None,
                            topic: str = "orders", buckets: int = BUCKETS) -> DataFrame:
    """Orders and revenue per hour of sale (UTC) and product, kept current over the order stream.

    A micro-batch writes only the hours and products that it changed, into a keyed table
    of ``buckets``. Orders count however late they or their copies arrive, so the stream keeps 32
    bytes for every order it has seen, and nothing expires.
    """
    work_dir = work_dir or new_work_dir(spark, "sales-by-hour")
    source = (topic_stream_scan(spark, topic, kafka_options=kafka_options) if kafka_options
              else topic_stream_scan(spark, path=table_path(tables_dir, ORDER_TOPIC_TABLE)))
    orders = single_orders(source, "order_date", "product_name")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sold") / 3600) * 3600)
    sales = (orders.withColumn("sold", order_time("order_date")).where("sold is not null").dropDuplicates(["digest"])
             .groupBy(hour.alias("hour"), "product_name")
             .agg(F.count("*").alias("orders"), rounded_decimal_sum("amount").alias("revenue")))
    table = KeyedTable(spark, f"{work_dir}/table", ("hour", "product_name"), buckets)
    finish(stream_update(sales, table.merge, f"{work_dir}/checkpoint", trigger), trigger)
    result = table.read()
    return result if result is not None else spark.createDataFrame([], sales.schema)


# DuckDB SQL for the same results, used as an independent check.
def _text_sql(member: str) -> str:
    return f"CASE WHEN json_type(j, '$.{member}') = 'VARCHAR' THEN json_extract_string(j, '$.{member}') END"


_SINGLE_ORDERS_SQL = f"""
SELECT {_text_sql('country')} AS country, {_text_sql('city')} AS city, {_text_sql('order_date')} AS order_date,
       {_text_sql('product_name')} AS product_name,
       CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 8)) END AS amount
FROM (SELECT DISTINCT key, value, try(decode(value)) AS j FROM order_messages)
WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.order_id') IS NOT NULL
"""
_PLACE_SQL = "lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city"

CITY_CUSTOMER_REVENUE_SQL = f"""
WITH c AS (SELECT country, city, count(DISTINCT customer_id) AS customers,
                  count(DISTINCT customer_id) FILTER (WHERE lower(is_active) = 'true') AS active_customers
           FROM (SELECT {_PLACE_SQL}, customer_id, is_active FROM customer_rows) WHERE country <> '' AND city <> '' GROUP BY 1, 2),
     o AS (SELECT country, city, count(*) AS orders, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
           FROM (SELECT {_PLACE_SQL}, amount FROM ({_SINGLE_ORDERS_SQL})) WHERE country <> '' AND city <> '' GROUP BY 1, 2)
SELECT country, city, coalesce(customers, 0) AS customers, coalesce(active_customers, 0) AS active_customers,
       coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue,
       CASE WHEN customers > 0 THEN coalesce(revenue, 0.0) / customers END AS revenue_per_customer
FROM c FULL JOIN o USING (country, city)
"""

SALES_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', sold) AS hour, product_name, count(*) AS orders, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                     THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS sold FROM ({_SINGLE_ORDERS_SQL}))
WHERE sold IS NOT NULL GROUP BY 1, 2
"""
