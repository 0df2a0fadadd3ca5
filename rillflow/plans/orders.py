"""Order topic jobs: decoding and revenue by location (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.numbers import rounded_decimal_sum
from rillflow.operators.messages import (ENVELOPE_ID, decode_json_records, decode_messages, decode_order_amount,
                                         decode_order_location, decode_orders, route_messages)
from rillflow.operators.orders import revenue_by_city as revenue_by_city_op
from rillflow.schemas import CUSTOMER
from rillflow.session import new_work_dir, read_table, write_once
from rillflow.sources.topics import topic_bounded_scan

ORDER_TOPIC_TABLE = "order_messages"


def _envelope(spark: SparkSession, tables_dir: str, kafka_options=None, topic: str = "orders"):
    """The order topic: drained from Kafka with ``kafka_options``, else the stored table."""
    if kafka_options:
        return topic_bounded_scan(spark, topic, kafka_options=kafka_options)
    return read_table(spark, tables_dir, ORDER_TOPIC_TABLE)


def order_message_decode(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                         topic: str = "orders") -> DataFrame:
    """Every order message with key and value bytes decoded as UTF-8 text."""
    return decode_messages(_envelope(spark, tables_dir, kafka_options, topic))


def order_json_decode(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                      topic: str = "orders") -> DataFrame:
    """Every order message as a typed order row (fixed order schema)."""
    return decode_orders(_envelope(spark, tables_dir, kafka_options, topic))


def order_topic_routing(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        kafka_options: dict | None = None, topic: str = "orders") -> DataFrame:
    """Split the topic that orders and customer records share; returns each message's route.

    Orders and customers go to ``<out_dir>/orders`` and ``<out_dir>/customers``,
    without re-sent copies; rejected messages keep their bytes in ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "order-routing")
    routed = write_once(route_messages(_envelope(spark, tables_dir, kafka_options, topic)), "routed-messages")
    first = routed.where("not is_copy")
    decode_orders(first.where("route = 'order'"), keep=()).write.parquet(f"{out_dir}/orders")
    customers = first.where("route = 'customer'").select(F.col("value").cast("string").alias("value"))
    decode_json_records(customers, CUSTOMER).write.parquet(f"{out_dir}/customers")
    routed.where("route = 'reject'").drop("route").write.parquet(f"{out_dir}/quarantine")
    return routed.select(*ENVELOPE_ID, "route", "is_copy")


def revenue_by_city(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                    topic: str = "orders") -> DataFrame:
    """Total order amount per country and city over the whole order topic.

    Every message counts, including re-sent copies and records that are not
    orders (their fields decode to null and form null groups).
    """
    return revenue_by_city_op(decode_order_location(_envelope(spark, tables_dir, kafka_options, topic)))


def order_revenue_by_site(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                          topic: str = "orders") -> DataFrame:
    """Total order amount per shop website and card type over the whole order topic.

    The same messages count as in ``revenue_by_city``, so both add up to the same total.
    """
    site = "ecommerce_website_name", "card_type"
    amounts = decode_order_amount(_envelope(spark, tables_dir, kafka_options, topic), *site)
    return amounts.groupBy(*site).agg(rounded_decimal_sum("amount").alias("total_amount"))


# DuckDB SQL stating the same results over the input tables, used as an
# independent check. A member counts only with the right JSON type.
_ORDER_DOCS_SQL = """
    SELECT "topic", "partition", "offset",
           CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM (SELECT *, try(decode(value)) AS t FROM order_messages)"""


def _json_text_sql(member: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{member}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{member}') END")


_AMOUNT_SQL = ("CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
               "THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE) END")

REVENUE_BY_CITY_SQL = f"""
SELECT {_json_text_sql('country')} AS country, {_json_text_sql('city')} AS city,
       CAST(round(sum(CAST({_AMOUNT_SQL} AS DECIMAL(38, 8))), 2) AS DOUBLE) AS total_amount
FROM ({_ORDER_DOCS_SQL})
GROUP BY 1, 2
"""

REVENUE_BY_SITE_SQL = f"""
SELECT {_json_text_sql('ecommerce_website_name')} AS ecommerce_website_name, {_json_text_sql('card_type')} AS card_type,
       CAST(round(sum(CAST({_AMOUNT_SQL} AS DECIMAL(38, 8))), 2) AS DOUBLE) AS total_amount
FROM ({_ORDER_DOCS_SQL})
GROUP BY 1, 2
"""

ORDER_JSON_DECODE_SQL = f"""
SELECT "topic", "partition", "offset",
       {_json_text_sql('order_id')} AS order_id, {_json_text_sql('product_name')} AS product_name,
       {_json_text_sql('card_type')} AS card_type, {_AMOUNT_SQL} AS amount,
       {_json_text_sql('order_date')} AS order_date, {_json_text_sql('country')} AS country,
       {_json_text_sql('city')} AS city,
       {_json_text_sql('ecommerce_website_name')} AS ecommerce_website_name
FROM ({_ORDER_DOCS_SQL})
"""
