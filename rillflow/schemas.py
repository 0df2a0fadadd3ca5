"""Record schemas of the data the jobs read and write. Every field is nullable."""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A stored or live topic message, as Spark's Kafka source returns it.
ENVELOPE = _struct(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                   ("partition", IntegerType()), ("offset", LongType()),
                   ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# Order record carried as JSON in the order topic.
ORDER = _struct(("order_id", StringType()), ("product_name", StringType()),
                ("card_type", StringType()), ("amount", DoubleType()),
                ("order_date", StringType()), ("country", StringType()), ("city", StringType()),
                ("ecommerce_website_name", StringType()))

# Web event record: four text members of a JSON object.
WEB_EVENT_FIELDS = ("timestamp", "user_id", "action", "page")

# Crawled product record, in feed column order.
PRODUCT = _struct(("url", StringType()), ("name", StringType()), ("sku", StringType()),
                  ("selling_price", DoubleType()), ("original_price", StringType()),
                  ("currency", StringType()), ("availability", StringType()),
                  ("color", StringType()), ("category", StringType()), ("source", StringType()),
                  ("source_website", StringType()), ("breadcrumbs", StringType()),
                  ("description", StringType()), ("brand", StringType()),
                  ("images", StringType()), ("country", StringType()),
                  ("language", StringType()), ("average_rating", DoubleType()),
                  ("reviews_count", IntegerType()), ("crawled_at", TimestampType()))

PRODUCT_COLUMNS = tuple(field.name for field in PRODUCT.fields)

# Customer record after type normalisation.
CUSTOMER = _struct(("customer_id", LongType()), ("name", StringType()), ("city", StringType()),
                   ("state", StringType()), ("country", StringType()),
                   ("registration_date", StringType()), ("is_active", BooleanType()))

# Customer CSV export as text columns (is_active still text).
CUSTOMER_CSV = _struct(("customer_id", LongType()), ("name", StringType()), ("city", StringType()),
                       ("state", StringType()), ("country", StringType()),
                       ("registration_date", StringType()), ("is_active", StringType()))

# Bus position report.
BUS_POSITION = _struct(("bus_id", StringType()), ("longitude", DoubleType()),
                       ("latitude", DoubleType()))
