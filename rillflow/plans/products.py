"""Product jobs over crawled product rows and over the product feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.operators import products as ops
from rillflow.session import new_work_dir, read_table, write_once
from rillflow.sources.feed_runs import parse_records, whole_records
from rillflow.sources.product_feed import (accepted_products, classify_feed, read_feed,
                                           rejected_records)

PRODUCT_TABLE = "product_rows"


def _rows(spark, tables_dir):
    return read_table(spark, tables_dir, PRODUCT_TABLE)


def product_price_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawled row with its original price parsed as a number."""
    return ops.clean_price(_rows(spark, tables_dir)).select(
        "url", "name", "selling_price", "original_price", "original_price_clean")


def product_discount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount percentage of every crawled row that has a numeric original price."""
    return ops.discount_rows(_rows(spark, tables_dir)).select(
        "url", "name", "selling_price", "original_price_clean", "discount_percentage")


def reviews_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reviews per product page, name and selling price."""
    return ops.reviews_by_product(_rows(spark, tables_dir))


def discount_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed discount percentage per product page and name."""
    return ops.discount_by_product(_rows(spark, tables_dir))


def top_popular_cheap_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most reviewed products, cheaper first among equals."""
    return ops.top_popular_cheap(ops.reviews_by_product(_rows(spark, tables_dir)), k)


def top_discount_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k products with the largest summed discount."""
    return ops.top_discount(ops.discount_by_product(_rows(spark, tables_dir)), k)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each selling price of a product page began and ended, and what it replaced."""
    return ops.price_history(_rows(spark, tables_dir))


def product_feed_parse(spark: SparkSession, feed_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Accepted, typed records of every feed file under ``feed_dir``; the
    rejected records and fragments are written to ``quarantine_dir``."""
    classified = write_once(classify_feed(read_feed(spark, feed_dir)), "feed-records")
    rejected_records(classified).write.mode("overwrite").parquet(
        quarantine_dir or new_work_dir(spark, "feed-quarantine"))
    return accepted_products(classified)


def _whole_feed(spark, tables_dir):
    """All records of the feed with their file, place and status, stored."""
    records = parse_records(whole_records(read_table(spark, tables_dir, "product_files")))
    return write_once(classify_feed(records, ("file_name", "place")), "feed-records")


def product_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest record of every product page in the feed, with numeric prices, discount, category path and images.

    The catalogue is written to ``<out_dir>/catalogue`` and returned from there,
    rejected records go to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "product-catalogue")
    classified = _whole_feed(spark, tables_dir)
    rejected_records(classified).write.parquet(f"{out_dir}/quarantine")
    ops.catalogue(classified.where("status = 'accepted'")).write.parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")


def product_feed_reassembly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record of the product feed, also those that its files cut in two.

    Accepted records are written to ``<out_dir>/products`` and returned from there,
    the others to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "feed-reassembly")
    classified = _whole_feed(spark, tables_dir)
    rejected_records(classified).write.parquet(f"{out_dir}/quarantine")
    accepted_products(classified).write.parquet(f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products")


def product_feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feed records and fragments that do not parse into the product schema."""
    return rejected_records(classify_feed(read_feed(spark, feed_dir)))


def product_feed_rankings_batch(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """Both top-k rankings over all accepted feed records, which are parsed once."""
    accepted = accepted_products(classify_feed(read_feed(spark, feed_dir)))
    ranked = accepted.select("url", "name", "selling_price", "original_price", "reviews_count")
    return ops.both_rankings(write_once(ranked, "feed-prices"), k)


# DuckDB SQL for the same results. Rounding goes through DECIMAL so that it is
# half up on the decimal value, as Spark's round() is.
_STRIP_SQL = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_CLEAN_TEXT_SQL = _STRIP_SQL.format(x="regexp_replace(original_price, '[$,]', '', 'g')")
PRICE_CLEAN_SQL = f"""
CASE WHEN original_price IS NULL OR original_price = '' THEN NULL
     WHEN regexp_full_match({_CLEAN_TEXT_SQL}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
     THEN CAST({_CLEAN_TEXT_SQL} AS DOUBLE) END"""

PRODUCT_PRICE_CLEAN_SQL = f"""
SELECT url, name, selling_price, original_price, {PRICE_CLEAN_SQL} AS original_price_clean
FROM product_rows
"""

PRODUCT_DISCOUNT_ROWS_SQL = f"""
SELECT url, name, selling_price, original_price_clean,
       CASE WHEN original_price_clean > 0
            THEN CAST(round(CAST((original_price_clean - selling_price) / original_price_clean * 100
                                 AS DECIMAL(38, 10)), 2) AS DOUBLE)
            ELSE 0.0 END AS discount_percentage
FROM ({PRODUCT_PRICE_CLEAN_SQL})
WHERE original_price_clean IS NOT NULL
"""

REVIEWS_BY_PRODUCT_SQL = """
SELECT url, name, selling_price, CAST(sum(reviews_count) AS BIGINT) AS total_reviews
FROM product_rows GROUP BY url, name, selling_price
"""

DISCOUNT_BY_PRODUCT_SQL = f"""
SELECT url, name,
       CAST(round(sum(CAST(discount_percentage AS DECIMAL(38, 8))), 2) AS DOUBLE) AS total_discount
FROM ({PRODUCT_DISCOUNT_ROWS_SQL}) GROUP BY url, name
"""

TOP_POPULAR_CHEAP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, selling_price ASC NULLS FIRST,
                               url ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
       url, name, selling_price, total_reviews
FROM ({REVIEWS_BY_PRODUCT_SQL})
ORDER BY rank LIMIT 5
"""

TOP_DISCOUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_discount DESC NULLS LAST, url ASC NULLS FIRST,
                               name ASC NULLS FIRST) AS INTEGER) AS rank,
       url, name, total_discount
FROM ({DISCOUNT_BY_PRODUCT_SQL})
ORDER BY rank LIMIT 5
"""

PRICE_HISTORY_SQL = """
WITH crawls AS (
  SELECT url, crawled_at, min(selling_price) AS price FROM product_rows
  WHERE selling_price IS NOT NULL GROUP BY url, crawled_at
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at)
            - row_number() OVER (PARTITION BY url, price ORDER BY crawled_at) AS island FROM crawls
), periods AS (
  SELECT url, price, min(crawled_at) AS valid_from, count(*) AS crawls FROM numbered GROUP BY url, price, island
)
SELECT url, valid_from, lead(valid_from) OVER page AS valid_to, price AS selling_price,
       lag(price) OVER page AS previous_price, crawls
FROM periods WINDOW page AS (PARTITION BY url ORDER BY valid_from)
"""
