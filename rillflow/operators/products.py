"""Product feed analytics: price cleaning, discounts, review totals, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.numbers import price_text, price_text_to_double, rounded_decimal_sum


def clean_price(df: DataFrame, col: str = "original_price",
                out: str = "original_price_clean") -> DataFrame:
    """Add the crawled price text as a number (see ``price_text_to_double``).

    The stripped text is computed once, as a column, before it is tested and
    converted.
    """
    stripped = df.withColumn("_price_text", price_text(col))
    return stripped.withColumn(out, price_text_to_double(col, "_price_text")).drop("_price_text")


def discount_percentage(original_price: str) -> Column:
    """How far the selling price lies below a numeric original price, in percent; 0 if that isn't positive."""
    orig, sell = F.col(original_price), F.col("selling_price")
    return F.when(orig > 0, F.round((orig - sell) / orig * 100, 2)).otherwise(F.lit(0.0))


def discount_rows(df: DataFrame) -> DataFrame:
    """Rows with a numeric original price, with their discount percentage.

    ``round((orig - sell) / orig * 100, 2)`` half up when the original price is
    positive (null when the selling price is null), else 0.0. Markups give
    negative values.
    """
    if "original_price_clean" not in df.columns:
        df = clean_price(df)
    return df.filter("original_price_clean is not null").withColumn("discount_percentage", discount_percentage("original_price_clean"))


def reviews_by_product(df: DataFrame) -> DataFrame:
    """Summed review counts per exact (url, name, selling_price)."""
    return (df.groupBy("url", "name", "selling_price")
            .agg(F.sum("reviews_count").cast("bigint").alias("total_reviews")))


def discount_by_product(df: DataFrame) -> DataFrame:
    """Summed per-row discount percentages per exact (url, name), rounded to 2
    places. Repeated rows add up, so totals can pass 100."""
    return (discount_rows(df).groupBy("url", "name")
            .agg(rounded_decimal_sum("discount_percentage").alias("total_discount")))


def popular_cheap_order():
    """Most reviews first (nulls last), then lower price (nulls first), url, name."""
    return (F.col("total_reviews").desc_nulls_last(), F.col("selling_price").asc_nulls_first(),
            F.col("url").asc_nulls_first(), F.col("name").asc_nulls_first())


def discount_order():
    """Largest summed discount first (nulls last), then url, name."""
    return (F.col("total_discount").desc_nulls_last(),
            F.col("url").asc_nulls_first(), F.col("name").asc_nulls_first())


def top_k(df: DataFrame, order, k: int = 5) -> DataFrame:
    """First ``k`` rows in ``order`` with their position as ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task; the rank window then sees only those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_popular_cheap(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Most reviewed products, cheaper first among equals."""
    return top_k(reviews, popular_cheap_order(), k).select(
        "rank", "url", "name", "selling_price", "total_reviews")


def top_discount(discounts: DataFrame, k: int = 5) -> DataFrame:
    """Products with the largest summed discount."""
    return top_k(discounts, discount_order(), k).select("rank", "url", "name", "total_discount")


def both_rankings(rows: DataFrame, k: int = 5) -> DataFrame:
    """The two top-k lists in one frame, labelled ``popular_cheap`` and ``discount``.

    Columns that do not belong to a ranking are null.
    """
    popular = top_popular_cheap(reviews_by_product(rows), k).select(
        F.lit("popular_cheap").alias("ranking"), "rank", "url", "name", "selling_price",
        "total_reviews", F.lit(None).cast("double").alias("total_discount"))
    discount = top_discount(discount_by_product(rows), k).select(
        F.lit("discount").alias("ranking"), "rank", "url", "name",
        F.lit(None).cast("double").alias("selling_price"),
        F.lit(None).cast("bigint").alias("total_reviews"), "total_discount")
    return popular.unionByName(discount)


def catalogue(records: DataFrame) -> DataFrame:
    """The newest record of every page, from feed records with ``file_name`` and ``place``.

    Of records crawled at the same time the last one in the feed holds.
    """
    columns = ["name", "brand", "category", "breadcrumbs", "selling_price", "original_price", "availability",
               "average_rating", "reviews_count", "images", "crawled_at"]
    newest = (records.where("url is not null").groupBy("url")
              .agg(F.max_by(F.struct(*columns), F.struct("crawled_at", "file_name", "place")).alias("record")).select("url", "record.*"))
    priced = clean_price(newest).drop("original_price").withColumnRenamed("original_price_clean", "original_price")
    discount = F.when(F.col("original_price").isNotNull(), discount_percentage("original_price"))
    return priced.select("url", "name", "brand", "category", F.split("breadcrumbs", "/", -1).alias("breadcrumbs"), "selling_price", "original_price",
                         discount.alias("discount_percentage"), "availability", "average_rating", "reviews_count",
                         F.split("images", "~", -1).alias("images"), "crawled_at")


def price_history(rows: DataFrame) -> DataFrame:
    """One row for every unbroken run of crawls of a page at the same selling price.

    Crawls at the same moment count as one, at their lowest price. ``valid_to`` is
    when the next price began, null for the price that still holds.
    """
    page = Window.partitionBy("url").orderBy("crawled_at")
    crawls = (rows.where("selling_price is not null").groupBy("url", "crawled_at")
              .agg(F.min("selling_price").alias("selling_price"))
              .withColumn("previous_price", F.lag("selling_price").over(page)))
    begins = F.when(F.col("selling_price").eqNullSafe(F.col("previous_price")), 0).otherwise(1)
    periods = (crawls.withColumn("_period", F.sum(begins).over(page)).groupBy("url", "_period")
               .agg(F.min("crawled_at").alias("valid_from"), F.min("selling_price").alias("selling_price"),
                    F.min_by("previous_price", "crawled_at").alias("previous_price"), F.count("*").alias("crawls")))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("_period"))
    return periods.select("url", "valid_from", following.alias("valid_to"), "selling_price", "previous_price", "crawls")
