"""Order analytics."""

from pyspark.sql import DataFrame

from rillflow.functions.numbers import rounded_decimal_sum


def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Total amount per (country, city), rounded half up to 2 decimals.

    Null country or city values form their own groups; a group with no amount
    has a null total. Partial aggregation runs before the shuffle, so a city
    that holds a large share of orders costs one row per task, not per order.
    """
    return (orders.groupBy("country", "city")
            .agg(rounded_decimal_sum("amount").alias("total_amount")))
