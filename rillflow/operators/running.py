"""Running values per key over ordered rows, with the rows of one key spread over many tasks.

A window over a key puts all its rows into one task. Here the rows are sorted into
ranges of key and order, so a key with very many rows fills several ranges. Running
values are computed within each range. What a range adds for a key is one small row;
carried on from range to range, these rows give every range its starting values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.numbering import arrange
from rillflow.session import write_once


def with_running(rows: DataFrame, key: str, order: list[str], counted: dict[str, Column] | None = None,
                 previous: dict[str, Column] | None = None, num_ranges: int | None = None) -> DataFrame:
    """Add running values to each row of ``rows``, per ``key`` and in ``order``.

    ``counted`` names conditions: the new column counts the rows so far that meet
    one, the row itself included. ``previous`` names expressions: the new column is
    the latest non-null value among the rows before. ``order`` must tell the rows of
    a key apart. Null keys form one key.
    """
    counted, previous = counted or {}, previous or {}
    measured = rows.select("*", *[F.when(test, 1).otherwise(0).cast("bigint").alias(f"_is_{name}") for name, test in counted.items()],
                           *[value.alias(f"_of_{name}") for name, value in previous.items()])
    # Stored, so that a row keeps its range when a task runs again.
    ranged = write_once(arrange(measured, [key, *order], num_ranges).withColumn("_range", F.spark_partition_id()), "running")

    place = F.struct(*order)
    sums = [F.sum(f"_is_{name}").alias(f"_sum_{name}") for name in counted]
    lasts = [F.max_by(f"_of_{name}", F.when(F.col(f"_of_{name}").isNotNull(), place)).alias(f"_last_{name}") for name in previous]
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_range", key).agg(F.lit(True).alias("_any"), *sums, *lasts).select(
        F.col("_range").alias("_carried_range"), F.col(key).alias("_carried_key"), F.count("_any").over(earlier).alias("_ranges_before"),
        *[F.sum(f"_sum_{name}").over(earlier).alias(f"_sum_{name}") for name in counted],
        *[F.last(f"_last_{name}", ignorenulls=True).over(earlier).alias(f"_last_{name}") for name in previous]).where("_ranges_before > 0")

    here = Window.partitionBy("_range", key).orderBy(*order)
    so_far, before = (here.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    local = ranged.select("*", *[F.sum(f"_is_{name}").over(so_far).alias(f"_here_{name}") for name in counted],
                          *[F.last(f"_of_{name}", ignorenulls=True).over(before).alias(f"_before_{name}") for name in previous])
    # Only the first key of a range can have begun in an earlier one: the carried rows are no more than the ranges.
    same = (F.col("_range") == F.col("_carried_range")) & F.col(key).eqNullSafe(F.col("_carried_key"))
    return local.join(F.broadcast(carried), same, "left").select(
        *rows.columns, *[(F.col(f"_here_{name}") + F.coalesce(f"_sum_{name}", F.lit(0))).alias(name) for name in counted],
        *[F.coalesce(f"_before_{name}", f"_last_{name}").alias(name) for name in previous])
