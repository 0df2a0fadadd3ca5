"""Gap-free numbering of rows in a total order, without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task. Here
the rows are range-partitioned on the ordering keys (Spark samples the keys to
pick balanced boundaries, so a hot value of the first key is split by the
later keys), sorted within each range, and tagged with their range and
position. The tagged frame is checkpointed to the shared checkpoint folder so
that ranges and positions stay fixed if a task is re-run. The per-range row
counts (one row per range, a size bound known in advance) give each range its
starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import shared_root


def arrange(df: DataFrame, order, num_ranges: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each range: rows then sit in
    ``order`` across tasks (task index, then position).

    Arrange raw rows before an expensive per-row step when the order keys are
    raw columns: the partitioner's sampling pass then reads only the keys, and
    the expensive step runs once, after the shuffle.
    """
    ranged = df.repartitionByRange(num_ranges, *order) if num_ranges else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def number_rows(df: DataFrame, order, seq_col: str = "seq",
                num_ranges: int | None = None, in_order: bool = False) -> DataFrame:
    """Add ``seq_col`` = 1, 2, ..., n following ``order`` (a list of columns
    that is unique per row, or whose ties are exact copies).

    The result stays range-partitioned and sorted by ``order``, so writing it
    out keeps files and rows in sequence. Without ``num_ranges`` the range
    count follows ``spark.sql.shuffle.partitions`` and AQE may merge small
    neighbouring ranges (order is kept). With ``in_order`` the frame is taken
    as already arranged (``arrange`` followed by row-wise steps only).
    """
    shared_root(df.sparkSession)
    ranged = df if in_order else arrange(df, order, num_ranges)
    tagged = (ranged.withColumn("_range", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_pos").alias("_first_pos"))
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", "_first_pos",
                          F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_range")
    seq = (F.col("_start") + (F.col("_pos") - F.col("_first_pos")) + 1).cast("bigint")
    return numbered.withColumn(seq_col, seq).drop("_range", "_pos", "_first_pos", "_start")
