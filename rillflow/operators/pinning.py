"""Pinning computed columns before a filter.

When a filter tests a column computed in an earlier projection, Spark's
optimizer pushes the filter below the projection and substitutes the column's
whole expression into the condition; an expensive parse (JSON, log segments,
feed conversions) then runs once for the filter and again for the output.
``pin_columns`` passes the rows through a one-element ``inline``: a generator
node that filters cannot be pushed below, so each column is computed once per
row and the filter tests the computed value. The rows and values are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pin_columns(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
