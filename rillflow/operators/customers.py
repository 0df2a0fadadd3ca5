"""Customer and bus-position records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_flag(col) -> F.Column:
    """``true``/``false`` in any letter case as a boolean; anything else null."""
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(text == "true", True).when(text == "false", False)


def customer_records(rows: DataFrame) -> DataFrame:
    """Typed customer records: id kept, text fields untouched, ``is_active``
    normalised to a boolean. Every row is kept, repeats included."""
    return rows.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                       "name", "city", "state", "country", "registration_date",
                       active_flag("is_active").alias("is_active"))
