"""Number parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillflow.functions.text import strip_ws

# A decimal number as text: optional sign, digits with an optional point, and an
# optional exponent. Special values such as NaN or Infinity are not numbers here.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(col) -> Column:
    """A decimal-number text as a double; null for anything else."""
    col = _col(col)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def integer_text(col, dtype: str = "bigint") -> Column:
    """A base-10 integer text (edge white space allowed) as an integer; null
    when it is not one or does not fit ``dtype``."""
    stripped = strip_ws(_col(col))
    return F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast(dtype))


def price_text(col) -> Column:
    """Crawled price text with every ``$`` and ``,`` removed and edge white space
    stripped."""
    return strip_ws(F.regexp_replace(_col(col), "[$,]", ""))


def price_text_to_double(col, cleaned=None) -> Column:
    """Crawled price text as a number.

    Null or empty text gives null. Otherwise every ``$`` and ``,`` is removed,
    edge white space is ignored, and the rest must be a decimal number
    (``N/A`` or ``USD 45`` give null). ``cleaned`` may name a column already
    holding ``price_text(col)``.
    """
    col = _col(col)
    cleaned = price_text(col) if cleaned is None else _col(cleaned)
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("double")) \
            .otherwise(decimal_text_to_double(cleaned))


def rounded_decimal_sum(col, places: int = 2) -> Column:
    """Sum rounded half up to ``places`` decimals, exact and order-independent.

    Each value is added as a decimal (its shortest decimal form, 8 places), so
    the total does not depend on how rows are split across tasks or merged
    across micro-batches. A value or total too large for the decimal type
    falls back to the double sum instead of failing the job. Returns a double;
    null when every input is null.
    """
    col = _col(col)
    exact = col.try_cast("decimal(38,8)")
    decimal_total = F.round(F.try_sum(exact), places).cast("double")
    double_total = F.round(F.sum(col), places)
    overflowed = F.count_if(col.isNotNull() & exact.isNull()) > 0
    return F.when(overflowed, double_total).otherwise(F.coalesce(decimal_total, double_total))
