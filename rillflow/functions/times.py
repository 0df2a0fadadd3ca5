"""Strict timestamp parsing of event and crawl times, always in UTC.

Times are parsed field by field and assembled with ``try_make_timestamp`` in
the UTC zone, so the result does not depend on the session time zone and an
impossible date (February 30th, hour 24) gives null instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss.f with two-digit fields and 1 to 6 fraction digits.
EVENT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d\.\d{1,6})\z"
# The same, with the fraction optional.
FEED_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)\z"


def _assemble(text: Column, pattern: str) -> Column:
    # Once the pattern matched, every field sits at a fixed position.
    def part(start, length):
        return F.substr(text, F.lit(start), F.lit(length)).cast("int")

    stamp = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substr(text, F.lit(18)).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(pattern), stamp)


def event_time(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.f`` (1-6 fraction digits) as a UTC timestamp."""
    return _assemble(F.col(col) if isinstance(col, str) else col, EVENT_TIME)


def feed_time(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, UTC."""
    return _assemble(F.col(col) if isinstance(col, str) else col, FEED_TIME)


def calendar_date(col) -> Column:
    """A real date written ``yyyy-MM-dd``; null for anything else."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}\z"), col.try_cast("date"))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond precision (may be negative)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
