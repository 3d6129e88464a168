"""Date and time helpers for UTC timestamps stored as ``TIMESTAMP_NTZ``.

None of these depend on the session time zone, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def unix_seconds(timestamp_col: str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(elapsed.cast("decimal(20, 6)")).cast("bigint")
