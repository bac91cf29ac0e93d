"""Date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claims extracts write dates as four-digit year, two-digit day, two-digit month.
CLAIM_DATE_FORMAT = "yyyy/dd/MM"
CLAIM_DATE_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def strict_date(col: str | Column, fmt: str = CLAIM_DATE_FORMAT, shape: str = CLAIM_DATE_SHAPE) -> Column:
    """Parse text that has exactly the given shape and names a real date.

    Anything else, including NULL, gives NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def day_number(col: str | Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c)
