"""Date parts of the date dimension (weekday numbered from Monday = 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week_monday0(c) -> Column:
    """Monday = 0 ... Sunday = 6 (``F.weekday``), not ``dayofweek``'s Sunday = 1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.weekday(c)


def date_parts(c) -> list[Column]:
    """year, month and day_of_week columns of a date column."""
    c = F.col(c) if isinstance(c, str) else c
    return [F.year(c).alias("year"), F.month(c).alias("month"),
            day_of_week_monday0(c).alias("day_of_week")]
