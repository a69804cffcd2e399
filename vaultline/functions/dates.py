"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ds: str | Column = "ds") -> list[Column]:
    """year, month, day, day_of_week (0 = Sunday .. 6 = Saturday), day_name
    (e.g. ``Monday``) and month_name (e.g. ``January``)."""
    d = F.col(ds) if isinstance(ds, str) else ds
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    ]
