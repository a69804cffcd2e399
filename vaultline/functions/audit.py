"""Audit columns stamped on every staged row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_time_of(extract_date: str | Column = "extract_date") -> Column:
    """The load time of a batch: its extract date at 00:00:00, as TIMESTAMP_NTZ."""
    c = F.col(extract_date) if isinstance(extract_date, str) else extract_date
    return c.cast("timestamp_ntz")


def timestamp_literal(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone setting
    (built from its text, not from an instant)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_datetime(ts: dt.datetime | Column | None = None) -> Column:
    """A fixed load time for a whole batch.  Passing the time in keeps every
    table of one batch on the same stamp and makes loads repeatable."""
    if ts is None:
        return F.current_timestamp().cast("timestamp_ntz")
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    return timestamp_literal(ts)


def record_source(name: str) -> Column:
    """The provenance label written beside each row."""
    return F.lit(name)
