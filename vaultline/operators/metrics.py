"""Sales metrics over the daily fact, and the semantic layer that names them.

A metric is a named aggregate expression over the fact.  Simple metrics are
sums of a measure; ratio metrics divide two sums *after* grouping, never
averaging per-row ratios.  :func:`metrics` slices any set of them by
dimensions, a time grain and a filter, which is what a dashboard or BI query
issues.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """A named aggregate over the fact."""

    name: str
    expr: Column


def _sum_gmv() -> Column:
    return F.sum("gmv").cast("decimal(38,4)")


def _sum_orders() -> Column:
    return F.sum("orders").cast("bigint")


def _sum_units() -> Column:
    return F.sum("units").cast("bigint")


def avg_order_value_of(gmv: Column, orders: Column) -> Column:
    """GMV divided by orders as a double; NULL when orders is 0 or NULL or GMV
    is NULL."""
    return F.try_divide(gmv.cast("double"), F.when(orders != 0, orders).cast("double"))


def sales_metrics() -> dict[str, Metric]:
    """The sales semantic model: GMV, orders, units and average order value."""
    return {
        "gmv": Metric("gmv", _sum_gmv()),
        "orders": Metric("orders", _sum_orders()),
        "units": Metric("units", _sum_units()),
        "avg_order_value": Metric("avg_order_value", avg_order_value_of(_sum_gmv(), _sum_orders())),
    }


# Time grains a metric can be sliced by; the fact's own grain is the day.
GRAINS = ("day", "week", "month", "quarter", "year")


def period(ds: str | Column, grain: str) -> Column:
    """First day of the period holding ``ds``; weeks start on Monday."""
    d = F.col(ds) if isinstance(ds, str) else ds
    if grain == "day":
        return d
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.date_trunc(grain, d).cast("date")


def metrics(
    fact: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    grain: str | None = None,
    where: Column | None = None,
    time_col: str = "ds",
    period_name: str | None = None,
) -> DataFrame:
    """Metrics ``names`` per ``by`` (and per period when ``grain`` is given),
    after an optional row filter.  Output columns: the period (if any), the
    ``by`` columns, then one column per metric."""
    catalog = sales_metrics()
    df = fact if where is None else fact.filter(where)
    keys: list[Column] = []
    if grain is not None:
        keys.append(period(time_col, grain).alias(period_name or grain))
    keys.extend(F.col(b) for b in by)
    aggs = [catalog[n].expr.alias(n) for n in names]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
