"""Analyses on small hand-built facts (boundaries, ties, NULLs), and the
sketch-based counts held against exact counts on the odd landing tables."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from vaultline.jobs import reports
from vaultline.operators import analyses
from vaultline.plans.warehouse import Warehouse

M = decimal.Decimal
FACT = "ds date, country string, currency string, status string, orders bigint, gmv decimal(38,4), units bigint"


def d(n: int) -> dt.date:
    return dt.date(2025, 3, 1) + dt.timedelta(days=n)


def test_anomaly_thresholds_are_strict(spark):
    rows = [
        (d(0), "US", "USD", "PLACED", 1, M("100"), 1),  # first row: no baseline, dropped
        (d(1), "US", "USD", "PLACED", 1, M("50"), 1),  # exactly half of 100: OK
        (d(2), "US", "USD", "PLACED", 1, M("150"), 1),  # baseline 75, exactly double: OK
        (d(3), "US", "USD", "PLACED", 1, M("49"), 1),  # baseline 100: low
        (d(5), "US", "USD", "PLACED", 1, M("1000"), 1),  # gap in days is not filled: high
        (d(1), None, "USD", "PLACED", 1, M("5"), 1),  # NULL country left out
    ]
    fact = spark.createDataFrame(rows, FACT)
    got = {(r.ds, r.status) for r in analyses.sales_anomalies(analyses.rolling_gmv_baseline(fact)).collect()}
    assert got == {(d(1), "OK"), (d(2), "OK"), (d(3), "ANOMALY_LOW"), (d(5), "ANOMALY_HIGH")}


def test_rolling_baseline_uses_seven_preceding_rows(spark):
    rows = [(d(i), "GB", "GBP", "PLACED", 1, M(i + 1), 1) for i in range(10)]
    base = {r.ds: r.avg_7d for r in analyses.rolling_gmv_baseline(spark.createDataFrame(rows, FACT)).collect()}
    assert base[d(0)] is None
    assert base[d(1)] == 1.0
    assert base[d(9)] == sum(range(3, 10)) / 7  # rows 3..9 hold gmv 3..9


def test_trailing_window_excludes_its_first_day(spark):
    rows = [
        (d(30), "US", "USD", "PLACED", 2, M("10"), 1),
        (d(1), "US", "USD", "PLACED", 1, M("7"), 1),  # as_of minus 29 days: inside
        (d(0), "US", "USD", "PLACED", 1, M("5"), 1),  # exactly 30 days before: outside
        (d(30), "US", None, "PLACED", 1, M("3"), 1),
    ]
    got = {r.currency: (r.as_of, r.gmv, r.orders) for r in analyses.gmv_last_days(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {"USD": (d(30), M("17.0000"), 3), None: (d(30), M("3.0000"), 1)}


def test_top_categories_ties_and_nulls(spark):
    bridge = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", None), ("d", 1), (None, 100)] + [(f"z{i}", 2) for i in range(10)],
        "category string, qty int",
    )
    got = [(r.rank, r.category, r.units) for r in analyses.top_categories_by_units(bridge, 10).collect()]
    assert got[:2] == [(1, "a", 5), (2, "b", 5)]
    assert len(got) == 10 and all(c is not None for _, c, _ in got)
    assert "c" not in {c for _, c, _ in got}  # all-NULL units rank last


def test_metric_ratio_is_of_sums(spark):
    rows = [
        (d(0), "US", "USD", "PLACED", 1, M("10"), 1),
        (d(1), "US", "USD", "PLACED", 3, M("20"), 1),
        (d(0), "US", "EUR", "PLACED", 0, M("5"), 1),
    ]
    got = {r.currency: r.avg_order_value for r in analyses.metric_avg_order_value(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {"USD": 7.5, "EUR": None}


def within(est: float, exact: int) -> bool:
    return est == 0 if exact == 0 else abs(est - exact) <= 0.05 * exact


def test_sketch_counts_stay_within_five_percent(spark, odd_dir):
    wh = Warehouse.from_landing(spark, odd_dir)
    key = ["ds", "country", "currency", "status"]
    est = reports.approx_daily_distinct_counts(spark, odd_dir)
    exact = wh.fct_orders_daily.select(*key, "orders", "unique_products", F.col("gmv").alias("x_gmv"))
    joined = est.join(exact, [F.coalesce(est[k].cast("string"), F.lit("<null>")) == F.coalesce(exact[k].cast("string"), F.lit("<null>")) for k in key])
    rows = joined.collect()
    assert len(rows) == wh.fct_orders_daily.count() == est.count()
    assert all(within(r.orders_est, r.orders) and within(r.products_est, r.unique_products) for r in rows)
    assert all(r.gmv == r.x_gmv for r in rows)

    monthly = reports.approx_active_customers_monthly(spark, odd_dir).collect()
    stg = wh.stg_orders.withColumn("month", F.date_trunc("month", "ds").cast("date"))
    truth = {
        (r.month, r.country): (r.n, r.rows)
        for r in stg.groupBy("month", "country").agg(
            F.countDistinct("hk_customer").alias("n"), F.count(F.lit(1)).alias("rows")
        ).collect()
    }
    assert len(monthly) == len(truth)
    for r in monthly:
        n, rows_ = truth[(r.month, r.country)]
        assert within(r.customers_est, n) and r.order_rows == rows_
