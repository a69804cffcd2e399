"""Feed monitoring, quarantine, numbered order lines and months as they closed."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.jobs import feeds as feed_jobs
from vaultline.operators.feeds import extract_volumes
from vaultline.plans.storage import WarehouseStore
from vaultline.session import new_work_dir
from vaultline.sources import landing


def test_volumes_name_gaps_and_exact_ties_are_ok(spark):
    def table(counts):  # day of January -> number of rows
        return spark.createDataFrame(
            [(dt.date(2026, 1, d),) for d, n in counts.items() for _ in range(n)], "extract_date date"
        )

    got = extract_volumes({"a": table({1: 4, 2: 8, 4: 3, 5: 2, 6: 9}), "b": table({7: 1})}).collect()
    rows = {(r.table_name, r.day.day): (r.row_count, r.days_stale, r.avg_7, r.status) for r in got}
    assert rows == {
        ("a", 1): (4, 0, None, "OK"),
        ("a", 2): (8, 0, 4.0, "OK"),
        ("a", 3): (0, 1, 6.0, "NO_EXTRACT"),
        ("a", 4): (3, 0, 6.0, "OK"),
        ("a", 5): (2, 0, 5.0, "ANOMALY_LOW"),
        ("a", 6): (9, 0, 4.25, "ANOMALY_HIGH"),
        ("a", 7): (0, 1, 5.2, "NO_EXTRACT"),
        ("b", 7): (1, 0, None, "OK"),
    }


def test_monitoring_covers_every_landed_row(spark, odd_dir):
    got = feed_jobs.monitor_landing_extracts(spark, odd_dir).groupBy("table_name").agg(F.sum("row_count")).collect()
    names = (*landing.LANDING_TABLES, landing.ORDER_ITEMS)
    assert dict(map(tuple, got)) == {n: landing.read_landing(spark, odd_dir, n).count() for n in names}


def test_order_checks_name_what_fails(spark):
    _, checks = feed_jobs.loading_checks()[landing.ORDERS]
    cases = [
        ("o1", "c1", " usd ", Decimal("5"), "shipped", []),
        (None, "c1", "USD", Decimal("5"), "PLACED", ["order_id:not_null"]),
        ("o2", None, "JPY", None, None, ["currency:accepted_values", "customer_id:not_null"]),
        ("o3", "c1", None, Decimal("-1"), "PLACED", ["total:positive", "total:values_between"]),
        ("o4", "c1", "USD", Decimal("0"), "cancelled ", []),
        ("o5", "c1", "USD", Decimal("0"), None, []),
        ("o6", "c1", "USD", Decimal("100000.01"), "RETURNED", ["status:accepted_values", "total:values_between"]),
    ]
    schema = "order_id string, customer_id string, currency string, total decimal(18,2), status string, want array<string>"
    for row in feed_jobs.feeds.with_failures(spark.createDataFrame(cases, schema), checks).collect():
        assert row.failures == row.want, row


def test_accepted_and_quarantined_rows_are_the_landing_table(spark, odd_dir):
    store = WarehouseStore(spark, new_work_dir(spark, "quarantine-test"))
    for name, rows in feed_jobs.split_landing_rows(spark, odd_dir, store).items():
        both = store.read_table("accepted", name).unionByName(rows.drop("failures"))
        assert Counter(both.collect()) == Counter(landing.read_landing(spark, odd_dir, name).collect())
