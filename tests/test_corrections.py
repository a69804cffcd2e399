"""Loads within a day, extracts in pieces, late lines, exact ties and empty text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators import analyses
from vaultline.operators.history import LOAD_TIME
from vaultline.plans.refresh import RAW_VAULT
from vaultline.plans.storage import WarehouseStore
from vaultline.sources import landing

D1, D2, D3 = (dt.date(2025, 1, n) for n in (1, 2, 3))
PLACED_AT = dt.datetime(2025, 1, 1, 9)


def order(order_id: str, status: str, day: dt.date, total: str = "10.00") -> tuple:
    return (order_id, "C-1", PLACED_AT, "US", "USD", Decimal(total), status, day)


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), landing.SCHEMAS[landing.ORDERS])


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), landing.SCHEMAS[landing.ORDER_LINES])


def test_two_loads_of_one_day_both_stay(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    table = spark.createDataFrame([("a", dt.datetime(2025, 1, 1, 6)), ("b", dt.datetime(2025, 1, 1, 18, 0, 0, 500))], f"k string, {LOAD_TIME} timestamp_ntz")
    morning, evening = (r[LOAD_TIME] for r in table.orderBy("k").collect())
    for moment in (morning, evening):
        store.write_batch(table.filter(F.col(LOAD_TIME) == F.lit(moment)), RAW_VAULT, "t", moment)
    assert {r.k for r in store.read_history(RAW_VAULT, "t", table.schema).collect()} == {"a", "b"}
    assert [r.k for r in store.read_history(RAW_VAULT, "t", table.schema, before=evening).collect()] == ["a"]
    store.write_batches(table, RAW_VAULT, "t")  # the same folders, so nothing doubles
    assert store.read_history(RAW_VAULT, "t", table.schema).count() == 2


def _empty(spark):
    return {t: spark.createDataFrame([], landing.SCHEMAS[t]) for t in landing.LANDING_TABLES}


def _mixed(spark, some_orders, some_lines):
    """Rows of both feeds as the stream of the daily fact delivers them."""
    return some_orders.withColumn("kind", F.lit("order")).unionByName(
        some_lines.withColumn("kind", F.lit("line")), allowMissingColumns=True
    )


def test_exact_ties_are_no_anomalies(spark):
    values = ["0.10", "0.20", "0.30", "0.10", "0.35", "0.42"]  # the fourth is half the mean of the first three
    rows = [(dt.date(2025, 1, i + 1), "US", Decimal(v)) for i, v in enumerate(values)]
    fact = spark.createDataFrame(rows, "ds date, country string, gmv decimal(38,4)")
    got = [r.status for r in analyses.sales_anomalies(analyses.rolling_gmv_baseline(fact)).orderBy("ds").collect()]
    assert got == ["OK", "OK", "OK", "OK", "OK"]


def test_csv_keeps_empty_and_null_apart(spark, tmp_path):
    rows = [("", "a", None, "", None, None, " x ", D1), (None, '"q"', PLACED_AT, "NULL", "\\N", Decimal("1.50"), "a\nb,", None)]
    table = orders(spark, *rows)
    landing.write_csv(table, str(tmp_path / "csv"))
    got = landing.read_csv(spark, str(tmp_path / "csv"), table.schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, table.collect()))


def test_absent_column_fails(spark, tmp_path):
    orders(spark, order("O-1", "PLACED", D1)).drop("order_id").write.parquet(landing.landing_path(str(tmp_path), landing.ORDERS))
    with pytest.raises(ValueError, match="order_id"):
        landing.read_landing(spark, str(tmp_path), landing.ORDERS)
