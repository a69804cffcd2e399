"""A satellite that gets a new column, and a snapshot kept up day by day."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from vaultline.operators.history import LateBatchError
from vaultline.operators.snapshot import SCD_ID, compare_snapshots
from vaultline.plans.refresh import RAW_VAULT, VaultRuns
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import SNAPSHOT_COLUMNS, Warehouse, snapshot_customers
from vaultline.sources import landing

D = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(4)]


@pytest.fixture
def runs(spark, tmp_path):
    """Two invented customers: one whose tier moves, one that stays as it is."""
    rows = [("c-1", "A@x", "A", "B", "US", None, tier, D[i]) for i, tier in enumerate(("gold", "silver", "silver", None))]
    rows += [("c-2", "c@x", None, "D", "GB", None, "gold", day) for day in D]
    raw = {name: spark.createDataFrame([], landing.SCHEMAS[name]) for name in landing.LANDING_TABLES}
    raw[landing.CUSTOMERS] = spark.createDataFrame(rows, landing.SCHEMAS[landing.CUSTOMERS])
    return VaultRuns(spark, WarehouseStore(spark, str(tmp_path / "store")), raw)


def test_new_column_enters_satellite_and_hash(spark, runs):
    table = "sat_customer_details"
    runs.backfill(before=D[2], tables=(table,), snapshot=False)
    before = set(map(tuple, runs.store.read_history(RAW_VAULT, table, runs.schemas[table]).collect()))
    new = runs.raw[landing.CUSTOMERS].filter(F.col("extract_date") >= F.lit(D[2])).withColumn("segment", F.upper("tier"))
    for _ in range(2):  # a repeated load changes nothing
        stored = runs.load_widened_customers(new, "segment")
        assert stored.columns[-1] == "segment"
        rows = stored.collect()
        assert {tuple(r)[:-1] for r in rows if r.segment is None and r.load_datetime.date() < D[2]} == before
        late = sorted((r.load_datetime.date(), r.last_name, r.segment) for r in rows if r.load_datetime.date() >= D[2])
        assert [x[:2] for x in late] == [(D[2], "B"), (D[2], "D"), (D[3], "B")] and [x[2] for x in late] == ["SILVER", "GOLD", None]
    want = hashlib.md5(b"GB||c@x||^^||D||GOLD||gold").hexdigest()
    assert {r.hd_customer_details for r in rows if r.segment == "GOLD"} == {want}
    with pytest.raises(LateBatchError):
        runs.load_widened_customers(new.filter(F.col("extract_date") == F.lit(D[2])), "segment")


def test_snapshot_steps_equal_one_pass(spark, runs):
    customers = runs.raw[landing.CUSTOMERS]
    days = customers.select("extract_date")
    columns = [c for c in SNAPSHOT_COLUMNS if c != SCD_ID]
    runs.backfill(before=D[1], tables=())
    assert [runs.advance_snapshot(day) for day in D[1:]] == [1, 0, 1]
    report = lambda nightly: [tuple(r)[1:] for r in compare_snapshots(nightly, snapshot_customers(customers), days, columns).orderBy("extract_date").collect()]
    assert report(runs.snapshot()) == [(2, 0, 2, 0), (1, 1, 2, 0), (0, 0, 2, 0), (1, 1, 2, 0)]
    # A planted fault: one version lost, as a broken step would leave it.
    broken = runs.snapshot().filter(F.col("valid_from") != F.lit(D[3]).cast("timestamp_ntz"))
    assert [r[3] for r in report(broken)] == [0, 0, 0, 1]


def test_loaded_table_equals_one_pass(spark, odd_dir):
    from vaultline.jobs import vault

    rows = lambda df: collections.Counter(map(tuple, df.collect()))
    want = Warehouse.from_landing(spark, odd_dir)
    assert rows(vault.load_hub_product(spark, odd_dir)) == rows(want.hub_product)
    assert rows(vault.load_sat_product_details(spark, odd_dir)) == rows(want.sat_product_details)
