"""Stored runs on small landing tables built here: three extracts with
repeated rows, a key in two spellings, a reverted value, a status change, a
line arriving before its order and NULL keys.  All names and values are made
up for the test."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaultline.operators.history import LateBatchError
from vaultline.plans.refresh import RAW_VAULT, VaultRuns
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import ALL_TABLES, RAW_VAULT_TABLES, Warehouse
from vaultline.sources import landing

D = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
M = decimal.Decimal


def ts(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 1, 1 + day, hour)


CUSTOMERS = [
    ("c-1", "ann@x.com", "Ann", "Lee", "us", ts(0), "gold", D[0]),
    ("c-1", "ann@x.com", "Ann", "Lee", "us", ts(0), "gold", D[0]),
    ("C-1 ", "ANN@x.com", "Ann", "Lee", "us", ts(0), "gold", D[1]),
    ("c-2", "bo@x.com", "Bo", "Ng", "GB", ts(0), "silver", D[0]),
    ("c-2", "bo@x.com", "Bo", "Ng", "GB", ts(0), None, D[1]),
    ("c-2", "bo@x.com", "Bo", "Ng", "GB", ts(0), "silver", D[2]),
    (None, "nobody@x.com", "No", "Body", "FR", ts(0), "bronze", D[2]),
]
PRODUCTS = [
    ("p-1", "sku-1", "Cable", "Electronics", M("4.99"), True, D[0]),
    ("p-2", "sku-2", "Shirt", "apparel ", M("20.00"), True, D[0]),
    ("p-2", "SKU-2", "Shirt", "apparel ", M("21.00"), False, D[2]),
]
ORDERS = [
    ("o-1", "c-1", ts(0), "us", "usd", M("10.00"), "placed", D[0]),
    ("o-1", "c-1", ts(0), "US", "USD", M("10.00"), "SHIPPED", D[1]),
    ("o-1", "c-1", ts(0), "US", "USD", M("10.00"), "SHIPPED", D[1]),
    ("o-2", "c-2", ts(1), "GB", "GBP", M("0.00"), "PLACED", D[1]),
    ("o-2", "c-9", ts(1), "GB", "GBP", M("0.00"), "CANCELLED", D[2]),
    ("o-3", None, ts(2), "DE", "JPY", None, None, D[2]),
]
LINES = [
    ("o-1", "p-1", 2, M("4.99"), D[0]),
    ("o-1", "p-1", 2, M("4.99"), D[0]),
    ("o-2", " P-2", 1, M("20.00"), D[0]),  # arrives one extract before its order
    ("o-3", "p-2", None, M("21.00"), D[2]),
    (None, "p-1", 500, M("4.99"), D[2]),
]


@pytest.fixture(scope="module")
def landing_dir(spark):
    root = tempfile.mkdtemp(prefix="vaultline-landing-")
    for table, rows in [
        (landing.CUSTOMERS, CUSTOMERS),
        (landing.PRODUCTS, PRODUCTS),
        (landing.ORDERS, ORDERS),
        (landing.ORDER_LINES, LINES),
    ]:
        spark.createDataFrame(rows, landing.SCHEMAS[table]).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


def new_runs(spark, landing_dir) -> VaultRuns:
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="vaultline-store-"))
    return VaultRuns(spark, store, landing.read_all_landing(spark, landing_dir))


def contents(runs: VaultRuns) -> dict[str, Counter]:
    tables = runs.stored_tables()
    out = {}
    for name in ALL_TABLES:
        df = tables[name]
        if name == "snapshot_customers":
            df = df.drop("scd_id")
        out[name] = Counter(tuple(r) for r in df.collect())
    return out


def test_backfill_equals_in_memory_warehouse(spark, landing_dir):
    runs = new_runs(spark, landing_dir)
    audit = runs.backfill().collect()
    runs.rebuild()
    wh = Warehouse.from_landing(spark, landing_dir)
    stored = contents(runs)
    for name in RAW_VAULT_TABLES:
        assert stored[name] == Counter(tuple(r) for r in wh.table(name).collect()), name
    per_table = Counter()
    for r in audit:
        assert r.rows_inserted <= r.rows_staged
        per_table[r.table_name] += r.rows_inserted
    assert all(per_table[t] == sum(stored[t].values()) for t in RAW_VAULT_TABLES)


def test_nightly_apply_repeat_and_restart(spark, landing_dir):
    full = new_runs(spark, landing_dir)
    full.backfill()
    full.rebuild()
    expected = contents(full)

    nightly = new_runs(spark, landing_dir)
    nightly.backfill(before=D[2])
    first = nightly.apply_batch(D[2])
    nightly.rebuild()
    assert contents(nightly) == expected
    # The reverted tier of c-2, and the first row of the NULL-id customer
    # (a NULL key still hashes, as '^^').
    assert first.rows_inserted["sat_customer_details"] == 2

    again = nightly.apply_batch(D[2])  # the same extract once more changes nothing
    nightly.rebuild()
    assert contents(nightly) == expected
    assert again.resumed

    with pytest.raises(LateBatchError):
        nightly.apply_batch(D[1])

    crashed = new_runs(spark, landing_dir)
    crashed.backfill(before=D[2])
    load_time = dt.datetime(2025, 1, 3)
    staged = crashed.staged_batch(D[2], load_time)
    partial = crashed.batch_delta("sat_order_details", staged, load_time).limit(1)
    crashed.store.write_batch(partial, RAW_VAULT, "sat_order_details", load_time)
    crashed.apply_batch(D[2])
    crashed.rebuild()
    assert contents(crashed) == expected


def test_redelivery_replaces_rows_of_its_load_time(spark, landing_dir):
    runs = new_runs(spark, landing_dir)
    runs.backfill(tables=("sat_order_details",), snapshot=False)
    load_time = dt.datetime(2025, 1, 3)
    corrected = runs.raw[landing.ORDERS].filter(F.col("extract_date") == F.lit(D[2])).withColumn(
        "total", (F.col("total") + 1).cast("decimal(18,2)")
    )
    runs.redeliver_satellite("sat_order_details", corrected, load_time)
    sat = runs.store.read_history(RAW_VAULT, "sat_order_details", runs.schemas["sat_order_details"])
    got = Counter(tuple(r) for r in sat.collect())

    raw = landing.read_all_landing(spark, landing_dir)
    o = raw[landing.ORDERS]
    raw[landing.ORDERS] = o.filter(F.col("extract_date") < F.lit(D[2])).unionByName(corrected)
    want = Counter(tuple(r) for r in Warehouse(raw, spark=spark).sat_order_details.collect())
    assert got == want


def test_landing_and_csv_round_trip(spark, landing_dir):
    orders = landing.read_landing(spark, landing_dir, landing.ORDERS)
    path = tempfile.mkdtemp(prefix="vaultline-csv-") + "/orders"
    landing.write_csv(orders, path)
    back = landing.read_csv(spark, path, landing.SCHEMAS[landing.ORDERS])
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, orders.collect()))

    target = tempfile.mkdtemp(prefix="vaultline-landed-") + "/orders"
    counts = landing.land_extracts(orders, target, replace_existing=False)
    again = landing.land_extracts(orders.filter(F.col("extract_date") == F.lit(D[1])), target, replace_existing=True)
    assert dict(again) == {D[1]: 3}
    assert sum(n for _, n in counts) == len(ORDERS)
    stored = landing.read_landed(spark, target, landing.ORDERS)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, orders.collect()))


def test_widened_landing_reads_null_in_old_rows(spark, landing_dir):
    raw = landing.read_landing(spark, landing_dir, landing.CUSTOMERS)
    path = tempfile.mkdtemp(prefix="vaultline-widen-") + "/customers"
    landing.append_extracts(spark, raw.filter(F.col("extract_date") < F.lit(D[2])), path, landing.CUSTOMERS)
    later = raw.filter(F.col("extract_date") == F.lit(D[2])).withColumn("segment", F.upper(F.trim("tier")))
    schema = landing.append_extracts(spark, later, path, landing.CUSTOMERS)
    assert schema.fieldNames()[-1] == "segment"
    rows = landing.read_widened(spark, path, landing.CUSTOMERS).collect()
    assert len(rows) == len(CUSTOMERS)
    assert all(r.segment is None for r in rows if r.extract_date < D[2])
    assert {r.segment for r in rows if r.extract_date == D[2]} == {"SILVER", "BRONZE"}
