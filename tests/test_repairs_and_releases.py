"""Corrected past extracts in a stored satellite, and rebuilds published as a whole."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.plans.refresh import VaultRuns
from vaultline.plans.releases import Releases
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import Warehouse
from vaultline.sources import landing

TABLE = "sat_order_details"
D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(5)]


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def orders(spark, states):
    """Invented order extracts from (order id, status, day)."""
    placed = dt.datetime(2026, 2, 1)
    return spark.createDataFrame(
        [(order, "c-1", placed, "US", "USD", None, status, D[day]) for order, status, day in states],
        landing.SCHEMAS[landing.ORDERS],
    )


def test_repaired_history_reads_as_if_always_right(spark, tmp_path):
    landed = [
        ("o-1", "PLACED", 0), ("o-1", "PLACED", 1), ("o-1", "SHIPPED", 3),  # day 3 is no change once day 1 is corrected
        ("o-2", "PLACED", 0), ("o-2", "SHIPPED", 2), ("o-2", "SHIPPED", 4),  # day 4 becomes the change
        ("o-3", "PLACED", 1),  # withdrawn: nothing is left
        ("o-4", "PLACED", 0), ("o-4", "SHIPPED", 3),  # not in the corrected extracts
        (None, "PLACED", 2), (None, "PLACED", 2),
    ]
    corrected = orders(spark, [("o-1", "SHIPPED", 1), ("o-2", "PLACED", 2), (None, "PLACED", 2), ("o-5", "PLACED", 1)])
    raw = {name: spark.createDataFrame([], landing.SCHEMAS[name]) for name in landing.LANDING_TABLES}
    raw[landing.ORDERS] = orders(spark, landed)
    runs = VaultRuns(spark, WarehouseStore(spark, str(tmp_path / "store")), raw)
    runs.backfill(tables=(TABLE,), snapshot=False)
    right = orders(spark, [state for state in landed if state[2] not in (1, 2)]).unionByName(corrected)
    want = rows(Warehouse({**raw, landing.ORDERS: right}, spark=spark).sat_order_details)
    for _ in range(2):  # a repeated repair changes nothing
        assert rows(runs.repair_satellite(TABLE, corrected, D[1], D[2])) == want
    with pytest.raises(ValueError):
        runs.repair_satellite("hub_order", corrected, D[1], D[2])


def test_release_is_seen_only_when_complete(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "releases"))
    with pytest.raises(LookupError):
        releases.read_table("marts", "a")
    first = releases.begin()
    for name in "ab":
        first.replace_table(spark.range(3), "marts", name)
    releases.publish(first)
    running = releases.read_table("marts", "b")
    # A rebuild that stops after its first table, then one that finishes.
    releases.begin().replace_table(spark.range(5), "marts", "a")
    assert [releases.read_table("marts", name).count() for name in "ab"] == [3, 3]
    second = releases.begin()
    for name in "ab":
        second.replace_table(spark.range(5), "marts", name)
    releases.publish(second)
    assert [releases.read_table("marts", name).count() for name in "ab"] == [5, 5]
    assert running.agg(F.sum("id")).first()[0] == 3
