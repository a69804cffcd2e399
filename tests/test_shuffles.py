"""Warehouse tables shuffle landing rows no more often than they need to."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from vaultline.functions.hashing import key_text
from vaultline.jobs import reports
from vaultline.operators import behaviour, order_items
from vaultline.operators.staging import with_hash_keys
from vaultline.plans.refresh import VaultRuns
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import Warehouse
from vaultline.sources import landing


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    ("table", "most"),
    [
        ("sat_order_details", 1),  # orders by key
        ("hub_order", 1),
        ("link_order_product", 1),
        ("current_order_state", 2),  # the hub's and the satellite's orders by key
        ("fct_orders_daily", 4),  # orders and lines by order; products, then totals of each fact row
    ],
)
def test_rows_are_shuffled_once_for_each_grouping(spark, odd_dir, table, most):
    assert shuffles(Warehouse.from_landing(spark, odd_dir).table(table)) <= most


def test_key_texts_become_the_staged_hash_keys(spark, odd_dir):
    wh = Warehouse.from_landing(spark, odd_dir)
    keys = ["hk_order", "hk_product", "hk_link_order_product"]
    texts = wh._keyed("landing_order_lines", "order_id")
    made, want = with_hash_keys(texts).select(keys), wh.stg_order_lines.select(keys)
    assert made.exceptAll(want).isEmpty() and want.exceptAll(made).isEmpty()


def test_loads_digest_keys_after_dealing_rows_out(spark, odd_dir, tmp_path):
    wh, store, seen = Warehouse.from_landing(spark, odd_dir), WarehouseStore(spark, str(tmp_path)), []

    def finish(rows):
        seen.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return with_hash_keys(rows)

    store.write_batches(wh.with_key_texts("hub_order"), "raw_vault", "hub_order", finish=finish)
    assert "RepartitionByExpression" in seen[0] and "md5(" not in seen[0]
    stored = store.read_history("raw_vault", "hub_order", wh.hub_order.schema)
    assert stored.exceptAll(wh.hub_order).isEmpty() and wh.hub_order.exceptAll(stored).isEmpty()


def test_shared_tables_are_stored_with_key_texts(spark, odd_dir):
    names = ("hub_order", "sat_order_details")
    plain, kept = Warehouse.from_landing(spark, odd_dir), Warehouse.from_landing(spark, odd_dir).checkpoint(names)
    for name in names:
        assert not any("landing_" in path for path in kept.with_key_texts(name).inputFiles())
        made, want = kept.table(name), plain.table(name)
        assert made.exceptAll(want).isEmpty() and want.exceptAll(made).isEmpty()


def test_stored_bridge_is_joined_by_the_bytes_of_hashes(spark, odd_dir, tmp_path):
    runs = VaultRuns(spark, WarehouseStore(spark, str(tmp_path)), landing.read_all_landing(spark, odd_dir))
    tables = ("link_order_product", "sat_order_details", "sat_product_details")
    runs.backfill(tables=tables, snapshot=False)
    made, want = runs.stored_warehouse().bridge_order_lines, Warehouse.from_landing(spark, odd_dir).bridge_order_lines
    assert "unhex(hk_order" in made._jdf.queryExecution().optimizedPlan().toString()
    assert made.exceptAll(want).isEmpty() and want.exceptAll(made).isEmpty()
    files = [path for path in (tmp_path / "raw_vault").rglob("*.parquet")]
    codecs = {pq.ParquetFile(path).metadata.row_group(0).column(0).compression for path in files[:5]}
    assert codecs == {"ZSTD"}


def test_bridge_per_line_takes_key_texts(spark, odd_dir):
    wh = Warehouse.from_landing(spark, odd_dir)
    history = order_items.line_history(landing.read_landing(spark, odd_dir, landing.ORDER_ITEMS))
    texts = (wh.with_key_texts(name) for name in ("sat_order_details", "sat_product_details"))
    made = with_hash_keys(order_items.bridge_per_line(history, *texts, key=key_text))
    want = order_items.bridge_per_line(history, wh.sat_order_details, wh.sat_product_details)
    assert made.exceptAll(want).isEmpty() and want.exceptAll(made).isEmpty()


# Jobs whose result rows alone need hash keys, and a key they count by its text.
@pytest.mark.parametrize(
    ("job", "counted"),
    [(reports.products_bought_together, "hk_order")],
)
def test_counted_keys_are_not_digested(spark, odd_dir, job, counted):
    plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert f"md5(cast({counted}" not in plan


def test_products_bought_together_take_key_texts(spark, odd_dir):
    wh = Warehouse.from_landing(spark, odd_dir)
    made = behaviour.bought_together(wh.with_key_texts("link_order_product"), key=key_text)
    want = behaviour.bought_together(wh.link_order_product)
    assert made.exceptAll(want).isEmpty() and want.exceptAll(made).isEmpty()
