"""Jobs for staging, the raw vault and the customer snapshot.

Each load appends what every landed extract, in date order, adds to its table,
one partition per extract, and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.runs import open_runs
from vaultline.operators import analyses, staging
from vaultline.operators.history import LOAD_TIME, RECORD_SOURCE, shared_hub_history
from vaultline.plans.refresh import RAW_VAULT
from vaultline.plans.warehouse import Warehouse
from vaultline.sources import landing


def _wh(spark: SparkSession, landing_dir: str) -> Warehouse:
    return Warehouse.from_landing(spark, landing_dir)


def _loaded(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Load one raw vault table in a new warehouse and return it as stored."""
    runs = open_runs(spark, landing_dir, table)
    runs.backfill(tables=(table,), snapshot=False)
    return runs.store.read_history(RAW_VAULT, table, runs.schemas[table])


def stage_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing customer row cleaned and hashed."""
    return _wh(spark, landing_dir).stg_customers


def stage_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing order row with order date, cleaned codes and hashes."""
    return _wh(spark, landing_dir).stg_orders


def stage_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing product row cleaned and hashed."""
    return _wh(spark, landing_dir).stg_products


def stage_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing order line typed, totalled and hashed."""
    return _wh(spark, landing_dir).stg_order_lines


def load_hub_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer hub after all extracts."""
    return _loaded(spark, landing_dir, "hub_customer")


def load_hub_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The order hub after all extracts."""
    return _loaded(spark, landing_dir, "hub_order")


def load_hub_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The product hub after all extracts."""
    return _loaded(spark, landing_dir, "hub_product")


def load_link_order_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The order-customer link after all extracts."""
    return _loaded(spark, landing_dir, "link_order_customer")


def load_link_order_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The order-product link after all extracts."""
    return _loaded(spark, landing_dir, "link_order_product")


def load_sat_customer_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer satellite after all extracts."""
    return _loaded(spark, landing_dir, "sat_customer_details")


def load_sat_order_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The order satellite after all extracts."""
    return _loaded(spark, landing_dir, "sat_order_details")


def load_sat_product_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The product satellite after all extracts."""
    return _loaded(spark, landing_dir, "sat_product_details")


def snapshot_customers_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 validity intervals of raw customers after all extracts."""
    runs = open_runs(spark, landing_dir, "snapshot_customers")
    runs.backfill(tables=())
    return runs.snapshot()


def hub_key_variants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Business keys landed in several spellings that hash alike."""
    raw = landing.read_all_landing(spark, landing_dir)
    return analyses.hub_key_variants(
        [
            ("customer", raw[landing.CUSTOMERS], "customer_id"),
            ("customer", raw[landing.ORDERS], "customer_id"),
            ("order", raw[landing.ORDERS], "order_id"),
            ("order", raw[landing.ORDER_LINES], "order_id"),
            ("product", raw[landing.PRODUCTS], "product_id"),
            ("product", raw[landing.ORDER_LINES], "product_id"),
        ]
    )


# The staged tables that name each entity's business key; the first describes it.
KEY_SOURCES = {
    "customer": ("stg_customers", "stg_orders"),
    "order": ("stg_orders", "stg_order_lines", "stg_order_items"),
    "product": ("stg_products", "stg_order_lines", "stg_order_items"),
}


def load_hubs_from_all_sources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hubs fed by every table that names their keys, so no link lacks a parent;
    ``described_at`` says when the entity's own table first had the key."""
    runs = open_runs(spark, landing_dir, "shared-hubs")
    wh = Warehouse(runs.raw, spark=spark)
    staged = {name: wh.table(name) for name in ("stg_customers", "stg_orders", "stg_products", "stg_order_lines")}
    items = staging.stage_order_lines(landing.read_landing(spark, landing_dir, landing.ORDER_ITEMS))
    staged["stg_order_items"] = items.withColumn(RECORD_SOURCE, F.lit("stg_order_items"))
    hubs = None
    for entity, names in KEY_SOURCES.items():
        sources = [
            staged[name].select(
                F.col(f"hk_{entity}").alias("hash_key"),
                F.col(f"{entity}_id").alias("business_key"),
                LOAD_TIME,
                RECORD_SOURCE,
            )
            for name in names
        ]
        hub = shared_hub_history(sources)
        runs.store.write_batches(hub, RAW_VAULT, f"hub_{entity}")
        described = sources[0].groupBy("hash_key").agg(F.min(LOAD_TIME).alias("described_at"))
        stored = runs.store.read_history(RAW_VAULT, f"hub_{entity}", hub.schema).join(described, "hash_key", "left")
        rows = stored.select(F.lit(entity).alias("entity"), *hub.columns, "described_at")
        hubs = rows if hubs is None else hubs.unionByName(rows)
    return hubs
