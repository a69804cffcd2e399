"""Business vault and marts of the sales warehouse.

All of these are rebuilt in full from the raw vault on every run.  They read
only the columns they need, so Catalyst prunes the satellite scans down to
keys, hashes, load times and the few payload columns used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.audit import timestamp_literal
from vaultline.functions.dates import date_parts
from vaultline.functions.text import full_name
from vaultline.operators.history import LOAD_TIME, latest_per_key

# Payload columns of each satellite, in the order used to break ties.
CUSTOMER_PAYLOAD = ("email", "first_name", "last_name", "country", "tier")
ORDER_PAYLOAD = ("placed_at", "ds", "country", "currency", "total", "status")
PRODUCT_PAYLOAD = ("sku", "name", "category", "unit_price", "active")

# Default calendar bounds, both ends included.
DIM_DATE_START = dt.date(2024, 1, 1)
DIM_DATE_END = dt.date(2027, 12, 31)
TIME_SPINE_START = dt.date(2024, 1, 1)
TIME_SPINE_END = dt.date(2028, 12, 31)

# Run time stamped on rebuilt tables by default.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1)


def latest_satellite_rows(sat: DataFrame, hk: str, hd: str, payload: tuple[str, ...]) -> DataFrame:
    """The latest row of each key of a satellite (load time, hash, payload)."""
    return latest_per_key(sat, [hk], [LOAD_TIME, hd, *payload])


def current_state(hub: DataFrame, sat: DataFrame, hk: str, hd: str, payload: tuple[str, ...]) -> DataFrame:
    """Every hub row with its key's latest satellite attributes (NULL when it
    has none).  Columns: the hub's columns, then the payload and the
    satellite's load time as ``_sat_load``."""
    latest = latest_satellite_rows(sat.select(hk, hd, *payload, LOAD_TIME), hk, hd, payload).select(
        hk, *payload, F.col(LOAD_TIME).alias("_sat_load")
    )
    return hub.drop(LOAD_TIME, "record_source").join(latest, hk, "left")


def pit_customer(hub: DataFrame, sat: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Customer point-in-time table: each hub row with its latest attributes,
    their load time and the run stamp (which filters nothing)."""
    cur = current_state(hub, sat, "hk_customer", "hd_customer_details", CUSTOMER_PAYLOAD)
    return cur.select(
        "hk_customer",
        "customer_id",
        *CUSTOMER_PAYLOAD,
        F.col("_sat_load").alias("sat_load_datetime"),
        timestamp_literal(run_ts).alias("as_of_timestamp"),
    )


def dim_customers(pit: DataFrame) -> DataFrame:
    """Type-1 customer dimension with a full name and the last change time."""
    return pit.select(
        "hk_customer",
        "customer_id",
        "email",
        full_name("first_name", "last_name").alias("full_name"),
        "country",
        "tier",
        F.col("sat_load_datetime").alias("last_updated_at"),
    )


def dim_products(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Type-1 product dimension; inactive and never-ordered products kept."""
    cur = current_state(hub, sat, "hk_product", "hd_product_details", PRODUCT_PAYLOAD)
    return cur.select(
        "hk_product",
        "product_id",
        "sku",
        F.col("name").alias("product_name"),
        "category",
        "unit_price",
        "active",
    )


def current_order_state(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Each order hub row with its current status, total, country and currency."""
    cur = current_state(hub, sat, "hk_order", "hd_order_details", ORDER_PAYLOAD)
    return cur.select("hk_order", "order_id", *ORDER_PAYLOAD, F.col("_sat_load").alias("last_updated_at"))


def latest_orders(sat: DataFrame) -> DataFrame:
    """The latest attributes of each order that its lines are shown with."""
    rows = sat.select("hk_order", "hd_order_details", *ORDER_PAYLOAD, LOAD_TIME)
    return latest_satellite_rows(rows, "hk_order", "hd_order_details", ORDER_PAYLOAD).select(
        "hk_order", "placed_at", "ds", "country", "currency", "status"
    )


def latest_products(sat: DataFrame) -> DataFrame:
    """The latest attributes of each product that its lines are shown with."""
    rows = sat.select("hk_product", "hd_product_details", *PRODUCT_PAYLOAD, LOAD_TIME)
    return latest_satellite_rows(rows, "hk_product", "hd_product_details", PRODUCT_PAYLOAD).select(
        "hk_product", "sku", F.col("name").alias("product_name"), "category"
    )


def bridge_order_lines(
    link: DataFrame, sat_order: DataFrame, sat_product: DataFrame, stg_lines: DataFrame
) -> DataFrame:
    """Denormalised order lines: each order-product link with its latest order
    attributes, latest product attributes and every staged line of the link.

    Repeated lines give repeated rows; a link without a line gives one row with
    NULL measures.  The product side is the catalogue (bounded by the number of
    products, not by order volume), so adaptive execution turns that join into
    a broadcast once it has seen its size.
    """
    lines = stg_lines.select(
        "hk_link_order_product", "qty", F.col("unit_price").alias("line_unit_price"), "line_total"
    )
    return (
        link.select("hk_link_order_product", "hk_order", "hk_product")
        .join(lines, "hk_link_order_product", "left")
        .join(latest_orders(sat_order), "hk_order", "left")
        .join(latest_products(sat_product), "hk_product", "left")
        .select(
            "hk_link_order_product",
            "hk_order",
            "hk_product",
            "placed_at",
            "ds",
            "country",
            "currency",
            "status",
            "sku",
            "product_name",
            "category",
            "qty",
            "line_unit_price",
            "line_total",
        )
    )


FACT_GRAIN = ("ds", "country", "currency", "status")


def fct_orders_daily(bridge: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Daily sales fact per (ds, country, currency, status): distinct orders,
    exact GMV, distinct products and units.  Each order counts under its latest
    status, country and currency; orders without lines are absent.

    One row of each order is marked and the marks are summed up, so only products
    are left to count as distinct.  Lines that are partitioned by order are then
    shuffled once, reduced to one row per fact row and product.
    """
    of_order = Window.partitionBy("hk_order", *FACT_GRAIN).orderBy("hk_product")
    first = (F.row_number().over(of_order) == 1) & F.col("hk_order").isNotNull()
    per_product = (
        bridge.select(*FACT_GRAIN, "hk_product", "line_total", "qty", first.cast("int").alias("_order"))
        .groupBy(*FACT_GRAIN, "hk_product")
        .agg(F.sum("_order").alias("_orders"), F.sum("line_total").alias("_gmv"), F.sum("qty").alias("_units"))
    )
    return per_product.groupBy(*FACT_GRAIN).agg(
        F.sum("_orders").alias("orders"),
        F.sum("_gmv").cast("decimal(38,4)").alias("gmv"),
        F.count("hk_product").alias("unique_products"),
        F.sum("_units").cast("bigint").alias("units"),
        timestamp_literal(run_ts).alias("computed_at"),
    )


def _days(spark: SparkSession, start: dt.date | Column, end: dt.date | Column, name: str) -> DataFrame:
    s = F.lit(start) if isinstance(start, dt.date) else start
    e = F.lit(end) if isinstance(end, dt.date) else end
    return spark.range(1).select(F.explode(F.sequence(s.cast("date"), e.cast("date"))).alias(name))


def time_spine(spark: SparkSession, start: dt.date = TIME_SPINE_START, end: dt.date = TIME_SPINE_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return _days(spark, start, end, "date_day")


def dim_date(spark: SparkSession, start: dt.date = DIM_DATE_START, end: dt.date = DIM_DATE_END) -> DataFrame:
    """Calendar dimension with date parts, one row per day, ends included."""
    return _days(spark, start, end, "ds").select("ds", *date_parts("ds"))


def dim_date_over(days_from: DataFrame, ts_col: str) -> DataFrame:
    """Calendar dimension spanning the dates of a timestamp column: from the
    date of its least to that of its greatest non-NULL value.

    The bounds come from one global aggregate (two values), and the days are
    generated from them, so nothing but two dates reaches a single task.
    """
    bounds = days_from.agg(F.min(ts_col).alias("_lo"), F.max(ts_col).alias("_hi"))
    return bounds.select(F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("ds")).select(
        "ds", *date_parts("ds")
    )
