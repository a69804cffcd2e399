"""Jobs for the business vault, marts, metrics, dashboards and analyses.

They read the warehouse as a backfill over every landed extract leaves it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hashing import key_text
from vaultline.operators import analyses, behaviour, marts
from vaultline.operators.staging import with_hash_keys
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import Warehouse
from vaultline.session import new_work_dir

# Moment at which customers_as_of reads the snapshot.
CUSTOMERS_AS_OF = dt.datetime(2026, 1, 1)


def _wh(spark: SparkSession, landing_dir: str) -> Warehouse:
    return Warehouse.from_landing(spark, landing_dir)


def _order_customers(wh: Warehouse) -> DataFrame:
    """The order-customer link with orders by key text, to join lines that are so
    too.  Customers keep their hash keys, which decide between links of one load."""
    return wh.with_key_texts("link_order_customer").withColumn("hk_customer", F.md5("hk_customer"))


def _stored(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a table to a new warehouse folder and return the stored table."""
    return WarehouseStore(spark, new_work_dir(spark, name)).replace_table(df, layer, name)


# business vault and marts ---------------------------------------------------------


def build_pit_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer point-in-time table."""
    return _stored(spark, _wh(spark, landing_dir).pit_customer, "marts", "pit_customer")


def build_bridge_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Denormalised order-line bridge."""
    return _stored(spark, _wh(spark, landing_dir).bridge_order_lines, "marts", "bridge_order_lines")


def build_dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-1 customer dimension."""
    return _stored(spark, _wh(spark, landing_dir).dim_customers, "marts", "dim_customers")


def build_dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-1 product dimension."""
    return _stored(spark, _wh(spark, landing_dir).dim_products, "marts", "dim_products")


def build_fct_orders_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sales fact."""
    return _stored(spark, _wh(spark, landing_dir).fct_orders_daily, "marts", "fct_orders_daily")


def build_dim_date_order_span(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar over the span of order placement dates."""
    dates = marts.dim_date_over(_wh(spark, landing_dir).raw["landing_orders"], "placed_at")
    return _stored(spark, dates, "marts", "dim_date")


def current_order_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order's current status, total, country and currency."""
    return _wh(spark, landing_dir).current_order_state


# dashboards ----------------------------------------------------------------------


def daily_gmv_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV per day and currency in date order."""
    return analyses.daily_gmv_trend(_wh(spark, landing_dir).fct_orders_daily)


def gmv_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV and orders per order country and currency."""
    return analyses.gmv_by_country(_wh(spark, landing_dir).fct_orders_daily)


def order_status_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders and share per current status."""
    return analyses.order_status_mix(_wh(spark, landing_dir).fct_orders_daily)


def top_categories_by_units(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ten categories with the most units sold."""
    return analyses.top_categories_by_units(_wh(spark, landing_dir).bridge_order_lines, 10)


def customer_tier_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers and share per current tier."""
    return analyses.customer_tier_mix(_wh(spark, landing_dir).dim_customers)


def category_monthly_trends(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV, units and lines per month, category and currency."""
    return analyses.category_monthly_trends(_wh(spark, landing_dir).bridge_order_lines)


def gmv_by_customer_tier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV and orders per current customer tier and currency."""
    wh = _wh(spark, landing_dir)
    return analyses.gmv_by_customer_tier(wh.with_key_texts("bridge_order_lines"), _order_customers(wh), wh.dim_customers)


def customer_order_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, GMV, units and first/last order date per customer and currency."""
    wh = _wh(spark, landing_dir)
    return analyses.customer_order_summary(wh.with_key_texts("bridge_order_lines"), _order_customers(wh))


def product_sales_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, lines and units per product of the dimension."""
    wh = _wh(spark, landing_dir)
    products = marts.dim_products(wh.with_key_texts("hub_product"), wh.with_key_texts("sat_product_details"))
    return with_hash_keys(analyses.product_sales_summary(products, wh.with_key_texts("bridge_order_lines")))


def gmv_last_30_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV and orders per currency over the trailing thirty days."""
    return analyses.gmv_last_days(_wh(spark, landing_dir).fct_orders_daily, 30)


def daily_gmv_filled(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily GMV and orders per currency on every day of the sales span."""
    wh = _wh(spark, landing_dir)
    return analyses.daily_gmv_filled(wh.fct_orders_daily, wh.time_spine)


def sales_by_weekday(spark: SparkSession, landing_dir: str) -> DataFrame:
    """GMV, orders and units per weekday and currency."""
    wh = _wh(spark, landing_dir)
    return analyses.sales_by_weekday(wh.fct_orders_daily, wh.dim_date)


# metrics -------------------------------------------------------------------------


def metrics_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total GMV, orders and units."""
    return analyses.metrics_totals(_wh(spark, landing_dir).fct_orders_daily)


def metric_avg_order_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average order value per currency."""
    return analyses.metric_avg_order_value(_wh(spark, landing_dir).fct_orders_daily)


def metrics_by_month_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales metrics per month, country and currency."""
    return analyses.metrics_by_month_country(_wh(spark, landing_dir).fct_orders_daily)


def metrics_by_week_delivered(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly metrics of delivered orders per currency."""
    return analyses.metrics_by_week_delivered(_wh(spark, landing_dir).fct_orders_daily)


# anomalies and extracts --------------------------------------------------------------


def rolling_gmv_baseline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily GMV per country with a seven-row rolling baseline."""
    return analyses.rolling_gmv_baseline(_wh(spark, landing_dir).fct_orders_daily)


def sales_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Country-days far below or above their baseline."""
    return analyses.sales_anomalies(analyses.rolling_gmv_baseline(_wh(spark, landing_dir).fct_orders_daily))


def bi_extract_orders_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fact as reporting tools read it."""
    return analyses.bi_extract_orders_daily(_wh(spark, landing_dir).fct_orders_daily)


def bi_extract_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer dimension as reporting tools read it."""
    return analyses.bi_extract_customers(_wh(spark, landing_dir).dim_customers)


def approx_daily_distinct_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct orders and products per fact grain."""
    return analyses.approx_daily_distinct_counts(_wh(spark, landing_dir).bridge_order_lines)


def approx_active_customers_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct ordering customers per month and country."""
    return analyses.approx_active_customers_monthly(_wh(spark, landing_dir).stg_orders)


# history ---------------------------------------------------------------------------


def order_status_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Counts of status moves between consecutive order satellite rows."""
    return analyses.order_status_transitions(_wh(spark, landing_dir).with_key_texts("sat_order_details"))


def orders_without_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders with no line, hence missing from the fact."""
    wh = _wh(spark, landing_dir)
    orders, links = wh.with_key_texts("current_order_state"), wh.with_key_texts("link_order_product")
    return with_hash_keys(analyses.orders_without_lines(orders, links))


def customers_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer attributes as they stood at the start of 2026."""
    return analyses.customers_as_of(_wh(spark, landing_dir).snapshot_customers, CUSTOMERS_AS_OF)


def orders_with_tier_at_purchase(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order with its customer's tier when placed and now."""
    wh = _wh(spark, landing_dir)
    return analyses.orders_with_tier_at_purchase(wh.raw["landing_orders"], wh.snapshot_customers)


def reconcile_fact_to_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Control totals of fact, bridge and landed lines."""
    wh = _wh(spark, landing_dir)
    return analyses.reconcile_fact_to_landing(wh.fct_orders_daily, wh.bridge_order_lines, wh.raw["landing_order_lines"])


# customer behaviour ------------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, month by month."""
    wh = _wh(spark, landing_dir)
    return behaviour.cohort_retention(marts.latest_orders(wh.sat_order_details), wh.link_order_customer)


def products_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten products most often bought in the same orders as each product."""
    links = _wh(spark, landing_dir).with_key_texts("link_order_product")
    return behaviour.bought_together(links, key=key_text)
