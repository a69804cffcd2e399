"""The declared quality suite of the sales warehouse: 77 checks over landing,
staging, raw vault, business vault, marts and the time spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators import quality as q

# Allowed values after staging.
CUSTOMER_COUNTRIES = ["US", "GB", "IN", "DE", "FR"]
CUSTOMER_TIERS = ["gold", "silver", "bronze"]
ORDER_CURRENCIES = ["USD", "EUR", "GBP", "INR"]
ORDER_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED"]

# (table, column) pairs that must be filled, and those that must be unique.
NOT_NULL = [
    ("landing_customers", "customer_id"),
    ("landing_orders", "order_id"),
    ("landing_orders", "customer_id"),
    ("landing_products", "product_id"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "hk_customer"),
    ("stg_orders", "order_id"),
    ("stg_orders", "hk_order"),
    ("stg_orders", "hk_link_order_customer"),
    ("stg_products", "product_id"),
    ("stg_order_lines", "hk_link_order_product"),
    ("hub_customer", "hk_customer"),
    ("hub_customer", "customer_id"),
    ("hub_order", "hk_order"),
    ("hub_order", "order_id"),
    ("hub_product", "hk_product"),
    ("hub_product", "product_id"),
    ("link_order_customer", "hk_link_order_customer"),
    ("link_order_customer", "hk_order"),
    ("link_order_customer", "hk_customer"),
    ("link_order_product", "hk_link_order_product"),
    ("link_order_product", "hk_order"),
    ("link_order_product", "hk_product"),
    ("sat_customer_details", "hk_customer"),
    ("sat_customer_details", "hd_customer_details"),
    ("sat_customer_details", "load_datetime"),
    ("sat_order_details", "hk_order"),
    ("sat_order_details", "hd_order_details"),
    ("sat_product_details", "hk_product"),
    ("sat_product_details", "hd_product_details"),
    ("pit_customer", "hk_customer"),
    ("pit_customer", "customer_id"),
    ("pit_customer", "as_of_timestamp"),
    ("bridge_order_lines", "hk_link_order_product"),
    ("bridge_order_lines", "ds"),
    ("dim_customers", "hk_customer"),
    ("dim_products", "hk_product"),
    ("dim_date", "ds"),
    ("fct_orders_daily", "ds"),
    ("time_spine", "date_day"),
]
UNIQUE = [
    ("landing_customers", "customer_id"),
    ("landing_orders", "order_id"),
    ("landing_products", "product_id"),
    ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"),
    ("stg_products", "product_id"),
    ("hub_customer", "hk_customer"),
    ("hub_customer", "customer_id"),
    ("hub_order", "hk_order"),
    ("hub_order", "order_id"),
    ("hub_product", "hk_product"),
    ("hub_product", "product_id"),
    ("link_order_customer", "hk_link_order_customer"),
    ("link_order_product", "hk_link_order_product"),
    ("pit_customer", "hk_customer"),
    ("bridge_order_lines", "hk_link_order_product"),
    ("dim_customers", "hk_customer"),
    ("dim_products", "hk_product"),
    ("dim_date", "ds"),
    ("time_spine", "date_day"),
]
ACCEPTED = [
    ("stg_customers", "country", CUSTOMER_COUNTRIES),
    ("stg_customers", "tier", CUSTOMER_TIERS),
    ("stg_orders", "currency", ORDER_CURRENCIES),
    ("stg_orders", "status", ORDER_STATUSES),
]
# (table, column, min, max, strictly)
RANGES = [
    ("stg_orders", "total", 0, 100000, False),
    ("stg_products", "unit_price", 0, None, True),
    ("stg_order_lines", "qty", 1, None, False),
    ("bridge_order_lines", "line_total", 0, None, False),
    ("fct_orders_daily", "gmv", 0, None, False),
    ("fct_orders_daily", "orders", 0, None, False),
]
# (child table, column, parent table, parent column)
RELATIONSHIPS = [
    ("link_order_customer", "hk_order", "hub_order", "hk_order"),
    ("link_order_customer", "hk_customer", "hub_customer", "hk_customer"),
    ("link_order_product", "hk_order", "hub_order", "hk_order"),
    ("link_order_product", "hk_product", "hub_product", "hk_product"),
]
FACT_GRAIN = ["ds", "country", "currency", "status"]


def _count_rows(df: DataFrame, col: str = "rows") -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("failures"))


def _count_all(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def sales_suite() -> tuple[list[q.RowCheck], list[q.SetCheck]]:
    """The row checks and set checks of the sales warehouse."""
    rows: list[q.RowCheck] = []
    sets: list[q.SetCheck] = []
    for t, c in NOT_NULL:
        rows.append(q.RowCheck(f"not_null_{t}_{c}", t, c, "not_null", F.col(c).isNull()))
    for t, c, lo, hi, strict in RANGES:
        rows.append(q.RowCheck(f"values_between_{t}_{c}", t, c, "values_between", q.outside_range(c, lo, hi, strict)))
    for t, c, vals in ACCEPTED:
        rows.append(
            q.RowCheck(
                f"accepted_values_{t}_{c}", t, c, "accepted_values",
                F.coalesce(F.col(c).isNotNull() & ~F.col(c).isin(vals), F.lit(False)),
            )
        )
    for t, c in UNIQUE:
        sets.append(
            q.SetCheck(f"unique_{t}_{c}", t, c, "unique", lambda tb, t=t, c=c: _count_rows(q.unique(tb[t], c)))
        )
    for child, c, parent, field in RELATIONSHIPS:
        sets.append(
            q.SetCheck(
                f"relationships_{child}_{c}", child, c, "relationships",
                lambda tb, child=child, c=c, parent=parent, field=field: _count_rows(
                    q.relationships(tb[child], c, tb[parent], field)
                ),
            )
        )
    sets.append(
        q.SetCheck(
            "unique_combination_fct_orders_daily", "fct_orders_daily", ",".join(FACT_GRAIN), "unique_combination",
            lambda tb: _count_rows(q.unique_combination(tb["fct_orders_daily"], FACT_GRAIN)),
        )
    )
    sets.append(
        q.SetCheck(
            "link_referential_integrity", "link_order_customer", "hk_customer,hk_order", "singular",
            lambda tb: _count_rows(link_integrity(tb), "bad_rows"),
        )
    )
    sets.append(
        q.SetCheck(
            "order_totals_positive", "stg_orders", "total", "singular",
            lambda tb: _count_all(q.order_totals_positive(tb["stg_orders"])),
        )
    )
    return rows, sets


def link_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan order-customer links per missing parent hub."""
    return q.link_integrity(
        tables["link_order_customer"],
        [
            ("orphan_customer", "hk_customer", tables["hub_customer"]),
            ("orphan_order", "hk_order", tables["hub_order"]),
        ],
    )


def run_sales_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """The report of the whole suite over ``tables`` (all warehouse tables and
    the landing extracts, keyed by name)."""
    rows, sets = sales_suite()
    return q.quality_report(tables, rows, sets)
