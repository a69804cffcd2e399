"""Dashboard, reporting and analysis queries over the warehouse tables.

Each function takes the tables it reads as DataFrames and returns a DataFrame.
Shares are computed against a global total joined back as a one-row
DataFrame (a cross join with exactly one row, which Spark broadcasts), so no
total is ever collected to the Python side.
"""

from __future__ import annotations

from decimal import Decimal

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.audit import timestamp_literal
from vaultline.functions.text import safe_ratio
from vaultline.operators.history import LOAD_TIME
from vaultline.operators.metrics import metrics


def _share_of_total(df: DataFrame, value: str, total_of: DataFrame, total_expr) -> DataFrame:
    total = total_of.agg(total_expr.alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn("share", safe_ratio(value, "_total")).drop("_total")


# --- dashboard charts ---------------------------------------------------------


def daily_gmv_trend(fact: DataFrame) -> DataFrame:
    """GMV per day and currency, in date order (NULL currency last)."""
    return (
        fact.filter(F.col("ds").isNotNull())
        .groupBy("ds", "currency")
        .agg(F.sum("gmv").cast("decimal(38,4)").alias("gmv"))
        .orderBy(F.col("ds").asc(), F.col("currency").asc_nulls_last())
    )


def gmv_by_country(fact: DataFrame) -> DataFrame:
    """GMV and orders per order country and currency over all time."""
    return metrics(fact, ["gmv", "orders"], by=["country", "currency"])


def order_status_mix(fact: DataFrame) -> DataFrame:
    """Orders per current status and each status's share of all orders."""
    per_status = fact.groupBy("status").agg(F.sum("orders").cast("bigint").alias("orders"))
    return _share_of_total(per_status, "orders", fact, F.sum("orders")).select("status", "orders", "share")


def top_categories_by_units(bridge: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most units sold; ties by name.

    Units per category are aggregated first (map-side partial sums), so the
    final ranking sees one row per category; the global top-k is a
    ``TakeOrderedAndProject`` over those rows.
    """
    per_cat = (
        bridge.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    ranked = per_cat.orderBy(F.col("units").desc_nulls_last(), F.col("category").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc_nulls_last(), F.col("category").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "category", "units")


def customer_tier_mix(dim_customers: DataFrame) -> DataFrame:
    """Distinct customers per current tier and each tier's share."""
    # One tier per hash key: every row of a hash shares its satellite row.
    per_key = dim_customers.groupBy("hk_customer").agg(F.max("tier").alias("tier"))
    per_tier = per_key.groupBy("tier").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    return _share_of_total(per_tier, "customers", per_key, F.count(F.lit(1))).select("tier", "customers", "share")


def category_monthly_trends(bridge: DataFrame) -> DataFrame:
    """GMV, units and lines per month, category and currency."""
    return bridge.groupBy(
        F.date_trunc("month", F.col("ds")).cast("date").alias("month"), "category", "currency"
    ).agg(
        F.sum("line_total").cast("decimal(38,4)").alias("gmv"),
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def order_customer(link_order_customer: DataFrame) -> DataFrame:
    """(hk_order, hk_customer): each order's customer, from its latest link row
    (greatest load time, then greatest customer hash).

    An aggregate of ``max(struct(load time, customer))`` per order, combined
    map-side.
    """
    best = F.max(F.struct(F.col(LOAD_TIME), F.col("hk_customer"))).alias("_b")
    return link_order_customer.groupBy("hk_order").agg(best).select("hk_order", F.col("_b.hk_customer").alias("hk_customer"))


def gmv_by_customer_tier(bridge: DataFrame, link_order_customer: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """GMV and distinct orders per current customer tier and currency.

    Lines are reduced to one row per (order, currency) before the join, so
    only orders, not lines, meet the customer lookup; each order then counts
    once per currency.
    """
    tiers = dim_customers.groupBy("hk_customer").agg(F.max("tier").alias("tier"))
    order_tier = order_customer(link_order_customer).join(tiers, "hk_customer", "left").select("hk_order", "tier")
    per_order = bridge.groupBy("hk_order", "currency").agg(F.sum("line_total").alias("gmv"))
    return (
        per_order.join(order_tier, "hk_order", "left")
        .groupBy("tier", "currency")
        .agg(
            F.sum("gmv").cast("decimal(38,4)").alias("gmv"),
            F.count("hk_order").alias("orders"),
        )
    )


def customer_order_summary(bridge: DataFrame, link_order_customer: DataFrame) -> DataFrame:
    """Per customer and currency: distinct orders, GMV, units, first and last
    order date.

    Busy accounts hold many thousands of orders, so lines are first reduced to
    one row per (order, currency) (partial aggregation keyed by order, which is
    evenly spread), and only then grouped by customer.
    """
    per_order = bridge.groupBy("hk_order", "currency").agg(
        F.sum("line_total").alias("gmv"),
        F.sum("qty").alias("units"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    return (
        per_order.join(order_customer(link_order_customer), "hk_order", "inner")
        .groupBy("hk_customer", "currency")
        .agg(
            F.count("hk_order").alias("orders"),
            F.sum("gmv").cast("decimal(38,4)").alias("gmv"),
            F.sum("units").cast("bigint").alias("units"),
            F.min("first_ds").alias("first_ds"),
            F.max("last_ds").alias("last_ds"),
        )
    )


def product_sales_summary(dim_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per product of the dimension: distinct orders, lines and units sold,
    products never sold included with zeros.

    One add-on product sits on about a tenth of all lines, so the bridge is
    first reduced to (product, order) pairs with partial counts — a hot product
    is spread over its many orders — and only then to one row per product.
    """
    per_pair = bridge.groupBy("hk_product", "hk_order").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_units")
    )
    per_product = per_pair.groupBy("hk_product").agg(
        F.count("hk_order").alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
    )
    return dim_products.select("hk_product", "product_id", "category", "active").join(
        per_product, "hk_product", "left"
    ).select(
        "hk_product",
        "product_id",
        "category",
        "active",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


# --- metrics queries ----------------------------------------------------------


def metrics_totals(fact: DataFrame) -> DataFrame:
    """Total GMV, orders and units over the whole fact (one row)."""
    return metrics(fact, ["gmv", "orders", "units"])


def metric_avg_order_value(fact: DataFrame) -> DataFrame:
    """Average order value per currency, a ratio of sums."""
    return metrics(fact, ["gmv", "orders", "avg_order_value"], by=["currency"])


def metrics_by_month_country(fact: DataFrame) -> DataFrame:
    """GMV, orders, units and average order value per month, country, currency."""
    return metrics(fact, ["gmv", "orders", "units", "avg_order_value"], by=["country", "currency"], grain="month").select(
        "month", "country", "currency", "gmv", "orders", "units", "avg_order_value"
    )


def metrics_by_week_delivered(fact: DataFrame) -> DataFrame:
    """Weekly GMV, orders and average order value of delivered orders."""
    where = (F.col("status") == "DELIVERED") & F.col("ds").isNotNull()
    return metrics(fact, ["gmv", "orders", "avg_order_value"], by=["currency"], grain="week", where=where).select(
        "week", "currency", "gmv", "orders", "avg_order_value"
    )


def gmv_last_days(fact: DataFrame, days: int = 30, as_of: dt.date | None = None) -> DataFrame:
    """GMV and orders per currency over ``(as_of - days, as_of]``; ``as_of``
    defaults to the latest fact date (a one-row aggregate joined back)."""
    if as_of is None:
        anchor = fact.agg(F.max("ds").alias("as_of"))
    else:
        anchor = fact.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    window = fact.crossJoin(F.broadcast(anchor)).filter(
        (F.col("ds") > F.date_sub("as_of", days)) & (F.col("ds") <= F.col("as_of"))
    )
    return window.groupBy("as_of", "currency").agg(
        F.sum("gmv").cast("decimal(38,4)").alias("gmv"), F.sum("orders").cast("bigint").alias("orders")
    )


def daily_gmv_filled(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """GMV and orders per (day, currency) for every spine day of the sales span
    and every currency, zero where nothing sold.

    The day x currency grid is days (a few thousand) times currencies (a
    handful): both sides are bounded by the calendar and the currency list, not
    by order volume.
    """
    facts = fact.filter(F.col("ds").isNotNull() & F.col("currency").isNotNull())
    bounds = facts.agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    days = spine.crossJoin(F.broadcast(bounds)).filter(
        (F.col("date_day") >= F.col("_lo")) & (F.col("date_day") <= F.col("_hi"))
    ).select("date_day")
    currencies = facts.select("currency").distinct()
    grid = days.crossJoin(F.broadcast(currencies))
    sums = facts.groupBy(F.col("ds").alias("date_day"), "currency").agg(
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders")
    )
    return grid.join(sums, ["date_day", "currency"], "left").select(
        "date_day",
        "currency",
        F.coalesce("gmv", F.lit(0)).cast("decimal(38,4)").alias("gmv"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def sales_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """GMV, orders and units per weekday and currency, relating the fact to
    the calendar; dates outside the calendar keep NULL weekday fields."""
    cal = calendar.select("ds", "day_of_week", "day_name")
    return (
        fact.join(F.broadcast(cal), "ds", "left")
        .groupBy("day_of_week", "day_name", "currency")
        .agg(
            F.sum("gmv").cast("decimal(38,4)").alias("gmv"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )


# --- rolling baseline and anomalies ---------------------------------------------


def rolling_baseline(
    df: DataFrame, keys: list[str], order_by: str, value: str, n: int = 7, out: str = "avg_7d"
) -> DataFrame:
    """Adds the mean of ``value`` over up to ``n`` rows immediately before each
    row (the row itself excluded) per ``keys`` in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(-n, -1)
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def rolling_gmv_baseline(fact: DataFrame) -> DataFrame:
    """Daily GMV per country with the average of up to seven preceding daily
    rows of that country.  Rows, not days: gaps are not filled."""
    daily = (
        fact.filter(F.col("ds").isNotNull() & F.col("country").isNotNull())
        .groupBy("ds", "country")
        .agg(F.sum("gmv").cast("decimal(38,4)").alias("gmv"))
    )
    return rolling_baseline(daily, ["country"], "ds", "gmv").select("ds", "country", "gmv", "avg_7d")


def sales_anomalies(baseline: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Flags rows whose value is strictly below ``low`` or strictly above
    ``high`` times the baseline; rows without a baseline are dropped.

    Takes the rows of :func:`rolling_gmv_baseline`.  The comparison uses exact
    decimals: the value times the number of preceding rows against their sum.
    """
    w = Window.partitionBy("country").orderBy("ds").rowsBetween(-7, -1)
    baseline = baseline.withColumn("_sum", F.sum("gmv").over(w)).withColumn("_rows", F.count("gmv").over(w))
    scaled = F.col("gmv").cast("decimal(30,4)") * F.col("_rows").cast("decimal(2,0)")
    total = F.col("_sum").cast("decimal(30,4)")
    status = (
        F.when(scaled < F.lit(Decimal(str(low))) * total, "ANOMALY_LOW")
        .when(scaled > F.lit(Decimal(str(high))) * total, "ANOMALY_HIGH")
        .otherwise("OK")
    )
    return baseline.filter(F.col("avg_7d").isNotNull()).select("ds", "country", "gmv", "avg_7d", status.alias("status"))


# --- reporting extracts ------------------------------------------------------------


def bi_extract_orders_daily(fact: DataFrame) -> DataFrame:
    """The fact without its run stamp."""
    return fact.select("ds", "country", "currency", "status", "orders", "gmv", "unique_products", "units")


def bi_extract_customers(dim_customers: DataFrame) -> DataFrame:
    """The customer dimension with the country named ``customer_country``."""
    return dim_customers.select(
        "hk_customer", "customer_id", "full_name", F.col("country").alias("customer_country"), "tier"
    )


# --- approximate counts ------------------------------------------------------------

# log2 of the HLL sketch size: 16384 buckets, about 0.8% relative standard
# error once a sketch leaves its exact small-cardinality modes.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values of ``col``, as a double.

    DataSketches HLL keeps exact lists of hashes while a group is small (so
    small counts, and zero, come out exact) and switches to HLL registers as it
    grows; sketches of partitions merge, so the estimate is one pass with
    map-side partial aggregation and no per-value shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_daily_distinct_counts(bridge: DataFrame) -> DataFrame:
    """Estimated distinct orders and products per fact grain, with exact GMV
    and units: one pass with mergeable sketches instead of the two exact
    distinct counts (which need an expanded, twice-shuffled plan)."""
    return bridge.groupBy("ds", "country", "currency", "status").agg(
        distinct_estimate("hk_order").alias("orders_est"),
        distinct_estimate("hk_product").alias("products_est"),
        F.sum("line_total").cast("decimal(38,4)").alias("gmv"),
        F.sum("qty").cast("bigint").alias("units"),
    )


def approx_active_customers_monthly(stg_orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers and exact row counts per month and
    order country."""
    return stg_orders.groupBy(
        F.date_trunc("month", F.col("ds")).cast("date").alias("month"), "country"
    ).agg(
        distinct_estimate("hk_customer").alias("customers_est"),
        F.count(F.lit(1)).cast("bigint").alias("order_rows"),
    )


# --- history-based analyses ------------------------------------------------------------


def order_status_transitions(sat_order: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive satellite rows
    of each order, and how many orders made each move."""
    order = [
        F.col(c).asc_nulls_first()
        for c in (LOAD_TIME, "hd_order_details", "placed_at", "ds", "country", "currency", "total", "status")
    ]
    w = Window.partitionBy("hk_order").orderBy(*order)
    moves = sat_order.select(
        "hk_order",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_i"),
    ).filter(F.col("_i") > 1)
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"), F.countDistinct("hk_order").alias("orders")
    )


def orders_without_lines(current_orders: DataFrame, link_order_product: DataFrame) -> DataFrame:
    """Orders of the hub with no order line, hence absent from the fact."""
    return current_orders.join(link_order_product.select("hk_order"), "hk_order", "left_anti").select(
        "hk_order", "order_id", "ds", "status", "total"
    )


def customers_as_of(snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer versions valid at ``as_of`` from a type-2 snapshot."""
    ts = timestamp_literal(as_of)
    return snapshot.filter(
        (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    ).select("customer_id", "email", "first_name", "last_name", "country", "tier", "signup_ts", "valid_from")


def _norm_key(col: str):
    return F.upper(F.trim(F.col(col)))


def orders_with_tier_at_purchase(raw_orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each order with its customer's tier valid when it was placed and the
    current tier, from the type-2 snapshot.

    The as-of lookup is an equi-join on the customer key followed by a
    validity-interval filter, then a top-1 per order: each customer has only a
    handful of versions, so the join fans out by versions, not by orders.
    """
    latest_order = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .select(
            _norm_key("order_id").alias("order_key"),
            _norm_key("customer_id").alias("customer_key"),
            "placed_at",
            "extract_date",
        )
        .groupBy("order_key")
        .agg(F.max(F.struct("extract_date", "customer_key", "placed_at")).alias("_o"))
        .select("order_key", "_o.customer_key", "_o.placed_at")
    )
    versions = snapshot.select(
        _norm_key("customer_id").alias("customer_key"),
        F.col("customer_id").alias("_raw_id"),
        F.lower(F.trim("tier")).alias("_tier"),
        "valid_from",
        "valid_to",
    )
    at_purchase = (
        latest_order.join(versions, "customer_key", "inner")
        .filter(
            (F.col("valid_from") <= F.col("placed_at"))
            & (F.col("valid_to").isNull() | (F.col("placed_at") < F.col("valid_to")))
        )
        .groupBy("order_key")
        .agg(F.max(F.struct("valid_from", "_raw_id", "_tier")).getField("_tier").alias("tier_at_purchase"))
    )
    now = (
        versions.filter(F.col("valid_to").isNull())
        .groupBy("customer_key")
        .agg(F.max(F.struct("valid_from", "_raw_id", "_tier")).getField("_tier").alias("tier_now"))
    )
    return (
        latest_order.join(at_purchase, "order_key", "left")
        .join(now, "customer_key", "left")
        .select("order_key", "customer_key", "placed_at", "tier_at_purchase", "tier_now")
    )


def hub_key_variants(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Business keys reached by several raw spellings differing only in case or
    surrounding spaces.

    ``sources`` lists (entity, table, key column); every table must carry
    ``extract_date``.  Spellings are first reduced per (entity, raw text) with
    row counts and first dates — partial aggregation, so a hot key travels as
    one row per map task — then grouped by normal form.
    """
    parts = [
        df.filter(F.col(col).isNotNull()).select(
            F.lit(entity).alias("entity"), F.col(col).alias("_raw"), "extract_date"
        )
        for entity, df, col in sources
    ]
    allk = parts[0]
    for p in parts[1:]:
        allk = allk.unionByName(p)
    per_text = allk.groupBy("entity", "_raw").agg(
        F.count(F.lit(1)).alias("_n"), F.min("extract_date").alias("_first")
    )
    return (
        per_text.groupBy("entity", F.upper(F.trim("_raw")).alias("key_norm"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
            F.sum("_n").cast("bigint").alias("occurrences"),
            F.min("_first").alias("first_seen"),
        )
        .filter(F.col("spellings") >= 2)
    )


def reconcile_fact_to_landing(fact: DataFrame, bridge: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """One row of control totals: fact, bridge and landed-line GMV and units,
    and whether they balance."""
    f = fact.agg(F.sum("gmv").cast("decimal(38,4)").alias("fact_gmv"), F.sum("units").cast("bigint").alias("fact_units"))
    b = bridge.agg(F.sum("line_total").cast("decimal(38,4)").alias("bridge_gmv"))
    amount = (F.col("qty").cast("decimal(18,2)") * F.col("unit_price").cast("decimal(18,2)"))
    ln = raw_lines.agg(
        F.sum(amount).cast("decimal(38,4)").alias("lines_gmv"), F.sum("qty").cast("bigint").alias("lines_units")
    )
    both = f.crossJoin(b).crossJoin(ln)
    balanced = (
        F.col("fact_gmv").eqNullSafe(F.col("bridge_gmv"))
        & F.col("bridge_gmv").eqNullSafe(F.col("lines_gmv"))
        & F.col("fact_units").eqNullSafe(F.col("lines_units"))
    )
    return both.select("fact_gmv", "bridge_gmv", "lines_gmv", "fact_units", "lines_units", balanced.alias("balanced"))


# --- months as they closed ------------------------------------------------------------


def sales_at_month_close(sat_order: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Orders, GMV and units per order month, currency and status: as known from
    the extracts up to the month's last day, and as known now.

    An order's version belongs to one month, that of its order date, so it is
    checked against that month's close alone and nothing is computed per month.
    """
    attributes = F.struct("hd_order_details", "placed_at", "ds", "country", "currency", "total", "status")
    loaded = F.to_date("load_datetime")
    following = F.lead("_loaded").over(Window.partitionBy("hk_order").orderBy("_loaded"))
    close = F.last_day("ds")
    versions = (
        sat_order.groupBy("hk_order", loaded.alias("_loaded"))
        .agg(F.max(attributes).alias("_state"))
        .withColumn("_next", following)
        .select("hk_order", "_loaded", "_next", "_state.ds", "_state.currency", "_state.status")
        .withColumn("_now", F.col("_next").isNull())
        .withColumn("_at_close", (F.col("_loaded") <= close) & (F.col("_now") | (F.col("_next") > close)))
        .filter(F.col("ds").isNotNull() & (F.col("_now") | F.col("_at_close")))
    )
    lines = stg_lines.groupBy("hk_order", F.to_date("load_datetime").alias("_landed")).agg(
        F.sum("line_total").alias("_gmv"), F.sum("qty").alias("_units")
    )
    in_time = F.col("_at_close") & (F.col("_landed") <= close)
    per_order = (
        versions.join(lines, "hk_order")
        .groupBy("hk_order", "_loaded", F.trunc("ds", "month").alias("month"), "currency", "status")
        .agg(
            *(
                total
                for name, counts in (("at_close", in_time), ("now", F.col("_now")))
                for total in (
                    F.max(counts.cast("int")).alias(f"orders_{name}"),
                    F.sum(F.when(counts, F.col("_gmv"))).alias(f"gmv_{name}"),
                    F.sum(F.when(counts, F.col("_units"))).alias(f"units_{name}"),
                )
            )
        )
        .filter("orders_at_close + orders_now > 0")
    )
    types = {"orders": "bigint", "gmv": "decimal(38,4)", "units": "bigint"}
    return per_order.groupBy("month", "currency", "status").agg(
        *(
            F.coalesce(F.sum(f"{measure}_{name}"), F.lit(0)).cast(kind).alias(f"{measure}_{name}")
            for name in ("at_close", "now")
            for measure, kind in types.items()
        )
    )
