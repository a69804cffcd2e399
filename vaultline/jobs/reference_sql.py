"""Reference SQL (DuckDB dialect) stating what each job returns.

These statements are the warehouse written directly from its definitions,
over the four landing tables registered as views under their own names.  They
are independent of the Spark plans: the satellites, for instance, are a
recursive walk that applies one batch after another, where the Spark job
computes the same rows in one set-based pass.  Tests run both and compare.

Each table is a named CTE; :func:`reference_sql` assembles the CTEs a query
needs in dependency order.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMP '2026-07-01 00:00:00'"

STG_CUSTOMERS = """
SELECT customer_id, lower(trim(email)) AS email, first_name, last_name, upper(trim(country)) AS country,
       signup_ts, lower(trim(tier)) AS tier,
       md5(coalesce(upper(trim(customer_id)), '^^')) AS hk_customer,
       md5(coalesce(country, '^^') || '||' || coalesce(email, '^^') || '||' || coalesce(first_name, '^^') || '||'
           || coalesce(last_name, '^^') || '||' || coalesce(tier, '^^')) AS hd_customer_details,
       CAST(extract_date AS TIMESTAMP) AS load_datetime, 'stg_customers' AS record_source
FROM landing_customers
"""

STG_ORDERS = """
SELECT order_id, customer_id, placed_at, CAST(placed_at AS DATE) AS ds, upper(trim(country)) AS country,
       upper(trim(currency)) AS currency, total, upper(trim(status)) AS status,
       md5(coalesce(upper(trim(order_id)), '^^')) AS hk_order,
       md5(coalesce(upper(trim(customer_id)), '^^')) AS hk_customer,
       md5(coalesce(upper(trim(order_id)), '^^') || '||' || coalesce(upper(trim(customer_id)), '^^')) AS hk_link_order_customer,
       md5(coalesce(country, '^^') || '||' || coalesce(currency, '^^') || '||' || coalesce(status, '^^') || '||'
           || coalesce(CAST(total AS VARCHAR), '^^')) AS hd_order_details,
       CAST(extract_date AS TIMESTAMP) AS load_datetime, 'stg_orders' AS record_source
FROM landing_orders
"""

STG_PRODUCTS = """
SELECT product_id, upper(trim(sku)) AS sku, name, lower(trim(category)) AS category, unit_price, active,
       md5(coalesce(upper(trim(product_id)), '^^')) AS hk_product,
       md5(coalesce(CAST(active AS VARCHAR), '^^') || '||' || coalesce(category, '^^') || '||' || coalesce(name, '^^')
           || '||' || coalesce(sku, '^^') || '||' || coalesce(CAST(unit_price AS VARCHAR), '^^')) AS hd_product_details,
       CAST(extract_date AS TIMESTAMP) AS load_datetime, 'stg_products' AS record_source
FROM landing_products
"""

STG_ORDER_LINES = """
SELECT order_id, product_id, qty, unit_price, CAST(qty * unit_price AS DECIMAL(37, 4)) AS line_total,
       md5(coalesce(upper(trim(order_id)), '^^') || '||' || coalesce(upper(trim(product_id)), '^^')) AS hk_link_order_product,
       md5(coalesce(upper(trim(order_id)), '^^')) AS hk_order,
       md5(coalesce(upper(trim(product_id)), '^^')) AS hk_product,
       CAST(extract_date AS TIMESTAMP) AS load_datetime, 'stg_order_lines' AS record_source
FROM landing_order_lines
"""


def _hub(stage: str, hk: str, keys: str) -> str:
    # Rows of the earliest batch holding each hash, one per distinct key tuple.
    return f"""
SELECT DISTINCT {hk}, {keys}, s.load_datetime, s.record_source
FROM {stage} s
WHERE s.load_datetime = (SELECT min(load_datetime) FROM {stage} x WHERE x.{hk} = s.{hk})
"""


def _satellite(stage: str, hk: str, hd: str, payload: str) -> str:
    # Applies batches one at a time per key: a row is stored when its hash
    # differs from the latest stored hash before its batch; after a batch the
    # latest hash is the greatest hash stored by it, or unchanged if none was.
    return f"""
WITH RECURSIVE b AS (
  SELECT {hk} AS hk, load_datetime AS t, row_number() OVER (PARTITION BY {hk} ORDER BY load_datetime) AS i
  FROM (SELECT DISTINCT {hk}, load_datetime FROM {stage})
), h AS (
  SELECT DISTINCT {hk} AS hk, load_datetime AS t, {hd} AS hd FROM {stage}
), walk(hk, i, t, prev_latest, latest) AS (
  SELECT b.hk, b.i, b.t, CAST(NULL AS VARCHAR),
         (SELECT max(h.hd) FROM h WHERE h.hk = b.hk AND h.t = b.t)
  FROM b WHERE b.i = 1
  UNION ALL
  SELECT b.hk, b.i, b.t, w.latest,
         coalesce((SELECT max(h.hd) FROM h WHERE h.hk = b.hk AND h.t = b.t AND h.hd <> w.latest), w.latest)
  FROM walk w JOIN b ON b.hk = w.hk AND b.i = w.i + 1
)
SELECT s.{hk}, s.{hd}, {payload}, s.load_datetime, s.record_source
FROM {stage} s JOIN walk w ON s.{hk} = w.hk AND s.load_datetime = w.t
WHERE w.prev_latest IS NULL OR s.{hd} <> w.prev_latest
"""


def _latest(sat: str, hk: str, hd: str, payload: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["load_datetime", hd, *payload])
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {hk} ORDER BY {order}) AS rn FROM {sat}
) WHERE rn = 1
"""


CUSTOMER_PAYLOAD = ["email", "first_name", "last_name", "country", "tier"]
ORDER_PAYLOAD = ["placed_at", "ds", "country", "currency", "total", "status"]
PRODUCT_PAYLOAD = ["sku", "name", "category", "unit_price", "active"]

HUB_CUSTOMER = _hub("stg_customers", "hk_customer", "customer_id")
HUB_ORDER = _hub("stg_orders", "hk_order", "order_id")
HUB_PRODUCT = _hub("stg_products", "hk_product", "product_id")
LINK_ORDER_CUSTOMER = _hub("stg_orders", "hk_link_order_customer", "hk_order, hk_customer")
LINK_ORDER_PRODUCT = _hub("stg_order_lines", "hk_link_order_product", "hk_order, hk_product")
SAT_CUSTOMER_DETAILS = _satellite("stg_customers", "hk_customer", "hd_customer_details", ", ".join(f"s.{c}" for c in CUSTOMER_PAYLOAD))
SAT_ORDER_DETAILS = _satellite("stg_orders", "hk_order", "hd_order_details", ", ".join(f"s.{c}" for c in ORDER_PAYLOAD))
SAT_PRODUCT_DETAILS = _satellite("stg_products", "hk_product", "hd_product_details", ", ".join(f"s.{c}" for c in PRODUCT_PAYLOAD))
LATEST_CUSTOMER = _latest("sat_customer_details", "hk_customer", "hd_customer_details", CUSTOMER_PAYLOAD)
LATEST_ORDER = _latest("sat_order_details", "hk_order", "hd_order_details", ORDER_PAYLOAD)
LATEST_PRODUCT = _latest("sat_product_details", "hk_product", "hd_product_details", PRODUCT_PAYLOAD)

SNAPSHOT_CUSTOMERS = """
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, extract_date
      ORDER BY email DESC NULLS LAST, country DESC NULLS LAST, tier DESC NULLS LAST,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, signup_ts DESC NULLS LAST) AS rn
    FROM landing_customers WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
), marked AS (
  SELECT *, lag(extract_date) OVER w AS prev_date,
         (lag(email) OVER w IS DISTINCT FROM email) OR (lag(country) OVER w IS DISTINCT FROM country)
           OR (lag(tier) OVER w IS DISTINCT FROM tier) AS changed
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
), versions AS (
  SELECT customer_id, email, first_name, last_name, country, tier, signup_ts,
         CAST(extract_date AS TIMESTAMP) AS valid_from
  FROM marked WHERE prev_date IS NULL OR changed
)
SELECT customer_id, email, first_name, last_name, country, tier, signup_ts,
       md5(customer_id || '||' || CAST(valid_from AS VARCHAR)) AS scd_id,
       valid_from AS updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM versions
"""

PIT_CUSTOMER = f"""
SELECT h.hk_customer, h.customer_id, l.email, l.first_name, l.last_name, l.country, l.tier,
       l.load_datetime AS sat_load_datetime, {RUN_TIME} AS as_of_timestamp
FROM hub_customer h LEFT JOIN latest_customer l ON l.hk_customer = h.hk_customer
"""

BRIDGE_ORDER_LINES = """
SELECT k.hk_link_order_product, k.hk_order, k.hk_product, o.placed_at, o.ds, o.country, o.currency, o.status,
       p.sku, p.name AS product_name, p.category, s.qty, s.unit_price AS line_unit_price, s.line_total
FROM link_order_product k
LEFT JOIN latest_order o ON o.hk_order = k.hk_order
LEFT JOIN latest_product p ON p.hk_product = k.hk_product
LEFT JOIN stg_order_lines s ON s.hk_link_order_product = k.hk_link_order_product
"""

DIM_CUSTOMERS = """
SELECT hk_customer, customer_id, email, first_name || ' ' || last_name AS full_name, country, tier,
       sat_load_datetime AS last_updated_at
FROM pit_customer
"""

DIM_PRODUCTS = """
SELECT h.hk_product, h.product_id, l.sku, l.name AS product_name, l.category, l.unit_price, l.active
FROM hub_product h LEFT JOIN latest_product l ON l.hk_product = h.hk_product
"""

FCT_ORDERS_DAILY = f"""
SELECT ds, country, currency, status, count(DISTINCT hk_order) AS orders,
       CAST(sum(line_total) AS DECIMAL(38, 4)) AS gmv, count(DISTINCT hk_product) AS unique_products,
       CAST(sum(qty) AS BIGINT) AS units, {RUN_TIME} AS computed_at
FROM bridge_order_lines GROUP BY ds, country, currency, status
"""

CURRENT_ORDER_STATE = """
SELECT h.hk_order, h.order_id, l.placed_at, l.ds, l.country, l.currency, l.total, l.status,
       l.load_datetime AS last_updated_at
FROM hub_order h LEFT JOIN latest_order l ON l.hk_order = h.hk_order
"""


def _calendar(lo: str, hi: str) -> str:
    return f"""
SELECT CAST(d AS DATE) AS ds, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, monthname(d) AS month_name
FROM range({lo}, {hi} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""


DIM_DATE = _calendar("DATE '2024-01-01'", "DATE '2027-12-31'")
TIME_SPINE = "SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2024-01-01', DATE '2029-01-01', INTERVAL 1 DAY) t(d)"

# Base tables: name -> (sql, tables it reads besides the landing views).
BASE: dict[str, tuple[str, list[str]]] = {
    "stg_customers": (STG_CUSTOMERS, []),
    "stg_orders": (STG_ORDERS, []),
    "stg_products": (STG_PRODUCTS, []),
    "stg_order_lines": (STG_ORDER_LINES, []),
    "hub_customer": (HUB_CUSTOMER, ["stg_customers"]),
    "hub_order": (HUB_ORDER, ["stg_orders"]),
    "hub_product": (HUB_PRODUCT, ["stg_products"]),
    "link_order_customer": (LINK_ORDER_CUSTOMER, ["stg_orders"]),
    "link_order_product": (LINK_ORDER_PRODUCT, ["stg_order_lines"]),
    "sat_customer_details": (SAT_CUSTOMER_DETAILS, ["stg_customers"]),
    "sat_order_details": (SAT_ORDER_DETAILS, ["stg_orders"]),
    "sat_product_details": (SAT_PRODUCT_DETAILS, ["stg_products"]),
    "latest_customer": (LATEST_CUSTOMER, ["sat_customer_details"]),
    "latest_order": (LATEST_ORDER, ["sat_order_details"]),
    "latest_product": (LATEST_PRODUCT, ["sat_product_details"]),
    "snapshot_customers": (SNAPSHOT_CUSTOMERS, []),
    "pit_customer": (PIT_CUSTOMER, ["hub_customer", "latest_customer"]),
    "bridge_order_lines": (BRIDGE_ORDER_LINES, ["link_order_product", "latest_order", "latest_product", "stg_order_lines"]),
    "dim_customers": (DIM_CUSTOMERS, ["pit_customer"]),
    "dim_products": (DIM_PRODUCTS, ["hub_product", "latest_product"]),
    "fct_orders_daily": (FCT_ORDERS_DAILY, ["bridge_order_lines"]),
    "current_order_state": (CURRENT_ORDER_STATE, ["hub_order", "latest_order"]),
    "dim_date": (DIM_DATE, []),
    "time_spine": (TIME_SPINE, []),
}

_COLUMNS = {
    "sat_customer_details": "hk_customer, hd_customer_details, email, first_name, last_name, country, tier, load_datetime, record_source",
    "sat_order_details": "hk_order, hd_order_details, placed_at, ds, country, currency, total, status, load_datetime, record_source",
    "sat_product_details": "hk_product, hd_product_details, sku, name, category, unit_price, active, load_datetime, record_source",
}

# Queries: name -> (final SELECT, tables it reads).
QUERIES: dict[str, tuple[str, list[str]]] = {
    **{
        f"stage_{n}": (f"SELECT * FROM stg_{n}", [f"stg_{n}"])
        for n in ("customers", "orders", "products", "order_lines")
    },
    **{
        f"load_{n}": (f"SELECT * FROM {n}", [n])
        for n in (
            "hub_customer", "hub_order", "hub_product", "link_order_customer", "link_order_product",
            "sat_customer_details", "sat_order_details", "sat_product_details",
        )
    },
    "snapshot_customers_scd2": ("SELECT * FROM snapshot_customers", ["snapshot_customers"]),
    "build_pit_customer": ("SELECT * FROM pit_customer", ["pit_customer"]),
    "build_bridge_order_lines": ("SELECT * FROM bridge_order_lines", ["bridge_order_lines"]),
    "build_dim_customers": ("SELECT * FROM dim_customers", ["dim_customers"]),
    "build_dim_products": ("SELECT * FROM dim_products", ["dim_products"]),
    "build_fct_orders_daily": ("SELECT * FROM fct_orders_daily", ["fct_orders_daily"]),
    "current_order_state": ("SELECT * FROM current_order_state", ["current_order_state"]),
    "build_dim_date_order_span": (
        _calendar(
            "(SELECT CAST(min(placed_at) AS DATE) FROM landing_orders)",
            "(SELECT CAST(max(placed_at) AS DATE) FROM landing_orders)",
        ),
        [],
    ),
    "daily_gmv_trend": (
        "SELECT ds, currency, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv FROM fct_orders_daily WHERE ds IS NOT NULL "
        "GROUP BY ds, currency ORDER BY ds, currency NULLS LAST",
        ["fct_orders_daily"],
    ),
    "gmv_by_country": (
        "SELECT country, currency, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv, CAST(sum(orders) AS BIGINT) AS orders "
        "FROM fct_orders_daily GROUP BY country, currency",
        ["fct_orders_daily"],
    ),
    "order_status_mix": (
        "SELECT status, CAST(sum(orders) AS BIGINT) AS orders, "
        "sum(orders) / (SELECT sum(orders) FROM fct_orders_daily) AS share FROM fct_orders_daily GROUP BY status",
        ["fct_orders_daily"],
    ),
    "top_categories_by_units": (
        "SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, category) AS INTEGER) AS rank, category, units "
        "FROM (SELECT category, CAST(sum(qty) AS BIGINT) AS units FROM bridge_order_lines WHERE category IS NOT NULL "
        "GROUP BY category) QUALIFY rank <= 10",
        ["bridge_order_lines"],
    ),
    "customer_tier_mix": (
        "WITH k AS (SELECT hk_customer, max(tier) AS tier FROM dim_customers GROUP BY hk_customer) "
        "SELECT tier, count(*) AS customers, count(*) / (SELECT count(*) FROM k) AS share FROM k GROUP BY tier",
        ["dim_customers"],
    ),
    "category_monthly_trends": (
        "SELECT CAST(date_trunc('month', ds) AS DATE) AS month, category, currency, "
        "CAST(sum(line_total) AS DECIMAL(38, 4)) AS gmv, CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines "
        "FROM bridge_order_lines GROUP BY ALL",
        ["bridge_order_lines"],
    ),
    "gmv_by_customer_tier": (
        "WITH oc AS (SELECT hk_order, arg_max(hk_customer, (load_datetime, hk_customer)) AS hk_customer "
        "FROM link_order_customer GROUP BY hk_order), "
        "t AS (SELECT hk_customer, max(tier) AS tier FROM dim_customers GROUP BY hk_customer) "
        "SELECT t.tier, b.currency, CAST(sum(b.line_total) AS DECIMAL(38, 4)) AS gmv, count(DISTINCT b.hk_order) AS orders "
        "FROM bridge_order_lines b LEFT JOIN oc ON oc.hk_order = b.hk_order LEFT JOIN t ON t.hk_customer = oc.hk_customer "
        "GROUP BY t.tier, b.currency",
        ["bridge_order_lines", "link_order_customer", "dim_customers"],
    ),
    "customer_order_summary": (
        "WITH oc AS (SELECT hk_order, arg_max(hk_customer, (load_datetime, hk_customer)) AS hk_customer "
        "FROM link_order_customer GROUP BY hk_order) "
        "SELECT oc.hk_customer, b.currency, count(DISTINCT b.hk_order) AS orders, "
        "CAST(sum(b.line_total) AS DECIMAL(38, 4)) AS gmv, CAST(sum(b.qty) AS BIGINT) AS units, "
        "min(b.ds) AS first_ds, max(b.ds) AS last_ds "
        "FROM bridge_order_lines b JOIN oc ON oc.hk_order = b.hk_order GROUP BY oc.hk_customer, b.currency",
        ["bridge_order_lines", "link_order_customer"],
    ),
    "product_sales_summary": (
        "SELECT d.hk_product, d.product_id, d.category, d.active, count(DISTINCT b.hk_order) AS orders, "
        "count(b.hk_product) AS lines, CAST(coalesce(sum(b.qty), 0) AS BIGINT) AS units "
        "FROM dim_products d LEFT JOIN bridge_order_lines b ON b.hk_product = d.hk_product "
        "GROUP BY d.hk_product, d.product_id, d.category, d.active",
        ["dim_products", "bridge_order_lines"],
    ),
    "gmv_last_30_days": (
        "WITH a AS (SELECT max(ds) AS as_of FROM fct_orders_daily) "
        "SELECT a.as_of, f.currency, CAST(sum(f.gmv) AS DECIMAL(38, 4)) AS gmv, CAST(sum(f.orders) AS BIGINT) AS orders "
        "FROM fct_orders_daily f, a WHERE f.ds > a.as_of - INTERVAL 30 DAY AND f.ds <= a.as_of "
        "GROUP BY a.as_of, f.currency",
        ["fct_orders_daily"],
    ),
    "daily_gmv_filled": (
        "WITH f AS (SELECT * FROM fct_orders_daily WHERE ds IS NOT NULL AND currency IS NOT NULL), "
        "days AS (SELECT date_day FROM time_spine WHERE date_day BETWEEN (SELECT min(ds) FROM f) AND (SELECT max(ds) FROM f)), "
        "cur AS (SELECT DISTINCT currency FROM f) "
        "SELECT d.date_day, c.currency, CAST(coalesce(sum(f.gmv), 0) AS DECIMAL(38, 4)) AS gmv, "
        "CAST(coalesce(sum(f.orders), 0) AS BIGINT) AS orders "
        "FROM days d CROSS JOIN cur c LEFT JOIN f ON f.ds = d.date_day AND f.currency = c.currency "
        "GROUP BY d.date_day, c.currency",
        ["fct_orders_daily", "time_spine"],
    ),
    "sales_by_weekday": (
        "SELECT d.day_of_week, d.day_name, f.currency, CAST(sum(f.gmv) AS DECIMAL(38, 4)) AS gmv, "
        "CAST(sum(f.orders) AS BIGINT) AS orders, CAST(sum(f.units) AS BIGINT) AS units "
        "FROM fct_orders_daily f LEFT JOIN dim_date d ON d.ds = f.ds GROUP BY d.day_of_week, d.day_name, f.currency",
        ["fct_orders_daily", "dim_date"],
    ),
    "metrics_totals": (
        "SELECT CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv, CAST(sum(orders) AS BIGINT) AS orders, "
        "CAST(sum(units) AS BIGINT) AS units FROM fct_orders_daily",
        ["fct_orders_daily"],
    ),
    "metric_avg_order_value": (
        "SELECT currency, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv, CAST(sum(orders) AS BIGINT) AS orders, "
        "CAST(sum(gmv) AS DOUBLE) / nullif(sum(orders), 0) AS avg_order_value FROM fct_orders_daily GROUP BY currency",
        ["fct_orders_daily"],
    ),
    "metrics_by_month_country": (
        "SELECT CAST(date_trunc('month', ds) AS DATE) AS month, country, currency, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv, "
        "CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units, "
        "CAST(sum(gmv) AS DOUBLE) / nullif(sum(orders), 0) AS avg_order_value FROM fct_orders_daily GROUP BY ALL",
        ["fct_orders_daily"],
    ),
    "metrics_by_week_delivered": (
        "SELECT CAST(date_trunc('week', ds) AS DATE) AS week, currency, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv, "
        "CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(gmv) AS DOUBLE) / nullif(sum(orders), 0) AS avg_order_value "
        "FROM fct_orders_daily WHERE status = 'DELIVERED' AND ds IS NOT NULL GROUP BY ALL",
        ["fct_orders_daily"],
    ),
    "rolling_gmv_baseline": (
        "WITH d AS (SELECT ds, country, CAST(sum(gmv) AS DECIMAL(38, 4)) AS gmv FROM fct_orders_daily "
        "WHERE ds IS NOT NULL AND country IS NOT NULL GROUP BY ds, country) "
        "SELECT ds, country, gmv, avg(CAST(gmv AS DOUBLE)) OVER (PARTITION BY country ORDER BY ds "
        "ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_7d FROM d",
        ["fct_orders_daily"],
    ),
    "bi_extract_orders_daily": (
        "SELECT ds, country, currency, status, orders, gmv, unique_products, units FROM fct_orders_daily",
        ["fct_orders_daily"],
    ),
    "bi_extract_customers": (
        "SELECT hk_customer, customer_id, full_name, country AS customer_country, tier FROM dim_customers",
        ["dim_customers"],
    ),
    "order_status_transitions": (
        "WITH m AS (SELECT hk_order, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS i "
        "FROM sat_order_details WINDOW w AS (PARTITION BY hk_order ORDER BY load_datetime NULLS FIRST, "
        "hd_order_details NULLS FIRST, placed_at NULLS FIRST, ds NULLS FIRST, country NULLS FIRST, "
        "currency NULLS FIRST, total NULLS FIRST, status NULLS FIRST)) "
        "SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT hk_order) AS orders FROM m WHERE i > 1 "
        "GROUP BY from_status, to_status",
        ["sat_order_details"],
    ),
    "orders_without_lines": (
        "SELECT hk_order, order_id, ds, status, total FROM current_order_state c "
        "WHERE NOT EXISTS (SELECT 1 FROM link_order_product l WHERE l.hk_order = c.hk_order)",
        ["current_order_state", "link_order_product"],
    ),
    "customers_as_of": (
        "SELECT customer_id, email, first_name, last_name, country, tier, signup_ts, valid_from FROM snapshot_customers "
        "WHERE valid_from <= TIMESTAMP '2026-01-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2026-01-01 00:00:00' < valid_to)",
        ["snapshot_customers"],
    ),
    "orders_with_tier_at_purchase": (
        "WITH o AS (SELECT upper(trim(order_id)) AS order_key, upper(trim(customer_id)) AS customer_key, placed_at "
        "FROM landing_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY upper(trim(order_id)) "
        "ORDER BY extract_date DESC NULLS LAST, upper(trim(customer_id)) DESC NULLS LAST, placed_at DESC NULLS LAST) = 1), "
        "v AS (SELECT upper(trim(customer_id)) AS customer_key, customer_id AS raw_id, lower(trim(tier)) AS tier, "
        "valid_from, valid_to FROM snapshot_customers) "
        "SELECT o.order_key, o.customer_key, o.placed_at, "
        "(SELECT v.tier FROM v WHERE v.customer_key = o.customer_key AND v.valid_from <= o.placed_at "
        " AND (v.valid_to IS NULL OR o.placed_at < v.valid_to) ORDER BY v.valid_from DESC, v.raw_id DESC LIMIT 1) "
        "AS tier_at_purchase, "
        "(SELECT v.tier FROM v WHERE v.customer_key = o.customer_key AND v.valid_to IS NULL "
        " ORDER BY v.valid_from DESC, v.raw_id DESC LIMIT 1) AS tier_now FROM o",
        ["snapshot_customers"],
    ),
    "reconcile_fact_to_landing": (
        "WITH f AS (SELECT CAST(sum(gmv) AS DECIMAL(38, 4)) AS fact_gmv, CAST(sum(units) AS BIGINT) AS fact_units FROM fct_orders_daily), "
        "b AS (SELECT CAST(sum(line_total) AS DECIMAL(38, 4)) AS bridge_gmv FROM bridge_order_lines), "
        "l AS (SELECT CAST(sum(qty * unit_price) AS DECIMAL(38, 4)) AS lines_gmv, CAST(sum(qty) AS BIGINT) AS lines_units FROM landing_order_lines) "
        "SELECT fact_gmv, bridge_gmv, lines_gmv, fact_units, lines_units, "
        "(fact_gmv IS NOT DISTINCT FROM bridge_gmv AND bridge_gmv IS NOT DISTINCT FROM lines_gmv "
        "AND fact_units IS NOT DISTINCT FROM lines_units) AS balanced FROM f, b, l",
        ["fct_orders_daily", "bridge_order_lines"],
    ),
    "hub_key_variants": (
        "WITH k AS (SELECT 'customer' AS entity, customer_id AS raw, extract_date FROM landing_customers "
        "UNION ALL SELECT 'customer', customer_id, extract_date FROM landing_orders "
        "UNION ALL SELECT 'order', order_id, extract_date FROM landing_orders "
        "UNION ALL SELECT 'order', order_id, extract_date FROM landing_order_lines "
        "UNION ALL SELECT 'product', product_id, extract_date FROM landing_products "
        "UNION ALL SELECT 'product', product_id, extract_date FROM landing_order_lines) "
        "SELECT entity, upper(trim(raw)) AS key_norm, count(DISTINCT raw) AS spellings, count(*) AS occurrences, "
        "min(extract_date) AS first_seen FROM k WHERE raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2",
        [],
    ),
}
QUERIES["sales_anomalies"] = (
    "WITH r AS (" + QUERIES["rolling_gmv_baseline"][0] + "), s AS (SELECT *, sum(gmv) OVER w AS total, "
    "count(gmv) OVER w AS n FROM r WINDOW w AS (PARTITION BY country ORDER BY ds ROWS BETWEEN 7 PRECEDING AND "
    "1 PRECEDING)) SELECT ds, country, gmv, avg_7d, CASE WHEN 2 * n * gmv < total THEN 'ANOMALY_LOW' "
    "WHEN n * gmv > 2 * total THEN 'ANOMALY_HIGH' ELSE 'OK' END AS status FROM s WHERE avg_7d IS NOT NULL",
    ["fct_orders_daily"],
)

QUERIES["customer_cohort_retention"] = (
    "WITH oc AS (SELECT hk_order, arg_max(hk_customer, (load_datetime, hk_customer)) AS hk_customer "
    "FROM link_order_customer GROUP BY hk_order), "
    "o AS (SELECT DISTINCT hk_order, hk_customer, CAST(date_trunc('month', ds) AS DATE) AS order_month "
    "FROM current_order_state JOIN oc USING (hk_order) "
    "WHERE ds IS NOT NULL AND hk_order <> md5('^^') AND hk_customer <> md5('^^')), "
    "c AS (SELECT hk_customer, min(order_month) AS cohort_month FROM o GROUP BY hk_customer), "
    "s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month) "
    "SELECT cohort_month, order_month, cohort_customers, count(DISTINCT hk_customer) AS active_customers, "
    "count(*) AS orders, count(DISTINCT hk_customer) / cohort_customers AS retention "
    "FROM o JOIN c USING (hk_customer) JOIN s USING (cohort_month) GROUP BY cohort_month, order_month, cohort_customers",
    ["current_order_state", "link_order_customer"],
)
QUERIES["products_bought_together"] = (
    "WITH b AS (SELECT DISTINCT hk_order, hk_product FROM link_order_product "
    "WHERE hk_order <> md5('^^') AND hk_product <> md5('^^')), "
    "n AS (SELECT hk_product, count(*) AS orders FROM b GROUP BY hk_product), "
    "p AS (SELECT x.hk_product, y.hk_product AS partner_hk_product, count(*) AS orders_together "
    "FROM b x JOIN b y ON x.hk_order = y.hk_order AND x.hk_product <> y.hk_product GROUP BY ALL) "
    "SELECT p.hk_product, CAST(row_number() OVER (PARTITION BY p.hk_product ORDER BY orders_together DESC, "
    "partner_hk_product) AS INTEGER) AS rank, partner_hk_product, orders_together, n.orders AS product_orders, "
    "orders_together * (SELECT count(DISTINCT hk_order) FROM b) / (n.orders * m.orders) AS lift "
    "FROM p JOIN n ON n.hk_product = p.hk_product JOIN n m ON m.hk_product = partner_hk_product QUALIFY rank <= 10",
    ["link_order_product"],
)


def _all_source_hub(entity: str, sources: list[str]) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {entity}_id AS k, extract_date, 'stg_{s}' AS source FROM landing_{s}" for s in sources
    )
    return f"""
    SELECT '{entity}' AS entity, hash_key,
           CASE WHEN bool_or(k IS NULL) FILTER (extract_date = first) THEN NULL
                ELSE min(k) FILTER (extract_date = first) END AS business_key,
           CAST(first AS TIMESTAMP) AS load_datetime, max(source) FILTER (extract_date = first) AS record_source,
           CAST(min(extract_date) FILTER (source = 'stg_{sources[0]}') AS TIMESTAMP) AS described_at
    FROM (SELECT *, min(extract_date) OVER (PARTITION BY hash_key) AS first
          FROM (SELECT *, md5(coalesce(upper(trim(k)), '^^')) AS hash_key FROM ({rows})))
    GROUP BY hash_key, first"""


QUERIES["load_hubs_from_all_sources"] = (
    " UNION ALL ".join(
        [
            _all_source_hub("customer", ["customers", "orders"]),
            _all_source_hub("order", ["orders", "order_lines", "order_items"]),
            _all_source_hub("product", ["products", "order_lines", "order_items"]),
        ]
    ),
    [],
)


def _needed(names: list[str]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in BASE[n][1]:
            visit(dep)
        order.append(n)

    for n in names:
        visit(n)
    return order


def _cte_body(name: str) -> str:
    sql = BASE[name][0].strip()
    if name in _COLUMNS:
        # Recursive bodies are wrapped so that each CTE is one plain SELECT.
        return f"SELECT {_COLUMNS[name]} FROM ({sql})"
    return sql


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    final, deps = QUERIES[name]
    ctes = [f"{n} AS ({_cte_body(n)})" for n in _needed(deps)]
    if not ctes:
        return final
    if final.lstrip().upper().startswith("WITH "):
        # Merge the query's own CTEs after the shared ones.
        return "WITH " + ",\n".join(ctes) + ",\n" + final.lstrip()[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + final


def reference_queries() -> dict[str, str]:
    """Every query that has a reference statement, by name."""
    return {name: reference_sql(name) for name in QUERIES}
