"""The sales warehouse assembled from the generic operators.

:class:`Warehouse` wires the landing extracts through staging, the raw vault,
the snapshot and the marts.  Every table is a lazy DataFrame; nothing runs
until a result is written or collected, so a query that needs only the fact
plans only the stages the fact depends on.

The raw vault here is the set-based form (``*_history``): the state after
applying every extract in date order, computed in one pass.  The stored,
batch-by-batch form lives in :mod:`vaultline.plans.refresh`; both give the same
tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vaultline.functions.hashing import key_text
from vaultline.operators import marts, staging
from vaultline.operators.history import hub_history, link_history, satellite_history
from vaultline.operators.snapshot import snapshot_history
from vaultline.session import new_work_dir
from vaultline.sources import landing

# Snapshot of raw customers: the columns whose change opens a version, and the
# order that picks one row per customer and extract.
SNAPSHOT_CHECK_COLUMNS = ("email", "country", "tier")
SNAPSHOT_ORDER_COLUMNS = ("email", "country", "tier", "first_name", "last_name", "signup_ts")
SNAPSHOT_COLUMNS = (
    "customer_id", "email", "first_name", "last_name", "country", "tier", "signup_ts",
    "scd_id", "updated_at", "valid_from", "valid_to",
)

HUB_CUSTOMER = ("hk_customer", ["customer_id"])
HUB_ORDER = ("hk_order", ["order_id"])
HUB_PRODUCT = ("hk_product", ["product_id"])
LINK_ORDER_CUSTOMER = ("hk_link_order_customer", ["hk_order", "hk_customer"])
LINK_ORDER_PRODUCT = ("hk_link_order_product", ["hk_order", "hk_product"])
SAT_CUSTOMER = ("hk_customer", "hd_customer_details", list(marts.CUSTOMER_PAYLOAD))
SAT_ORDER = ("hk_order", "hd_order_details", list(marts.ORDER_PAYLOAD))
SAT_PRODUCT = ("hk_product", "hd_product_details", list(marts.PRODUCT_PAYLOAD))

STAGES = {
    landing.CUSTOMERS: staging.stage_customers,
    landing.ORDERS: staging.stage_orders,
    landing.PRODUCTS: staging.stage_products,
    landing.ORDER_LINES: staging.stage_order_lines,
}


def snapshot_customers(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history of raw (uncleaned) customers, keyed by the raw id."""
    src = raw_customers.withColumn("_t", raw_customers["extract_date"].cast("timestamp_ntz"))
    snap = snapshot_history(src, "customer_id", SNAPSHOT_CHECK_COLUMNS, SNAPSHOT_ORDER_COLUMNS, "_t")
    return snap.select(*SNAPSHOT_COLUMNS)


# Tables most other tables are built from, upstream first.
SHARED_INTERMEDIATES = (
    "hub_customer", "hub_order", "hub_product", "link_order_customer", "link_order_product",
    "sat_customer_details", "sat_order_details", "sat_product_details", "bridge_order_lines", "fct_orders_daily",
)


@dataclass
class Warehouse:
    """Every table of the sales warehouse, computed lazily from landing data."""

    raw: dict[str, DataFrame]
    run_ts: dt.datetime = marts.DEFAULT_RUN_TIME
    spark: SparkSession | None = field(default=None)

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str, run_ts: dt.datetime = marts.DEFAULT_RUN_TIME) -> Warehouse:
        return cls(landing.read_all_landing(spark, landing_dir), run_ts, spark)

    def _spark(self) -> SparkSession:
        return self.spark or self.raw[landing.ORDERS].sparkSession

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw[landing.CUSTOMERS])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw[landing.ORDERS])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw[landing.PRODUCTS])

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.stage_order_lines(self.raw[landing.ORDER_LINES])

    # raw vault ---------------------------------------------------------------
    # Tables whose names start with an underscore hold key texts in place of hash
    # keys.  Landing rows are dealt out by those texts before anything is derived
    # from them, which keeps shuffles small; digests are made last.
    def _keyed(self, table: str, *key: str) -> DataFrame:
        """The staged rows of a landing table, partitioned by the text of ``key``."""
        return STAGES[table](self.raw[table].repartition(key_text(key)), key=key_text)

    def with_key_texts(self, name: str) -> DataFrame:
        """A table of the raw vault, the bridge or the order state with key texts in
        its ``hk_`` columns, for work that shuffles its rows further."""
        return getattr(self, f"_{name}")

    @cached_property
    def _hub_customer(self) -> DataFrame:
        return hub_history(self._keyed(landing.CUSTOMERS, "customer_id"), *HUB_CUSTOMER)

    @cached_property
    def hub_customer(self) -> DataFrame:
        return staging.with_hash_keys(self._hub_customer)

    @cached_property
    def _hub_order(self) -> DataFrame:
        return hub_history(self._keyed(landing.ORDERS, "order_id"), *HUB_ORDER)

    @cached_property
    def hub_order(self) -> DataFrame:
        return staging.with_hash_keys(self._hub_order)

    @cached_property
    def _hub_product(self) -> DataFrame:
        return hub_history(self._keyed(landing.PRODUCTS, "product_id"), *HUB_PRODUCT)

    @cached_property
    def hub_product(self) -> DataFrame:
        return staging.with_hash_keys(self._hub_product)

    @cached_property
    def _link_order_customer(self) -> DataFrame:
        return link_history(self._keyed(landing.ORDERS, "order_id", "customer_id"), *LINK_ORDER_CUSTOMER)

    @cached_property
    def link_order_customer(self) -> DataFrame:
        return staging.with_hash_keys(self._link_order_customer)

    @cached_property
    def _link_order_product(self) -> DataFrame:
        return link_history(self._keyed(landing.ORDER_LINES, "order_id", "product_id"), *LINK_ORDER_PRODUCT)

    @cached_property
    def link_order_product(self) -> DataFrame:
        return staging.with_hash_keys(self._link_order_product)

    @cached_property
    def _sat_customer_details(self) -> DataFrame:
        return satellite_history(self._keyed(landing.CUSTOMERS, "customer_id"), *SAT_CUSTOMER)

    @cached_property
    def sat_customer_details(self) -> DataFrame:
        return staging.with_hash_keys(self._sat_customer_details)

    @cached_property
    def _sat_order_details(self) -> DataFrame:
        return satellite_history(self._keyed(landing.ORDERS, "order_id"), *SAT_ORDER)

    @cached_property
    def sat_order_details(self) -> DataFrame:
        return staging.with_hash_keys(self._sat_order_details)

    @cached_property
    def _sat_product_details(self) -> DataFrame:
        return satellite_history(self._keyed(landing.PRODUCTS, "product_id"), *SAT_PRODUCT)

    @cached_property
    def sat_product_details(self) -> DataFrame:
        return staging.with_hash_keys(self._sat_product_details)

    @cached_property
    def snapshot_customers(self) -> DataFrame:
        return snapshot_customers(self.raw[landing.CUSTOMERS])

    # business vault and marts --------------------------------------------------
    @cached_property
    def pit_customer(self) -> DataFrame:
        return marts.pit_customer(self.hub_customer, self.sat_customer_details, self.run_ts)

    @cached_property
    def _bridge_order_lines(self) -> DataFrame:
        lines = self._keyed(landing.ORDER_LINES, "order_id", "product_id")
        return marts.bridge_order_lines(
            self._link_order_product, self._sat_order_details, self._sat_product_details, lines
        )

    @cached_property
    def bridge_order_lines(self) -> DataFrame:
        return staging.with_hash_keys(self._bridge_order_lines)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.pit_customer)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.hub_product, self.sat_product_details)

    @cached_property
    def _current_order_state(self) -> DataFrame:
        return marts.current_order_state(self._hub_order, self._sat_order_details)

    @cached_property
    def current_order_state(self) -> DataFrame:
        return staging.with_hash_keys(self._current_order_state)

    @cached_property
    def fct_orders_daily(self) -> DataFrame:
        # Every link here comes from a line, so the lines alone give the bridge's
        # rows, without the joins to links and products that the fact has no use for.
        lines = self._keyed(landing.ORDER_LINES, "order_id").join(
            marts.latest_orders(self._sat_order_details), "hk_order", "left"
        )
        return marts.fct_orders_daily(lines, self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self._spark())

    @cached_property
    def time_spine(self) -> DataFrame:
        return marts.time_spine(self._spark())

    def table(self, name: str) -> DataFrame:
        """A warehouse table by its stored name."""
        return getattr(self, name)

    def checkpoint(self, names: tuple[str, ...] = SHARED_INTERMEDIATES) -> Warehouse:
        """Compute the named tables once and cut their lineage, for jobs that
        read them many times.  Tables are stored in the order given (list upstream
        tables first), in a new folder under the session's shared checkpoint folder.

        They are compressed files that hold key texts where there are any, and hash
        keys are made as they are read.  Staged tables are best left out: landing
        rows are smaller, and staging them again shuffles nothing."""
        root = new_work_dir(self._spark(), "warehouse")
        for name in names:
            keyed = hasattr(type(self), f"_{name}")
            df = self.with_key_texts(name) if keyed else self.table(name)
            df.write.parquet(f"{root}/{name}")
            stored = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")
            if keyed:
                setattr(self, f"_{name}", stored)
                stored = staging.with_hash_keys(stored)
            setattr(self, name, stored)
        return self


RAW_VAULT_TABLES = (
    "hub_customer", "hub_order", "hub_product", "link_order_customer", "link_order_product",
    "sat_customer_details", "sat_order_details", "sat_product_details",
)
REBUILT_TABLES = (
    "pit_customer", "bridge_order_lines", "dim_customers", "dim_products", "dim_date", "time_spine",
    "fct_orders_daily",
)
ALL_TABLES = (*RAW_VAULT_TABLES, "snapshot_customers", *REBUILT_TABLES)
