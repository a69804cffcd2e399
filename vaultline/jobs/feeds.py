"""Jobs that watch the landing feeds and set unfit rows apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import feeds
from vaultline.plans import suite
from vaultline.plans.storage import WarehouseStore
from vaultline.session import new_work_dir
from vaultline.sources import landing


def loading_checks() -> dict[str, tuple[str, list]]:
    """Per landing table its business key and the checks that a row must pass."""
    return {
        landing.CUSTOMERS: (
            "customer_id",
            [
                feeds.missing("customer_id"),
                feeds.not_accepted("country", "upper", suite.CUSTOMER_COUNTRIES),
                feeds.not_accepted("tier", "lower", suite.CUSTOMER_TIERS),
            ],
        ),
        landing.PRODUCTS: (
            "product_id",
            [feeds.missing("product_id"), feeds.out_of_range("unit_price", low=0, strictly=True)],
        ),
        landing.ORDERS: (
            "order_id",
            [
                feeds.missing("order_id"),
                feeds.missing("customer_id"),
                feeds.not_accepted("currency", "upper", suite.ORDER_CURRENCIES),
                feeds.not_accepted("status", "upper", suite.ORDER_STATUSES),
                feeds.out_of_range("total", low=0, high=100_000),
                feeds.not_positive("total", "status", exempt="CANCELLED"),
            ],
        ),
        landing.ORDER_LINES: ("order_id", [feeds.out_of_range("qty", low=1)]),
    }


def monitor_landing_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, staleness and unusual volume of every landing table on every day."""
    names = (*landing.LANDING_TABLES, landing.ORDER_ITEMS)
    return feeds.extract_volumes({n: landing.read_landing(spark, landing_dir, n) for n in names})


def split_landing_rows(spark: SparkSession, landing_dir: str, store: WarehouseStore) -> dict[str, DataFrame]:
    """Store each landing table's rows as ``accepted`` (unchanged) or
    ``quarantined`` (with their ``failures``); returns the quarantined ones."""
    quarantined = {}
    for name, (_, checks) in loading_checks().items():
        checked = feeds.with_failures(landing.read_landing(spark, landing_dir, name), checks)
        fit = F.size("failures") == 0
        store.replace_table(checked.filter(fit).drop("failures"), "accepted", name)
        quarantined[name] = store.replace_table(checked.filter(~fit), "quarantined", name)
    return quarantined


def quarantine_landing_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing row that isn't fit to load, and the checks it fails."""
    store = WarehouseStore(spark, new_work_dir(spark, "quarantine"))
    keys = {name: key for name, (key, _) in loading_checks().items()}
    return reduce(
        DataFrame.unionByName,
        (
            rows.select(
                F.lit(name).alias("table_name"), "extract_date", F.col(keys[name]).alias("business_key"), "failures"
            )
            for name, rows in split_landing_rows(spark, landing_dir, store).items()
        ),
    )
