"""The staging relations as catalog views.

A view holds the staging query itself, not its rows, and reads the landing folder
whenever it is read.  SQL users thus see every extract that has landed by then,
and nothing is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import staging
from vaultline.operators.history import LOAD_TIME
from vaultline.sources import landing

# Each view with its landing table, its staging query and its own hash key.
VIEWS = {
    "stg_customers": (landing.CUSTOMERS, staging.stage_customers, "hk_customer"),
    "stg_products": (landing.PRODUCTS, staging.stage_products, "hk_product"),
    "stg_orders": (landing.ORDERS, staging.stage_orders, "hk_order"),
    "stg_order_lines": (landing.ORDER_LINES, staging.stage_order_lines, "hk_link_order_product"),
}


def select_list(projected: DataFrame) -> str:
    """The columns of a DataFrame made by one ``select``, written in SQL."""
    columns = projected._jdf.queryExecution().analyzed().projectList()
    return ", ".join(columns.apply(i).sql() for i in range(columns.size()))


def publish_staging_views(spark: SparkSession, landing_root: str, database: str) -> None:
    """Create or replace the four staging views in ``database``.

    ``landing_root`` holds one folder per landing table, as ``land_extracts``
    writes them.  Columns are read with their declared types; one that files lack
    is an error when the view is read.
    """
    for view, (table, stage, _) in VIEWS.items():
        columns = select_list(stage(spark.createDataFrame([], landing.SCHEMAS[table])))
        typed = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in landing.SCHEMAS[table])
        files = f"parquet.`{landing_root}/{table}`"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT {columns} FROM (SELECT {typed} FROM {files})")


def staged_by_load(spark: SparkSession, database: str) -> DataFrame:
    """Rows and distinct hash keys that each view shows per load time:
    ``view_name, load_datetime, row_count, key_count``."""
    found = None
    for view, (_, _, key) in VIEWS.items():
        counts = spark.table(f"{database}.{view}").groupBy(LOAD_TIME).agg(
            F.count("*").alias("row_count"), F.countDistinct(key).alias("key_count")
        )
        counts = counts.select(F.lit(view).alias("view_name"), LOAD_TIME, "row_count", "key_count")
        found = counts if found is None else found.unionByName(counts)
    return found
