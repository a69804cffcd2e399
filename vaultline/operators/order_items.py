"""Numbered order lines: their history, and a bridge with one row per line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key
from vaultline.operators import marts, staging

LINE_COLUMNS = ("order_id", "product_id", "qty", "unit_price")


def line_history(items: DataFrame) -> DataFrame:
    """The first state of each line and every later one that differs from the
    line's preceding extract.

    Of several rows of a line in one extract the greatest counts, compared
    column by column with NULL lowest.
    """
    states = items.groupBy("line_id", "extract_date").agg(F.max(F.struct(*LINE_COLUMNS)).alias("_state"))
    before = F.lag("_state").over(Window.partitionBy("line_id").orderBy("extract_date"))
    # The state itself is never NULL, so a line's first one always differs.
    return (
        states.withColumn("_before", before)
        .filter(~F.col("_state").eqNullSafe(F.col("_before")))
        .select("line_id", "_state.*", "extract_date")
    )


def bridge_per_line(
    history: DataFrame, sat_order: DataFrame, sat_product: DataFrame, key: Callable[..., Column] = hash_key
) -> DataFrame:
    """One row per line of :func:`line_history`: its latest state, the latest
    attributes of its order and product, and how often it changed.  ``key`` makes
    the ``hk_`` columns, as it did those of the satellites."""
    latest = history.groupBy("line_id").agg(
        F.max_by(F.struct(*LINE_COLUMNS, "extract_date"), "extract_date").alias("_state"),
        (F.count(F.lit(1)) - 1).alias("changes"),
    )
    staged = staging.stage_order_lines(latest.select("_state.*", "line_id", "changes"), "line_id", "changes", key=key)
    return (
        staged.join(marts.latest_orders(sat_order), "hk_order", "left")
        .join(marts.latest_products(sat_product), "hk_product", "left")
        .select(
            "line_id", "hk_order", "hk_product", "placed_at", "ds", "country", "currency", "status", "sku",
            "product_name", "category", "qty", F.col("unit_price").alias("line_unit_price"), "line_total", "changes",
        )
    )
