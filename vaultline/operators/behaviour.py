"""How customers order: cohorts by first order, and products bought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key, key_text
from vaultline.operators.history import LOAD_TIME


def _known(*hash_columns: str, key: Callable[..., Column] = hash_key) -> Column:
    """Whether none of the keys, as ``key`` makes them, stands for a missing id."""
    missing = key(F.lit(None))
    known = F.lit(True)
    for name in hash_columns:
        known &= F.col(name) != missing
    return known


def cohort_retention(orders: DataFrame, link_order_customer: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    ``orders`` has ``hk_order`` and ``ds``.  An order belongs to the customer it
    was linked to last.  Orders without a date, an id or a customer id are left
    out.  Orders are reduced to one row per customer and month before the
    cohorts are worked out, so a busy customer is never a large group.
    """
    buyer = (
        link_order_customer.filter(_known("hk_order"))
        .groupBy("hk_order")
        .agg(F.max(F.struct(LOAD_TIME, "hk_customer"))["hk_customer"].alias("hk_customer"))
        .filter(_known("hk_customer"))
    )
    dated = orders.filter("ds IS NOT NULL").select("hk_order", F.trunc("ds", "month").alias("order_month")).distinct()
    monthly = dated.join(buyer, "hk_order").groupBy("hk_customer", "order_month").agg(F.count(F.lit(1)).alias("orders"))
    cohorts = (
        monthly.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("hk_customer")))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"))
    )
    # All customers of a cohort are active in its first month.
    first = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    return cohorts.withColumn("cohort_customers", first.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        "order_month",
        "cohort_customers",
        "active_customers",
        "orders",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def bought_together(
    link_order_product: DataFrame, partners: int = 10, key: Callable[..., Column] = hash_key
) -> DataFrame:
    """The products most often in the same orders as each product, best first.

    ``lift`` compares that with chance: 1 means no more often than two unrelated
    products would meet.  Each pair is counted once, from its smaller key, and
    mirrored after the count.

    Given ``key_text``, the links hold the keys' texts.  Pairs are then shuffled by
    these, and the hash keys that rank equal counts are made where pairs are ranked.
    """
    digest = F.md5 if key is key_text else F.col
    # Dealt out by order once, for the distinct links and for their join.
    baskets = (
        link_order_product.filter(_known("hk_order", "hk_product", key=key))
        .select("hk_order", "hk_product")
        .repartition("hk_order")
        .distinct()
    )
    sizes = baskets.groupBy("hk_product").agg(F.count(F.lit(1)).alias("product_orders"))
    total = baskets.agg(F.count_distinct("hk_order").alias("all_orders"))
    other = baskets.withColumnRenamed("hk_product", "partner_hk_product")
    pairs = (
        baskets.join(other, "hk_order")
        .filter("hk_product < partner_hk_product")
        .groupBy("hk_product", "partner_hk_product")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    both = F.explode(
        F.array(
            F.struct("hk_product", "partner_hk_product"),
            F.struct(F.col("partner_hk_product").alias("hk_product"), F.col("hk_product").alias("partner_hk_product")),
        )
    )
    best = Window.partitionBy("hk_product").orderBy(F.desc("orders_together"), "_partner")
    ranked = (
        pairs.select(both.alias("pair"), "orders_together")
        .select("pair.*", "orders_together")
        .repartition("hk_product")
        .withColumn("_partner", digest("partner_hk_product"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= partners)
    )
    partner_sizes = sizes.select(
        F.col("hk_product").alias("partner_hk_product"), F.col("product_orders").alias("partner_orders")
    )
    # Whole numbers are multiplied first, so both sides of a pair get the same lift.
    lift = (F.col("orders_together") * F.col("all_orders")) / (F.col("product_orders") * F.col("partner_orders"))
    return (
        ranked.join(sizes, "hk_product")
        .join(partner_sizes, "partner_hk_product")
        .crossJoin(F.broadcast(total))
        .select(
            digest("hk_product").alias("hk_product"),
            "rank",
            F.col("_partner").alias("partner_hk_product"),
            "orders_together",
            "product_orders",
            lift.alias("lift"),
        )
    )
