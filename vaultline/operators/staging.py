"""Staging: one typed, cleaned and hashed row per landing row.

Staging never filters or deduplicates.  Each stage is a single ``select`` so
that the change hash is computed over the raw landing values while the cleaned
values replace them in the output (a case-only change therefore still alters
the change hash).  The load time of a row is its extract date at midnight.

``key`` makes the ``hk_`` columns.  Given ``key_text``, they hold the keys' texts,
which :func:`with_hash_keys` turns into hash keys after the work is done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.audit import load_time_of, record_source
from vaultline.functions.hashing import hash_diff, hash_key
from vaultline.functions.text import clean_text, line_total

# Change-hash inputs per entity, in column-name order.
CUSTOMER_DIFF_COLUMNS = ("country", "email", "first_name", "last_name", "tier")
ORDER_DIFF_COLUMNS = ("country", "currency", "status", "total")
PRODUCT_DIFF_COLUMNS = ("active", "category", "name", "sku", "unit_price")


def _audit(name: str) -> list:
    return [load_time_of("extract_date").alias("load_datetime"), record_source(name).alias("record_source")]


def with_hash_keys(df: DataFrame) -> DataFrame:
    """``df`` with the key texts in its ``hk_`` columns digested to hash keys."""
    return df.select(*(F.md5(c).alias(c) if c.startswith("hk_") else c for c in df.columns))


def _is_hash(column: str) -> bool:
    return column.startswith(("hk_", "hd_"))


def hashes_as_bytes(df: DataFrame) -> DataFrame:
    """``df`` with the hex digits of its hash keys and change hashes as bytes, which
    are equal and sort as the digits do."""
    return df.select(*(F.unhex(c).alias(c) if _is_hash(c) else c for c in df.columns))


def hashes_as_digits(df: DataFrame) -> DataFrame:
    """The reverse of :func:`hashes_as_bytes`."""
    return df.select(*(F.lower(F.hex(c)).alias(c) if _is_hash(c) else c for c in df.columns))


def stage_customers(raw: DataFrame, *others: str, key: Callable[..., Column] = hash_key) -> DataFrame:
    """Customers with e-mail and tier lower-cased, country upper-cased, the
    customer hash key and the change hash over the raw attributes, and the columns
    ``others`` as they are, which the change hash then covers too."""
    c = F.col
    return raw.select(
        c("customer_id"),
        clean_text("email", "lower").alias("email"),
        c("first_name"),
        c("last_name"),
        clean_text("country", "upper").alias("country"),
        c("signup_ts").cast("timestamp_ntz").alias("signup_ts"),
        clean_text("tier", "lower").alias("tier"),
        key("customer_id").alias("hk_customer"),
        hash_diff([*CUSTOMER_DIFF_COLUMNS, *others]).alias("hd_customer_details"),
        *_audit("stg_customers"),
        *others,
    )


def stage_orders(raw: DataFrame, key: Callable[..., Column] = hash_key) -> DataFrame:
    """Order headers with the order date, cleaned codes, order, customer and
    order-customer hash keys and the change hash over the raw attributes
    (``placed_at`` is not part of it)."""
    c = F.col
    return raw.select(
        c("order_id"),
        c("customer_id"),
        c("placed_at").cast("timestamp_ntz").alias("placed_at"),
        F.to_date("placed_at").alias("ds"),
        clean_text("country", "upper").alias("country"),
        clean_text("currency", "upper").alias("currency"),
        c("total").cast("decimal(18,2)").alias("total"),
        clean_text("status", "upper").alias("status"),
        key("order_id").alias("hk_order"),
        key("customer_id").alias("hk_customer"),
        key(["order_id", "customer_id"]).alias("hk_link_order_customer"),
        hash_diff([c(n).cast("decimal(18,2)") if n == "total" else c(n) for n in ORDER_DIFF_COLUMNS]).alias(
            "hd_order_details"
        ),
        *_audit("stg_orders"),
    )


def stage_products(raw: DataFrame, key: Callable[..., Column] = hash_key) -> DataFrame:
    """Products with sku upper-cased, category lower-cased, the product hash
    key and the change hash over the raw attributes."""
    c = F.col
    return raw.select(
        c("product_id"),
        clean_text("sku", "upper").alias("sku"),
        c("name"),
        clean_text("category", "lower").alias("category"),
        c("unit_price").cast("decimal(18,2)").alias("unit_price"),
        c("active").cast("boolean").alias("active"),
        key("product_id").alias("hk_product"),
        hash_diff(
            [c(n).cast("decimal(18,2)") if n == "unit_price" else c(n) for n in PRODUCT_DIFF_COLUMNS]
        ).alias("hd_product_details"),
        *_audit("stg_products"),
    )


def stage_order_lines(raw: DataFrame, *others: str, key: Callable[..., Column] = hash_key) -> DataFrame:
    """Order lines with the exact line total and the order, product and
    order-product hash keys, and the columns ``others`` as they are."""
    c = F.col
    return raw.select(
        *others,
        c("order_id"),
        c("product_id"),
        c("qty").cast("int").alias("qty"),
        c("unit_price").cast("decimal(18,2)").alias("unit_price"),
        line_total("qty", "unit_price").alias("line_total"),
        key(["order_id", "product_id"]).alias("hk_link_order_product"),
        key("order_id").alias("hk_order"),
        key("product_id").alias("hk_product"),
        *_audit("stg_order_lines"),
    )
