"""Hashing, cleaning and calendar expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from vaultline.functions import date_parts, full_name, hash_diff, hash_key, line_total, safe_ratio


def one(spark, expr, data, schema):
    return spark.createDataFrame(data, schema).select(expr.alias("v")).collect()


def test_hash_key_vectors(spark):
    df = spark.createDataFrame(
        [("c-001", "o-1001", "p-1"), (" C-001 ", "O-1001", " P-1"), (None, None, None)], "c string, o string, p string"
    )
    rows = df.select(
        hash_key("c").alias("hc"), hash_key(["o", "p"]).alias("hop"), hash_key(["o", "c"]).alias("hoc")
    ).collect()
    assert rows[0].hc == "3fd6b21e0b8802e3760819938215d216"
    assert rows[0].hop == "c7cd9455b4418ad768f9061ac64183a3"
    assert rows[0].hoc == "ce528e815dafe6fc8fad6b1273e6eb4b"
    # Case and surrounding spaces do not change a key hash.
    assert rows[1].hc == rows[0].hc and rows[1].hop == rows[0].hop
    # NULL hashes as the marker, never as NULL.
    assert rows[2].hc == "ea01662a5bcbe94a3236d555bbcb3da3"


def test_hash_key_distinguishes_null_empty_and_order(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("x", None)], "a string, b string")
    got = [r.h for r in df.select(hash_key(["a", "b"]).alias("h")).collect()]
    assert len(set(got)) == 3
    swapped = df.select(hash_key(["b", "a"]).alias("h")).collect()
    assert swapped[0].h != got[0]


def test_hash_diff_sees_raw_text_and_decimal_scale(spark):
    df = spark.createDataFrame(
        [("a@x.com", decimal.Decimal("12.00"), True), ("A@x.com", decimal.Decimal("12.00"), True),
         ("a@x.com ", decimal.Decimal("12.00"), True)],
        "e string, t decimal(18,2), f boolean",
    )
    got = [r.h for r in df.select(hash_diff(["e", "t", "f"]).alias("h")).collect()]
    assert len(set(got)) == 3
    reordered = df.select(hash_diff(["t", "f", "e"]).alias("h")).collect()
    assert [r.h for r in reordered] == got
    import hashlib

    assert got[0] == hashlib.md5(b"a@x.com||true||12.00").hexdigest()


def test_line_total_and_full_name(spark):
    rows = one(
        spark,
        F.struct(line_total("q", "p").alias("lt"), full_name("f", "l").alias("fn")),
        [(3, decimal.Decimal("1.99"), "Ann", "Lee"), (None, decimal.Decimal("1.00"), "Ann", None), (-1, decimal.Decimal("2.50"), "", "Lee")],
        "q int, p decimal(18,2), f string, l string",
    )
    assert rows[0].v.lt == decimal.Decimal("5.9700") and rows[0].v.fn == "Ann Lee"
    assert rows[1].v.lt is None and rows[1].v.fn is None
    assert rows[2].v.lt == decimal.Decimal("-2.5000") and rows[2].v.fn == " Lee"


def test_date_parts_and_ratio(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 25),), (dt.date(2024, 2, 29),)], "ds date")
    rows = df.select(*date_parts("ds")).collect()
    assert (rows[0].day_of_week, rows[0].day_name, rows[0].month_name) == (0, "Sunday", "February")
    assert (rows[1].year, rows[1].month, rows[1].day) == (2024, 2, 29)
    r = spark.range(1).select(safe_ratio(F.lit(1), F.lit(0)).alias("a"), safe_ratio(F.lit(1), F.lit(4)).alias("b")).first()
    assert r.a is None and r.b == 0.25
