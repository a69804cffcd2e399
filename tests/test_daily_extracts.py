"""Generated daily extracts, and extracts whose columns change."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from vaultline.sources import landing

NEXT = {"PLACED": {"SHIPPED", "CANCELLED"}, "SHIPPED": {"DELIVERED", "CANCELLED"}, "DELIVERED": set(), "CANCELLED": set()}


def test_columns_are_matched_by_name(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]
    columns = landing.SCHEMAS[landing.PRODUCTS].names
    shapes = [columns, columns[::-1], [c for c in columns if c != "sku"], [*columns, "colour"]]
    # Invented products, with a line break and quotes in the name.
    row = spark.createDataFrame([("p-1", "S", 'a "b"\nc, d', None, None, True, None)], landing.SCHEMAS[landing.PRODUCTS])
    extracts = {}
    for day, names in zip(days, shapes, strict=True):
        extracts[day] = str(tmp_path / str(day))
        dated = row.withColumn("extract_date", F.lit(day)).withColumn("colour", F.lit("red"))
        landing.write_csv(dated.select(*names), extracts[day])
    path = str(tmp_path / "landed")
    report = landing.land_csv_extracts(spark, extracts, path, landing.PRODUCTS)
    assert [tuple(r) for r in report.orderBy("extract_date").collect()] == [
        (days[0], [], []), (days[1], [], []), (days[2], ["sku"], []), (days[3], [], ["colour"])
    ]
    stored = landing.read_widened(spark, path, landing.PRODUCTS).orderBy("extract_date").collect()
    assert [(r.sku, r.name, r.colour) for r in stored] == [
        ("S", 'a "b"\nc, d', None), ("S", 'a "b"\nc, d', None), (None, 'a "b"\nc, d', None), ("S", 'a "b"\nc, d', "red")
    ]
