"""The four landing extracts of the shop and their declared schemas.

Each landing row carries ``extract_date``, the nightly extract (batch) it
arrived in.  Tables are read with an explicit schema so that a file whose
columns do not fit fails instead of being silently re-typed.
"""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = "landing_customers"
PRODUCTS = "landing_products"
ORDERS = "landing_orders"
ORDER_LINES = "landing_order_lines"
# The order system's own export of the lines, numbered; not part of the warehouse load.
ORDER_ITEMS = "landing_order_items"
LANDING_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("signup_ts", T.TimestampNTZType()),
            T.StructField("tier", T.StringType()),
            T.StructField("extract_date", T.DateType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("sku", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("unit_price", MONEY),
            T.StructField("active", T.BooleanType()),
            T.StructField("extract_date", T.DateType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("placed_at", T.TimestampNTZType()),
            T.StructField("country", T.StringType()),
            T.StructField("currency", T.StringType()),
            T.StructField("total", MONEY),
            T.StructField("status", T.StringType()),
            T.StructField("extract_date", T.DateType()),
        ]
    ),
    ORDER_LINES: T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("qty", T.IntegerType()),
            T.StructField("unit_price", MONEY),
            T.StructField("extract_date", T.DateType()),
        ]
    ),
    ORDER_ITEMS: T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("qty", T.IntegerType()),
            T.StructField("unit_price", MONEY),
            T.StructField("extract_date", T.DateType()),
        ]
    ),
}


def landing_path(landing_dir: str, table: str) -> str:
    """Where a landing table lives under a landing directory."""
    return os.path.join(landing_dir, f"{table}.parquet")


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Scan one landing table with its declared schema.

    Parquet keeps column types, so the declared schema is applied as a read
    schema: a file whose types differ fails at scan time.  A table that lacks a
    declared column fails here, as it would otherwise read as NULL.
    """
    path = landing_path(landing_dir, table)
    missing = set(SCHEMAS[table].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{table} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_all_landing(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """All four landing tables, keyed by table name."""
    return {t: read_landing(spark, landing_dir, t) for t in LANDING_TABLES}


# Stands for NULL in CSV files: a code point that Unicode keeps out of texts.
CSV_NULL = "\uffff"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a folder of headered UTF-8 CSV files, or one for each value of the
    columns ``partition_by``, which the files then lack.

    Values are always quoted so that leading and trailing spaces survive.  NULL
    is written as :data:`CSV_NULL`, so it stays apart from an empty string.  Timestamps keep
    microseconds.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read folders written by :func:`write_csv` with a declared schema, failing
    on any value that does not fit it."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


# Descriptions stored with the landed tables.
LANDING_DOCS: dict[str, str] = {
    CUSTOMERS: "Customer master records as extracted nightly; a history of states, uncleaned.",
    PRODUCTS: "Product catalogue as extracted nightly; a history of states, uncleaned.",
    ORDERS: "Order headers, one row per state change, as extracted nightly; uncleaned.",
    ORDER_LINES: "Order lines, sent once with their order's first extract; uncleaned.",
}
LANDING_COLUMN_DOCS: dict[str, str] = {
    "extract_date": "The nightly extract (batch) the row arrived in.",
    "customer_id": "Customer business key as sent by the source.",
    "order_id": "Order business key as sent by the source.",
    "product_id": "Product business key as sent by the source.",
    "total": "Order total as the shop recorded it; need not equal its lines.",
    "unit_price": "Price per unit, decimal(18,2).",
}


def land_extracts(df: DataFrame, path: str, replace_existing: bool) -> list[tuple]:
    """Store landing rows unchanged, one partition per ``extract_date``.

    An extract landed again replaces its stored partition (dynamic partition
    overwrite), so re-deliveries never duplicate rows.  Returns
    ``(extract_date, rows_landed)`` pairs counted from the rows written (the
    rows are persisted once for the write and the count).
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Range-partitioned by extract, then by the first column, so a large
        # extract is split over several tasks.
        writer = rows.repartitionByRange(F.col("extract_date"), F.col(df.columns[0])).write.mode("overwrite")
        if replace_existing:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("extract_date").parquet(path)
        counts = rows.groupBy("extract_date").agg(F.count(F.lit(1)).alias("n")).collect()
    finally:
        rows.unpersist()
    return [(r[0], int(r[1])) for r in counts]


def read_landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A landed table read back with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).option("basePath", path).parquet(path).select(
        *[f.name for f in SCHEMAS[table].fields]
    )


def _schema_file(path: str) -> str:
    return f"{path}/_schema.json"


def stored_schema(spark: SparkSession, path: str, table: str) -> T.StructType:
    """The recorded schema of a landed table (the declared one until widened)."""
    from vaultline.plans.storage import read_text

    text = read_text(spark, _schema_file(path))
    return SCHEMAS[table] if text is None else T.StructType.fromJson(json.loads(text))


def widen_schema(current: T.StructType, incoming: T.StructType) -> T.StructType:
    """``current`` followed by the columns of ``incoming`` it lacks, in their
    order.  A column already present must keep its type."""
    known = {f.name: f for f in current.fields}
    extra = []
    for f in incoming.fields:
        if f.name in known:
            if known[f.name].dataType != f.dataType:
                raise TypeError(f"column {f.name} changes type from {known[f.name].dataType} to {f.dataType}")
        else:
            extra.append(T.StructField(f.name, f.dataType, True))
    return T.StructType([*current.fields, *extra])


def append_extracts(spark: SparkSession, df: DataFrame, path: str, table: str) -> T.StructType:
    """Land extracts that may bring new columns.

    The stored schema is widened first (recorded beside the files), then the
    rows are landed; files written before carry no such column and read back
    NULL in it, because readers use the recorded schema.
    """
    from vaultline.plans.storage import path_exists, write_text

    widened = widen_schema(stored_schema(spark, path, table), df.schema)
    write_text(spark, _schema_file(path), widened.json())
    land_extracts(df, path, replace_existing=path_exists(spark, path))
    return widened


def read_widened(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A landed table read with its recorded (possibly widened) schema."""
    schema = stored_schema(spark, path, table)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*[f.name for f in schema.fields])


def _csv_header(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """The column names in the first line of an extract's files."""
    from vaultline.plans.storage import child_names, first_line

    files = sorted(n for n in child_names(spark, folder) if not n.startswith(("_", ".")))
    names = tuple(next(csv.reader([first_line(spark, f"{folder}/{files[0]}")]))) if files else ()
    if len(set(names)) < len(names):
        raise ValueError(f"{folder} names a column twice")
    return names


def land_csv_extracts(spark: SparkSession, extracts: Mapping[dt.date, str], path: str, table: str) -> DataFrame:
    """Land headered CSV extracts, given by date, whose columns may be in any order,
    missing or new, and report how each differs from the table as it then stood.

    Columns are matched by name.  A missing one reads NULL; a new one is taken in as
    text and reads NULL in earlier extracts.  Only header lines are read one by one:
    extracts in a row with the same header land in one job.  An extract without
    files has nothing to land and isn't reported.  Returns ``extract_date`` and the
    sorted names in ``missing`` and ``added``.
    """
    report = []
    headers = {day: _csv_header(spark, extracts[day]) for day in sorted(extracts)}
    for names, days in itertools.groupby((day for day in headers if headers[day]), headers.get):
        days = list(days)
        known = {f.name: f.dataType for f in stored_schema(spark, path, table).fields}
        schema = T.StructType([T.StructField(name, known.get(name, T.StringType())) for name in names])
        append_extracts(spark, read_csv(spark, [extracts[day] for day in days], schema), path, table)
        missing, added = sorted(known.keys() - set(names)), sorted(set(names) - known.keys())
        report += [(day, missing, added if day == days[0] else []) for day in days]
    return spark.createDataFrame(report, "extract_date date, missing array<string>, added array<string>")
