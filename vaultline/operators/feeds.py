"""Watching landing feeds: freshness and volume, and rows unfit to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.text import clean_text
from vaultline.operators.quality import outside_range

DAYS_COMPARED = 7


def extract_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and calendar day, from the table's first extract to the
    newest extract of any table.

    ``row_count`` is compared with ``avg_7``, the mean of up to seven earlier
    days that have rows: below half is ``ANOMALY_LOW``, above double
    ``ANOMALY_HIGH``; a day without rows is ``NO_EXTRACT``.  ``days_stale``
    counts the days since the newest extract.
    """
    counts = reduce(
        DataFrame.unionByName,
        (
            df.groupBy(F.col("extract_date").alias("_extract"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        ),
    )
    by_day = Window.partitionBy("table_name").orderBy("_extract")
    earlier = by_day.rowsBetween(-DAYS_COMPARED, -1)
    up_to_now = by_day.rowsBetween(1 - DAYS_COMPARED, 0)
    last_day = F.coalesce(F.date_sub(F.lead("_extract").over(by_day), 1), F.col("_newest"))
    newest = counts.agg(F.max("_extract").alias("_newest"))  # one row
    # Each extract also stands for the days without one that follow it.
    days = counts.crossJoin(F.broadcast(newest)).select(
        "table_name",
        "_extract",
        "_rows",
        F.sum("_rows").over(earlier).alias("_sum"),
        F.count("_rows").over(earlier).alias("_days"),
        F.avg("_rows").over(earlier).alias("_avg"),
        F.avg("_rows").over(up_to_now).alias("_avg_after"),
        last_day.alias("_last"),
    ).withColumn("day", F.explode(F.sequence("_extract", "_last")))
    landed = F.col("day") == F.col("_extract")
    scaled = F.col("_rows") * F.col("_days")
    return days.select(
        "table_name",
        "day",
        F.when(landed, F.col("_rows")).otherwise(0).cast("bigint").alias("row_count"),
        F.date_diff("day", "_extract").alias("days_stale"),
        F.when(landed, F.col("_avg")).otherwise(F.col("_avg_after")).alias("avg_7"),
        F.when(~landed, "NO_EXTRACT")
        .when(2 * scaled < F.col("_sum"), "ANOMALY_LOW")
        .when(scaled > 2 * F.col("_sum"), "ANOMALY_HIGH")
        .otherwise("OK")
        .alias("status"),
    )


def missing(col: str) -> tuple[str, Column]:
    """Fails where ``col`` is NULL."""
    return f"{col}:not_null", F.col(col).isNull()


def not_accepted(col: str, case: str, values: list[str]) -> tuple[str, Column]:
    """Fails where the cleaned value is outside ``values``; NULL passes."""
    return f"{col}:accepted_values", ~clean_text(col, case).isin(values)


def out_of_range(col: str, low=None, high=None, strictly: bool = False) -> tuple[str, Column]:
    """Fails where ``col`` lies outside the range; NULL passes."""
    return f"{col}:values_between", outside_range(col, low, high, strictly)


def not_positive(col: str, status: str, exempt: str) -> tuple[str, Column]:
    """Fails where ``col`` is zero or less, unless ``status`` is ``exempt`` or NULL."""
    return f"{col}:positive", (F.col(col) <= 0) & (clean_text(status, "upper") != exempt)


def with_failures(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """``df`` with the sorted names of the checks each row fails, as ``failures``."""
    failed = F.array(*(F.when(fails, F.lit(name)) for name, fails in checks))
    return df.withColumn("failures", F.array_sort(F.array_compact(failed)))
