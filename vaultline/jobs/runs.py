"""Jobs that store the warehouse: backfill, audit counts and the nightly run.

Each job stores its warehouse under a fresh folder inside the session's
shared checkpoint folder and returns figures read from what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import marts
from vaultline.operators.snapshot import SCD_ID, compare_snapshots
from vaultline.plans.refresh import VaultRuns
from vaultline.plans.storage import WarehouseStore
from vaultline.plans.warehouse import ALL_TABLES, SNAPSHOT_COLUMNS, snapshot_customers
from vaultline.session import new_work_dir
from vaultline.sources import landing


def open_runs(spark: SparkSession, landing_dir: str, purpose: str) -> VaultRuns:
    """Runs against a new, empty store for the landing extracts in ``landing_dir``."""
    store = WarehouseStore(spark, new_work_dir(spark, purpose))
    return VaultRuns(spark, store, landing.read_all_landing(spark, landing_dir))


def table_counts(tables: dict[str, DataFrame], names=ALL_TABLES) -> DataFrame:
    """(table_name, row_count) of stored tables, as one job."""
    parts = [tables[n].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_extract(runs: VaultRuns) -> dt.date:
    """The newest extract date among the landing tables (one value)."""
    dates = [df.agg(F.max("extract_date")) for df in runs.raw.values()]
    union = dates[0]
    for d in dates[1:]:
        union = union.unionByName(d)
    return union.agg(F.max(union.columns[0])).first()[0]


def backfill_all_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the stored warehouse from empty over every extract, then rebuild
    the business vault and marts; one row per stored table with its size."""
    runs = open_runs(spark, landing_dir, "backfill")
    runs.backfill()
    runs.rebuild(marts.DEFAULT_RUN_TIME)
    return table_counts(runs.stored_tables())


def load_audit_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows staged and inserted per raw vault table and extract during a
    backfill, counted while the rows are written."""
    runs = open_runs(spark, landing_dir, "audit")
    return runs.backfill()


def nightly_refresh_on(runs: VaultRuns, extract: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Apply ``extract`` to the stored warehouse, rebuild the business vault
    and marts, run and store the quality suite; one row per stored table with
    rows inserted by this run and rows after it."""
    result = runs.apply_batch(extract)
    runs.rebuild(run_ts)
    runs.quality(run_ts)
    counts = table_counts(runs.stored_tables())
    inserted = spark_rows(runs.spark, result.rows_inserted)
    return counts.join(inserted, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.col("row_count").alias("rows_after"),
    )


def spark_rows(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, rows_inserted bigint")


def nightly_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The nightly run: the warehouse holds every extract but the newest; the
    newest is applied through staging, raw vault and snapshot, then the
    business vault, marts and quality report are rebuilt."""
    runs = open_runs(spark, landing_dir, "nightly")
    extract = newest_extract(runs)
    runs.backfill(before=extract)
    return nightly_refresh_on(runs, extract, marts.DEFAULT_RUN_TIME)


def snapshot_customers_incremental_vs_backfill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apply the last seven customer extracts to the stored snapshot one by one and
    compare it, day by day, with the snapshot built from all extracts at once."""
    runs = open_runs(spark, landing_dir, "snapshot-steps")
    customers = runs.raw[landing.CUSTOMERS]
    days = customers.select("extract_date").distinct()
    last = sorted(row[0] for row in days.orderBy(F.desc("extract_date")).limit(7).collect())
    if last:
        runs.backfill(before=last[0], tables=())
    for day in last:
        runs.advance_snapshot(day)
    columns = [c for c in SNAPSHOT_COLUMNS if c != SCD_ID]
    return compare_snapshots(runs.snapshot(), snapshot_customers(customers), days, columns)
