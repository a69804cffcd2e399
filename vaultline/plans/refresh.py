"""Stored warehouse runs: backfill, nightly refresh, restart and re-delivery.

* :meth:`VaultRuns.backfill` builds the warehouse from empty over many
  extracts.  The raw vault rows each extract would insert, applied one at a
  time in date order, are computed in one set-based pass and written into one
  partition per extract, so the stored tables are exactly those of a
  batch-by-batch load, with per-extract insert counts for monitoring.
* :meth:`VaultRuns.apply_batch` applies one extract to the stored tables with
  the incremental loaders: each delta is computed from the partitions older
  than the batch and replaces the batch's own partition.  Running it again
  with the same extract and load time therefore changes nothing, and a run
  that stopped part way is completed by simply running it again.
* :meth:`VaultRuns.rebuild` overwrites the business vault and marts from the
  stored raw vault.
* :meth:`VaultRuns.publish_rebuild` does the same into a new release, which readers
  see only once all its tables are complete.
* :meth:`VaultRuns.redeliver_satellite` replaces a satellite's rows of one
  load time with those of a corrected re-delivery of that extract.
* :meth:`VaultRuns.repair_satellite` takes in corrected versions of past extracts
  and re-writes what later extracts stored because of them.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.audit import timestamp_literal
from vaultline.operators import marts, staging
from vaultline.operators.history import (
    LOAD_TIME,
    LateBatchError,
    check_not_late,
    latest_change_hash,
    load_hub,
    load_link,
    load_satellite,
    satellite_history,
)
from vaultline.operators.snapshot import snapshot_step
from vaultline.plans import suite
from vaultline.plans.releases import Releases
from vaultline.plans.storage import WarehouseStore, read_text, write_text
from vaultline.plans.warehouse import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    RAW_VAULT_TABLES,
    REBUILT_TABLES,
    SAT_CUSTOMER,
    SAT_ORDER,
    SAT_PRODUCT,
    SNAPSHOT_CHECK_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_ORDER_COLUMNS,
    Warehouse,
)
from vaultline.sources import landing

RAW_VAULT = "raw_vault"
SNAPSHOTS = "snapshots"
BUSINESS_VAULT = "business_vault"
MARTS = "marts"
QUALITY = "quality"

# Independent table writes submitted to the cluster at the same time.
PARALLEL_WRITES = 4

SNAPSHOT_CLOSED = "snapshot_customers_closed"
SNAPSHOT_OPEN = "snapshot_customers_open"

LAYER_OF = {
    **{t: RAW_VAULT for t in RAW_VAULT_TABLES},
    "pit_customer": BUSINESS_VAULT,
    "bridge_order_lines": BUSINESS_VAULT,
    "dim_customers": MARTS,
    "dim_products": MARTS,
    "dim_date": MARTS,
    "time_spine": MARTS,
    "fct_orders_daily": MARTS,
}

# Which staged table feeds each raw vault table, and how it is loaded.
LOADERS = {
    "hub_customer": ("stg_customers", "hub", HUB_CUSTOMER),
    "hub_order": ("stg_orders", "hub", HUB_ORDER),
    "hub_product": ("stg_products", "hub", HUB_PRODUCT),
    "link_order_customer": ("stg_orders", "link", LINK_ORDER_CUSTOMER),
    "link_order_product": ("stg_order_lines", "link", LINK_ORDER_PRODUCT),
    "sat_customer_details": ("stg_customers", "sat", SAT_CUSTOMER),
    "sat_order_details": ("stg_orders", "sat", SAT_ORDER),
    "sat_product_details": ("stg_products", "sat", SAT_PRODUCT),
}
STAGE_SOURCE = {
    "stg_customers": landing.CUSTOMERS,
    "stg_orders": landing.ORDERS,
    "stg_products": landing.PRODUCTS,
    "stg_order_lines": landing.ORDER_LINES,
}
STAGERS = {
    "stg_customers": staging.stage_customers,
    "stg_orders": staging.stage_orders,
    "stg_products": staging.stage_products,
    "stg_order_lines": staging.stage_order_lines,
}

# Descriptions stored with each rebuilt table.
TABLE_DOCS = {
    "pit_customer": "Every customer hub row with its latest satellite attributes and the run stamp.",
    "bridge_order_lines": "Order-product links with the latest order and product attributes and their line measures.",
    "dim_customers": "Type-1 customer dimension: current attributes, full name and last change time.",
    "dim_products": "Type-1 product dimension: current attributes of every product, inactive ones kept.",
    "dim_date": "Calendar: one row per day with year, month, day and weekday parts.",
    "time_spine": "One row per day, the spine metrics are joined to.",
    "fct_orders_daily": "Daily orders, GMV, distinct products and units per day, country, currency and status.",
}
COLUMN_DOCS = {
    "hk_customer": "MD5 of the trimmed, upper-cased customer id.",
    "hk_order": "MD5 of the trimmed, upper-cased order id.",
    "hk_product": "MD5 of the trimmed, upper-cased product id.",
    "hk_link_order_product": "MD5 of the normalised order and product ids joined by '||'.",
    "ds": "Calendar date the order was placed.",
    "gmv": "Gross merchandise value: exact sum of line totals, currencies not converted.",
    "orders": "Number of distinct orders.",
    "units": "Sum of line quantities.",
    "unique_products": "Number of distinct products.",
    "computed_at": "Run time of the rebuild.",
    "as_of_timestamp": "Run time of the rebuild; filters nothing.",
    "full_name": "First and last name joined by a space; NULL if either is NULL.",
    "last_updated_at": "Load time of the satellite row the attributes come from.",
}

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_datetime", T.TimestampNTZType()),
        T.StructField("rows_staged", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)


@dataclass
class BatchResult:
    """Rows each table received from one applied batch."""

    load_time: dt.datetime
    rows_inserted: dict[str, int]
    resumed: bool


class StoredWarehouse(Warehouse):
    """A warehouse whose raw vault and snapshot come from storage, and whose
    line measures come from every landed line."""

    def __init__(self, store: WarehouseStore, raw: dict[str, DataFrame], schemas: dict[str, T.StructType], run_ts):
        super().__init__(raw, run_ts, store.spark)
        self._store = store
        self._schemas = schemas

    def _stored(self, name: str) -> DataFrame:
        df = self._store.read_history(RAW_VAULT, name, self._schemas[name])
        if df is None:
            return self._store.spark.createDataFrame([], self._schemas[name])
        return df

    @cached_property
    def hub_customer(self) -> DataFrame:
        return self._stored("hub_customer")

    @cached_property
    def hub_order(self) -> DataFrame:
        return self._stored("hub_order")

    @cached_property
    def hub_product(self) -> DataFrame:
        return self._stored("hub_product")

    @cached_property
    def link_order_customer(self) -> DataFrame:
        return self._stored("link_order_customer")

    @cached_property
    def link_order_product(self) -> DataFrame:
        return self._stored("link_order_product")

    @cached_property
    def sat_customer_details(self) -> DataFrame:
        return self._stored("sat_customer_details")

    @cached_property
    def sat_order_details(self) -> DataFrame:
        return self._stored("sat_order_details")

    @cached_property
    def sat_product_details(self) -> DataFrame:
        return self._stored("sat_product_details")

    @cached_property
    def bridge_order_lines(self) -> DataFrame:
        # Joined by the hashes' bytes, which are half as long in a shuffle as their digits.
        tables = (self.link_order_product, self.sat_order_details, self.sat_product_details, self.stg_order_lines)
        return staging.hashes_as_digits(marts.bridge_order_lines(*map(staging.hashes_as_bytes, tables)))

    @cached_property
    def current_order_state(self) -> DataFrame:
        return marts.current_order_state(self.hub_order, self.sat_order_details)

    @cached_property
    def fct_orders_daily(self) -> DataFrame:
        lines = self.stg_order_lines.join(marts.latest_orders(self.sat_order_details), "hk_order", "left")
        return marts.fct_orders_daily(lines, self.run_ts)

    @cached_property
    def fct_orders_daily(self) -> DataFrame:
        return marts.fct_orders_daily(self.bridge_order_lines, self.run_ts)


class VaultRuns:
    """Runs of the sales warehouse against one store.

    ``landing_tables`` are the landed extracts (all of them); runs select the
    extracts they apply by ``extract_date``.
    """

    def __init__(self, spark: SparkSession, store: WarehouseStore, landing_tables: dict[str, DataFrame]):
        self.spark = spark
        self.store = store
        self.raw = landing_tables
        shape = Warehouse(landing_tables, spark=spark)
        self.schemas = {t: shape.table(t).schema for t in (*RAW_VAULT_TABLES, "snapshot_customers")}

    # helpers ---------------------------------------------------------------------
    def _raw_until(self, before: dt.date | None) -> dict[str, DataFrame]:
        if before is None:
            return self.raw
        return {n: df.filter(F.col("extract_date") < F.lit(before)) for n, df in self.raw.items()}

    def _raw_on(self, day: dt.date) -> dict[str, DataFrame]:
        return {n: df.filter(F.col("extract_date") == F.lit(day)) for n, df in self.raw.items()}

    def _marker(self, load_time: dt.datetime, state: str) -> str:
        return f"{self.store.root}/_runs/{load_time:%Y-%m-%dT%H-%M-%S.%f}.{state}"

    def snapshot(self) -> DataFrame:
        """The stored snapshot: closed versions plus the newest open set."""
        schema = self.schemas["snapshot_customers"]
        closed = self.store.read_history(SNAPSHOTS, SNAPSHOT_CLOSED, schema)
        open_ = self._open_versions(None)
        parts = [p for p in (closed, open_) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*SNAPSHOT_COLUMNS)

    def _open_versions(self, before: dt.datetime | None) -> DataFrame | None:
        """Open versions as stored by the newest batch older than ``before``."""
        schema = T.StructType([*self.schemas["snapshot_customers"].fields, T.StructField("_batch", T.TimestampNTZType())])
        newest = self.store.max_batch(SNAPSHOTS, SNAPSHOT_OPEN, schema, before)
        if newest is None:
            return None
        return self.store.read_history(SNAPSHOTS, SNAPSHOT_OPEN, schema, only=newest).drop("_batch")

    def stored_max_load_time(self) -> dt.datetime | None:
        """The newest load time stored in any raw vault table."""
        times = [self.store.max_batch(RAW_VAULT, t, self.schemas[t]) for t in RAW_VAULT_TABLES]
        times = [t for t in times if t is not None]
        return max(times) if times else None

    # backfill ---------------------------------------------------------------------
    def backfill(self, before: dt.date | None = None, tables=RAW_VAULT_TABLES, snapshot: bool = True) -> DataFrame:
        """Load every extract (or those before ``before``) from empty into the
        raw vault ``tables`` (and the snapshot) and return per-extract audit
        counts: table_name, load_datetime, rows_staged, rows_inserted.

        Staged rows are not kept: the vault tables are built from the landing
        rows, which are smaller, and counting reads their load times alone.  The
        raw vault tables are independent of each other, so their writes run as
        concurrent Spark jobs and share the cluster.
        """
        wh = Warehouse(self._raw_until(before), spark=self.spark)

        def load(table: str) -> DataFrame:
            stage_name = LOADERS[table][0]
            inserted = self.store.write_batches(wh.with_key_texts(table), RAW_VAULT, table, finish=staging.with_hash_keys)
            staged_counts = wh.table(stage_name).groupBy(LOAD_TIME).agg(F.count(F.lit(1)).alias("rows_staged"))
            return staged_counts.join(inserted, LOAD_TIME, "left").select(
                F.lit(table).alias("table_name"),
                LOAD_TIME,
                F.col("rows_staged").cast("bigint"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_inserted"),
            )

        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            futures = [pool.submit(load, t) for t in tables]
            if snapshot:
                futures.append(pool.submit(self._backfill_snapshot, wh))
            results = [f.result() for f in futures]
        out = self.spark.createDataFrame([], AUDIT_SCHEMA)
        for audit in results:
            out = out if audit is None else out.unionByName(audit)
        return self.spark.createDataFrame(out.collect(), AUDIT_SCHEMA)

    def _backfill_snapshot(self, wh: Warehouse) -> None:
        """Store the snapshot history: closed versions by close date, and the
        open versions as of the last extract."""
        snap = wh.snapshot_customers
        self.store.write_batches(snap.filter(F.col("valid_to").isNotNull()), SNAPSHOTS, SNAPSHOT_CLOSED, "valid_to")
        last = wh.raw[landing.CUSTOMERS].agg(F.max("extract_date").cast("timestamp_ntz").alias("_batch"))
        open_now = snap.filter(F.col("valid_to").isNull()).crossJoin(F.broadcast(last))
        self.store.write_batches(open_now, SNAPSHOTS, SNAPSHOT_OPEN, "_batch")

    # one batch ----------------------------------------------------------------------
    def apply_batch(self, extract_date: dt.date, load_time: dt.datetime | None = None) -> BatchResult:
        """Apply one extract to the stored raw vault and snapshot.

        Refuses a load time older than the newest stored one.  A load time
        equal to it is a restart or a repeat: every delta is recomputed from
        the older batches and replaces the batch's partitions.
        """
        load_time = load_time or dt.datetime.combine(extract_date, dt.time())
        newest = self.stored_max_load_time()
        check_not_late(load_time, newest)
        started = read_text(self.spark, self._marker(load_time, "started")) is not None
        done = read_text(self.spark, self._marker(load_time, "done")) is not None
        resumed = started or (newest is not None and newest == load_time)
        write_text(self.spark, self._marker(load_time, "started"), json.dumps({"load_time": str(load_time)}))

        # One extract is small: stage it once, then write the eight tables'
        # deltas as concurrent jobs (each reads only its own older batches).
        staged = {
            n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in self.staged_batch(extract_date, load_time).items()
        }
        try:
            with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
                futures = {
                    t: pool.submit(
                        lambda t=t: self.store.write_batch(self.batch_delta(t, staged, load_time), RAW_VAULT, t, load_time)
                    )
                    for t in RAW_VAULT_TABLES
                }
                inserted: dict[str, int] = {t: f.result() for t, f in futures.items()}
        finally:
            for df in staged.values():
                df.unpersist()

        inserted["snapshot_customers"] = self._advance_snapshot(self._raw_on(extract_date)[landing.CUSTOMERS], load_time)
        write_text(self.spark, self._marker(load_time, "done"), json.dumps({"load_time": str(load_time), "resumed_from_partial": started and not done}))
        return BatchResult(load_time, inserted, resumed)

    def staged_batch(self, extract_date: dt.date, load_time: dt.datetime) -> dict[str, DataFrame]:
        """The four staged tables of one extract, stamped with ``load_time``."""
        batch_raw = self._raw_on(extract_date)
        stamp = timestamp_literal(load_time)
        return {name: STAGERS[name](batch_raw[src]).withColumn(LOAD_TIME, stamp) for name, src in STAGE_SOURCE.items()}

    def batch_delta(self, table: str, staged: dict[str, DataFrame], load_time: dt.datetime) -> DataFrame:
        """Rows one batch adds to a raw vault table, computed from the stored
        batches older than ``load_time`` only (so it is the same on a rerun)."""
        stage_name, kind, spec = LOADERS[table]
        existing = self.store.read_history(RAW_VAULT, table, self.schemas[table], before=load_time)
        if kind == "hub":
            return load_hub(staged[stage_name], spec[0], spec[1], existing)
        if kind == "link":
            return load_link(staged[stage_name], spec[0], spec[1], existing)
        return load_satellite(staged[stage_name], spec[0], spec[1], spec[2], existing)

    def load_widened_customers(self, raw_customers: DataFrame, *new_columns: str) -> DataFrame:
        """Apply customer extracts that carry ``new_columns`` to the stored
        customer satellite, and return all of it.

        The change hash covers the new columns from these extracts on, so each
        customer's next extract stores its rows even if nothing else changed.
        Applying the extracts again replaces the same batches.
        """
        table = "sat_customer_details"
        staged = staging.stage_customers(raw_customers, *new_columns)
        first = staged.agg(F.min(LOAD_TIME)).first()[0]
        hk, hd, payload = SAT_CUSTOMER
        if first is not None:
            known = self.store.widened_schema(RAW_VAULT, table) or self.schemas[table]
            newest = self.store.max_batch(RAW_VAULT, table, known)
            older = self.store.read_history(RAW_VAULT, table, known, before=first)
            check_not_late(staged.agg(F.max(LOAD_TIME)).first()[0], newest)
            prior = None if older is None else latest_change_hash(older, hk, hd)
            rows = satellite_history(staged, hk, hd, [*payload, *new_columns], prior)
            self.schemas[table] = self.store.append_widened(rows, RAW_VAULT, table, known)
        return self.store.read_history(RAW_VAULT, table, self.schemas[table])

    def advance_snapshot(self, extract_date: dt.date) -> int:
        """Apply one customer extract to the stored snapshot; returns the number of
        versions it opened."""
        rows = self._raw_on(extract_date)[landing.CUSTOMERS]
        return self._advance_snapshot(rows, dt.datetime.combine(extract_date, dt.time()))

    def _advance_snapshot(self, raw_customers: DataFrame, load_time: dt.datetime) -> int:
        src = raw_customers.withColumn("_t", timestamp_literal(load_time))
        previous = self._open_versions(load_time)
        closed, open_after = snapshot_step(
            src, previous, "customer_id", SNAPSHOT_CHECK_COLUMNS, SNAPSHOT_ORDER_COLUMNS, "_t"
        )
        self.store.write_batch(closed.select(*SNAPSHOT_COLUMNS), SNAPSHOTS, SNAPSHOT_CLOSED, load_time)
        from pyspark.sql import Observation

        obs = Observation("snapshot_opened")
        opened = F.count_if(F.col("valid_from") == timestamp_literal(load_time)).alias("opened")
        open_rows = open_after.select(*SNAPSHOT_COLUMNS).withColumn("_batch", timestamp_literal(load_time))
        open_rows.observe(obs, opened).write.mode("overwrite").parquet(
            self.store.partition_path(SNAPSHOTS, SNAPSHOT_OPEN, load_time)
        )
        return int(obs.get["opened"])

    # rebuild ------------------------------------------------------------------------
    def stored_warehouse(self, run_ts: dt.datetime = marts.DEFAULT_RUN_TIME) -> StoredWarehouse:
        return StoredWarehouse(self.store, self.raw, self.schemas, run_ts)

    def publish_rebuild(self, releases: Releases, run_ts: dt.datetime = marts.DEFAULT_RUN_TIME) -> None:
        """Rebuild the business vault and marts as a new release.  Readers go on
        with the old one until every table is complete, also if this fails."""
        release = releases.begin()
        self.rebuild(run_ts, release)
        releases.publish(release)

    def rebuild(
        self, run_ts: dt.datetime = marts.DEFAULT_RUN_TIME, target: WarehouseStore | None = None
    ) -> dict[str, DataFrame]:
        """Build the business vault and marts from the stored raw vault and write
        them to ``target``, by default over those of this warehouse.

        Tables built on other rebuilt tables read them back from storage (the
        fact from the stored bridge, the customer dimension from the stored
        point-in-time table), so no join is computed twice.
        """
        wh = self.stored_warehouse(run_ts)
        target = target or self.store
        out: dict[str, DataFrame] = {}

        def store(name: str, df: DataFrame) -> DataFrame:
            docs = {c: COLUMN_DOCS[c] for c in df.columns if c in COLUMN_DOCS}
            out[name] = target.replace_table(df, LAYER_OF[name], name, TABLE_DOCS.get(name), docs)
            return out[name]

        # Independent rebuilds run as concurrent jobs; the customer dimension
        # and the fact follow the tables they are built from.
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            pit = pool.submit(store, "pit_customer", wh.pit_customer)
            bridge = pool.submit(store, "bridge_order_lines", wh.bridge_order_lines)
            rest = [pool.submit(store, n, wh.table(n)) for n in ("dim_products", "dim_date", "time_spine")]
            dims = pool.submit(lambda: store("dim_customers", marts.dim_customers(pit.result())))
            fact = pool.submit(lambda: store("fct_orders_daily", marts.fct_orders_daily(bridge.result(), run_ts)))
            for f in [pit, bridge, *rest, dims, fact]:
                f.result()
        return out

    def stored_tables(self) -> dict[str, DataFrame]:
        """Every stored table by name (raw vault, snapshot, rebuilt tables)."""
        tables: dict[str, DataFrame] = {}
        for t in RAW_VAULT_TABLES:
            tables[t] = self.store.read_history(RAW_VAULT, t, self.schemas[t])
        tables["snapshot_customers"] = self.snapshot()
        for t in REBUILT_TABLES:
            tables[t] = self.store.read_table(LAYER_OF[t], t)
        return tables

    def quality(self, run_ts: dt.datetime = marts.DEFAULT_RUN_TIME) -> DataFrame:
        """Run the quality suite over the stored warehouse and store the report
        under the run date."""
        tables = self.stored_tables()
        wh = self.stored_warehouse(run_ts)
        tables.update(self.raw)
        # Staged rows aren't kept: landing rows are smaller, and each check stages
        # only the columns it reads.
        tables.update({name: wh.table(name) for name in STAGE_SOURCE})
        report = suite.run_sales_suite(tables).withColumn("run_at", timestamp_literal(run_ts))
        path = f"{self.store.table_path(QUALITY, 'quality_report')}/run_date={run_ts.date().isoformat()}"
        report.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # re-delivery ----------------------------------------------------------------------
    def redeliver_satellite(self, table: str, corrected_raw: DataFrame, load_time: dt.datetime) -> int:
        """Replace ``table``'s rows of ``load_time`` for the keys of a corrected
        re-delivery, comparing it with the latest rows before that time; rows
        of other keys at that time and all older rows stay.  Returns the rows
        now stored under that load time."""
        stage_name, kind, spec = LOADERS[table]
        if kind != "sat":
            raise ValueError(f"{table} is not a satellite")
        newest = self.store.max_batch(RAW_VAULT, table, self.schemas[table])
        if newest is not None and load_time < newest:
            raise LateBatchError(f"re-delivery at {load_time} is older than stored load time {newest}")
        hk, hd, payload = spec
        staged = STAGERS[stage_name](corrected_raw).withColumn(LOAD_TIME, timestamp_literal(load_time))
        older = self.store.read_history(RAW_VAULT, table, self.schemas[table], before=load_time)
        delta = load_satellite(staged, hk, hd, payload, older)
        current = self.store.read_history(RAW_VAULT, table, self.schemas[table], only=load_time)
        kept = None if current is None else current.join(staged.select(hk).distinct(), hk, "left_anti")
        new_rows = delta if kept is None else kept.unionByName(delta)
        # The partition being replaced is also read above: cut the lineage by
        # checkpointing to the shared checkpoint folder before overwriting.
        materialised = new_rows.checkpoint(eager=True)
        return self.store.write_batch(materialised, RAW_VAULT, table, load_time)

    def repair_satellite(self, table: str, corrected_raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        """Put ``corrected_raw`` in the place of the extracts from ``first`` to
        ``last``, and return the whole satellite as if they had always been so.

        Only keys that the old or the corrected extracts hold can change, and only
        from ``first`` on.  Their later extracts are compared again, as a row may now
        be a change or no longer be one.  Batches without rows of these keys are not
        written.  Repeating a repair changes nothing.
        """
        stage_name, kind, (hk, hd, payload) = LOADERS[table]
        if kind != "sat":
            raise ValueError(f"{table} is not a satellite")
        schema, stage = self.schemas[table], STAGERS[stage_name]
        since = dt.datetime.combine(first, dt.time())
        landed = self.raw[STAGE_SOURCE[stage_name]].filter(F.col("extract_date") >= F.lit(first))
        replaced = F.col("extract_date") <= F.lit(last)
        keys = stage(landed.filter(replaced)).select(hk).union(stage(corrected_raw).select(hk)).distinct()
        keys = keys.checkpoint()
        older = self.store.read_history(RAW_VAULT, table, schema, before=since)
        stored = self.store.read_history(RAW_VAULT, table, schema).filter(F.col(LOAD_TIME) >= timestamp_literal(since))
        now = stage(landed.filter(~replaced).unionByName(corrected_raw)).join(keys, hk, "left_semi")
        prior = latest_change_hash(older.join(keys, hk, "left_semi"), hk, hd)
        # The batches written below are also read here, so the rows are checkpointed.
        rows = satellite_history(now, hk, hd, payload, prior).checkpoint()
        touched = rows.select(LOAD_TIME).union(stored.join(keys, hk, "left_semi").select(LOAD_TIME)).distinct()
        times = [row[0] for row in touched.collect()]  # at most one per extract
        others = stored.join(keys, hk, "left_anti").filter(F.col(LOAD_TIME).isin(times)).checkpoint()
        self.store.replace_batches(others.unionByName(rows), RAW_VAULT, table, times)
        return self.store.read_history(RAW_VAULT, table, schema)
