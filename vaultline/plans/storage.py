"""Warehouse storage on plain Parquet.

Layout under a warehouse root folder::

    <root>/<layer>/<table>/                       rebuilt tables, replaced whole
    <root>/<layer>/<table>/batch=<load time>/     history tables, one folder per batch

History tables (hubs, links, satellites, snapshot parts) keep each batch in its
own partition.  A batch's rows are always computed from the partitions *before*
it, and writing a batch replaces exactly its own partition.  So:

* applying a batch again (a restart after a crash, part way through a table or
  not) rewrites the same partition with the same rows: no duplicates;
* a corrected re-delivery under the same load time replaces the rows of that
  load time and leaves older batches untouched;
* readers can prune to the batches they need by load time.

Table and column descriptions travel with the data: column comments are kept
in the Parquet schema metadata and the table description in a small
``_table.json`` beside the files; :func:`register` also puts both in the
session catalog.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators.history import LOAD_TIME
from vaultline.sources import landing

PARTITION = "batch"
# Hash keys take most of the room, and this halves their digits; Spark's default
# codec stores them at full length.
CODEC = "zstd"


def _batch_text(ts: dt.datetime | dt.date) -> str:
    """A load time as a folder name; names sort like the times."""
    moment = ts if isinstance(ts, dt.datetime) else dt.datetime.combine(ts, dt.time())
    fraction = f".{moment.microsecond:06d}".rstrip("0").rstrip(".")
    return f"{moment:%Y-%m-%dT%H-%M-%S}{fraction}"


def _batch_time(text: str) -> dt.datetime:
    """The load time that a folder name of :func:`_batch_text` stands for."""
    return dt.datetime.strptime(text if "." in text else f"{text}.0", "%Y-%m-%dT%H-%M-%S.%f")


def _batch_column(ts_col: str) -> Column:
    """The same name from a column of times."""
    return F.translate(F.col(ts_col).cast("timestamp_ntz").cast("string"), " :", "T-")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file through the Hadoop file system."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, read without the rest."""
    fs, p = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        java_io = spark.sparkContext._jvm.java.io
        return java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


class WarehouseStore:
    """Tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths ---------------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def partition_path(self, layer: str, name: str, batch: dt.datetime | dt.date) -> str:
        return f"{self.table_path(layer, name)}/{PARTITION}={_batch_text(batch)}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.table_path(layer, name))

    # rebuilt tables --------------------------------------------------------------
    def replace_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        description: str | None = None,
        column_docs: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a rebuilt table, storing its descriptions; returns the
        stored table."""
        path = self.table_path(layer, name)
        documented = with_column_docs(df, column_docs or {})
        documented.write.mode("overwrite").parquet(path, compression=CODEC)
        if description is not None or column_docs:
            write_text(
                self.spark,
                f"{path}/_table.json",
                json.dumps({"table": name, "description": description, "columns": dict(column_docs or {})}),
            )
        return self.spark.read.parquet(path)

    def read_table(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(layer, name))

    def table_docs(self, layer: str, name: str) -> dict | None:
        text = read_text(self.spark, f"{self.table_path(layer, name)}/_table.json")
        return None if text is None else json.loads(text)

    # history tables -----------------------------------------------------------------
    def read_history(
        self,
        layer: str,
        name: str,
        schema: T.StructType,
        before: dt.datetime | None = None,
        only: dt.datetime | None = None,
    ) -> DataFrame | None:
        """A partitioned history table with its declared schema (the partition
        column dropped), optionally just the batches loaded before ``before``,
        or the one loaded at ``only``.  None when the table does not exist yet."""
        if not self.exists(layer, name):
            return None
        full = T.StructType([*schema.fields, T.StructField(PARTITION, T.StringType())])
        df = self.spark.read.schema(full).option("basePath", self.table_path(layer, name)).parquet(
            self.table_path(layer, name)
        )
        if before is not None:
            df = df.filter(F.col(PARTITION) < F.lit(_batch_text(before)))
        if only is not None:
            df = df.filter(F.col(PARTITION) == F.lit(_batch_text(only)))
        return df.drop(PARTITION)

    def write_batch(self, df: DataFrame, layer: str, name: str, batch: dt.datetime) -> int:
        """Replace one batch's partition with ``df`` and return the number of
        rows written, counted by an observation while writing."""
        from pyspark.sql import Observation

        obs = Observation(f"rows_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(self.partition_path(layer, name, batch), compression=CODEC)
        return int(obs.get["rows"])

    def write_batches(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        ts_col: str = LOAD_TIME,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write rows of many batches at once, each into its batch partition
        (replacing those partitions only), and return (ts_col, rows) counts.

        The rows are persisted once so that writing and counting read the
        same computed rows; the counts are a small aggregate of them.

        ``finish`` makes the rows to store out of those of ``df``, one for one, after
        they were dealt out to tasks.  Digests are best made there, as they take much
        more room in a shuffle than the texts they come from.
        """
        parted = df.withColumn(PARTITION, _batch_column(ts_col))
        parted = parted.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Range-partition by batch, then by the first (key) column: each
            # task writes few batch folders, and a large batch is split over
            # many tasks instead of landing in one.  A table that does not
            # exist yet is written in one go; otherwise only the partitions of
            # the batches present are replaced.
            dealt = parted.repartitionByRange(F.col(PARTITION), F.col(df.columns[0]))
            writer = (finish(dealt) if finish else dealt).write.mode("overwrite")
            if self.exists(layer, name):
                writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(PARTITION).parquet(self.table_path(layer, name), compression=CODEC)
            counts = parted.groupBy(ts_col).agg(F.count(F.lit(1)).alias("rows")).collect()
        finally:
            parted.unpersist()
        return self.spark.createDataFrame(
            [(r[0], int(r[1])) for r in counts],
            T.StructType([T.StructField(ts_col, T.TimestampNTZType()), T.StructField("rows", T.LongType())]),
        )

    def append_widened(self, df: DataFrame, layer: str, name: str, schema: T.StructType) -> T.StructType:
        """Write batches that may bring new columns, and return the table's schema
        from now on.

        ``schema`` is the table's own, unless it was widened before.  The new
        schema is recorded beside the files first; rows stored earlier stay as they
        are and read NULL in the new columns.
        """
        widened = landing.widen_schema(self.widened_schema(layer, name) or schema, df.schema)
        write_text(self.spark, f"{self.table_path(layer, name)}/_schema.json", widened.json())
        self.write_batches(df, layer, name)
        return widened

    def widened_schema(self, layer: str, name: str) -> T.StructType | None:
        """The schema recorded for a table that got new columns, if it did."""
        text = read_text(self.spark, f"{self.table_path(layer, name)}/_schema.json")
        return None if text is None else T.StructType.fromJson(json.loads(text))

    def replace_batches_from(self, df: DataFrame, layer: str, name: str, since: dt.datetime) -> None:
        """Write rows loaded at ``since`` or later, replacing all stored batches
        from then on, also those that ``df`` has no row of."""
        written = {row[0] for row in self.write_batches(df, layer, name).collect()}
        for time in self._batch_times(layer, name):
            if time >= since and time not in written:
                self.write_batch(df.limit(0), layer, name, time)

    def replace_batches(self, df: DataFrame, layer: str, name: str, times: Iterable[dt.datetime]) -> None:
        """Write the batches loaded at ``times``, all of whose rows ``df`` holds; a
        batch that it has no row of becomes empty."""
        written = {row[0] for row in self.write_batches(df, layer, name).collect()}
        for time in set(times) - written:
            self.write_batch(df.limit(0), layer, name, time)

    def _batch_times(self, layer: str, name: str) -> list[dt.datetime]:
        """The load times that a history table has a folder for, in order."""
        names = child_names(self.spark, self.table_path(layer, name))
        return sorted(_batch_time(n.partition("=")[2]) for n in names if n.startswith(f"{PARTITION}="))

    def max_batch(
        self, layer: str, name: str, schema: T.StructType, before: dt.datetime | None = None
    ) -> dt.datetime | None:
        """The newest load time that a history table holds rows of, optionally
        older than ``before``.

        Taken from the folder names; only a batch that stored nothing makes it
        look at the next older one.
        """
        for time in reversed(self._batch_times(layer, name)):
            if (before is None or time < before) and not self.read_history(layer, name, schema, only=time).isEmpty():
                return time
        return None


def with_column_docs(df: DataFrame, docs: Mapping[str, str]) -> DataFrame:
    """Attach column comments as schema metadata (kept in Parquet files)."""
    for col, text in docs.items():
        if col in df.columns:
            df = df.withMetadata(col, {"comment": text})
    return df


def register(spark: SparkSession, database: str, name: str, path: str, description: str | None) -> None:
    """Register a stored table in the session catalog with its description."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", description=description)
