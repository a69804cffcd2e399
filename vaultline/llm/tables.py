"""Reading inputs and keeping intermediate tables for the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    This cuts lineage, so a lost executor costs no recomputation of earlier
    steps, and both sides of a later join start from plain scans, which lets
    adaptive execution split their hot keys.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(rows: DataFrame, key: str, size: int, count: int | None = None) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``key``.

    Only rows under a limit worked out from the number of rows (``count``, if
    known) are sorted, so that tasks together send the driver little more than
    ``size`` rows, however many tasks there are.
    """
    count = rows.count() if count is None else count
    order = F.xxhash64(key)
    wanted = size + 10 * size**0.5 + 100
    if wanted < count:
        rows = rows.filter(order < int(wanted / count * 2**64) - 2**63)
    return rows.orderBy(order, key).limit(size)


def text_slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``size`` bytes of ``text``, so that
    what is derived from texts stays small as well.  No text is cut: one longer
    than that makes a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        done = ends[start] - lengths[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
