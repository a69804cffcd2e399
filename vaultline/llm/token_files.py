"""Token ids of a corpus as Parquet files made for selective reading.

Each row is one document: its id, its number of tokens, where it starts, and
the ids as a list column.  Ids are dictionary encoded (a vocabulary is far
smaller than a row group), the growing numbers delta encoded.  Rows lie in
ascending ``doc_id`` order, row groups are small and pages indexed, so a reader
that needs a few documents, or only lengths, skips everything else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.tables import text_slices
from vaultline.llm.word_tokens import word_tokens

# Parquet writer settings: version 2 pages delta-encode what has no dictionary;
# each page carries its smallest and largest doc_id in the column index.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}
FILE = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, tokens array<int>"


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, start = TaskContext.get().partitionId(), 0
    for batch in (part for whole in batches for part in text_slices(whole)):
        ids = word_tokens(tokenizer_file).encode(batch.column("text"))
        ends = ids.offsets.to_numpy()[1:]
        tokens = np.insert(ids.flatten().to_numpy(), ends, end_id)
        counts = np.diff(ids.offsets.to_numpy()).astype(np.int64) + 1
        offsets = np.r_[0, np.cumsum(counts)]
        yield pa.record_batch(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.full(len(counts), shard, np.int32)),
                pa.array(start + offsets[:-1]),
                pa.array(counts),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens)),
            ],
            ["doc_id", "shard", "shard_start", "n_tokens", "tokens"],
        )
        start += int(offsets[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids to the
    new folder ``path`` in ascending ``doc_id`` order.

    Takes ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored.  A NULL or empty text is the end id alone.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda b: _encode(b, tokenizer_file, end_id), FILE).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start`` (tokens of all documents before it), ``n_tokens`` and
    ``tokens``.  Columns that aren't used aren't read, and filters on
    ``doc_id`` skip row groups and pages."""
    files = spark.read.schema(FILE).parquet(path)
    # One row for each file written, so this table stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        data, at = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        yield pa.record_batch(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def checksums(tokens: DataFrame) -> DataFrame:
    """Each document's start, length and CRC-32 of its ids as little-endian
    unsigned 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
