"""Packing of token sequences into batches with little padding.

Sequences are padded to the upper length of their bucket.  The bucket limits
come from dynamic programming over the histogram of all lengths and waste the
fewest padding tokens possible for that number of buckets.  Batches are filled
inside a bucket up to a token budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.tables import stored, text_slices
from vaultline.llm.word_tokens import word_tokens

SEQUENCES_PER_SHARD = 50_000


def best_limits(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``counts[n]`` is the number of sequences of length ``n``.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.r_[0, np.cumsum(counts[lengths])].astype(np.int64)
    # Slots used when lengths a..b-1 share a bucket: their number times the
    # largest.  Padding is that less the tokens, which are the same in any case.
    cost = np.where(np.arange(len(lengths) + 1), np.iinfo(np.int64).max // 4, 0)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        best, choice = cost.copy(), np.full(len(cost), -1)
        for end in range(1, len(cost)):
            slots = cost[:end] + (number[end] - number[:end]) * lengths[end - 1]
            start = int(slots.argmin())
            if slots[start] < best[end]:
                best[end], choice[end] = slots[start], start
        cost = best
        choices.append(choice)
    limits, end = [], len(lengths)
    for choice in reversed(choices):
        if choice[end] >= 0:
            limits.append(int(lengths[end - 1]))
            end = int(choice[end])
    return limits[::-1]


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, max_length: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole)):
        ids = word_tokens(tokenizer_file).encode(batch.column("text"))
        ends = ids.offsets.to_numpy()[1:]
        tokens = np.insert(ids.flatten().to_numpy(), ends, end_id)
        sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64) + 1
        parts = -(-sizes // max_length)
        row = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = (np.cumsum(sizes) - sizes)[row] + part * max_length
        sequences = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(tokens)].astype(np.int32)), pa.array(tokens))
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(part.astype(np.int32)), pa.array(sizes[row]), sequences],
            ["doc_id", "part", "n_tokens", "tokens"],
        )


def pack_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and pack the ids.

    Takes ``doc_id`` (unique, not NULL) and ``text``; a NULL or empty text is the end
    token alone, other columns are ignored.  Returns the rows of
    ``pack`` with each sequence's ids in ``tokens``, so batches can be filled
    without the texts.
    """
    encoded = docs.select("doc_id", "text").mapInArrow(
        lambda b: _sequences(b, tokenizer_file, end_id, max_length),
        "doc_id bigint, part int, n_tokens bigint, tokens array<int>",
    )
    sequences = stored(encoded, "packing-tokens")
    places = pack(sequences.filter("part = 0").select("doc_id", "n_tokens"), max_length)
    return places.join(sequences.drop("n_tokens"), ["doc_id", "part"]).select(*places.columns, "tokens")


def pack(lengths: DataFrame, max_length: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every token of every document to a batch.

    Takes ``doc_id`` (unique) and ``n_tokens``.  A document longer than
    ``max_length`` becomes several sequences, so nothing is dropped; NULL and
    non-positive lengths give no sequence.  Returns one row per sequence:
    ``doc_id, part`` (from 0), ``first_token`` and ``n_tokens``,
    ``padded_length`` (the bucket's limit), ``batch_id`` and ``slot`` (row in
    the batch).  A batch holds as many sequences of its bucket as its token
    budget allows, at least one.
    """
    part = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_tokens") / max_length).cast("int") - 1)).alias("part")
    sequences = stored(
        lengths.filter("n_tokens > 0")
        .select("doc_id", "n_tokens", part)
        .select(
            "doc_id",
            "part",
            (F.col("part") * F.lit(max_length).cast("bigint")).alias("first_token"),
            F.least(F.col("n_tokens") - F.col("part") * max_length, F.lit(max_length)).cast("int").alias("n_tokens"),
        ),
        "packing-sequences",
    )
    counts = np.zeros(max_length + 1, np.int64)
    for length, count in sequences.groupBy("n_tokens").count().collect():  # at most max_length rows
        counts[length] = count
    limits = best_limits(counts, buckets) or [max_length]
    # Numbers inside a bucket are given out shard by shard: a shard's rows are
    # numbered in one task, its first number follows from the shards' sizes.
    shards = max(1, math.ceil(int(counts.sum()) / SEQUENCES_PER_SHARD))
    bucket = F.array_size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("n_tokens")))
    dealt = sequences.withColumn("bucket", bucket).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "part"), F.lit(shards)).cast("int")
    )
    sizes = dealt.groupBy("bucket", "shard").count()
    before = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("bucket", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("doc_id", "part")) - 1
    limit = F.element_at(F.array(*map(F.lit, limits)), F.col("bucket") + 1)
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / limit))
    place = F.col("first") + F.col("number")
    return (
        dealt.withColumn("number", number)
        .join(firsts, ["bucket", "shard"])
        .select(
            "doc_id",
            "part",
            "first_token",
            "n_tokens",
            limit.alias("padded_length"),
            F.concat_ws("-", limit, F.floor(place / rows)).alias("batch_id"),
            (place % rows).cast("int").alias("slot"),
        )
    )
