"""Removal of passages that repeat across documents.

Seed and extend: every run of ``min_words`` words holds at least one winnowed
anchor (the smallest hash of a few consecutive words), so two documents that
share such a passage share an anchor.  Documents are joined on their anchors,
and the match around a shared anchor is extended both ways: first over the
whole stretch the anchor governs, then, where stretches differ, window by
window.  What is left are the maximal repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored

ANCHOR_WORDS = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _anchors(words: list[bytes], min_words: int) -> np.ndarray:
    """For each window of ``min_words`` words its smallest anchor hash."""
    size = min(ANCHOR_WORDS, min_words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    grams = hashes[:count].copy()
    for i in range(1, size):
        grams = grams * _STEP + hashes[i : i + count]
    grams = (grams ^ (grams >> np.uint64(31))) * _STEP
    width, span = min_words - size + 1, 1
    while span * 2 <= width:
        grams = np.minimum(grams[:-span], grams[span:])
        span *= 2
    return np.minimum(grams[: len(words) - min_words + 1], grams[width - span :])


def _digest(words: list[bytes]) -> tuple[int, int]:
    value = xxhash.xxh3_128_intdigest(b" ".join(words))
    return (value >> 64) - (1 << 63), (value & ((1 << 64) - 1)) - (1 << 63)


def _columns(batch: pa.RecordBatch, *names: str) -> list[list]:
    table = batch.select(list(names))
    return [
        (c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in table.columns
    ]


STRETCH = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32())]
    + [(c, pa.int64()) for c in ("anchor", "d1", "d2")]
)


def _stretches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of consecutive windows with the same anchor."""
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(*_columns(batch, "doc_id", "text"), strict=True):
            words = (text or b"").split()
            if len(words) < min_words:
                continue
            best = _anchors(words, min_words)
            starts = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
            sizes = np.diff(np.r_[starts, len(best)])
            anchors = best[starts].view(np.int64)
            for start, size, anchor in zip(starts.tolist(), sizes.tolist(), anchors.tolist(), strict=True):
                rows.append((doc_id, start, size, anchor, *_digest(words[start : start + size - 1 + min_words])))
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), STRETCH, strict=True)], STRETCH)


WINDOW = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("d1", pa.int64()), ("d2", pa.int64())])


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the listed stretches of a document."""
    for batch in batches:
        for doc_id, text, spans in zip(*_columns(batch, "doc_id", "text", "spans"), strict=True):
            words = text.split()
            at = [i for s in spans for i in range(s["start"], s["start"] + s["size"])]
            digests = [_digest(words[i : i + min_words]) for i in at]
            d1, d2 = zip(*digests, strict=True)
            yield pa.record_batch([pa.array([doc_id] * len(at), pa.int64()), pa.array(at, pa.int32()), pa.array(d1, pa.int64()), pa.array(d2, pa.int64())], WINDOW)


KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
    + [("repeats", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.string())]
)


def _without(words: list[bytes], spans: list[dict] | None, min_words: int) -> tuple[list[dict], list[bytes]]:
    """The maximal repeats that the listed window starts form, and the words
    outside them."""
    merged: list[dict] = []
    for s in sorted(spans or [], key=lambda s: s["start"]):
        start, end = s["start"], s["start"] + s["size"] - 1 + min_words
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    kept, at = [], 0
    for s in merged:
        kept += words[at : s["start"]]
        at = s["end"]
    return merged, kept + words[at:]


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*_columns(batch, "doc_id", "text", "spans"), strict=True):
            words = (text or b"").split()
            repeats, kept = _without(words, spans, min_words)
            rows.append((doc_id, len(words), len(words) - len(kept), repeats, b" ".join(kept).decode()))
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), KEPT, strict=True)], KEPT)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"{f.name} {names.get(f.type, 'array<struct<start:int,end:int>>')}" for f in schema)


def repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Windows of ``min_words`` words that also start in a document with a
    smaller ``doc_id``, as ``doc_id, start, size``: ``size`` windows, the first
    at word ``start``."""
    texts = docs.select("doc_id", "text")
    stretches = stored(texts.mapInArrow(lambda b: _stretches(b, min_words), _ddl(STRETCH)), "repeat-stretches")
    seeds = stored(
        stretches.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("d1") < F.max("d1")).alias("varied"))
        .filter("low < high")
        .select("anchor", "varied"),
        "repeat-seeds",
    )
    shared = stored(stretches.join(seeds, "anchor").drop("anchor"), "repeat-shared")
    first = stored(shared.groupBy("d1", "d2").agg(F.min("doc_id").alias("first_id")), "repeat-firsts")
    judged = stored(
        shared.join(first, ["d1", "d2"])
        .filter("first_id < doc_id or varied")
        .select("doc_id", "start", "size", (F.col("first_id") == F.col("doc_id")).alias("open")),
        "repeat-judged",
    )
    # The first document with a stretch stands for all others with the same
    # one, so only its windows are compared with those of differing stretches.
    spans = F.collect_list(F.struct("start", "size")).alias("spans")
    windows = stored(
        texts.join(judged.filter("open").groupBy("doc_id").agg(spans), "doc_id").mapInArrow(
            lambda b: _windows(b, min_words), _ddl(WINDOW)
        ),
        "repeat-windows",
    )
    low = stored(
        windows.groupBy("d1", "d2")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .filter("low < high")
        .drop("high"),
        "repeat-lows",
    )
    single = windows.join(low, ["d1", "d2"]).filter("low < doc_id").select("doc_id", "start", F.lit(1).alias("size"))
    return judged.filter("not open").select("doc_id", "start", "size").union(single)


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every passage of at least ``min_words`` words that an earlier
    document (smaller ``doc_id``) holds as well.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Words
    are separated by ASCII white space.  Returns one row per document:
    ``doc_id, n_words, n_removed, repeats`` (maximal word spans, end exclusive)
    and ``kept_text``, the other words joined by one space.  Texts that are
    NULL, empty or shorter than ``min_words`` words lose nothing; a passage
    repeated only inside one document stays.
    """
    spans = stored(
        repeated_windows(docs, min_words)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans")),
        "repeat-spans",
    )
    return (
        docs.select("doc_id", "text")
        .join(spans, "doc_id", "left")
        .mapInArrow(lambda b: _cut(b, min_words), _ddl(KEPT))
    )
