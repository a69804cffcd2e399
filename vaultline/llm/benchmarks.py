"""Removal of benchmark passages from training text.

The windows of all benchmark items, a few consecutive normalised words each,
form a hash set that is broadcast to the tasks scanning the documents.  A hit
counts only if the words themselves are the same.  A set never holds more than
``BLOCK_BYTES`` of benchmark text: larger benchmarks are split into several
sets, and the documents are scanned once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored

BLOCK_BYTES = 4 << 20
PIECE_WORDS = 2_000
# Digits, lower-case ASCII letters, and all bytes of characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FOUND = "doc_id bigint, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normalised_words(text: str | None) -> list[bytes]:
    """The words that are compared, in UTF-8; only A-Z are lower-cased."""
    return WORD.findall((text or "").encode().lower())


class WindowSet:
    """The windows of some benchmark pieces, to be looked up in documents.

    Words are numbered from 1.  Windows of one length are kept as sorted hashes,
    each with a place where its words can be read and the items that hold it.
    """

    def __init__(self, pieces: list[tuple[str, bytes]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in pieces})
        rank = {item: n for n, item in enumerate(self.items)}
        words, starts, at = [], {}, 0
        for item, piece in pieces:
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in piece.split()]
            length = min(window, len(own))
            starts.setdefault(length, []).extend((at + i, rank[item]) for i in range(len(own) - length + 1))
            words += own
            at += len(own)
        self.words = np.array(words, np.int64)
        self.by_length = {length: self._index(length, np.array(found)) for length, found in starts.items()}

    def _index(self, length: int, found: np.ndarray) -> tuple:
        """Hashes under the first multiplier that gives different windows
        different hashes, so that one comparison of words settles a hit."""
        draw = np.random.default_rng(length)
        while True:
            factors = draw.integers(1, 1 << 63, length).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = self._hashes(self.words, found[:, 0], factors)
            order = np.lexsort((found[:, 1], hashes))
            first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
            sizes = np.diff(np.r_[first, len(order)])
            places = found[order, 0]
            told = np.repeat(places[first], sizes)
            if all(np.array_equal(self.words[places + i], self.words[told + i]) for i in range(length)):
                return factors, hashes[order][first], places[first], np.r_[first, len(order)], found[order, 1]

    @staticmethod
    def _hashes(words: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for i, factor in enumerate(factors):
            mixed = words[starts + i].astype(np.uint64) * factor
            total += mixed ^ (mixed >> np.uint64(29))
        return total

    def find(self, words: list[bytes]) -> tuple[list[dict], list[str]]:
        """Merged spans of words covered by windows, and the items with such
        windows."""
        own = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        unknown = np.r_[0, np.cumsum(own == 0)]
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for length, (factors, hashes, places, first, ranks) in self.by_length.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            wanted = self._hashes(own, starts, factors)
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[at] == wanted
            starts, at = starts[hit], at[hit]
            same = np.ones(len(starts), bool)
            for i in range(length):
                same &= own[starts + i] == self.words[places[at] + i]
            starts = starts[same]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            for window in np.unique(at[same]).tolist():
                items.update(ranks[first[window] : first[window + 1]].tolist())
        covered = np.diff(np.r_[0, np.cumsum(edges) > 0, 0].astype(np.int8))
        spans = zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist(), strict=True)
        return [{"start": a, "end": b} for a, b in spans], [self.items[i] for i in sorted(items)]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Items as normalised words, long ones cut into pieces that overlap by all
    but one word of a window, so that each window lies in a piece."""
    for batch in batches:
        found = []
        for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = normalised_words(text)
            for at in range(0, max(1, len(words) - window + 1) if words else 0, PIECE_WORDS):
                found.append((item, b" ".join(words[at : at + PIECE_WORDS + window - 1])))
        items, pieces = zip(*found, strict=True) if found else ((), ())
        yield pa.record_batch([pa.array(items, pa.string()), pa.array(pieces, pa.binary())], ["item", "piece"])


def _scan(docs: DataFrame, windows: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = normalised_words(text.as_py())
                covered, named = windows.value.find(words)
                counts.append(len(words))
                spans.append(covered)
                items.append(named)
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Takes ``doc_id`` (unique, not NULL) and ``text`` of documents, ``item_id``
    and ``text`` of the benchmark; other columns are ignored.  A window is
    ``window`` consecutive words; an item with fewer words, but not none, is one
    window.  Returns one row per document: ``doc_id, n_words, n_hit, spans``
    (word positions, end exclusive, ascending; those of different parts of a
    large benchmark may overlap) and ``items``, the ids as sorted strings.  NULL
    and empty texts have no words, and a NULL ``item_id`` counts as an empty
    one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    pieces = stored(items.mapInArrow(lambda b: _pieces(b, window), "item string, piece binary").distinct(), "benchmark-pieces")
    size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    blocks, found = -(-size // BLOCK_BYTES) or 1, None
    for block in range(blocks):
        own = pieces.filter(F.pmod(F.xxhash64("item", "piece"), F.lit(blocks)) == block).collect()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([(r.item, bytes(r.piece)) for r in own], window))
        part = stored(_scan(docs, windows), "benchmark-hits")
        windows.unpersist()
        found = part if found is None else found.union(part)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def without_words(text: str, spans: list[dict]) -> str:
    """The text without the words of the spans and what stands between them."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.lower())]
    kept, done = [], 0
    for span in spans:
        start, end = places[span["start"]][0], places[span["end"] - 1][1]
        kept.append(data[done : max(start, done)])
        done = max(end, done)
    return b"".join([*kept, data[done:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, drop_documents: bool = False) -> DataFrame:
    """The documents, with all their columns, without passages of the benchmark.

    Words that ``find_passages`` reports are cut from ``text``; with
    ``drop_documents`` every document that holds any goes instead.  Other texts
    stay as they are, NULL ones too.
    """
    hits = stored(find_passages(docs, benchmark, window).filter("n_hit > 0").select("doc_id", "spans"), "benchmark-spans")
    if drop_documents:
        return docs.join(hits, "doc_id", "left_anti").select(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = batch.column("row"), []
            fields = [row.field(i) for i in range(row.type.num_fields)]
            at = row.type.get_field_index("text")
            for text, spans in zip(fields[at], batch.column("spans"), strict=True):
                texts.append(without_words(text.as_py(), spans.as_py()) if spans.is_valid else text.as_py())
            fields[at] = pa.array(texts, fields[at].type)
            yield pa.record_batch(fields, [f.name for f in row.type])

    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(hits, "doc_id", "left").select("row", "spans").mapInArrow(cut, docs.schema)
