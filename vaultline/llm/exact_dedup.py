"""Exact duplicates through an updatable index of text digests.

The index is split into shards by digest.  Each shard keeps a cuckoo filter of
its live digests and the digests themselves, laid out in the filter's buckets.
A digest the filter doesn't know is new; a hit is verified against the digests
stored in the two buckets it may lie in.  A shard whose filter overflows is
rebuilt twice as large from its stored digests.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored

SLOTS = 4
MAX_MOVES = 200
MIN_SHARDS = 64
DIGESTS_PER_SHARD = 100_000


class DigestShard:
    """A cuckoo filter over 32-byte digests, beside the digests it stands for."""

    def __init__(self, buckets: int = 64, marks: bytes = b"") -> None:
        self.buckets = buckets  # a power of two
        self.marks = array("H", marks or bytes(2 * SLOTS * buckets))
        self.held: dict[int, dict[bytes, list[int]]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's mark and its two buckets."""
        mark = int.from_bytes(digest[8:10], "little") or 1
        home = int.from_bytes(digest[10:18], "little") & (self.buckets - 1)
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def _row(self, bucket: int) -> array:
        return self.marks[bucket * SLOTS : (bucket + 1) * SLOTS]

    def find(self, digest: bytes) -> list[int] | None:
        """``[first_id, copies]`` of a live digest."""
        mark, one, two = self._places(digest)
        if mark not in self._row(one) and mark not in self._row(two):
            return None
        return self.held.get(one, {}).get(digest)

    def attach(self, digest: bytes, entry: list[int]) -> None:
        """Lay out a stored digest whose mark the filter already holds."""
        self.held.setdefault(self._places(digest)[1], {})[digest] = entry

    def insert(self, digest: bytes, entry: list[int]) -> None:
        """Add a digest that isn't live."""
        self.attach(digest, entry)
        if not self._place_mark(digest):
            self._grow()

    def _place_mark(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            if 0 in (row := self._row(bucket)):
                self.marks[bucket * SLOTS + row.index(0)] = mark
                return True
        bucket = two
        for move in range(MAX_MOVES):
            at = bucket * SLOTS + move % SLOTS
            mark, self.marks[at] = self.marks[at], mark
            bucket = self._other(bucket, mark)
            if 0 in (row := self._row(bucket)):
                self.marks[bucket * SLOTS + row.index(0)] = mark
                return True
        return False

    def _grow(self) -> None:
        entries = list(self.entries())
        while True:
            self.buckets *= 2
            self.marks = array("H", bytes(2 * SLOTS * self.buckets))
            self.held = {}
            for digest, entry in entries:
                self.attach(digest, entry)
            if all(self._place_mark(digest) for digest, _ in entries):
                return

    def remove(self, digest: bytes) -> None:
        """Take out a live digest."""
        mark, one, two = self._places(digest)
        del self.held[one][digest]
        bucket = one if mark in self._row(one) else two
        self.marks[bucket * SLOTS + self._row(bucket).index(mark)] = 0

    def entries(self) -> Iterator[tuple[bytes, list[int]]]:
        for bucket in self.held.values():
            yield from bucket.items()


ENTRY = "shard int, digest binary, first_id bigint, copies bigint, buckets int, marks binary"


def _update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """Apply changes to one shard.  ``replace`` rows set a digest's state, and
    remove it at zero copies; other rows add documents to it."""
    shard_id = int((old if len(old) else new)["shard"].iloc[0])
    filters = old[old["digest"].isna()]
    shard = DigestShard(int(filters["buckets"].iloc[0]), filters["marks"].iloc[0]) if len(filters) else DigestShard()
    keys = old[old["digest"].notna()]
    for digest, first_id, copies in zip(keys["digest"], keys["first_id"], keys["copies"], strict=True):
        shard.attach(bytes(digest), [int(first_id), int(copies)])
    for digest, first_id, copies, replace in zip(new["digest"], new["first_id"], new["copies"], new["replace"], strict=True):
        digest = bytes(digest)
        live = shard.find(digest)
        if live is None:
            if copies:
                shard.insert(digest, [int(first_id), int(copies)])
        elif replace and not copies:
            shard.remove(digest)
        elif replace:
            live[:] = [int(first_id), int(copies)]
        else:
            live[:] = [min(live[0], int(first_id)), live[1] + int(copies)]
    rows = [(shard_id, digest, *entry, None, None) for digest, entry in shard.entries()]
    rows.append((shard_id, None, None, None, shard.buckets, shard.marks.tobytes()))
    frame = pd.DataFrame(rows, columns=["shard", "digest", "first_id", "copies", "buckets", "marks"])
    return frame.astype({"first_id": "Int64", "copies": "Int64", "buckets": "Int32"})


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a batch counted by digest, so that a text repeated many
    times reaches its shard as a few rows."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("doc_id", "count")])
        yield from counted.select(["digest", "doc_id_min", "doc_id_count"]).rename_columns(
            ["digest", "first_id", "copies"]
        ).combine_chunks().to_batches()


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Live documents grouped by equal text; every change returns a new index.

    Documents need a unique ``doc_id`` and a ``text``; other columns are
    ignored.  An empty index is ``DigestIndex.of(no_documents)``.
    """

    def __init__(self, documents: DataFrame, entries: DataFrame, shards: int) -> None:
        self.documents, self.entries, self.shards = documents, entries, shards

    @classmethod
    def of(cls, docs: DataFrame) -> DigestIndex:
        """An index of ``docs``."""
        members = cls._members(docs)
        empty = docs.sparkSession.createDataFrame([], ENTRY)
        return cls(members, empty, cls._shards_for(members))._changed(members, cls._additions(members))

    @staticmethod
    def _shards_for(members: DataFrame) -> int:
        """How many shards keep each within the size that one task handles."""
        count = max(members.count(), 1)
        return MIN_SHARDS * 2 ** max(0, math.ceil(math.log2(count / MIN_SHARDS / DIGESTS_PER_SHARD)))

    @staticmethod
    def _members(docs: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
        return stored(docs.select(F.col("doc_id").cast("bigint"), digest), "digest-documents")

    @staticmethod
    def _additions(members: DataFrame) -> DataFrame:
        return members.mapInArrow(_partial, "digest binary, first_id bigint, copies bigint").withColumn(
            "replace", F.lit(False)
        )

    def _changed(self, documents: DataFrame, changes: DataFrame) -> DigestIndex:
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int")
        grouped = self.entries.groupBy("shard").cogroup(changes.withColumn("shard", shard).groupBy("shard"))
        return DigestIndex(documents, stored(grouped.applyInPandas(_update, ENTRY), "digest-entries"), self.shards)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """The index with more documents, whose ids must be new.  An index that
        outgrows its shards gets more of them first."""
        members = self._members(docs)
        documents = stored(self.documents.union(members), "digest-documents")
        return self._with_shards(self._shards_for(documents))._changed(documents, self._additions(members))

    def _with_shards(self, shards: int) -> DigestIndex:
        """The same index over at least ``shards`` shards; new ones are filled, and
        their filters made, from the stored digests."""
        if shards <= self.shards:
            return self
        keys = self.entries.filter("digest is not null").select("digest", "first_id", "copies")
        empty = DigestIndex(self.documents, self.entries.limit(0), shards)
        return empty._changed(self.documents, keys.withColumn("replace", F.lit(False)))

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """The index without the documents listed in column ``doc_id``; ids it
        doesn't hold are ignored."""
        gone = doc_ids.select("doc_id").distinct()
        left = stored(self.documents.join(gone, "doc_id", "left_anti"), "digest-documents")
        touched = self.documents.join(gone, "doc_id", "left_semi").select("digest").distinct()
        state = left.join(touched, "digest", "left_semi").groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        changes = touched.join(state, "digest", "left").select(
            "digest", F.coalesce("first_id", F.lit(0)).alias("first_id"), F.coalesce("copies", F.lit(0)).alias("copies")
        )
        return self._changed(left, changes.withColumn("replace", F.lit(True)))

    def groups(self) -> DataFrame:
        """One row per live document: ``doc_id, keep_id`` (the smallest id with
        the same text), ``group_size, kept`` and ``text_sha256``."""
        keys = self.entries.filter("digest is not null").select(
            "digest", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size")
        )
        return self.documents.join(keys, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
