"""Near-duplicate documents by 64-bit SimHash fingerprints.

Anchor-point covering: the first 46 fingerprint bits are covered by pairs of
binary Golay codewords.  The code is perfect with covering radius 3, so every
fingerprint has exactly one home anchor.  Each fingerprint is replicated to all
anchors within the covering radius plus the allowed distance, so two linked
fingerprints always meet at the home anchor of either, and only fingerprints at
the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.components import connected_components
from vaultline.llm.tables import stored

SEED = 42
HALF_BITS = 23
COVERING_RADIUS = 3
# Anchors that are home to more fingerprints than this link them through shared
# midpoints instead of comparing them one by one.
PAIRWISE_LIMIT = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of all word shingles of
    an ASCII-lower-cased text; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts[:count].tolist(), ends[size - 1 :].tolist(), strict=True)),
        np.dtype("<u8"),
        count,
    )
    octets = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        values = np.fromiter((fingerprint(t or b"", shingle_words) for t in texts), np.uint64, len(texts))
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(values.view(np.int64))], ["doc_id", "fp"])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 23-bit unit vector's code coset, for the cyclic
    Golay code of generator x^11+x^9+x^7+x^6+x^5+x+1."""
    generator = 0b101011100011
    units = []
    for i in range(HALF_BITS):
        value = 1 << i
        for top in range(HALF_BITS - 1, 10, -1):
            if value >> top & 1:
                value ^= generator << (top - 11)
        units.append(value)
    return np.array(units, np.int64), np.int64(1) << np.arange(HALF_BITS, dtype=np.int64)


def _patterns(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 23-bit patterns of up to ``most`` bits with their syndromes and
    bit counts."""
    units, bits = _golay()
    level = (np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, -1))
    found = [(*level[:2], np.zeros(1, np.int64))]
    for weight in range(1, most + 1):
        grown = [[], [], []]
        for i in range(HALF_BITS):
            below = level[2] < i
            grown[0].append(level[0][below] ^ bits[i])
            grown[1].append(level[1][below] ^ units[i])
            grown[2].append(np.full(int(below.sum()), i))
        level = tuple(np.concatenate(g) for g in grown)
        found.append((*level[:2], np.full(len(level[0]), weight)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@cache
def _cosets(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns and their bit counts ordered by syndrome, with each syndrome's
    first position."""
    pattern, syndrome, weight = _patterns(most)
    order = np.argsort(syndrome, kind="stable")
    return pattern[order], weight[order], np.searchsorted(syndrome[order], np.arange(2049))


def _near(half: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each 23-bit value the codewords within ``most`` bits and how far
    each lies beyond the covering radius."""
    units, bits = _golay()
    syndrome = np.bitwise_xor.reduce(np.where(half[:, None] & bits, units, 0), axis=1)
    pattern, weight, first = _cosets(most)
    return [
        (value ^ pattern[a:b], np.maximum(weight[a:b] - COVERING_RADIUS, 0))
        for value, a, b in zip(half.tolist(), first[syndrome].tolist(), first[syndrome + 1].tolist(), strict=True)
    ]


REPLICA = "anchor bigint, fp bigint, first_id bigint"


def _replicas(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at every anchor that may be home to a linked one; its
    own home only, if ``max_bits`` is 0."""
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            fps = batch.column("fp").to_numpy()
            low, mask = fps.view(np.uint64), np.uint64((1 << HALF_BITS) - 1)
            halves = [(low >> np.uint64(s) & mask).astype(np.int64) for s in (0, HALF_BITS)]
            anchors, counts = [], []
            for (a, far_a), (b, far_b) in zip(*(_near(h, COVERING_RADIUS + max_bits) for h in halves), strict=True):
                far = far_a[:, None] + far_b
                within = far <= max_bits
                anchors.append((a[:, None] | b << HALF_BITS)[within])
                counts.append(int(within.sum()))
            index = np.repeat(np.arange(len(fps)), counts)
            yield pa.record_batch(
                [np.concatenate(anchors), fps[index], batch.column("first_id").to_numpy()[index]],
                ["anchor", "fp", "first_id"],
            )


def _meetings(prints: DataFrame, asked: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints ``b`` that meet a home fingerprint ``a`` within ``max_bits``, or
    that come to a crowded anchor (``a`` is NULL).

    Spark judges the replicas by the size of the fingerprints they come from, about
    a sixtieth, and would collect them for a broadcast; hence the merge join.
    """
    differing = F.bit_count(F.col("home_fp").bitwiseXOR(F.col("fp")))
    return (
        prints.mapInArrow(lambda b: _replicas(b, max_bits), REPLICA)
        .join(asked.hint("merge"), "anchor")
        .filter(F.col("a").isNull() | ((F.col("a") != F.col("first_id")) & (differing <= max_bits)))
        .select("a", F.col("first_id").alias("b"), "fp")
    )


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the ``first_id`` of distinct fingerprints that
    differ in at most ``max_bits`` bits.

    At an ordinary anchor the fingerprints at home there are compared with all
    others.  A crowded one is home to many near-identical fingerprints, whose
    pairs would grow with the square of their number.  All fingerprints at such
    an anchor are instead moved to every value within half the distance; those
    that meet at such a midpoint are linked to its smallest one, which joins the
    same groups with a linear number of rows.
    """
    homes = stored(prints.mapInArrow(lambda b: _replicas(b, 0), REPLICA), "simhash-homes")
    crowds = stored(
        homes.groupBy("anchor").count().filter(F.col("count") > PAIRWISE_LIMIT).select("anchor"), "simhash-crowds"
    )
    single = homes.join(crowds, "anchor", "left_anti").select(
        "anchor", F.col("fp").alias("home_fp"), F.col("first_id").alias("a")
    )
    none = F.lit(None).cast("bigint")
    asked = stored(single.union(crowds.select("anchor", none, none)), "simhash-asked")
    met = stored(_meetings(prints, asked, max_bits), "simhash-met")
    dense = stored(met.filter("a is null").select("fp", F.col("b").alias("first_id")).distinct(), "simhash-dense")
    return met.filter("a is not null").select("a", "b").union(_midpoint_links(dense, max_bits))


def _flips(bits: int) -> list[int]:
    """All signed 64-bit masks of up to ``bits`` bits."""
    masks = {0}
    for _ in range(bits):
        masks |= {m ^ (1 << i) for m in masks for i in range(64)}
    return [m - (1 << 64) if m >> 63 else m for m in sorted(masks)]


def _midpoint_links(dense: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` of each other: such
    a pair has a midpoint that lies within half the distance of both.  The points
    around fingerprints are many more than Spark expects, so they are merged too."""

    def around(bits: int) -> DataFrame:
        flip = F.explode(F.array(*map(F.lit, _flips(bits)))).alias("flip")
        return dense.select("first_id", "fp", flip).select(
            "first_id", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
        )

    centres = stored(
        around(max_bits // 2).groupBy("point").agg(F.min("first_id").alias("b")), "simhash-midpoints"
    )
    points = around(max_bits - max_bits // 2).join(centres.hint("merge"), "point")
    return points.select(F.col("first_id").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of its group.  NULL and wordless
    texts have fingerprint zero and are grouped like any other; a text shorter
    than a shingle is one shingle.
    """
    prints = stored(
        docs.select("doc_id", "text").mapInArrow(lambda b: _fingerprints(b, shingle_words), "doc_id bigint, fp bigint"),
        "simhash-prints",
    )
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(links(distinct, max_bits))
    named = stored(
        distinct.join(groups, F.col("first_id") == F.col("node"), "left").select(
            "fp", F.coalesce("component", "first_id").alias("component_id")
        ),
        "simhash-named",
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
