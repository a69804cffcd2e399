"""Mining of phrases whose words stick together.

Each shard of the corpus becomes an FM-index over word numbers, kept for the
text and for the reversed text.  A phrase is an interval in both; extending all
phrases by a word on either side takes one pass over the intervals and gives
the longer phrases with their counts, down to a fixed length.  Counts are summed
across shards.  A phrase can only be frequent if all its parts are, so after each
length the frequent ones go into a filter of fixed size, and shards extend
nothing that the filter rules out.  What the filter lets through by mistake is
removed by the exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.tables import stored, text_slices

SHARD_WORDS = 2_000_000
# A filter has 2**FILTER_BITS bits, 16 MiB.
FILTER_BITS = 27
_BUCKET_BITS = 15  # Spark's bitmap functions use buckets of 2**15 bits
_STEP = np.uint64(0x9E3779B97F4A7C15)

INDEX = "lang string, n_words bigint, words string, before binary, after binary"


@dataclass
class Phrases:
    """Phrases of one length: word numbers by row, number of occurrences, and
    the first row of each interval in the two halves of the index."""

    words: np.ndarray
    counts: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.counts[chosen], self.before[chosen], self.after[chosen])


def transformed(ids: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform: the word before each suffix, suffixes
    sorted by their first ``depth`` words or more.  That order is all that
    phrases of up to ``depth`` words need."""
    rank, width = ids.astype(np.int64), 1
    while width < depth:
        later = np.r_[rank[width:], np.zeros(min(width, len(rank)), np.int64)]
        rank = np.unique(rank * (rank.max(initial=0) + 1) + later, return_inverse=True)[1]
        width *= 2
    return ids[np.argsort(rank, kind="stable") - 1]


class PhraseIndex:
    """The word before and the word after each place of a text, in the order of
    what follows and of what precedes it.  Number 0 ends a piece of text."""

    def __init__(self, before: np.ndarray, after: np.ndarray) -> None:
        self.sides = {"before": before, "after": after}

    @classmethod
    def of(cls, ids: np.ndarray, depth: int) -> PhraseIndex:
        return cls(transformed(ids, depth), transformed(ids[::-1], depth))

    def single_words(self) -> Phrases:
        counts = np.bincount(self.sides["before"], minlength=1)
        first = np.cumsum(counts) - counts
        found = Phrases(np.arange(len(counts))[:, None], counts, first, first)
        return found.take(np.arange(1, len(counts)))

    def extended(self, phrases: Phrases, side: str) -> Phrases:
        """Every phrase with each word that occurs on that side of it."""
        near, other = self.sides[side], "after" if side == "before" else "before"
        parent = np.repeat(np.arange(len(phrases.counts)), phrases.counts)
        start = np.cumsum(phrases.counts) - phrases.counts
        offset = np.arange(len(parent)) - start[parent]
        rows = getattr(phrases, side)[parent] + offset
        word = near[rows].astype(np.int64)
        order = np.argsort(parent * (near.max(initial=0) + 1) + word, kind="stable")
        parent, word, rows = parent[order], word[order], rows[order]
        first = np.flatnonzero(np.r_[len(order) > 0, (np.diff(parent) != 0) | (np.diff(word) != 0)])
        counts = np.diff(np.r_[first, len(order)])
        # In the half that was searched, a word's rows keep their order and move
        # to where phrases starting with it lie; in the other half the interval
        # is divided in the order of the words.
        moved = np.empty(len(near), np.int64)
        moved[np.argsort(near, kind="stable")] = np.arange(len(near))
        places = {side: moved[rows[first]], other: getattr(phrases, other)[parent[first]] + first - start[parent[first]]}
        pair = [phrases.words[parent[first]], word[first, None]]
        words = np.hstack(pair if side == "after" else pair[::-1])
        return Phrases(words, counts, **places).take(word[first] > 0)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed with all lowest bytes first, as the highest are mostly zero."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _word_lists(texts: pa.Array) -> pa.ListArray:
    """Words of each text, a lone full stop for each sign that ends a piece."""
    pieces = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n\x0b\x0c\r]", " . ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(".", pieces, ".", " "))


def _indexes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """An index for each language and each ``SHARD_WORDS`` words or so."""
    open_shards: dict[str, tuple[dict[str, int], list[np.ndarray]]] = {}

    def closed() -> Iterator[pa.RecordBatch]:
        for lang, (numbers, parts) in open_shards.items():
            ids = np.concatenate(parts)
            sides = PhraseIndex.of(ids, depth).sides
            row = [lang, int(np.count_nonzero(ids)), " ".join(numbers), *(_packed(sides[s]) for s in ("before", "after"))]
            types = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["lang", "n_words", "words", "before", "after"])
        open_shards.clear()
        pa.default_memory_pool().release_unused()

    size = 0
    for batch in batches:
        for part in text_slices(batch):
            langs = part.column("lang")
            for lang in pc.unique(langs).to_pylist():
                coded = _word_lists(part.column("text").filter(pc.equal(langs, lang))).flatten().dictionary_encode()
                numbers, parts = open_shards.setdefault(lang, ({".": 0}, []))
                known = np.array([numbers.setdefault(w, len(numbers)) for w in coded.dictionary.to_pylist()], np.int32)
                parts.append(known[coded.indices.to_numpy()])
                size += len(coded)
            if size >= SHARD_WORDS:
                yield from closed()
                size = 0
    yield from closed()


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _frequent_phrases(shard: dict, filters: list[bytes], length: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """Phrases of up to ``length`` words of one shard that pass the filters, as
    far as there are any for their length, and so do their parts; and their
    hashes."""
    index = PhraseIndex(*(_unpacked(shard[side]) for side in ("before", "after")))
    filters = [np.frombuffer(zstandard.decompress(f), np.uint8) for f in filters]
    salt = xxhash.xxh64_intdigest(shard["lang"])
    codes = np.array([xxhash.xxh64_intdigest(w, seed=salt) for w in shard["words"].split(" ")], np.uint64)

    def hashes(words: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words), np.uint64)
        for column in words.T:
            total = (total ^ codes[column]) * _STEP
            total ^= total >> np.uint64(32)
        return total * _STEP

    def passes(words: np.ndarray) -> np.ndarray:
        bits = _bits(hashes(words))
        return (filters[words.shape[1] - 1][bits >> 3] >> (bits & 7) & 1).astype(bool)

    for size in range(1, length + 1):
        if size == 1:
            found = index.single_words()
        else:
            # Each side in turn, so that either end of a phrase can grow.
            found = index.extended(found, "after" if size % 2 == 0 else "before")
            found = found.take(passes(found.words[:, 1:]) & passes(found.words[:, :-1]))
        if size <= len(filters):
            found = found.take(passes(found.words))
        yield found, hashes(found.words)


def _each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row].as_py() for name in batch.schema.names}


def _frequent_filter(indexes: DataFrame, filters: Broadcast, length: int, min_count: int) -> bytes:
    """The filter for phrases of ``length`` words: a bit for each hash whose
    summed count reaches ``min_count``, compressed, as few bits are set.  Half of a hash is enough here, as exact
    sums follow for all that passes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each_shard(batches):
            *_, (found, hashes) = _frequent_phrases(shard, filters.value, length)
            yield pa.record_batch([pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(found.counts)], ["hash", "n"])

    sums = indexes.mapInArrow(hashed, "hash int, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("hash", 32 - FILTER_BITS) + 1
    buckets = (
        sums.filter(F.col("n") >= min_count)
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    found = np.zeros((1 << FILTER_BITS - _BUCKET_BITS, 1 << _BUCKET_BITS - 3), np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        found[bucket - 1] = np.frombuffer(bits, np.uint8)
    return zstandard.compress(found.tobytes())


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases with at least ``min_count`` occurrences, and all words, by
    language: ``lang, phrase, length, count`` and ``lang, n_words``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    indexes = stored(texts.mapInArrow(lambda b: _indexes(b, max_words), INDEX), "phrase-indexes")
    context, filters = docs.sparkSession.sparkContext, []
    for length in range(1, max_words + 1):
        filters.append(_frequent_filter(indexes, context.broadcast(filters), length, min_count))
    shared = context.broadcast(filters)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each_shard(batches):
            words = pa.array(shard["words"].split(" "))
            for found, _ in _frequent_phrases(shard, shared.value, max_words):
                length = found.words.shape[1]
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in found.words.T), " ")
                rows = len(phrases)
                yield pa.record_batch(
                    [pa.array([shard["lang"]] * rows, pa.string()), phrases, pa.array(np.full(rows, length, np.int32)), pa.array(found.counts)],
                    ["lang", "phrase", "length", "count"],
                )

    rows = indexes.mapInArrow(spelled, "lang string, phrase string, length int, count bigint")
    sums = rows.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)
    return stored(sums, "phrase-counts"), indexes.groupBy("lang").agg(F.sum("n_words").alias("n_words"))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def mine_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, covered_percent: int = 80, scale: int = 2_000_000, top: int = 2_000
) -> DataFrame:
    """The phrases of each language whose words occur together most.

    Takes ``lang`` and ``text``; other columns are ignored.  A NULL language is
    ``und``, and a NULL text is empty.  Only A-Z are lower-cased; ``.,;:!?`` and
    line breaks end a piece, and phrases lie within pieces.  A phrase has 2 to
    ``max_words`` words and at least ``min_count`` occurrences.

    Cutting it in two gives the score ``scale * count / (first_count +
    rest_count)``, rounded down, where the latter count the two parts; the
    lowest-scoring cut counts, the earliest of equals.  A phrase goes if a longer
    one around it has ``covered_percent`` of its count or more.  Returns the
    ``top`` phrases a language by score, count and spelling: ``lang, rank,
    phrase, count, first_count, rest_count, n_words`` (all words of the language)
    and ``score``.
    """
    counts, totals = count_phrases(docs, max_words, min_count)
    longer = counts.filter("length > 1").withColumn("words", F.split("phrase", " "))
    cut = longer.select("lang", "phrase", "count", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    parts = cut.select(
        "lang", "phrase", "count", "cut", _part(1, F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.size("words")).alias("rest")
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("first_count"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("rest_count"))
    # Decimals, as the products may pass 64 bits.
    score = F.expr(f"cast({scale} as decimal(18,0)) * cast(count as decimal(20,0)) div cast(first_count + rest_count as decimal(20,0))")
    scored = (
        parts.join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "count")
        .agg(F.min(F.struct(score.alias("score"), "cut", "first_count", "rest_count")).alias("best"))
    )
    # A phrase inside one that is longer by several words is also inside one
    # that is longer by one word and at least as frequent.
    ends = F.explode(F.array(_part(1, F.col("length") - 1), _part(2, F.col("length") - 1))).alias("phrase")
    around = longer.filter("length > 2").select("lang", "count", ends).groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    hundred, share = F.lit(100).cast("decimal(3,0)"), F.lit(covered_percent).cast("decimal(3,0)")
    covered = hundred * F.coalesce("around", F.lit(0)).cast("decimal(20,0)") >= share * F.col("count").cast("decimal(20,0)")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .filter(~covered)
        .select("lang", "phrase", "count", "best.*")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "count", "first_count", "rest_count", "n_words", "score")
    )
