"""Approximate nearest neighbours by cosine, with early-abandoned distances.

Vectors are dealt to the lists of their nearest centroids, and a query searches
the lists closest to it.  Inside a list, distances grow over blocks of columns
of randomly rotated vectors.  After each block a hypothesis test compares what a
candidate has reached with the nearest found so far, and drops those that would
hardly come below it.  Survivors get their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.tables import hashed_sample, stored

TRAINING_VECTORS = 20_000
MAX_LISTS = 1_024
COLUMN_BLOCK = 16
ROW_BLOCK = 1_024
# Candidates compared in full before the test begins, as a multiple of k.
FIRST_ROWS = 4
# Significance of the test: how many deviations a partial distance may exceed
# its expected share before the candidate is dropped.
DOUBT = 2.1
BLOCK_ROWS = 10_000


@dataclass
class Lists:
    """Unit centroids, the rotation applied before distances are summed, and
    how many lists a query has to probe."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vec_id, embedding`` without NULL, zero or non-finite vectors."""
    square = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    length = F.sqrt(square)
    return vectors.select("vec_id", "embedding").filter((length > 0) & (length < float("inf")))


def probes_needed(data: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """How many of the closest lists hold the share ``recall`` of the ``k``
    nearest neighbours, measured on the first vectors of a sample.

    Neighbours in a sample lie farther off than those in the whole table, so
    the number errs on the safe side.
    """
    asked = data[:500]
    likeness = asked @ data.T
    np.fill_diagonal(likeness, -2)
    near = np.argpartition(-likeness, min(k, len(data)) - 1, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(asked @ centroids.T), axis=1), axis=1)
    ranks = np.take_along_axis(place, (data @ centroids.T).argmax(1)[near], axis=1)
    return int(np.quantile(ranks, recall, method="higher")) + 1


def train_lists(
    vectors: DataFrame, count: int, k: int, recall: float, sample: int = TRAINING_VECTORS, rounds: int = 12
) -> Lists:
    """Spherical k-means on at most ``sample`` vectors picked by a hash of their
    id, with about as many lists as the square root of ``count``.

    It starts from distinct vectors, and lists that end up empty are dropped, so
    that copies of a vector don't use up probes.
    """
    picked = hashed_sample(vectors, "vec_id", sample, count).select("embedding").collect()
    data = _unit(np.array([r.embedding for r in picked], np.float64))
    random = np.random.default_rng(7)
    distinct = np.unique(data, axis=0)
    lists = max(1, min(MAX_LISTS, len(distinct), round(math.sqrt(count))))
    centroids = distinct[random.choice(len(distinct), lists, replace=False)]
    for _ in range(rounds):
        nearest = (data @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, data)
        filled = np.abs(sums).sum(1) > 1e-9
        centroids[filled] = _unit(sums[filled])
    centroids = centroids[np.unique((data @ centroids.T).argmax(1))]
    rotation, _ = np.linalg.qr(random.standard_normal((data.shape[1], data.shape[1])))
    return Lists(centroids, rotation, probes_needed(data, centroids, k, recall))


def _assign(
    batches: Iterator[pa.RecordBatch], lists: Lists, probes: int, sizes: np.ndarray | None = None, least: int = 0
) -> Iterator[pa.RecordBatch]:
    """The ``probes`` closest lists of each vector, and further ones until they
    hold ``least`` vectors by the lists' ``sizes``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data = np.array(batch.column("embedding").to_pylist(), np.float64)
        closeness = _unit(data) @ lists.centroids.T
        if sizes is None:
            nearest = np.argpartition(-closeness, min(probes, closeness.shape[1]) - 1, axis=1)[:, :probes].tolist()
        else:
            order = np.argsort(-closeness, axis=1)
            short = (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1
            nearest = [row[: max(probes, n)].tolist() for row, n in zip(order, short.tolist(), strict=True)]
        yield pa.record_batch(
            [batch.column("vec_id").cast(pa.int64()), batch.column("embedding"), pa.array(nearest, pa.list_(pa.int32()))],
            ["vec_id", "embedding", "lists"],
        )


def scan(query: np.ndarray, ids: np.ndarray, data: np.ndarray, turned: np.ndarray, turned_query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` candidates of largest cosine with ``query``, and the cosines.

    ``data`` holds the original vectors, ``turned`` their rotated unit vectors
    column by column.  The first few are compared in full, all others only as
    far as the test lets them.
    """
    width = len(turned)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    norm = np.sqrt((query * query).sum())
    start, size = 0, FIRST_ROWS * k
    while start < len(ids):
        left = np.arange(start, min(start + size, len(ids)))
        # Blocks grow, as the nearest found so far soon come closer.
        start, size = start + size, min(2 * size, ROW_BLOCK)
        left = left[ids[left] != own]
        if len(best) == k:
            reach = max(0.0, 2 - 2 * best[-1])
            partial = np.zeros(len(left))
            for column in range(0, width, COLUMN_BLOCK):
                part = turned[column : column + COLUMN_BLOCK, left] - turned_query[column : column + COLUMN_BLOCK, None]
                partial += (part * part).sum(0)
                seen = min(column + COLUMN_BLOCK, width)
                slack = 1 + DOUBT / math.sqrt(seen) if seen < width else 1
                near = partial <= reach * seen / width * slack * slack + 1e-9
                left, partial = left[near], partial[near]
        rows = data[left]
        cosine = (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * norm)
        best_ids, best = np.r_[best_ids, ids[left]], np.r_[best, cosine]
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


FOUND = "query_id bigint, vec_id bigint, score double"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95) -> DataFrame:
    """For each query its ``k`` nearest vectors among the lists probed, which
    are as many as a sample needs to find the share ``recall`` of them, and more
    where these hold too few vectors.  Only a table of fewer than ``k`` others
    gives fewer rows.

    Both tables have ``vec_id`` (unique) and ``embedding``, arrays of one
    length; other columns are ignored.  NULL and zero vectors and those with a
    NULL or non-finite component take no part.  A query never finds the vector
    with its own id.  Returns ``query_id, rank`` (from 1), ``vec_id, score``,
    the cosine in double precision; ties go to the smaller id.
    """
    vectors, queries = stored(usable(vectors), "neighbour-vectors"), usable(queries)
    count = vectors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = train_lists(vectors, count, k, recall)
    near = "vec_id bigint, embedding array<float>, lists array<int>"
    dealt = stored(
        vectors.mapInArrow(lambda b: _assign(b, lists, 1), near).select("vec_id", "embedding", F.col("lists")[0].alias("list")),
        "neighbour-lists",
    )
    held = np.zeros(len(lists.centroids), np.int64)
    for number, size in dealt.groupBy("list").count().collect():  # at most MAX_LISTS rows
        held[number] = size
    # One more than k, as a query may meet itself.
    asked = stored(
        queries.mapInArrow(lambda b: _assign(b, lists, lists.probes, held, k + 1), near).select(
            F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.explode("lists").alias("list")
        ),
        "neighbour-probes",
    )

    # A long list is split into blocks, and so are the queries that probe it;
    # every block of queries meets every block of vectors.  Both tables of
    # sizes have one row for each list.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    sizes = F.broadcast(stored(blocks(dealt, "v_blocks").join(blocks(asked, "q_blocks"), "list"), "neighbour-sizes"))

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    left = dealt.join(sizes, "list").withColumn("v", F.pmod(F.xxhash64("vec_id"), "v_blocks").cast("int"))
    right = asked.join(sizes, "list").withColumn("q", F.pmod(F.xxhash64("query_id"), "q_blocks").cast("int"))
    left = left.select("list", "v", every("q_blocks").alias("q"), "vec_id", "embedding")
    right = right.select("list", every("v_blocks").alias("v"), "q", "query_id", "query")

    def search(block: pd.DataFrame, probing: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(block) and len(probing):
            ids, data = block["vec_id"].to_numpy(), np.array(block["embedding"].tolist(), np.float64)
            turned = np.ascontiguousarray((_unit(data) @ lists.rotation).T)
            asking = np.array(probing["query"].tolist(), np.float64)
            for own, query, aim in zip(probing["query_id"].tolist(), asking, _unit(asking) @ lists.rotation, strict=True):
                found, scores = scan(query, ids, data, turned, aim, own, k)
                rows += zip([own] * len(found), found.tolist(), scores.tolist(), strict=True)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["list", "v", "q"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
