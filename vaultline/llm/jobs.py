"""Runnable jobs over the text tables of a data folder, one per operator.

Each takes ``(spark, folder)``, applies its operator to the whole table with
production settings and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (
    benchmarks,
    exact_dedup,
    neighbours,
    packing,
    personal_data,
    phrases,
    quality,
    repeats,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
)
from vaultline.llm.tables import read_table
from vaultline.session import new_work_dir


def word_tokenizer() -> str:
    """The word-level tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The SentencePiece model file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 50 or more words that an
    earlier document holds are cut."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), min_words=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document kept for each text that is equal up to white space."""
    return exact_dedup.DigestIndex.of(read_table(spark, folder, "documents")).groups()


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, store their ids, and describe what the files
    hold: start, length and checksum per document."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, word_tokenizer(), end_id=1)
    return token_files.checksums(token_files.read_tokens(spark, path))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every token sequence of the documents with its ids and its place in a
    training batch."""
    return packing.pack_tokens(read_table(spark, folder, "documents"), word_tokenizer(), end_id=1)


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    field = quality.fit_quality(docs, labels.filter(_fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, field).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how many spans of strict form of each
    kind, a digest of those, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives back the
    text."""
    docs, model = read_table(spark, folder, "documents"), piece_model()
    return sentence_pieces.round_trips(docs, model)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a benchmark item holds in the same order,
    ten or more in a row, and a digest of those items' ids."""
    found = benchmarks.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most."""
    found = phrases.mine_phrases(read_table(spark, folder, "documents"))
    short = {"count": "a", "first_count": "l", "rest_count": "r", "n_words": "n"}
    return found.withColumnsRenamed(short).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
