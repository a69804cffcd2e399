"""From raw documents to training batches, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, with ``docs`` shaped like the table
``documents``, and returns what it keeps in the same columns; the last returns
packed sequences with their token ids.  ``sf_dir`` is the data folder, which also holds ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import exact_dedup, packing, personal_data, quality, simhash
from vaultline.llm.jobs import word_tokenizer
from vaultline.llm.tables import read_table, stored

MIN_QUALITY = 0.3
SHINGLE_WORDS = 3
MAX_BITS = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.fit_quality(docs, labels), MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first of all documents with the same text up to white space."""
    copies = exact_dedup.DigestIndex.of(docs).groups().filter("not kept").select("doc_id")
    return docs.join(stored(copies, "exact-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    clean = personal_data.redact_personal_data(docs, personal_data.fit_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token sequence with its ids and its place in a training batch."""
    return packing.pack_tokens(docs, word_tokenizer(), end_id=1)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
