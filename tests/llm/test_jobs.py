"""The jobs over a folder of tables: empty and odd tables, and result columns."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultline.llm import jobs
from vaultline.llm.tables import hashed_sample, read_table

DOCUMENT_JOBS = {
    jobs.remove_repeated_passages: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    jobs.group_near_duplicates: ["doc_id", "fingerprint", "component_id"],
    jobs.group_exact_duplicates: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.score_document_quality: ["doc_id", "held_out", "score", "predicted"],
    jobs.score_document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    jobs.find_personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    jobs.write_token_files: ["doc_id", "start", "n_tokens", "ids_crc32"],
    jobs.encode_sentence_pieces: ["doc_id", "n_pieces"],
    jobs.pack_documents: ["doc_id"],
    jobs.find_benchmark_passages: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    jobs.mine_phrases: ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
}


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, tmp_path_factory) -> str:
    """The tables of a data folder without any row."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings", "benchmark"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_no_documents_give_no_rows(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.columns[: len(DOCUMENT_JOBS[job])] == DOCUMENT_JOBS[job]
    assert found.count() == 0


def test_pipeline_without_documents(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
    assert jobs.find_nearest_vectors(spark, empty_dir).count() == 0


def test_missing_labels_keep_all_documents(spark, empty_dir, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    kept = corpus_pipeline.keep_good_documents(spark, docs, empty_dir)
    assert kept.count() == docs.count()


def test_columns_of_scores_and_digests(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd_dir, "documents").collect()}
    for job, folds, held, least in ((jobs.score_document_quality, 5, 0, 0.3), (jobs.score_document_toxicity, 3, 1, 0.7)):
        rows = job(spark, odd_dir).collect()
        assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"}
    for r in jobs.find_personal_data(spark, odd_dir).collect():
        mails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(kinds["email"], texts[r.doc_id])]
        assert r.n_email == len(mails) and set(mails) <= set(r.spans.split(","))
        if not (r.n_ip or r.n_card or r.n_phone):
            assert r.base_sha256 == hashlib.sha256(",".join(mails).encode()).hexdigest()


def test_pipeline_stages_keep_one_of_each_group(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    exact = jobs.group_exact_duplicates(spark, odd_dir).filter("kept").select("doc_id")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, odd_dir)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in exact.collect()}
    near = jobs.group_near_duplicates(spark, odd_dir).select("component_id").distinct()
    left = corpus_pipeline.drop_near_copies(spark, docs, odd_dir).select("doc_id")
    assert {r[0] for r in left.collect()} == {r[0] for r in near.collect()}


def test_samples_are_those_of_a_full_sort(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    want = [r[0] for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(500).collect()]
    assert [r[0] for r in hashed_sample(rows, "doc_id", 500).collect()] == want
    assert hashed_sample(rows.limit(3), "doc_id", 500).count() == 3
    # Many tasks together send the driver little more than the sample.
    order, wanted = F.xxhash64("doc_id"), 500 + 10 * 500**0.5 + 100
    assert rows.filter(order < int(wanted / 20_000 * 2**64) - 2**63).count() < 1_000
