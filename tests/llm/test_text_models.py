"""Classifiers, personal data, tokens, packing and neighbours."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultline.llm import jobs, neighbours, packing, personal_data, quality, sentence_pieces, token_files, toxicity, word_tokens

ODD = [
    None, "", " ", "\n\n", "two  spaces ", "<|endoftext|>, <|ENDOFTEXT|>", "It's I'LL, a'", "é ́a É́A, Éa,",
    "日本語。テスト, 1234,", "ΑΣ, İ", "x”., “Q”.", "a|b | c", "\x00 a\x00b", "very long " * 20_000, "w" * 5_000, "😀 ü\tx\r\n",
]
ODD = ODD + ODD[3:6]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, 0.5, [1]) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double, tokens array<int>").repartition(4)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_tokens(docs, str(tmp_path / "ids"), jobs.word_tokenizer(), end_id=1)
    stored = token_files.read_tokens(spark, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in stored.join(token_files.checksums(stored).select("doc_id", "ids_crc32"), "doc_id").collect()}
    tokenizer, start = Tokenizer.from_file(jobs.word_tokenizer()), 0
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = got.pop(3 * i)
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids), text
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not got


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=jobs.piece_model())
    encoded = sentence_pieces.encode(docs, jobs.piece_model())
    got = {r.doc_id: r.pieces for r in encoded.collect()}
    assert got == {3 * i: model.encode(t or "") for i, t in enumerate(ODD)}
    texts = {r.doc_id: r.text for r in sentence_pieces.decode(encoded, jobs.piece_model()).collect()}
    assert texts == {3 * i: t or "" for i, t in enumerate(ODD)}
    assert sentence_pieces.round_trips(docs, jobs.piece_model()).filter("not restored").count() == 0


def padding(lengths: list[int], limits: tuple[int, ...]) -> int:
    return sum(min(x for x in limits if x >= n) - n for n in lengths)


def test_limits_waste_least():
    random_lengths = random.Random(5)
    for buckets in (1, 2, 3):
        lengths = [random_lengths.choice((1, 2, 5, 6, 9, 14, 15)) for _ in range(60)]
        limits = packing.best_limits(np.bincount(lengths), buckets)
        best = min(padding(lengths, (*c, max(lengths))) for c in itertools.combinations(set(lengths), buckets - 1))
        assert padding(lengths, tuple(limits)) == best and len(limits) <= buckets
    assert packing.best_limits(np.zeros(5, int), 3) == []


def test_known_words_encode_like_the_library():
    from tokenizers import Tokenizer

    # Made up for the test: pieces where case, accents and punctuation interact.
    pieces = ["don't", "'S", ".'t", "''", "É", "e\u0301", "\u0301", "İ", "ΑΣ", "ſ", "9½", "|", " | ", "<|endoftext|>", "<|",
              "한", "\u1112\u1161", "\u00a0", "\u0085", "\x0b", "\x1c", " ", "\n", "…", "😀", "中文", "Ñandú", "a", "B."]
    draw = random.Random(7)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(5000)]
    library = Tokenizer.from_file(jobs.word_tokenizer())
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert word_tokens.WordTokens(jobs.word_tokenizer()).encode(pa.array(texts)).to_pylist() == want


def test_packing_keeps_every_token_within_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_SHARD", 7)
    lengths = {i: (i * 37) % 250 for i in range(200)}
    table = spark.createDataFrame([*lengths.items(), (900, None)], "doc_id bigint, n_tokens bigint")
    rows = packing.pack(table, max_length=100, buckets=4, batch_tokens=300).collect()
    for i, n in lengths.items():
        parts = sorted((r.first_token, r.n_tokens) for r in rows if r.doc_id == i)
        assert [t for a, size in parts for t in range(a, a + size)] == list(range(n))
    batches: dict[str, list] = {}
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches.setdefault(r.batch_id, []).append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len({r.padded_length for r in batch}) == 1 and sum(r.padded_length for r in batch) <= 300
    full = [len(b) for b in batches.values() if len(b) == 300 // b[0].padded_length]
    assert len(batches) - len(full) <= 4  # at most one part-filled batch a bucket
    assert packing.pack(table.limit(0)).count() == 0


def test_packed_sequences_hold_the_token_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    found: dict[int, list] = {}
    for r in packing.pack_tokens(docs, jobs.word_tokenizer(), end_id=1, max_length=100).collect():
        assert len(r.tokens) == r.n_tokens <= r.padded_length and r.first_token == 100 * r.part
        found.setdefault(r.doc_id, []).append((r.part, r.tokens))
    got = {i: [t for _, tokens in sorted(parts) for t in tokens] for i, parts in found.items()}
    assert got == {3 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}


def test_pipeline_returns_redacted_token_ids(spark, data_dir):
    from tokenizers import Tokenizer

    # The address and the text around it are made up for the test.
    text = "Please write to ann.lee@mail.example.com about the order."
    docs = spark.createDataFrame([(1, text, "en", "web", len(text))], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    folder = os.path.join(data_dir, "sf0.001")
    stages = dict(corpus_pipeline.STAGES)
    packed = stages["packing"](spark, stages["personal data"](spark, docs, folder), folder).collect()
    clean = "Please write to <email> about the order."
    ids = Tokenizer.from_file(jobs.word_tokenizer()).encode(clean, add_special_tokens=False).ids
    assert [r.tokens for r in packed] == [[*ids, 1]]


def test_strict_personal_data_equals_plain_patterns(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind: str, body: str) -> bool:
        digits = re.sub("[^0-9]", "", body)
        if kind == "ip":
            return all(int(p) <= 255 for p in body.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    pick = random.Random(11)
    parts = ["@", ".", "a", "b.c", "+", "-", " ", "1", "22", "255", "4111111111111111", "(", ")", "1.2.3.4", "x@y.z", "é"]
    for _ in range(3_000):  # invented strings of pieces of addresses and numbers
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert [tuple(s) for s in personal_data.strict_spans(text)] == want, text


def test_personal_data_in_other_forms_is_found_and_redacted(spark):
    # Invented people: addresses and numbers are made up for the test.
    pick = random.Random(2)
    texts = []
    for i in range(600):
        texts.append(f"please mail ann{i}@host{i % 9}.example.com or call +1 (555) {i % 900 + 100}-{i + 1000} today, item {i}")
        texts.append(f"order {pick.randint(10**9, 10**10)} shipped in 2024 from 10.0.{i % 250}.7 with {i} parts")
    model = personal_data.train(texts)
    text = "please mail bob7 (at) host3.example.com today, item 5"
    assert model.find(text) == [{"kind": "email", "start": 12, "end": 39, "strict": False}]
    rows = [(1, text, "a"), (2, None, "b"), (3, "ip 10.1.1.1 and c@d.example", "c"), (4, "plain words", "d")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = {r.doc_id: (r.text, r.spans) for r in personal_data.redact_personal_data(table, model).collect()}
    assert got == {
        1: ("please mail <email> today, item 5", "a"), 2: (None, "b"), 3: ("ip <ip> and <email>", "c"), 4: ("plain words", "d"),
    }


def test_numbers_side_by_side_are_all_redacted():
    draw = random.Random(3)

    # Card, phone and address numbers are made up for the test.
    def card() -> str:
        start = str(draw.randrange(10**14, 10**15))
        return next(start + d for d in "0123456789" if personal_data.passes_luhn(start + d))

    def phone() -> str:
        return f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"

    texts = []
    for i in range(300):
        texts.append(f"paid by card {card()} on day {i}")
        texts.append(f"call {phone()} today, item {i}")
        texts.append(f"host 10.{i % 200}.{i % 90}.7 has order {draw.randrange(10**15, 10**16)}")
    model = personal_data.train(texts)
    for numbers, clean in [
        (f"{card()} {card()}", "<card> <card>"),
        (f"{phone()} 190.137.223.204", "<phone> <ip>"),
        (f"{phone()} {card()}", "<phone> <card>"),
    ]:
        text = f"noted {numbers} for later"
        assert personal_data.redact(text, model.find(text)) == f"noted {clean} for later"
    years = " ".join(str(draw.randrange(1900, 2030)) for _ in range(300))
    assert model.find(years) == []


def held_out_accuracy(scores, labels, label: str, fold, threshold: float) -> float:
    right = (F.col("score") >= threshold).cast("int") == F.col(label)
    return scores.join(labels.filter(fold), "doc_id").agg(F.avg(right.cast("int"))).first()[0]


def test_classifiers_on_held_out_documents(spark, data_dir, docs):
    folder = os.path.join(data_dir, "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    field = quality.fit_quality(texts, labels.filter(~held).select("doc_id", F.col("quality").alias("label")))
    assert held_out_accuracy(quality.score_quality(texts, field), labels, "quality", held, 0.3) > 0.97
    model = toxicity.fit_toxicity(texts, labels.filter(~held).select("doc_id", F.col("toxic").alias("label")))
    assert held_out_accuracy(toxicity.score_toxicity(texts, model), labels, "toxic", held, 0.7) > 0.88
    for scored in (quality.score_quality(docs, field), toxicity.score_toxicity(docs, model)):
        found = {r.doc_id: r.score for r in scored.collect()}
        assert len(found) == len(ODD) and all(0 <= s <= 1 for s in found.values())
    kept = quality.keep_good(docs, field, 0.0)
    assert kept.count() == len(ODD) and kept.columns == docs.columns


def test_neighbours(spark):
    random_vectors = np.random.default_rng(1)
    centres = random_vectors.standard_normal((20, 24))
    data = centres[random_vectors.integers(0, 20, 3_000)] + 0.4 * random_vectors.standard_normal((3_000, 24))
    data[100:400] = data[100]  # a common vector
    rows = [(i, v) for i, v in enumerate(data.astype(np.float32).tolist())]
    odd = [(9_000, None), (9_001, [0.0] * 24), (9_002, [float("nan")] * 24), (9_003, [None] + [1.0] * 23), (9_004, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0"), k=5).collect()
    exact = np.array([v for _, v in rows])
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits, got = 0, {}
    for r in found:
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert got.keys() == set(range(0, 3_000, 50))
    assert got[150] == {1: 100, 2: 101, 3: 102, 4: 103, 5: 104}
    for query, ranked in got.items():
        likeness = np.round(unit @ unit[query], 12)
        likeness[query] = -2
        hits += len(set(np.lexsort((np.arange(3_000), -likeness))[:5].tolist()) & set(ranked.values()))
    assert hits / len(found) >= 0.9
    assert neighbours.nearest(table.filter("vec_id >= 9000"), table).count() == 0


def test_lonely_vectors_find_enough_neighbours(spark):
    draw = np.random.default_rng(2)
    centres = 5 * np.eye(16)[:12]
    data = centres[draw.integers(0, 12, 600)] + 0.05 * draw.standard_normal((600, 16))
    data[:200] = data[0]  # copies hold a third of the rows
    data[596:] = -5 * np.eye(16)[12:]  # each far from everything else
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id bigint, embedding array<float>")
    lists = neighbours.train_lists(table, 600, 5, 0.95)
    assert len(np.unique(lists.centroids.round(9), axis=0)) == len(lists.centroids)
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0 or vec_id >= 596"), k=5, recall=0.5)
    counts = {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == dict.fromkeys([*range(0, 600, 50), *range(596, 600)], 5)
    few = table.filter("vec_id >= 596")
    assert neighbours.nearest(few, few, k=5).count() == 4 * 3


def test_scan_drops_far_candidates_early():
    class Rows:
        """Counts the vectors that are compared in full."""

        read = 0

        def __getitem__(self, rows):
            self.read += len(rows)
            return data[rows]

    draw = np.random.default_rng(4)
    centres = draw.standard_normal((10, 64))
    data = centres[draw.integers(0, 10, 900)] + 0.5 * draw.standard_normal((900, 64))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    rotation, _ = np.linalg.qr(draw.standard_normal((64, 64)))
    turned, ids, rows, hits = np.ascontiguousarray((unit @ rotation).T), np.arange(900), Rows(), 0
    for query in range(200):
        found, _ = neighbours.scan(data[query], ids, rows, turned, turned[:, query], query, 5)
        likeness = unit @ unit[query]
        likeness[query] = -2
        hits += len(set(np.argsort(-likeness)[:5].tolist()) & set(found.tolist()))
    assert rows.read < 200 * 900 / 4
    assert hits / 1_000 >= 0.95
