"""Repeated passages, exact duplicates and near-duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import exact_dedup, simhash
from vaultline.llm.components import connected_components
from vaultline.llm.exact_dedup import DigestIndex, DigestShard
from vaultline.llm.repeats import remove_repeats


def words(seed: int, count: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts with copies, shared passages and odd cases."""
    passage, other = words(1, 70), words(2, 20_000)
    near = words(4, 300)
    found: dict[int, str | None] = {
        1: None,
        2: "",
        3: " \t\n",
        4: " ".join(words(3, 40) + passage),
        5: " ".join(passage[:60] + words(5, 30)),
        6: "\n".join(passage[5:]),
        7: " ".join(passage),
        8: " ".join(passage) + " ",
        9: "  ".join(passage),
        10: "same " * 400,
        11: "same " * 170,
        12: " ".join(other),
        13: " ".join(words(6, 10) + other[7_000:7_049]),  # one word too short to count
        14: " ".join(words(7, 10) + other[7_000:7_050]),
        15: "É́ 日本 " * 60,
        16: "É́ 日本 " * 60,
        17: "one",
        18: "ONE",
    }
    for i in range(150):
        copy = near.copy()
        copy[i] = "changed"
        found[100 + i] = " ".join(copy)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like those of the results."""
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, component bigint").repartition(5)


def test_repeats(docs, texts):
    split = {i: (t or "").split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][k : k + 50]), i)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert got.keys() == texts.keys()
    for i, own in split.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        assert got[i].kept_text.split() == [w for k, w in enumerate(own) if k not in gone], i
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert {k for a, b in got[i].repeats for k in range(a, b)} == gone
    assert got[13].n_removed == 0 and got[14].n_removed == 50


def exact_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    found = {}
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        found[i] = (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())
    return found


def test_exact_duplicates_while_documents_come_and_go(docs, texts, spark):
    read = lambda index: {r[0]: tuple(r[1:]) for r in index.groups().collect()}
    index = DigestIndex.of(docs)
    assert read(index) == exact_groups(texts)
    index = index.delete(spark.createDataFrame([(1,), (4,), (999,)], "doc_id bigint"))
    left = {i: t for i, t in texts.items() if i not in (1, 4)}
    assert read(index) == exact_groups(left)
    index = index.insert(spark.createDataFrame([(0, ""), (4, "new")], "doc_id bigint, text string"))
    assert read(index) == exact_groups(left | {0: "", 4: "new"})
    assert read(DigestIndex.of(docs.limit(0))) == {}


def test_growing_index_gets_more_shards(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MIN_SHARDS", 2)
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 10)
    texts = {i: f"text {i % 70}" for i in range(100)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    index = DigestIndex.of(docs.filter("doc_id < 15"))
    assert index.shards == 2
    index = index.insert(docs.filter("doc_id >= 15"))
    assert index.shards == 16
    assert index.entries.filter("digest is not null").groupBy("shard").count().count() > 8
    found = {r.doc_id: (r.keep_id, r.group_size) for r in index.groups().collect()}
    assert found == {i: (i % 70, 1 + (i % 70 < 30)) for i in texts}
    index = index.delete(docs.filter("doc_id < 70").select("doc_id"))
    assert {r.doc_id: r.keep_id for r in index.groups().collect()} == {i: i for i in range(70, 100)}


def test_shard_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5_000)]
    shard = DigestShard(buckets=2)
    for i, digest in enumerate(digests):
        assert shard.find(digest) is None
        shard.insert(digest, [i, 1])
    assert shard.buckets > 1_000
    for digest in digests[::2]:
        shard.remove(digest)
    assert [shard.find(d) for d in digests[:4]] == [None, [1, 1], None, [3, 1]]
    restored = DigestShard(shard.buckets, shard.marks.tobytes())
    for digest, entry in shard.entries():
        restored.attach(digest, entry)
    assert all((restored.find(d) is None) == (i % 2 == 0) for i, d in enumerate(digests))


def near_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= bits)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    return group


@pytest.mark.parametrize("bits", [2, 3])
@pytest.mark.parametrize("limit", [2, 64])
def test_near_duplicates(docs, texts, bits, limit, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, bits).collect()}
    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == near_groups(prints, bits)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replicas_are_not_collected_for_a_broadcast(spark):
    prints = spark.createDataFrame([(i << 40, i) for i in range(20)], "fp bigint, first_id bigint")
    asked = spark.createDataFrame([(0, 0, 0)], "anchor bigint, home_fp bigint, a bigint")
    assert "Broadcast" not in physical_plan(simhash._meetings(prints, asked, 2))


def test_midpoints_are_not_collected_for_a_broadcast(spark):
    dense = spark.createDataFrame([(i, i) for i in range(20)], "fp bigint, first_id bigint")
    assert "Broadcast" not in physical_plan(simhash._midpoint_links(dense, 2))


def test_fingerprint_is_the_majority_of_hashes(spark):
    text = "The quick brown FOX jumps"
    shingles = ["the quick brown", "quick brown fox", "brown fox jumps"]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text.encode(), 3) == want


def test_anchors_cover_every_value():
    values = np.random.default_rng(3).integers(0, 1 << 23, 500)
    for value, (anchors, far) in zip(values, simhash._near(values, 5), strict=True):
        assert (far == 0).sum() == 1
        assert all(int(value ^ a).bit_count() <= 5 for a in anchors.tolist())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (301, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
