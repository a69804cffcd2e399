"""Benchmark passages, phrases and conversation repair against brute force."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from vaultline.llm import benchmarks, conversations, phrases


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    """Invented benchmark items: copies, short ones, a long one, odd characters."""
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choice(("One", "two", "три", "4", "five!", "six,")) + str(draw.randrange(9)) for _ in range(n))
    items = [(i, text(draw.randrange(8, 40))) for i in range(30)]
    return [*items, (30, items[0][1]), (31, "Only-Three words"), (32, None), (33, " .,"), (None, text(12)), (34, text(5_000))]


@pytest.mark.parametrize("block", [benchmarks.BLOCK_BYTES, 9_000])
def test_benchmark_passages(spark, items, block, monkeypatch):
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", block)
    draw, word = random.Random(2), re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    texts = [None, "", "...", "only THREE, words; only three words", items[34][1], items[35][1][500:9_000]]
    for _ in range(60):
        item = (items[draw.randrange(35)][1] or "").split(" ")
        at = draw.randrange(10)
        texts.append(" ".join(["start", *item[at : at + draw.randrange(5, 30)], "end", "one0 two1"] * draw.randrange(1, 3)))
    windows = collections.defaultdict(set)
    for item, text in items:
        own = word.findall(lower(text))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add("" if item is None else str(item))
    docs = spark.createDataFrame([(i, t, "x", [0]) for i, t in enumerate(texts)], "doc_id bigint, text string, items string, spans array<int>")
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    got = {r.doc_id: r for r in benchmarks.find_passages(docs.repartition(3), table).collect()}
    assert got.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        own, hit, named = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    named |= found
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(named)), text
        assert {w for a, b in got[i].spans for w in range(a, b)} == hit
    clean = benchmarks.remove_passages(docs, table)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert kept[0] is None and kept[2] == "..." and kept[3] == ""
    untouched = {i: texts[i] for i, r in got.items() if not r.n_hit}
    assert untouched == {i: kept[i] for i in untouched}
    dropped = benchmarks.remove_passages(docs, table, drop_documents=True)
    assert {r.doc_id for r in dropped.collect()} == untouched.keys()
    assert benchmarks.find_passages(docs.limit(0), table).count() == 0
    assert benchmarks.find_passages(docs, table.limit(0)).filter("n_hit > 0 or size(items) > 0").count() == 0


def best_phrases(rows: list[tuple], min_count: int) -> list[tuple]:
    counts, totals, found = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, n in counts.items():
        frequent = {p: c for p, c in n.items() if len(p) > 1 and c >= min_count}
        inside = {p[i:j] for p, c in frequent.items() for i in range(4) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 80 * n[p[i:j]]}
        ranked = []
        for p, c in frequent.items():
            if p not in inside:
                score, cut = min((2_000_000 * c // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -c, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        for rank, (score, c, p, first, rest) in enumerate(sorted(ranked), 1):
            found.append((lang, rank, p.decode(), -c, first, rest, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("shard", [500, phrases.SHARD_WORDS])
def test_phrases(spark, shard, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    draw = random.Random(4)
    # Made-up texts of few words, so that phrases repeat and overlap themselves.
    words = ["a", "A", "b", "ç", "Ç", "d d", "d\td", "e.", "f\n", "g,", "h i j k", "\x00", " x", "l m"]
    rows = [(draw.choice(("en", "en", "de", None)), " ".join(draw.choices(words, k=draw.randrange(60)))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("de", "  b b  "), ("en", "a " * 3_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(3)
    got = phrases.mine_phrases(docs, min_count=8).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 8)
    top = phrases.mine_phrases(docs, min_count=8, top=5).collect()
    assert sorted(map(tuple, top)) == [r for r in best_phrases(rows, 8) if r[1] <= 5]
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def cheapest(messages: list[tuple]) -> tuple:
    """Faults, cost, edits and text of the best repair, trying every edit."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    best, seen, faults = {"": (0, "", ())}, set(), collections.Counter()

    def add(found, top, role, cost, edits, out, text):
        new = follows.get((top, role[:1]))
        if new and (new not in found or (cost, edits) < found[new][:2]):
            found[new] = (cost, edits, (*out, f"{role}:{text}"))

    def insert(found):
        for _ in range(4):
            for top, (cost, edits, out) in list(found.items()):
                for role in ("user", "assistant"):
                    add(found, top, role, cost + 2, edits + "I", out, "")
        return found

    best = insert(best)
    for role, text in messages:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        after = {top: (cost + 3, edits + "D", out) for top, (cost, edits, out) in best.items()}
        for top, (cost, edits, out) in best.items() if fault in ("", "truncated") else ():
            cost += fault == "truncated"
            add(after, top, role, cost, edits + "K", out, text)
            for other in ("user", "assistant"):
                add(after, top, other, cost + 2, edits + "R", out, text)
        best = insert(after)
    cost, edits, out = min(best[top] for top in ("", "a") if top in best)
    pairs = zip(messages, messages[1:], strict=False)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest


@pytest.mark.parametrize("bits", [1, conversations.SEGMENT_BITS])
def test_conversations(spark, bits, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    draw = random.Random(5)
    # Made-up chats with wrong, missing and repeated messages.
    rows = []
    for chat in range(120):
        for turn in range(draw.randrange(1, 9)):
            role = draw.choice(("user", "assistant", "user", "assistant", "system", "tool", None))
            text = draw.choice((f"Well {draw.randrange(3)}.", "And then", "Why? \n", " \t", None, "é!"))
            rows += [(chat, draw.choice((turn, turn, turn + 2, None)), role, text)] * draw.choice((1, 1, 1, 2, 3))
    rows += [(500, t, "user", f"Hello {t}.") for t in range(300)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "Lost.", "x")], "conv_id bigint, turn bigint, role string, text string, place string")
    report, repaired = conversations.repair(table.repartition(5))
    sums = dict(conversations.digests(repaired).collect())
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: r for r in report.collect()}
    assert got.keys() == {r[0] for r in rows}
    for chat, found in got.items():
        own = sorted((r[1:] for r in rows if r[0] == chat), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
        turns = {t for t, _, _ in own if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        counts = (found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit, sums.get(chat, empty))
        assert (found.gaps, *counts) == (gaps, *cheapest([(r or "", t or "") for _, r, t in own])), own
    report, repaired = conversations.repair(table.limit(0))
    assert report.count() == 0 and conversations.digests(repaired).count() == 0


def test_repaired_conversations_alternate(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "There?"), (2, 0, "system", "Be kind.")]  # made up for the test
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    report, repaired = conversations.repair(table)
    assert {r.conv_id: r.audit for r in report.collect()} == {1: "KR", 2: "D"}
    left = repaired.orderBy("conv_id", "place", "step").select("conv_id", "role", "text")
    assert [tuple(r) for r in left.collect()] == [(1, "user", "Hi."), (1, "assistant", "There?")]
    assert repaired.filter(F.col("conv_id") == 2).count() == 0
