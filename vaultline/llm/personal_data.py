"""Finding and redacting personal data in text.

Spans of a strict form (e-mail and IP addresses, payment card and phone
numbers) are always reported.  Beyond them, loose generators propose
overlapping candidates, such as a card number with dots or an address written
with "(at)".  Boosted trees judge each from its format and the words around it,
and those above their kind's calibrated threshold are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.boosting import BoostedTrees, fit_trees
from vaultline.llm.tables import hashed_sample

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 10_000
TRAINING_CHARS = 20_000
PRECISION = 0.98
TREES = 200
# How many numbers found in training are also shown next to others.
NUMBERS_IN_ROWS = 1_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Candidates: an address whose signs may be spelled out, and groups of digits
# within a run of them.
_SPELLED = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[(\[](?:at|AT)[)\]]) ?[\w-]{1,64}+(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[\w-]{1,64}+)+"
)
_NUMBERS = re.compile(r"(?<![\w.+])[+(]?[0-9]++(?!\w)(?:[ ()./-]{1,2}[0-9]++(?!\w))*+")
_GROUP = re.compile(r"[+(]?([0-9]+)")
_HINTS = re.compile(r"mail|contact|phone|tel|call|mobile|fax|card|visa|pay|account|ip\b|server|host|address", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield Span("email", start, done)
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Spans of a strict form, by kind and position.  Each kind is searched from
    left to right without overlap; spans of different kinds may overlap."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Every series of neighbouring digit groups between two positions that is
    as long as a number of its kind."""
    groups = [(m.start(), m.end(), len(m[1])) for m in _GROUP.finditer(text, start, end)]
    for first, (begin, _, _) in enumerate(groups):
        most = 17 if text.startswith("00", begin) else 15
        digits = longest = 0
        for number, (_, stop, size) in enumerate(groups[first : first + 19], 1):
            digits, longest = digits + size, max(longest, size)
            if digits > 19:
                break
            if number == 4 and longest <= 3:
                yield Span("ip", begin, stop)
            if digits >= 13:
                yield Span("card", begin, stop)
            if 7 <= digits <= most:
                yield Span("phone", begin, stop)


def candidates(text: str) -> list[Span]:
    """High-recall proposals.  They overlap: numbers may stand side by side, and
    the same digits may be of several kinds."""
    found = []
    if "@" in text or "(at)" in text.lower() or "[at]" in text.lower():
        found += [Span("email", *m.span()) for m in _SPELLED.finditer(text)]
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() >= 7:
            found += _numbers(text, *m.span())
    return found


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and words around it."""
    body = text[span.start : span.end]
    digits, groups = _digits(body), re.findall(r"\d+", body)
    left, right = text[max(0, span.start - 40) : span.start], text[span.end : span.end + 20]
    around, size = left + " " + right, len(body) + 1
    return [
        KINDS.index(span.kind),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        # A card in one piece or in fours.
        span.kind == "card" and _is_card(body) and all(len(g) == 4 for g in groups[:-1]),
        body.count("."),
        body.count(" "),
        body.count("-"),
        body.count("(") + body.count("["),
        body.startswith(("+", "00")),
        "@" in body,
        sum(c.isalpha() for c in body),
        _is_card(body),
        len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len(_HINTS.findall(around)),
        sum(c.isdigit() for c in around),
        len(re.findall(r"\d+", around)),
        # Whether a list of cards goes on before or after this one.
        _is_card(left[-size:]) + _is_card(text[span.end : span.end + size]) if len(digits) >= 13 else 0,
    ]


@dataclass
class SpanModel:
    """Trees that judge candidates, and the least probability for each kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def extra(self, text: str, strict: list[Span]) -> list[Span]:
        """Accepted candidates that touch neither a strict span nor each other,
        the likeliest first and the longest of equals."""
        taken = {i for s in strict for i in range(s.start, s.end)}
        free = [c for c in candidates(text) if taken.isdisjoint(range(c.start, c.end))]
        if not free:
            return []
        chances = self.trees.predict(np.array([features(text, c) for c in free], float))
        added: list[Span] = []
        places: set[int] = set()
        for chance, span in sorted(zip(chances.tolist(), free, strict=True), key=lambda x: (-x[0], x[1].start - x[1].end, x[1])):
            covered = range(span.start, span.end)
            if chance >= self.thresholds[span.kind] and places.isdisjoint(covered):
                places.update(covered)
                added.append(span)
        return added

    def find(self, text: str) -> list[dict]:
        """All spans by kind and position."""
        strict = strict_spans(text)
        spans = [(s, True) for s in strict] + [(s, False) for s in self.extra(text, strict)]
        spans.sort(key=lambda s: (KINDS.index(s[0].kind), s[0].start))
        return [s._asdict() | {"strict": strict_form} for s, strict_form in spans]


def rewritten(kind: str, body: str) -> list[str]:
    """Other common ways to write an address or number found in strict form."""
    if kind == "email":
        name, _, host = body.partition("@")
        return [f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}", body]
    digits = _digits(body)
    if kind == "card":
        groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [".".join(groups), " ".join(groups), digits]
    if kind == "phone":
        return [f"00{digits}", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", body]
    return [body]


def side_by_side(before: str, numbers: list[tuple[str, str]], after: str) -> Iterator[tuple[list[float], bool]]:
    """Features of all candidates in a row of numbers, each given with its kind,
    and whether they are one of these."""
    text, right = before, set()
    for kind, body in numbers:
        right.add(Span(kind, len(text), len(text) + len(body)))
        text += body + " "
    end = len(text) - 1
    text = text[:-1] + after
    for c in candidates(text):
        if c.start < end and c.end > len(before):
            yield features(text, c), c in right


def train(texts: list[str]) -> SpanModel:
    """Learn from the texts' own strict spans.

    Strict spans, also rewritten in other common ways or put next to each other,
    are what to find.  The other kinds and extents proposed for them, their
    digits as part of a row of figures, and candidates elsewhere are what to
    leave.  Candidates elsewhere that would be strict spans if they stood alone
    teach nothing, as only their neighbours hid them.
    Every third text sets the thresholds: the lowest probability at which the
    accepted candidates are right often enough.
    """
    rows: list[tuple[list[float], bool, bool]] = []
    random, last, shown = Random(7), {}, 0
    for number, text in enumerate(texts):
        strict = strict_spans(text)
        held = number % 3 == 2
        for span in strict:
            before, after = text[max(0, span.start - 60) : span.start], text[span.end : span.end + 60]
            for body in rewritten(span.kind, text[span.start : span.end]):
                whole, start = before + body + after, len(before)
                for kind in KINDS if span.kind != "email" else ("email",):
                    rows.append((features(whole, Span(kind, start, start + len(body))), kind == span.kind, held))
            if span.kind == "email" or shown == NUMBERS_IN_ROWS:
                continue
            shown += 1
            last[span.kind] = rewritten(span.kind, text[span.start : span.end])
            if span.kind == "card":
                digits = _digits(text[span.start : span.end])
                for width in ((4, 4), (1, 5)):
                    figures = [str(random.randrange(10 ** random.randint(*width))).zfill(width[0]) for _ in range(16)]
                    cut = re.findall(r"\d{1,%d}" % random.randint(*width), digits)
                    whole = " ".join(figures[:8] + cut + figures[8:])
                    start = len(" ".join(figures[:8])) + 1
                    rows.append((features(whole, Span("card", start, start + len(" ".join(cut)))), False, held))
            for kind in last:
                kinds = random.sample([span.kind, kind, kind], random.choice((2, 3)))
                style = random.randrange(3)
                row = [(k, last[k][style % len(last[k])]) for k in kinds]
                rows += [(*example, held) for example in side_by_side(before, row, after)]
        taken = {i for s in strict for i in range(s.start, s.end)}
        for c in candidates(text):
            body = text[c.start : c.end]
            if taken.isdisjoint(range(c.start, c.end)) and Span(c.kind, 0, len(body)) not in strict_spans(body):
                rows.append((features(text, c), False, held))
    if not any(y for _, y, _ in rows):
        return SpanModel(BoostedTrees(-30.0), dict.fromkeys(KINDS, 1.0))
    x, y, held = (np.array(c) for c in zip(*rows, strict=True))
    x, y = x.astype(float), y.astype(float)
    trees = fit_trees(x[~held], y[~held], TREES) if (~held).any() else fit_trees(x, y, TREES)
    chances, thresholds = trees.predict(x), {}
    for number, kind in enumerate(KINDS):
        own = held & (x[:, 0] == number)
        order = np.argsort(-chances[own], kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        thresholds[kind] = max(0.9, float(chances[own][order][good[-1]])) if len(good) else 1.0
    return SpanModel(trees, thresholds)


def fit_personal_data(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SpanModel:
    """Train on at most ``documents`` texts that hold a digit or an at sign,
    picked by a hash of their id; texts over ``TRAINING_CHARS`` are left out."""
    texts = docs.filter((F.length("text") <= TRAINING_CHARS) & F.col("text").rlike("[0-9@]"))
    rows = hashed_sample(texts, "doc_id", documents).select("text").collect()
    return train([r.text for r in rows])


SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id, text`` and ``spans``, ordered by kind and position.

    Positions count code points, the end is exclusive; ``strict`` tells spans of
    a strict form from those the model added.  A NULL text stays NULL and has no
    spans.  Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.find(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text"), pa.array(found, _SPAN_TYPE)],
                ["doc_id", "text", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id bigint, text string, spans {SPANS}")


def redact(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in angle brackets;
    overlapping spans are replaced together."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The rows, with all their columns, and personal data in ``text`` replaced
    by its kind in angle brackets.  NULL texts stay NULL."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, model.find(t)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
