"""Document quality from a conditional random field over lines.

A linear-chain field labels each line good or bad from features of the line and
its two neighbours.  The forward-backward marginals of the lines, weighted by
line length, give the document's quality.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultline.llm.labelled import fit_logistic, labelled_sample, predict_logistic

BINS = 10
TRAINING_DOCUMENTS = 4_000
_ALL = bytes(range(256))
_SYMBOLS = "".join(set(string.punctuation) - set(".,'\"()-")).encode()
_GROUPS = [
    _ALL.translate(None, keep) for keep in (_SYMBOLS, string.ascii_uppercase.encode(), string.digits.encode(), b".,;:!?")
]


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line, and the lines' lengths."""
    lines = text.split(b"\n")
    copies = Counter(lines)
    total = np.log1p(len(text))
    rows = []
    for line in lines:
        words, size = line.split(), len(line) + 1
        count = len(words)
        shares = [len(line.translate(None, other)) / size for other in _GROUPS]
        distinct = len(set(words)) / count if count else 1.0
        rows.append((count, size / (count + 1), distinct, *shares, copies[line], len(lines), total))
    return np.array(rows, float), np.fromiter(map(len, lines), float, len(lines)) + 1


@dataclass
class LineField:
    """A fitted field: feature bin limits, a weight for each bin of the line
    and its neighbours, transition scores, and the document's calibration."""

    limits: list[np.ndarray]
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray

    def index(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each line the positions of its active weights."""
        bins = np.column_stack([np.searchsorted(x, f, side="right") for x, f in zip(self.limits, features.T, strict=True)])
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        before, after = np.roll(bins, 1, 0), np.roll(bins, -1, 0)
        before[first] = after[first + sizes - 1] = BINS  # no neighbour
        both = np.hstack([bins, before, after])
        return both + np.arange(both.shape[1]) * (BINS + 1)

    def marginals(self, index: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and the expected number of
        moves between labels.  All documents advance together, line by line."""
        order = np.argsort(-sizes, kind="stable")
        first = np.r_[0, np.cumsum(sizes)[:-1]][order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        score = np.clip(self.weights[index].sum(1), -30, 30)
        local = np.column_stack([np.ones(len(score)), np.exp(score)])
        local /= local.sum(1, keepdims=True)
        moves = np.exp(self.moves)
        ahead, back = local.copy(), np.ones_like(local)
        for step in range(1, len(active)):
            at = first[: active[step]] + step
            ahead[at] *= ahead[at - 1] @ moves
            ahead[at] /= ahead[at].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for step in range(len(active) - 1, 0, -1):
            at = first[: active[step]] + step
            right = local[at] * back[at]
            back[at - 1] = right @ moves.T
            back[at - 1] /= back[at - 1].sum(1, keepdims=True)
            pairs = ahead[at - 1][:, :, None] * moves * right[:, None, :]
            expected += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        both = ahead * back
        return both[:, 1] / both.sum(1), expected

    def quality(self, texts: list[bytes]) -> np.ndarray:
        """The length-weighted share of good lines of each text."""
        features, lengths = zip(*map(line_features, texts), strict=True)
        sizes = np.fromiter(map(len, lengths), np.int64, len(lengths))
        good, _ = self.marginals(self.index(np.vstack(features), sizes), sizes)
        starts, weight = np.r_[0, np.cumsum(sizes)[:-1]], np.concatenate(lengths)
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        return predict_logistic(self.calibration, _odds(self.quality(texts)))


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))[:, None]


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineField:
    """Fit a field in which every line carries its document's label."""
    features, lengths = zip(*map(line_features, texts), strict=True)
    sizes = np.fromiter(map(len, lengths), np.int64, len(lengths))
    table = np.vstack(features)
    limits = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) for f in table.T]
    width = 3 * table.shape[1] * (BINS + 1)
    field = LineField(limits, np.zeros(width), np.zeros((2, 2)), np.zeros(2))
    index = field.index(table, sizes)
    truth = np.repeat(labels, sizes)
    bad_moves, good_moves = ((sizes - 1)[labels == v].sum() for v in (0, 1))
    seen = np.array([[bad_moves, 0], [0, good_moves]], float)
    slope, spread = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, rounds + 1):  # Adam on the penalised likelihood
        good, expected = field.marginals(index, sizes)
        gain = np.bincount(index.ravel(), np.repeat(truth - good, index.shape[1]), width) - field.weights
        now = np.r_[gain, (seen - expected - 10 * field.moves).ravel()] / len(truth)
        slope, spread = 0.9 * slope + 0.1 * now, 0.99 * spread + 0.01 * now**2
        change = rate * slope / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field.weights += change[:width]
        field.moves += change[width:].reshape(2, 2)
    field.calibration = fit_logistic(_odds(field.quality(texts)), labels)
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on at most ``documents`` labelled documents, half of each label if
    there are enough.  ``labels`` has ``doc_id`` and ``label``, 1 for good; texts
    over ``MAX_TRAINING_CHARS`` are only scored.  Without any labelled document,
    every text scores one half."""
    sample = labelled_sample(docs, labels, documents // 2)
    if not sample:
        return replace(train([b""], np.zeros(1)), calibration=np.zeros(2))
    return train([t.encode() for t, _ in sample], np.array([y for _, y in sample], float))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and the probability ``score`` that the whole text is good.

    Other columns are ignored.  NULL counts as an empty text, which has one
    empty line and is scored like any other.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [t or b"" for t in some.column("text").cast(pa.binary()).to_pylist()]
                yield pa.record_batch([some.column("doc_id").cast(pa.int64()), pa.array(field.score(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")


def keep_good(docs: DataFrame, field: LineField, least: float) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [t or b"" for t in some.column("text").cast(pa.binary()).to_pylist()]
                yield some.filter(pa.array(field.score(texts) >= least))

    return docs.mapInArrow(good, docs.schema)
