"""Toxic documents by compression distance.

One zstandard dictionary is trained on ordinary text.  The toxic one adds the
wording that sets toxic documents apart.  A window of words that compresses
clearly better with the toxic dictionary is likely to be toxic.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from vaultline.llm.labelled import fit_logistic, labelled_sample, predict_logistic

WINDOW_WORDS = 8
DICTIONARY_BYTES = 16_384
TRAINING_PER_LABEL = 3_000
_MARKS = b".,!?;:\"'()*#$%&|"


def windows(text: bytes) -> list[bytes]:
    """The lower-cased text in windows of consecutive words."""
    words = text.lower().split()
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def distinctive_words(toxic: list[bytes], ordinary: list[bytes], least: float = 1.5, ratio: float = 10) -> list[bytes]:
    """Words that explain why documents are toxic, most telling first.

    Picks the word found in most toxic documents among those ``ratio`` times as
    frequent there as elsewhere, halves the weight of the documents it explains,
    and goes on.  A group of copies thus doesn't push its other words in.
    """
    vocabulary = lambda t: {w.strip(_MARKS) for w in t.lower().split()} - {b""}
    elsewhere = Counter(w for t in ordinary for w in vocabulary(t))
    found: dict[bytes, list[int]] = defaultdict(list)
    for i, text in enumerate(toxic):
        for word in vocabulary(text):
            found[word].append(i)
    scale = ratio * len(toxic) / max(1, len(ordinary))
    places = {w: np.array(at) for w, at in sorted(found.items()) if len(at) > max(1, scale * (elsewhere[w] + 0.5))}
    weight, picked = np.ones(len(toxic)), []
    while places:
        word = max(places, key=lambda w: weight[places[w]].sum())
        at = places.pop(word)
        if weight[at].sum() < least:
            break
        weight[at] /= 2
        picked.append(word)
    return picked


@dataclass
class CompressionDistance:
    """Two dictionaries and the calibration of what they tell apart."""

    ordinary: bytes
    toxic: bytes
    calibration: np.ndarray

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("ordinary", "toxic", "calibration")}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=16, chain_log=14, hash_log=14, search_log=3, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
        )
        made = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            words = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        return made

    def measures(self, text: bytes) -> tuple[float, float, float]:
        """The largest gain of a window, the mean of the largest twelfth, and
        the text's length in windows."""
        one, two = (c.compress for c in self.compressors)
        gains = np.sort([len(one(w)) - len(two(w)) for w in windows(text)] or [0])[::-1]
        return float(gains[0]), float(gains[: max(1, len(gains) // 12)].mean()), float(np.log(len(gains)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic, if half of all texts were."""
        return predict_logistic(self.calibration, np.array([self.measures(t) for t in texts]).reshape(-1, 3))


def train(texts: list[bytes], labels: np.ndarray) -> CompressionDistance:
    """Train both dictionaries on two thirds of the texts and calibrate on the
    rest, whose wording the dictionaries haven't seen."""
    rest = np.arange(len(texts)) % 3 == 2
    toxic, ordinary = ([t for t, y, r in zip(texts, labels, rest, strict=True) if y == v and not r] for v in (1, 0))
    samples = [w for t in ordinary for w in windows(t)]
    try:
        plain = zstandard.train_dictionary(DICTIONARY_BYTES, samples[:200_000]).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        plain = b"".join(samples)[-DICTIONARY_BYTES:]
    # The last bytes of a dictionary are the cheapest to refer to.
    telling = b" ".join(distinctive_words(toxic, ordinary)[::-1])[-DICTIONARY_BYTES:] + b" "
    model = CompressionDistance(plain, telling, np.zeros(4))
    held = [(model.measures(t), y) for t, y, r in zip(texts, labels, rest, strict=True) if r]
    if held:
        model.calibration = fit_logistic(np.array([m for m, _ in held]), np.array([y for _, y in held]), balanced=True)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_PER_LABEL) -> CompressionDistance:
    """Train on at most ``per_label`` documents of each label.  ``labels`` has
    ``doc_id`` and ``label``, 1 for toxic; texts over ``MAX_TRAINING_CHARS`` are
    only scored.  Without any labelled document, every text scores one half."""
    sample = labelled_sample(docs, labels, per_label)
    if not sample:
        return CompressionDistance(b"", b"", np.zeros(4))
    return train([t.encode() for t, _ in sample], np.array([y for _, y in sample], float))


def score_toxicity(docs: DataFrame, model: CompressionDistance) -> DataFrame:
    """``doc_id`` and the probability ``score`` that the whole text is toxic.

    Other columns are ignored.  NULL counts as an empty text, whose windows
    show no gain.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(model.score(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")
