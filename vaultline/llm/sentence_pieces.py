"""SentencePiece encoding and decoding of whole tables.

For models that mark a word's start and never join words, which are all models
trained with word splitting on: a text's pieces are those of its words.  Each
worker encodes a word once and puts texts together from known words; decoding
joins the pieces themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vaultline.llm.tables import text_slices
from vaultline.llm.word_tokens import KnownWords

SPACE = "▁"


class PieceTokens(KnownWords):
    """A model's encoder and decoder."""

    def __init__(self, model_file: str) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        count = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(count)]
        self.pieces = pa.array(
            [
                bytes([int(p[3:5], 16)]) if self.model.is_byte(i)
                else b"" if self.model.is_control(i)
                else p.replace(SPACE, " ").encode()
                for i, p in enumerate(pieces)
            ]
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Words between single spaces.  A text with runs of spaces, or with
        spaces at an end, stays whole, as pieces may hold several spaces."""
        odd = pc.match_substring_regex(texts, f"^ |  | $|{SPACE}|^$")
        whole = texts.filter(odd)
        kept = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32)), whole)
        both = pa.concat_arrays([pc.split_pattern(texts.filter(pc.invert(odd)), " "), kept])
        place = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return both.take(pa.array(place))

    def learn(self, words: set[str]) -> None:
        some = list(words)
        for word, ids in zip(some, self.model.encode(some, num_threads=1), strict=True):
            self.kept[word] = np.array(ids, "<i4").tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; the space before the first word goes."""
        flat = self.pieces.take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), flat), b"")
        return pa.array([text[1:].decode(errors="replace") for text in joined.to_pylist()], pa.string())


@cache
def piece_tokens(model_file: str) -> PieceTokens:
    """One encoder per worker process and model file."""
    return PieceTokens(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the piece ids ``pieces`` of each whole text.

    NULL counts as an empty text, which has no pieces.  Other columns are
    ignored.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            found = piece_tokens(model_file).encode(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), found], ["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(ids, "doc_id bigint, pieces array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ids in ``pieces`` stand for; NULL
    lists give an empty text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pieces = pc.fill_null(batch.column("pieces"), pa.scalar([], pa.list_(pa.int32())))
                yield pa.record_batch([batch.column("doc_id"), piece_tokens(model_file).decode(pieces)], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(texts, "doc_id bigint, text string")


def round_trips(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, pieces`` and ``restored``: whether the text is what
    its pieces decode to.  Only texts that hold the model's own space sign fail,
    as that sign decodes to a space."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            tokens, texts = piece_tokens(model_file), pc.fill_null(batch.column("text"), "")
            ids = tokens.encode(texts)
            yield pa.record_batch(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pc.list_value_length(ids).cast(pa.int64()),
                    ids,
                    pc.equal(tokens.decode(ids), texts),
                ],
                ["doc_id", "n_pieces", "pieces", "restored"],
            )

    kept = "doc_id bigint, n_pieces bigint, pieces array<int>, restored boolean"
    return docs.select("doc_id", "text").mapInArrow(checked, kept)
