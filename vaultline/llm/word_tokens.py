"""Fast encoding with tokenizers that never join text across words.

Most words of a corpus occur again and again, so each worker keeps the token
ids of words it has met and runs the tokenizer only on new ones.
"""

from __future__ import annotations

import itertools
import os
import unicodedata
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A worker keeps no new words beyond this number, and none that are longer.
KEPT_WORDS = 250_000
KEPT_LENGTH = 1_000
# Characters before this one never change when a text is normalised.
_COMBINING = "\u0300"
# Byte-level tokenizers spell bytes that are no visible Latin-1 characters as the
# characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SPELLED = {byte: 0x100 + n for n, byte in enumerate(_HIDDEN)}
# What the tokenizer encodes one by one: contractions, words, digits, and runs of
# anything else but white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\x0B\x{85}\pZ\pL\pN]+"


class KnownWords:
    """Token ids of texts, put together from the ids of their words.

    ``split`` cuts texts into words whose ids don't depend on their neighbours,
    and ``learn`` adds the ids of new words to ``kept``.
    """

    def __init__(self) -> None:
        self.kept: dict[str, bytes] = {}

    def split(self, texts: pa.Array) -> pa.ListArray:
        raise NotImplementedError

    def learn(self, words: set[str]) -> None:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL is encoded like an empty text."""
        words = self.split(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = len(self.kept)
        new = set(distinct).difference(self.kept)
        self.learn(new)
        ids = [self.kept[w] for w in distinct]
        if known > KEPT_WORDS:
            self.kept = dict(itertools.islice(self.kept.items(), known))
        else:
            for word in new:
                if len(word) > KEPT_LENGTH:
                    del self.kept[word]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        by_word = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        in_order = by_word.take(coded.indices)
        first = words.offsets[0].as_py()
        starts = in_order.offsets.to_numpy()[words.offsets.to_numpy() - first]
        return pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), in_order.flatten())


class WordTokens(KnownWords):
    """For byte-level tokenizers that drop white space, ignore case and cut texts
    by ``PIECES``, so that a text's ids are those of its pieces in a row."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.kept = {"": b""}

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Lower-cased pieces; texts that may hold special tokens, or the one
        letter whose lower case is no letter, are only cut at white space."""
        composed = pa.array((unicodedata.normalize("NFC", t) for t in texts.to_pylist()), texts.type)
        lower = pc.utf8_lower(composed)
        pieces = pc.replace_substring_regex(lower, PIECES, r"\0 ")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, r"<\||\x{130}"), texts, pieces))

    def learn(self, words: set[str]) -> None:
        """Encode words not met before.  Plain ones need no normalising and no
        cutting, so they go straight to the tokenizer's model."""
        plain = [w for w in words if w.isalpha() and w.islower() and max(w) < _COMBINING]
        for word in plain:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
            self.kept[word] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        others = list(words.difference(plain))
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.kept[word] = array("I", coded.ids).tobytes()


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder per worker process and tokenizer file."""
    return WordTokens(tokenizer_file)
