"""Business-key and change hashes.

Both hashes are the lower-case hex MD5 of the parts joined by a separator, with
NULL parts replaced by a marker, so a hash is never NULL.  The key hash
normalises each part (trim, upper-case) so that spellings of one business key
share a hash; the change hash sees values exactly as they arrived, so any change
of text, case included, shows up as a new digest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text placed between hashed parts, and the text standing for a NULL part.
HASH_SEPARATOR = "||"
HASH_NULL = "^^"


def _as_columns(cols: str | Column | Iterable[str | Column]) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def key_text(cols: str | Column | Iterable[str | Column]) -> Column:
    """The text that :func:`hash_key` digests: the parts in the order given, each
    cast to text, trimmed and upper-cased, NULL as ``^^``, joined by ``||``.

    It is equal where the hash keys are, and far smaller in a shuffle: digests
    don't compress."""
    parts = [
        F.coalesce(F.upper(F.trim(c.cast("string"))), F.lit(HASH_NULL))
        for c in _as_columns(cols)
    ]
    return F.concat_ws(HASH_SEPARATOR, *parts)


def hash_key(cols: str | Column | Iterable[str | Column]) -> Column:
    """MD5 of the key's text as :func:`key_text` gives it."""
    return F.md5(key_text(cols))


def hash_diff(cols: str | Column | Iterable[str | Column]) -> Column:
    """MD5 of the parts, cast to text but neither trimmed nor case-changed, NULL
    as ``^^``.  Names are sorted first, so that listing them in another order
    changes no digest; expressions are taken in the order given.  Decimals keep their scale (``12.00``) and
    booleans read ``true`` / ``false``."""
    cols = [cols] if isinstance(cols, (str, Column)) else list(cols)
    if all(isinstance(c, str) for c in cols):
        cols.sort()
    parts = [F.coalesce(c.cast("string"), F.lit(HASH_NULL)) for c in _as_columns(cols)]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))
