"""Column-level helpers: hashing, cleaning, audit stamps and calendar parts."""

from vaultline.functions.audit import load_datetime, load_time_of, record_source
from vaultline.functions.dates import date_parts
from vaultline.functions.hashing import HASH_NULL, HASH_SEPARATOR, hash_diff, hash_key, key_text
from vaultline.functions.text import clean_text, full_name, line_total, safe_ratio

__all__ = [
    "HASH_NULL",
    "HASH_SEPARATOR",
    "clean_text",
    "date_parts",
    "full_name",
    "hash_diff",
    "hash_key",
    "key_text",
    "line_total",
    "load_datetime",
    "load_time_of",
    "record_source",
    "safe_ratio",
]
