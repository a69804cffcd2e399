"""Small scalar expressions used by staging and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: str | Column, case: str) -> Column:
    """Trim spaces, then lower- or upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    if case == "lower":
        return F.lower(F.trim(c))
    if case == "upper":
        return F.upper(F.trim(c))
    raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")


def line_total(qty: str | Column, price: str | Column) -> Column:
    """Exact line amount: quantity times decimal(18,2) price, scale 4."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(18,2)") * p.cast("decimal(18,2)")).cast("decimal(37,4)")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    s = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), s)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is zero or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
