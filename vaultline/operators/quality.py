"""Data-quality checks.

Each check returns the violating rows (or counts of them); an empty result
means the check passes.  NULL handling follows the usual test conventions:
uniqueness, accepted values, relationships and ranges ignore NULLs, while a
composite-key check groups NULLs as equal.

:func:`quality_report` runs a whole suite and reports one row per check with
its failure count and verdict.  Row-level checks of one table are evaluated
together in a single aggregate pass over that table (``count_if`` per check),
so a suite of dozens of checks costs one scan per table, not one per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring in two or more rows, with counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def unique_keys(tables: dict[str, DataFrame], checked: Sequence[tuple[str, str]]) -> DataFrame:
    """Repeated non-NULL values of many (table, column) pairs at once:
    ``table_name, column_name, key_value, rows``.

    The columns of a table are stacked, so each table is read once, and one
    aggregation counts the keys of all checks."""
    parts = []
    for table in dict.fromkeys(t for t, _ in checked):
        columns = [c for t, c in checked if t == table]
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c in columns))
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(pairs)))
    keys = ("table_name", "column_name", "key_value")
    stacked = _union(parts).filter(F.col("key_value").isNotNull())
    return stacked.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).filter(F.col("rows") > 1)


def accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values``, with how often each occurs."""
    vals = list(values)
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(vals))
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``child.col`` that no ``parent.field`` holds, with the
    number of child rows holding each.  Child values are first reduced to one
    row per value with a count (map-side), then anti-joined."""
    per_value = (
        child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    parents = parent.select(F.col(field).alias(col)).filter(F.col(col).isNotNull())
    return per_value.join(parents, col, "left_anti")


def outside_range(col: str, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """True for non-NULL values outside the range (ends included unless
    ``strictly``); NULL values are never violations."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c <= F.lit(min_value)) if strictly else (c < F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c >= F.lit(max_value)) if strictly else (c > F.lit(max_value)))
    return F.coalesce(c.isNotNull() & bad, F.lit(False))


def values_between(df: DataFrame, col: str, min_value=None, max_value=None, strictly: bool = False) -> DataFrame:
    """Rows whose ``col`` lies outside the range."""
    return df.filter(outside_range(col, min_value, max_value, strictly))


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` held by two or more rows; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).filter(F.col("rows") > 1)


def not_null_hash_diff(df: DataFrame, col: str) -> DataFrame:
    """Whole rows whose change hash is NULL."""
    return df.filter(F.col(col).isNull())


def link_integrity(link: DataFrame, parents: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Orphan counts of a link per parent hub: (violation, bad_rows), non-zero
    only.  ``parents`` lists (violation name, key column, hub).  A NULL key
    counts as an orphan."""
    parts = []
    for name, key, hub in parents:
        keys = hub.select(key).filter(F.col(key).isNotNull()).distinct()
        orphans = link.select(key).join(keys, key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")).select(
            F.lit(name).alias("violation"), "bad_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("bad_rows") > 0)


def order_totals_positive(stg_orders: DataFrame) -> DataFrame:
    """Staged orders not cancelled whose total is zero or negative; a NULL
    status or total passes."""
    return stg_orders.filter(
        F.coalesce((F.col("status") != "CANCELLED") & (F.col("total") <= 0), F.lit(False))
    ).select("order_id", "total", "status")


# --- the suite ----------------------------------------------------------------------


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: ``violates`` is true on a failing row."""

    name: str
    table: str
    column: str
    kind: str
    violates: Column


@dataclass(frozen=True)
class SetCheck:
    """A check over a whole table (uniqueness, relationships, ...): ``failures``
    returns a one-row DataFrame with the number of failing rows."""

    name: str
    table: str
    column: str
    kind: str
    failures: Callable[[dict[str, DataFrame]], DataFrame]


def row_checks_report(tables: dict[str, DataFrame], checks: Sequence[RowCheck]) -> DataFrame | None:
    """One aggregate pass per table evaluates all of its row checks."""
    parts = []
    by_table: dict[str, list[RowCheck]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(c.violates).cast("bigint").alias(f"_c{i}") for i, c in enumerate(cs)]
        )
        stack = ", ".join(
            f"'{c.name}', '{c.table}', '{c.column}', '{c.kind}', _c{i}" for i, c in enumerate(cs)
        )
        parts.append(
            counts.selectExpr(f"stack({len(cs)}, {stack}) as (check_name, table_name, column_name, kind, failures)")
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: dict[str, DataFrame], row_checks: Sequence[RowCheck], set_checks: Sequence[SetCheck]) -> DataFrame:
    """One row per check: check_name, table_name, column_name, kind,
    failures and verdict ('pass' when failures is 0, else 'fail')."""
    parts = []
    rc = row_checks_report(tables, row_checks)
    if rc is not None:
        parts.append(rc)
    for s in set_checks:
        parts.append(
            s.failures(tables).select(
                F.lit(s.name).alias("check_name"),
                F.lit(s.table).alias("table_name"),
                F.lit(s.column).alias("column_name"),
                F.lit(s.kind).alias("kind"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    out = _union(parts)
    return out.withColumn("verdict", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
