"""Type-2 snapshots: validity intervals per business key.

A key opens a version the first time it is seen.  When any checked column
differs from the open version (NULL equal to NULL, NULL unequal to a value), the
open version closes at the batch's load time and a new one opens.  Other
changes, and keys missing from a batch, change nothing.  Within one batch a
key's rows collapse to the greatest by the ordering columns, NULLs lowest.

Two forms again: :func:`snapshot_step` advances stored open versions by one
batch, :func:`snapshot_history` gives the whole table after all batches in one
pass.  Because a version only opens when the checked columns differ from the
previous batch in which the key appeared, the history is a lag over each key's
collapsed batches, with no loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
UPDATED_AT = "updated_at"
SCD_ID = "scd_id"


def _scd_id(key: str) -> Column:
    return F.md5(F.concat_ws("||", F.col(key).cast("string"), F.col(VALID_FROM).cast("string")))


def _collapse(batch: DataFrame, key: str, order_cols: Sequence[str], ts: str) -> DataFrame:
    """One row per (key, ts): the greatest row by ``order_cols`` (NULLs lowest).

    ``max(struct(...))`` aggregates map-side, so a key repeated many times in a
    batch is reduced before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_best")
    return batch.filter(F.col(key).isNotNull()).groupBy(key, ts).agg(best).select(
        key, ts, *[F.col(f"_best.{c}").alias(c) for c in order_cols]
    )


def _changed(check_cols: Sequence[str], left: str, right: str) -> Column:
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def _changed_against(check_cols: Sequence[str], prev: str) -> Column:
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"{prev}.{c}"))
    return ~same


def snapshot_history(
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    order_cols: Sequence[str],
    ts: str,
) -> DataFrame:
    """All versions after applying every batch of ``source`` in ``ts`` order.

    ``order_cols`` lists every attribute carried into a version, in the order
    used to pick one row per key and batch; ``check_cols`` is the subset whose
    change opens a new version.
    """
    collapsed = _collapse(source, key, order_cols, ts)
    by_key = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(F.struct(*[F.col(c) for c in check_cols])).over(by_key)
    opened = collapsed.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | _changed_against(check_cols, "_prev")
    )
    versions = opened.drop("_prev").withColumn(VALID_TO, F.lead(ts).over(by_key))
    return versions.select(key, *order_cols, F.col(ts).alias(VALID_FROM), F.col(VALID_TO)).select(
        key,
        *order_cols,
        _scd_id(key).alias(SCD_ID),
        F.col(VALID_FROM).alias(UPDATED_AT),
        VALID_FROM,
        VALID_TO,
    )


def snapshot_step(
    batch: DataFrame,
    open_versions: DataFrame | None,
    key: str,
    check_cols: Sequence[str],
    order_cols: Sequence[str],
    ts: str,
) -> tuple[DataFrame, DataFrame]:
    """Advance a snapshot by one batch.

    ``open_versions`` holds the currently open version of each key (as the
    snapshot stores them, ``valid_to`` NULL).  Returns ``(closed, open_after)``:
    the versions this batch closes, with ``valid_to`` set to the batch time, and
    the full set of open versions after the batch.
    """
    cur = _collapse(batch, key, order_cols, ts).alias("_cur")
    out_cols = [key, *order_cols]
    if open_versions is None:
        opened = cur.select(*out_cols, F.col(ts).alias(VALID_FROM))
        new_open = opened.select(
            *out_cols, _scd_id(key).alias(SCD_ID), F.col(VALID_FROM).alias(UPDATED_AT), VALID_FROM,
            F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        )
        empty_closed = new_open.limit(0)
        return empty_closed, new_open

    prev = open_versions.alias("_old")
    joined = prev.join(cur, F.col(f"_old.{key}") == F.col(f"_cur.{key}"), "full_outer")
    has_old = F.col(f"_old.{key}").isNotNull()
    has_cur = F.col(f"_cur.{key}").isNotNull()
    changed = has_old & has_cur & _changed(check_cols, "_old", "_cur")
    batch_time = F.col(f"_cur.{ts}")

    closed = joined.filter(changed).select(
        *[F.col(f"_old.{c}").alias(c) for c in out_cols],
        F.col(f"_old.{SCD_ID}").alias(SCD_ID),
        F.col(f"_old.{UPDATED_AT}").alias(UPDATED_AT),
        F.col(f"_old.{VALID_FROM}").alias(VALID_FROM),
        batch_time.cast("timestamp_ntz").alias(VALID_TO),
    )
    kept = joined.filter(has_old & ~(changed)).select(
        *[F.col(f"_old.{c}").alias(c) for c in out_cols],
        F.col(f"_old.{SCD_ID}").alias(SCD_ID),
        F.col(f"_old.{UPDATED_AT}").alias(UPDATED_AT),
        F.col(f"_old.{VALID_FROM}").alias(VALID_FROM),
        F.col(f"_old.{VALID_TO}").alias(VALID_TO),
    )
    fresh = joined.filter(has_cur & (~has_old | changed)).select(
        *[F.col(f"_cur.{c}").alias(c) for c in out_cols],
        batch_time.alias(VALID_FROM),
    )
    fresh = fresh.select(
        *out_cols,
        _scd_id(key).alias(SCD_ID),
        F.col(VALID_FROM).alias(UPDATED_AT),
        VALID_FROM,
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )
    return closed, kept.unionByName(fresh)


def compare_snapshots(nightly: DataFrame, history: DataFrame, days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hold a snapshot that was kept up day by day against one built in one go.

    ``days`` has one ``extract_date`` per extract, ``columns`` are those that have to
    agree.  Returns per day the versions that ``nightly`` opened and closed, those
    open after it, and ``mismatches``: versions opened that day that only one of the
    two snapshots has.
    """
    opened = nightly.groupBy(F.to_date(VALID_FROM).alias("extract_date")).agg(F.count("*").alias("versions_opened"))
    closed = nightly.filter(F.col(VALID_TO).isNotNull()).groupBy(F.to_date(VALID_TO).alias("extract_date")).agg(
        F.count("*").alias("versions_closed")
    )
    both = nightly.select(*columns, F.lit(1).alias("_nightly"), F.lit(0).alias("_history")).union(
        history.select(*columns, F.lit(0), F.lit(1))
    )
    sides = both.groupBy(*columns).agg(F.sum("_nightly").alias("_nightly"), F.sum("_history").alias("_history"))
    alone = sides.filter("_nightly = 0 or _history = 0").groupBy(F.to_date(VALID_FROM).alias("extract_date")).agg(
        F.sum(F.col("_nightly") + F.col("_history")).alias("mismatches")
    )
    report = days.select("extract_date").distinct()
    for part in (opened, closed, alone):
        report = report.join(part, "extract_date", "left")
    counts = ("versions_opened", "versions_closed", "mismatches")
    report = report.na.fill(0, list(counts))
    # One row per day, so one task is enough for the running total.
    so_far = F.sum(F.col("versions_opened") - F.col("versions_closed")).over(Window.orderBy("extract_date"))
    return report.select("extract_date", "versions_opened", "versions_closed", so_far.alias("versions_open"), "mismatches")
