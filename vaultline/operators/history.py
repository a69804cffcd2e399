"""Historised loading: hubs, links and satellites.

Each loader comes in two forms with the same meaning:

* ``load_*`` applies **one batch** (rows sharing one load time ``T``) to the
  stored table and returns only the rows to append (the delta).  The stored
  table passed in must hold only rows older than ``T``, so applying the same
  batch again yields the same delta: writes are safe to repeat.
* ``*_history`` returns, in one Spark job, every row that applying all
  batches one at a time in ascending load time would have stored.  It is what
  a backfill over many extracts runs: instead of hundreds of small jobs each
  re-reading a growing table, one pass of aggregations and windows works out
  which rows each batch would have inserted.

Ordering rule for "latest": greatest load time, then greatest change hash, then
greatest payload columns in the order given, NULLs lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_TIME = "load_datetime"
RECORD_SOURCE = "record_source"


class LateBatchError(ValueError):
    """A batch's load time is older than the newest load time already stored."""


def _desc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The newest row per key: greatest ``order_by`` columns, in order, NULLs lowest.

    Written as ``row_number() = 1`` so Spark plans a per-partition top-1
    (``WindowGroupLimit``) before the shuffle, which keeps a hot key's many rows
    from travelling.
    """
    w = Window.partitionBy(*keys).orderBy(*_desc_nulls_last(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_change_hash(stored: DataFrame, hk: str, hd: str) -> DataFrame:
    """(hk, _latest_hd): the change hash of each key's latest stored row.

    Only the load time and hash decide which hash is latest, so this is a plain
    aggregate of ``max(struct(load_time, hash))`` with map-side partial
    aggregation.
    """
    return stored.groupBy(hk).agg(F.max(F.struct(F.col(LOAD_TIME), F.col(hd))).getField(hd).alias("_latest_hd"))


# ---------------------------------------------------------------------------
# One batch against stored state
# ---------------------------------------------------------------------------


def stored_for(existing: DataFrame, batch: DataFrame, hk: str) -> DataFrame:
    """The stored rows whose key the batch holds.  A batch is small beside the
    history, so adaptive execution broadcasts its keys and the history is
    filtered where it is read instead of being shuffled."""
    return existing.join(batch.select(hk).distinct(), hk, "left_semi")


def load_hub(stage: DataFrame, hk: str, business_keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows a batch adds to a hub: one per distinct (hash key, raw business
    key) whose hash key is not stored yet.  Several raw spellings of one new
    hash in the batch all enter."""
    cols = [hk, *business_keys]
    # The record source is one label per stage, so it is a grouping key rather
    # than a string aggregate (which would force a sort-based aggregation).
    delta = stage.groupBy(*cols, RECORD_SOURCE).agg(F.min(LOAD_TIME).alias(LOAD_TIME))
    if existing is not None:
        delta = delta.join(stored_for(existing.select(hk), stage, hk), hk, "left_anti")
    return delta.select(*cols, LOAD_TIME, RECORD_SOURCE)


def load_link(stage: DataFrame, link_hk: str, hub_hks: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows a batch adds to a link: one per distinct (link hash, hub hashes)
    whose link hash is not stored yet."""
    return load_hub(stage, link_hk, hub_hks, existing)


def load_satellite(
    stage: DataFrame,
    hk: str,
    hd: str,
    payload: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Rows a batch adds to a satellite: every row whose key has no stored row
    or whose change hash differs from the key's latest stored one.

    The batch is not deduplicated: differing rows of one key are all stored and
    a repeated row is stored as often as it occurs.
    """
    cols = [hk, hd, *payload, LOAD_TIME, RECORD_SOURCE]
    if existing is None:
        return stage.select(*cols)
    latest = latest_change_hash(stored_for(existing.select(hk, hd, LOAD_TIME), stage, hk), hk, hd)
    return (
        stage.join(latest, hk, "left")
        .filter(F.col("_latest_hd").isNull() | (F.col(hd) != F.col("_latest_hd")))
        .select(*cols)
    )


def check_not_late(batch_time, stored_max) -> None:
    """Refuse to load a batch older than the newest stored load time."""
    if stored_max is not None and batch_time is not None and batch_time < stored_max:
        raise LateBatchError(f"batch load time {batch_time} is older than stored load time {stored_max}")


# ---------------------------------------------------------------------------
# All batches at once
# ---------------------------------------------------------------------------


def hub_history(
    stage: DataFrame, hk: str, business_keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Every row a hub holds after applying all batches of ``stage`` in load
    time order: per hash key, each raw spelling present in the earliest batch
    holding that hash, stamped with that batch's load time.  With ``existing``
    (the stored hub), only the rows the batches add to it.

    The first aggregate runs map-side, so a key repeated across many rows and
    batches shrinks to one row per spelling before the window shuffle.  A
    ``stage`` that is partitioned by ``hk`` isn't shuffled at all.
    """
    cols = [hk, *business_keys]
    firsts = stage.groupBy(*cols, RECORD_SOURCE).agg(F.min(LOAD_TIME).alias(LOAD_TIME))
    w = Window.partitionBy(hk)
    out = (
        firsts.withColumn("_first", F.min(LOAD_TIME).over(w))
        .filter(F.col(LOAD_TIME) == F.col("_first"))
        .select(*cols, LOAD_TIME, RECORD_SOURCE)
    )
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def link_history(
    stage: DataFrame, link_hk: str, hub_hks: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Every row a link holds after all batches: each link hash with its hub
    hashes and the load time of the earliest batch holding it."""
    return hub_history(stage, link_hk, hub_hks, existing)


def shared_hub_history(sources: Sequence[DataFrame], existing: DataFrame | None = None) -> DataFrame:
    """The hub that all ``sources`` naming a business key feed together: one row
    per hash key, from the earliest batch in which any source has it.

    Each source has ``hash_key``, ``business_key`` and the audit columns.  Of the
    spellings in that batch the least is kept, NULL lowest, and of the sources the
    one with the greatest name.  With ``existing`` (the stored hub), only the rows
    the batches add to it.
    """
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source)
    batches = rows.groupBy("hash_key", LOAD_TIME).agg(
        F.min(F.struct("business_key")).alias("_key"), F.max(RECORD_SOURCE).alias(RECORD_SOURCE)
    )
    first = F.min(F.struct(LOAD_TIME, "_key", RECORD_SOURCE)).alias("_first")
    hub = batches.groupBy("hash_key").agg(first).select(
        "hash_key", "_first._key.business_key", f"_first.{LOAD_TIME}", f"_first.{RECORD_SOURCE}"
    )
    return hub if existing is None else hub.join(existing.select("hash_key"), "hash_key", "left_anti")


# Load time given to stored state when batches are applied on top of it.
_PRIOR_TIME = "0001-01-01 00:00:00"

def satellite_history(
    stage: DataFrame, hk: str, hd: str, payload: Sequence[str], prior: DataFrame | None = None
) -> DataFrame:
    """Every row a satellite holds after applying all batches of ``stage`` one
    at a time in load time order, as :func:`load_satellite` defines.

    ``prior`` optionally gives the stored state the batches are applied to, as
    (hk, _latest_hd) rows from :func:`latest_change_hash`; the result is then
    only the rows the batches add to it.

    How it works without a loop over batches.  Let m1 > m2 be the two greatest
    distinct change hashes of a key's batch.  After the batch the key's latest
    stored hash is m1, unless the latest one before was m1 itself and the batch
    also brought m2: then only rows other than m1 were stored, and m2 is latest.
    So a batch either

    * settles on m1, whatever was latest before,
    * keeps the choice (first or second) of the batch before it, if its m1 equals
      that batch's m2, or
    * turns the choice round, if its m1 equals that batch's m1.

    The second hash is latest after an odd number of turns since the last settled
    batch.  A row is stored if its change hash differs from the latest one before
    its batch, or the key had none.

    All windows are over ``hk``, so the rows are shuffled once, and not at all if
    ``stage`` is partitioned by ``hk``.
    """
    t = LOAD_TIME
    cols = [hk, hd, *payload, t, RECORD_SOURCE]
    rows = stage.select(*cols)
    if prior is not None:
        # The stored state enters as one earlier pseudo-batch per key holding
        # only its latest hash.
        state = prior.select(hk, F.col("_latest_hd").alias(hd), F.lit(_PRIOR_TIME).cast("timestamp_ntz").alias(t))
        rows = rows.unionByName(state, allowMissingColumns=True)

    def before(column: str) -> Column:
        """The value of ``column``, alike in all rows of a batch, in the batch before."""
        frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"
        return F.expr(f"last({column}) OVER (PARTITION BY `{hk}` ORDER BY `{t}` {frame})")

    above = F.lag(F.struct(F.col(t).alias("t"), F.col(hd).alias("hd"))).over(Window.partitionBy(hk).orderBy(t, hd))
    batch = Window.partitionBy(hk, t)
    so_far = Window.partitionBy(hk).orderBy(t)
    both = F.col("_starts") & F.col("_m2").isNotNull()
    turns = F.coalesce(both & (F.col("_m1") == F.col("_p1")), F.lit(False))
    keeps = F.coalesce(both & (F.col("_m1") == F.col("_p2")), F.lit(False))
    latest = (
        rows.withColumn("_above", above)
        .withColumn("_starts", F.col("_above").isNull() | (F.col("_above.t") != F.col(t)))
        .withColumn("_lower", F.when(~F.col("_starts") & (F.col("_above.hd") != F.col(hd)), F.col("_above.hd")))
        .withColumns({"_m1": F.max(hd).over(batch), "_m2": F.max("_lower").over(batch)})
        .withColumns({"_p1": before("_m1"), "_p2": before("_m2")})
        .withColumn("_turns", F.sum(turns.cast("int")).over(so_far))
        .withColumn("_settled", F.max(F.when(F.col("_starts") & ~turns & ~keeps, F.col("_turns"))).over(so_far))
        .withColumn("_latest", F.when((F.col("_turns") - F.col("_settled")) % 2 == 1, F.col("_m2")).otherwise(F.col("_m1")))
        .withColumn("_before", before("_latest"))
    )
    stored = latest.filter(F.col("_before").isNull() | (F.col(hd) != F.col("_before")))
    if prior is not None:
        stored = stored.filter(F.col(t) > F.lit(_PRIOR_TIME).cast("timestamp_ntz"))
    return stored.select(*cols)
