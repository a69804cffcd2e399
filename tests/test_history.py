"""Set-based history builders against a plain batch-by-batch replay.

The replay below is a direct reading of the loading rules, applied one batch
at a time in Python; the Spark operators must store exactly the same rows.
Inputs are small rows built here, with repeats, reverts, several versions of
one key in a batch and NULLs.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators.history import (
    LateBatchError,
    check_not_late,
    hub_history,
    load_hub,
    load_satellite,
    satellite_history,
)
from vaultline.operators.snapshot import snapshot_history, snapshot_step

STAGE = T.StructType(
    [
        T.StructField("hk", T.StringType()),
        T.StructField("hd", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("load_datetime", T.TimestampNTZType()),
        T.StructField("record_source", T.StringType()),
    ]
)


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def replay_satellite(rows):
    """Rows stored by applying batches in time order (the loading rule)."""
    stored = []
    latest: dict[str, tuple] = {}
    for t in sorted({r[3] for r in rows}):
        batch = [r for r in rows if r[3] == t]
        new = [r for r in batch if r[0] not in latest or latest[r[0]][1] != r[1]]
        stored.extend(new)
        for r in new:
            key = (r[3], r[1] or "", r[2] or "")
            if r[0] not in latest or key > (latest[r[0]][3], latest[r[0]][1] or "", latest[r[0]][2] or ""):
                latest[r[0]] = r
    return stored


def to_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_satellite_cases(spark):
    rows = [
        # revert: x, x (no change), y, x again -> three rows
        ("a", "x", "1", day(0), "s"), ("a", "x", "1", day(1), "s"), ("a", "y", "2", day(2), "s"), ("a", "x", "1", day(3), "s"),
        # two versions in the first batch, both stored; repeated row stored twice
        ("b", "x", "1", day(0), "s"), ("b", "y", "2", day(0), "s"), ("b", "y", "2", day(0), "s"),
        # batch holding the latest hash and another: only the other is stored
        ("b", "y", "2", day(1), "s"), ("b", "w", "3", day(1), "s"),
        # and again: latest is now w, so y is stored, w is not
        ("b", "y", "2", day(2), "s"), ("b", "w", "3", day(2), "s"),
        # key that appears late and once
        ("c", "z", None, day(2), "s"),
    ]
    df = spark.createDataFrame(rows, STAGE)
    got = to_rows(satellite_history(df, "hk", "hd", ["p"]))
    assert got == Counter(replay_satellite(rows))
    assert got[("a", "x", "1", day(3), "s")] == 1
    assert got[("b", "y", "2", day(0), "s")] == 2
    assert ("b", "w", "3", day(2), "s") not in got
    assert got[("b", "y", "2", day(2), "s")] == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_satellite_random_histories(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for k in range(30):
        for t in range(12):
            if rnd.random() < 0.6:
                for _ in range(rnd.choice([1, 1, 2, 3])):
                    h = rnd.choice("uvw")
                    rows.append((f"k{k}", h, h.upper(), day(t), "s"))
    df = spark.createDataFrame(rows, STAGE)
    assert to_rows(satellite_history(df, "hk", "hd", ["p"])) == Counter(replay_satellite(rows))


def test_incremental_loads_match_history(spark):
    rnd = random.Random(7)
    rows = [
        (f"k{rnd.randrange(8)}", h, h, day(t), "s")
        for t in range(6)
        for h in rnd.choices("uvw", k=10)
    ]
    df = spark.createDataFrame(rows, STAGE)
    stored = None
    for t in range(6):
        delta = load_satellite(df.filter(F.col("load_datetime") == F.lit(day(t))), "hk", "hd", ["p"], stored)
        delta = spark.createDataFrame(delta.collect(), STAGE)
        stored = delta if stored is None else stored.unionByName(delta)
    assert to_rows(stored) == to_rows(satellite_history(df, "hk", "hd", ["p"]))


def test_hub_keeps_spellings_of_first_batch(spark):
    schema = T.StructType(
        [
            T.StructField("hk", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("load_datetime", T.TimestampNTZType()),
            T.StructField("record_source", T.StringType()),
        ]
    )
    rows = [
        ("h1", "c-1", day(0), "s"), ("h1", "C-1", day(0), "s"), ("h1", "c-1", day(0), "s"),
        ("h1", " c-1", day(1), "s"),  # later spelling of a known hash: not added
        ("h2", None, day(1), "s"), ("h2", None, day(2), "s"),  # NULL key counts as one value
    ]
    df = spark.createDataFrame(rows, schema)
    got = to_rows(hub_history(df, "hk", ["id"]))
    assert got == Counter({("h1", "c-1", day(0), "s"): 1, ("h1", "C-1", day(0), "s"): 1, ("h2", None, day(1), "s"): 1})
    # Batch by batch gives the same, and re-applying a batch adds nothing.
    stored = None
    for t in range(3):
        batch = df.filter(F.col("load_datetime") == F.lit(day(t)))
        delta = spark.createDataFrame(load_hub(batch, "hk", ["id"], stored).collect(), schema)
        stored = delta if stored is None else stored.unionByName(delta)
        again = load_hub(batch, "hk", ["id"], stored)
        assert again.count() == 0
    assert to_rows(stored) == got


SNAP = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
    ]
)


def test_snapshot_history_and_steps_agree(spark):
    rows = [
        ("c1", "a@x", "gold", "Ann", day(0)),
        ("c1", "a@x", "gold", "Anne", day(1)),  # name-only change: no version
        ("c1", "a@x", None, "Anne", day(2)),  # tier to NULL: new version
        ("c1", "a@x", None, "Anne", day(3)),  # NULL equals NULL: nothing
        ("c2", "b@x", "silver", "Bo", day(1)),  # absent later: stays open
        ("c3", "c@x", "gold", "Cy", day(0)),
        ("c3", "d@x", "gold", "Cy", day(0)),  # two rows in one batch: greatest wins
        (None, "n@x", "gold", "No", day(0)),  # NULL ids are ignored
    ]
    df = spark.createDataFrame(rows, SNAP)
    hist = snapshot_history(df, "id", ["email", "tier"], ["email", "tier", "name"], "t")
    got = sorted(((r.id, r.email, r.tier, r.valid_from, r.valid_to) for r in hist.collect()), key=repr)
    assert got == sorted(
        [
            ("c1", "a@x", "gold", day(0), day(2)),
            ("c1", "a@x", None, day(2), None),
            ("c2", "b@x", "silver", day(1), None),
            ("c3", "d@x", "gold", day(0), None),
        ],
        key=repr,
    )
    open_versions = None
    closed_all = []
    for t in range(4):
        batch = df.filter(F.col("t") == F.lit(day(t)))
        closed, open_after = snapshot_step(batch, open_versions, "id", ["email", "tier"], ["email", "tier", "name"], "t")
        closed_all.extend(closed.collect())
        open_versions = spark.createDataFrame(open_after.collect(), open_after.schema)
    stepped = sorted(
        ((r.id, r.email, r.tier, r.valid_from, r.valid_to) for r in closed_all + open_versions.collect()), key=repr
    )
    assert stepped == got
    # Each key has exactly one open version.
    opens = Counter(r.id for r in hist.collect() if r.valid_to is None)
    assert set(opens.values()) == {1}


def test_late_batches_are_refused():
    check_not_late(day(2), day(2))
    check_not_late(day(3), day(2))
    with pytest.raises(LateBatchError):
        check_not_late(day(1), day(2))
