"""Staging views show what the staging queries give over all landed rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from vaultline.plans.staging_views import VIEWS, publish_staging_views, staged_by_load
from vaultline.sources import landing


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return landing.read_all_landing(spark, odd_dir)


def rows(df) -> collections.Counter:
    return collections.Counter(map(tuple, df.collect()))


def test_views_follow_the_landing_folder(spark, raw, tmp_path):
    root = str(tmp_path)
    old = {name: df.filter("extract_date < '2026-01-01'") for name, df in raw.items()}
    for name, df in old.items():
        landing.land_extracts(df, f"{root}/{name}", replace_existing=False)
    spark.sql("CREATE DATABASE IF NOT EXISTS staging_test")
    try:
        publish_staging_views(spark, root, "staging_test")
        for view, (table, stage, _) in VIEWS.items():
            assert rows(spark.sql(f"SELECT * FROM staging_test.{view}")) == rows(stage(old[table])), view
        for name, df in raw.items():
            landing.land_extracts(df.filter("extract_date >= '2026-01-01'"), f"{root}/{name}", replace_existing=True)
        for view, (table, stage, key) in VIEWS.items():
            shown, want = spark.table(f"staging_test.{view}"), stage(raw[table])
            assert shown.dtypes == want.dtypes and rows(shown) == rows(want), view
        counts = staged_by_load(spark, "staging_test")
        totals = dict(counts.groupBy("view_name").agg(F.sum("row_count")).collect())
        assert totals == {view: raw[table].count() for view, (table, _, _) in VIEWS.items()}
        # Only the four views were made; no staged row is stored.
        assert {t.tableType for t in spark.catalog.listTables("staging_test")} == {"VIEW"}
    finally:
        spark.sql("DROP DATABASE staging_test CASCADE")
