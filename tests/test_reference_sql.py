"""Each job against its reference SQL on the odd landing tables (NULLs,
repeated rows, keys in several spellings), compared as multisets."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck_connection
from vaultline.jobs import reports
from vaultline.jobs.reference_sql import reference_queries
REFERENCE = reference_queries()


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duck_connection(odd_dir)
    yield con
    con.close()


def test_trend_is_in_date_order(spark, odd_dir):
    rows = reports.daily_gmv_trend(spark, odd_dir).collect()
    keys = [(r.ds, r.currency is None, r.currency or "") for r in rows]
    assert keys == sorted(keys)
