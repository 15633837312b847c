"""Every job that has expected-result SQL, compared with DuckDB on the landed test tables."""

from __future__ import annotations

import pytest

from tallyhall.plans import analytics, dimensions, kpi, operations, orders
from tallyhall.streaming import events as stream_events
from tallyhall.streaming import orders as stream_orders

MODULES = [orders, kpi, dimensions, analytics, operations, stream_events, stream_orders]
CASES = []
for module in MODULES:
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower() + "_job"):
            CASES.append((getattr(module, name[:-4].lower() + "_job"), getattr(module, name)))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, small_dir), small_dir, sql)
