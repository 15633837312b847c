"""Plan checks: filters reach the scan, no Python UDF or Cartesian product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhall.operators import kpis
from tallyhall.plans.flow import OrderFlow
from tallyhall.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_kpis_stay_on_the_jvm(spark, small_dir):
    flow = OrderFlow(spark, small_dir)
    plan = _plan(kpis.seller_metrics(flow.fact, flow.dim_seller))
    for bad in ("PythonUDF", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_date_reads_prune_partitions(spark, small_dir, scratch):
    flow = OrderFlow(spark, small_dir)
    wh = Warehouse(spark, scratch)
    dates = [r.dt for r in flow.requested_dates.collect()]
    wh.replace_dates(kpis.daily_metrics(flow.fact), "analytics", "daily_metrics", dates)
    df = wh.read("analytics", "daily_metrics").where(F.col("dt") == dt.date(2025, 12, 5))
    assert "PartitionFilters: [isnotnull(dt" in _plan(df)
