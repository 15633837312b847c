"""Replays: ingesting twice, or a subset then a superset of dates, gives the
same fact table as one run; compaction changes no row."""

from __future__ import annotations

from tallyhall.operators.maintenance import compact_dates
from tallyhall.plans.flow import OrderFlow
from tallyhall.plans.ingest import collect_dates, ingest
from tallyhall.sources.warehouse import Warehouse, file_count

COLS = ["order_id", "seller_id", "customer_id", "product_id", "dt", "quantity",
        "total_amount", "status"]


def _fact(wh):
    return sorted(tuple(r[c] for c in COLS) for r in wh.read("dwh", "fact_orders").collect())


def test_ingest_is_replay_safe(spark, small_dir, scratch):
    flow = OrderFlow(spark, small_dir, materialize=False)
    once = Warehouse(spark, f"{scratch}/once")
    ingest(flow, once, archive=False)
    expected = _fact(once)
    assert expected
    twice = Warehouse(spark, f"{scratch}/twice")
    dates = collect_dates(flow.requested_dates)
    ingest(flow, twice, dates[: len(dates) // 2], archive=False)
    ingest(flow, twice, dates, archive=False)
    ingest(flow, twice, dates, archive=False)
    assert _fact(twice) == expected


def test_compaction_keeps_rows_and_few_files(spark, small_dir, scratch):
    flow = OrderFlow(spark, small_dir, materialize=False)
    wh = Warehouse(spark, scratch)
    ingest(flow, wh, archive=False)
    before = _fact(wh)
    dates = compact_dates(wh, "dwh", "fact_orders")
    assert _fact(wh) == before and dates == wh.dates("dwh", "fact_orders")
    folders = [f"{wh.path('dwh', 'fact_orders')}/{load}/dt={d}" for d, load in wh.manifest("dwh", "fact_orders").dates.items()]
    assert all(1 <= file_count(spark, folder) <= 2 for folder in folders)


def test_archive_replay_equals_direct_load(spark, small_dir):
    from tallyhall.plans import orders
    cols = ["stage_date", "order_id", "dt", "seller_id", "customer_id", "product_id",
            "quantity", "total_amount", "status"]

    def rows(df):
        return sorted(tuple(r[c] for c in cols) for r in df.collect())

    assert rows(orders.archive_replay_job(spark, small_dir)) == \
        rows(orders.load_staging_job(spark, small_dir))


def test_archive_failure_does_not_stop_the_load(spark, small_dir, scratch):
    import os
    flow = OrderFlow(spark, small_dir, materialize=False)
    wh = Warehouse(spark, scratch)
    os.makedirs(os.path.join(scratch, "raw"))
    with open(os.path.join(scratch, "raw", "orders"), "w") as fh:
        fh.write("a file where the archive folder should be")
    result = ingest(flow, wh, archive=True)
    assert result.archive_error is not None
    assert wh.read("dwh", "fact_orders").count() > 0


def test_user_rules_block_dates(spark, small_dir, scratch):
    from pyspark.sql import functions as F
    from tallyhall.operators.quality import PredicateRule, SqlRule
    # a made-up house rule: no order of more than 8 units, and no date with over 60 records
    rules = [PredicateRule("max_units", F.col("quantity") > 8),
             SqlRule("max_records", "SELECT ds, CASE WHEN count(*) > 60 THEN 1 ELSE 0 END AS errors "
                                    "FROM {records} GROUP BY ds")]
    flow = OrderFlow(spark, small_dir, materialize=False, extra_rules=rules)
    staged = flow.staged
    big_dates = {r[0] for r in staged.groupBy("request_date").count().where("count > 60").collect()}
    unit_dates = {r[0] for r in staged.where(F.col("quantity") > 8).select("request_date").distinct().collect()}
    result = ingest(flow, Warehouse(spark, scratch), archive=False)
    for d in big_dates | unit_dates:
        assert result.verdicts[d] == "fail"
    lazy = {r.dt: r.failed_rules for r in flow.gate.collect()}
    assert all("max_records" in lazy[d] for d in big_dates)
    assert all("max_units" in lazy[d] for d in unit_dates)
