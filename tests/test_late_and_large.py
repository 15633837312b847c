"""Large archive dates, whole-table rewrites, one-number rules and late fetch logs."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhall.operators import quality
from tallyhall.operators.analytics import seller_monthly_share
from tallyhall.plans.flow import OrderFlow
from tallyhall.schemas import FETCH_LOG, ORDER_FEED
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.orders import KpiRefreshStream, OrderStreamIngest

DAY = dt.date(2025, 12, 1)


def fetches(spark, *rows):
    """Made-up successful order fetches: (delivery id, date)."""
    return spark.createDataFrame(
        [("orders", i, day, dt.datetime(2025, 12, 20, i), 200, 1) for i, day in rows],
        "endpoint string, delivery_id long, request_date date, fetched_at timestamp, http_status int, attempt int"
    ).select(*FETCH_LOG.fieldNames())


def orders(spark, delivery, day, ids, extra=None):
    """Made-up delivered orders."""
    rows = [(delivery, n, i, str(day), "S1", "C1", "P1", "cup", "2", "5.00", "10.00", "completed", extra)
            for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, ORDER_FEED)


def test_one_number_rules_run_for_every_date(spark):
    records = spark.createDataFrame([(DAY, 1), (DAY, -1), (DAY, -2), (dt.date(2025, 12, 2), 3)],
                                    "request_date date, quantity int")
    records.createOrReplaceTempView("orders_to_check")
    dates = spark.createDataFrame([(DAY,), (dt.date(2025, 12, 2),), (dt.date(2025, 12, 3),)], "dt date")
    rules = [quality.PredicateRule("negative", F.col("quantity") < 0),
             quality.SqlRule("same", "SELECT COUNT(*) FROM orders_to_check WHERE request_date = '{{ ds }}' AND quantity < 0"),
             quality.SqlRule("empty", "SELECT CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM {records} WHERE ds = '{{ ds }}'")]
    counts = quality.rule_counts(records, rules, dates=dates)
    assert sorted((r.dt.day, r.negative, r.same, r.empty) for r in counts.collect()) == [
        (1, 2, 2, 0), (2, 0, 0, 0), (3, 0, 0, 1)]


def test_rule_texts_run_unchanged_on_warehouse_tables(spark):
    other = dt.date(2025, 12, 2)
    staging = spark.createDataFrame([(DAY, DAY, 1, " "), (DAY, other, -1, "ok"), (other, other, 5, "staging.orders")],
                                    "stage_date date, dt date, quantity int, status string")
    texts = {
        "dated": ("SELECT COUNT(*) FROM staging.orders WHERE quantity <= 0 AND dt = '{{ ds }}'", {1: 0, 2: 1}),
        "typed": ("SELECT COUNT(*) FROM Staging.Orders o WHERE o.dt = DATE '{{ds}}'", {1: 1, 2: 2}),
        "inside a text": ("SELECT COUNT(*) FROM staging.orders WHERE dt = TIMESTAMP '{{ ds }} 00:00:00'", {1: 1, 2: 2}),
        "undated": ("SELECT COUNT(*) FROM staging.orders WHERE dt > DATE '2025-12-01'", {1: 2, 2: 2}),
        "quoted name": ("SELECT COUNT(*) FROM staging.orders WHERE status = 'staging.orders'", {1: 1, 2: 1}),
        "negative": ("SELECT MIN(quantity) FROM staging.orders", {1: 0, 2: 0}),
        "missing": ("SELECT MAX(quantity) FROM staging.orders WHERE dt = '{{ ds }}' AND quantity > 100", {1: 0, 2: 0}),
        "no row": ("SELECT quantity FROM staging.orders WHERE quantity > 100", {1: 0, 2: 0}),
    }
    rules = [quality.SqlRule(name, sql) for name, (sql, _) in texts.items()]
    dates = spark.createDataFrame([(DAY,), (other,)], "dt date")
    counts = quality.rule_counts(staging, rules, "stage_date", dates, {"staging.orders": staging}).collect()
    assert {name: {r.dt.day: r[name] for r in counts} for name in texts} == {name: want for name, (_, want) in texts.items()}


def test_monthly_share(spark):
    fact = spark.createDataFrame([(DAY, "a", 30), (DAY, "b", 10), (dt.date(2025, 11, 2), "a", 5)],
                                 "dt date, seller_id string, total_amount int")
    assert {(r.month.month, r.seller_id, r.share) for r in seller_monthly_share(fact).collect()} == {
        (12, "a", 0.75), (12, "b", 0.25), (11, "a", 1.0)}


def test_stream_waits_for_the_log_and_feeds_the_kpis(spark, small_dir, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    feed, other = f"{scratch}/feed", dt.date(2025, 12, 2)

    def run(*logged):
        flow = OrderFlow(spark, small_dir, fetch_log=fetches(spark, *logged), materialize=False)
        OrderStreamIngest(flow, wh, f"{scratch}/progress").run(feed)
        KpiRefreshStream(OrderFlow(spark, small_dir), wh, f"{scratch}/kpi-progress").run()
        kpis = {r.dt.day: r.orders_count for r in wh.read("analytics", "daily_metrics").collect() if r.orders_count}
        facts = {r.dt.day: r["count"] for r in wh.read("dwh", "fact_orders").groupBy("dt").count().collect()}
        assert kpis == facts
        return facts

    orders(spark, 1, DAY, ["a", "b"]).write.parquet(feed)
    orders(spark, 2, other, ["c"]).write.mode("append").parquet(feed)
    assert run((1, DAY)) == {1: 2}
    assert run((1, DAY), (2, other)) == {1: 2, 2: 1}  # logged after its rows landed
    assert run((1, DAY), (2, other), (3, DAY)) == {2: 1}  # a later, empty delivery
