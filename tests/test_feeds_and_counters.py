"""Hand-worked cases of typed feeds, field and key checks, and scheduler metrics."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhall.operators import timeseries
from tallyhall.plans import dimensions, orders
from tallyhall.schemas import CUSTOMER_FEED, FETCH_LOG, ORDER_FEED, PRODUCT_FEED, SELLER_FEED

DAY = dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Made-up deliveries; those of fetch 9 failed."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    at = dt.datetime(2025, 12, 2)
    order = lambda n, *fields: (1, n, *fields, None)
    tables = {
        "fetch_log": ([(1, "orders", DAY, at, 200, 1), (2, "sellers", None, at, 200, 1), (3, "customers", None, at, 200, 1),
                       (4, "products", None, at, 200, 1), (9, "sellers", None, at, 500, 1)], FETCH_LOG),
        "order_feed": ([order(0, "o1", "2025-12-01", "S1", "C1", "P1", "cup", "2", "5.00", "10.00", "completed"),
                        order(1, "o2", "2025-12-01", "s1", "C1", "P7", "cup", "1", "5.00", "5.00", "shipped"),
                        order(2, "o3", "2025-12-01", "S1", "C7", "P1", "cup", "1", "5.00", "5.00", "pending")], ORDER_FEED),
        "seller_feed": ([(2, 0, "S1", "North", "NL", "2024-02-29"), (2, 1, None, " ", None, "2023-02-29"),
                         (9, 0, "S2", "South", "BE", "2024-01-01")], SELLER_FEED),
        "customer_feed": ([(3, 0, "C1", "Ann", " A@X.test ", None, "05/01/2024", True),
                           (3, 1, "C1", "Ann", "a@x.test", "Ghent", "2024-01-05", None)], CUSTOMER_FEED),
        "product_feed": ([(4, 0, "P1", "cup", "Home ", "12.345", 3, True), (4, 1, "P2", "mug", None, "n/a", None, False),
                          (4, 2, "P3", "pot", "home", "100000000", 1, True)], PRODUCT_FEED),
        "app_users": ([(1,), (2,)], "id long"),
        "app_events": ([(10, 1), (11, 3), (12, 3), (13, None)], "id long, user_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_typed_snapshots(spark, feeds):
    assert rows_of(dimensions.conform_sellers_job(spark, feeds)) == [
        (2, 0, "S1", "North", "NL", dt.date(2024, 2, 29)), (2, 1, None, " ", None, None)]
    assert rows_of(dimensions.conform_customers_job(spark, feeds)) == [
        (3, 0, "C1", " A@X.test ", None, None), (3, 1, "C1", "a@x.test", "Ghent", dt.date(2024, 1, 5))]
    assert rows_of(dimensions.conform_products_job(spark, feeds)) == [
        (4, 0, "P1", "cup", "Home ", Decimal("12.35")), (4, 1, "P2", "mug", None, None), (4, 2, "P3", "pot", "home", None)]


def test_keys_without_parent(spark, feeds):
    assert rows_of(orders.check_foreign_keys_job(spark, feeds)) == [
        ("app_events.user_id", "3", 2), ("fact_orders.customer_id", "C7", 1),
        ("fact_orders.product_id", "P7", 1), ("fact_orders.seller_id", "s1", 1)]


def test_fields_that_break_their_type(spark, feeds, scratch):
    bad = [("x" * 31, "2025-12-01", "2", "10.00"), ("o2", "2025-02-30", "2.5", "1e3"), ("o3", "01/12/2025", "3000000000", "100000000"),
           ("o4", None, None, None), ("o5", "2025-12-01", "-1", "37.470000000000006")]
    rows = [(1, n, i, day, "S1", "C1", "P1", "cup", quantity, "5.00", total, "completed", None)
            for n, (i, day, quantity, total) in enumerate(bad)]
    spark.createDataFrame(rows, ORDER_FEED).write.parquet(f"{scratch}/order_feed.parquet")
    spark.read.parquet(f"{feeds}/fetch_log.parquet").write.parquet(f"{scratch}/fetch_log.parquet")
    assert {r.check: r.violations for r in orders.check_types_job(spark, scratch).collect()} == {
        "text_too_long": 1, "quantity_not_int": 2, "quantity_out_of_range": 1, "amount_not_decimal": 1,
        "amount_out_of_range": 1, "date_not_iso": 1, "date_not_real": 1}


def samples(spark, *rows):
    """Made-up samples: (metric, minutes after 23:50, value)."""
    start = dt.datetime(2025, 12, 1, 23, 50)
    return spark.createDataFrame([(m, "w1", start + dt.timedelta(minutes=t), float(v)) for m, t, v in rows],
                                 "metric string, instance string, ts timestamp_ntz, value double")


def test_counters_on_a_grid_and_latest_gauges(spark):
    given = samples(spark, ("beats_total", 1, 5), ("beats_total", 4, 7), ("beats_total", 5, 9), ("beats_total", 11, 2),
                    ("load_errors", 1, 0), ("load_errors", 3, 1), ("runs_active", 3, 8), ("runs_active", 2, 9))
    series = timeseries.counter_series(given).collect()
    assert sorted((r.bucket_start.strftime("%H:%M"), r.value) for r in series) == [("00:00", 2), ("23:50", 7), ("23:55", 9)]
    gauges = timeseries.latest_gauge(given).collect()
    assert sorted((r.metric, r.value, r.level) for r in gauges) == [("load_errors", 1, "red"), ("runs_active", 8, "green")]


def test_mean_duration_over_midnight_and_a_restart(spark):
    seconds, tasks = "task_secs_sum", "task_secs_count"
    given = samples(spark, (seconds, 6, 100), (tasks, 6, 10), (seconds, 9, 110), (tasks, 9, 12), (tasks, 9, 12),
                    (seconds, 12, 140), (tasks, 12, 16), (seconds, 13, 5), (tasks, 13, 1), (tasks, 30, 1))
    found = {r.ts.strftime("%H:%M"): r.mean_secs for r in timeseries.rate_ratio(given).collect()}
    # 23:59: 10 s of 2 tasks; 00:02: 40 of 6; 00:03: 5 more of 1 after the restart; 00:20: no task ended
    assert found == {"23:56": None, "23:59": 5.0, "00:02": pytest.approx(40 / 6), "00:03": pytest.approx(45 / 7), "00:20": None}
