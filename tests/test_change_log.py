"""What replayed deliveries changed, on hand-worked deliveries."""

import datetime as dt

from tallyhall.operators.deliveries import delivery_change_log

FIELDS = ["date", "seller_id", "customer_id", "product_id", "quantity", "unit_price", "total", "status"]
DAY = dt.date(2025, 12, 1)


def tables(spark, deliveries):
    """Made-up deliveries of one day: for each, (order id, seller, customer) in order of position."""
    log = spark.createDataFrame([(n, "orders", DAY, dt.datetime(2025, 12, 2, n), 200) for n in deliveries],
                                "delivery_id long, endpoint string, request_date date, fetched_at timestamp_ntz, http_status int")
    rows = [(n, at, order, "2025-12-01", seller, customer, "p", "1", "2", "2", "completed")
            for n, orders in deliveries.items() for at, (order, seller, customer) in enumerate(orders)]
    return log, spark.createDataFrame(rows, "delivery_id long, position int, id string, " + ", ".join(f"{f} string" for f in FIELDS))


def test_orders_are_compared_with_the_delivery_before(spark):
    log, feed = tables(spark, {
        1: [("same", "s", "c"), ("moved", "x", None), ("twice", "s", "c"), ("back", "s", "c"), (None, "s", "c")],
        2: [("same", "s", "c"), ("moved", None, "x"), ("twice", "t", "c"), ("twice", "s", "c"), ("new", "", None)],
        3: [],
        4: [("back", "s", "c"), ("new", None, "")]})
    found = {(r.delivery_id, r.order_id, r.change) for r in delivery_change_log(log, feed).collect()}
    assert found == {(2, "moved", "changed"), (2, "back", "removed"), (2, "new", "added"),
                     *((3, order, "removed") for order in ("same", "moved", "twice", "new")),
                     (4, "back", "added"), (4, "new", "added")}


def test_records_are_shuffled_once(spark):
    log, feed = tables(spark, {1: [("a", "s", "c")], 2: [("a", "t", "c")]})
    plan = delivery_change_log(log, feed)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    planned = delivery_change_log(log, feed)._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 2  # the short list of fetches, and the records
