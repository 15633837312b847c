"""Partition replacement and snapshots: replays are stable, an empty replay
clears its date, other dates stay untouched."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyhall.sources.warehouse import Warehouse

D1, D2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "dt date, orders_count bigint, total_quantity bigint, "
                                       "gmv decimal(20,2), avg_order_value double")


def test_replace_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = _daily(spark, [(D1, 4, 7, Decimal("60.00"), 15.0), (D2, 1, 4, Decimal("22.00"), 22.0)])
    wh.replace_dates(first, "analytics", "daily_metrics", [D1, D2])
    wh.replace_dates(first, "analytics", "daily_metrics", [D1, D2])
    assert wh.read("analytics", "daily_metrics").count() == 2
    # an empty replay of D1 clears it; D2 is untouched
    wh.replace_dates(first.where("false"), "analytics", "daily_metrics", [D1])
    rows = wh.read("analytics", "daily_metrics").collect()
    assert [(r.dt, r.orders_count) for r in rows] == [(D2, 1)]


def test_snapshots_switch_and_append_only_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.read_snapshot("dwh", "dim_seller").count() == 0
    s = spark.createDataFrame([("s1", "A", None, None)],
                              "seller_id string, name string, country string, joined_date date")
    wh.write_snapshot(s, "dwh", "dim_seller")
    wh.write_snapshot(s.selectExpr("seller_id", "'B' AS name", "country", "joined_date"), "dwh", "dim_seller")
    assert wh.read_snapshot("dwh", "dim_seller").first().name == "B"
    days = spark.createDataFrame([(D1, 2025, 3, 0)], "dt date, year int, month int, day_of_week int")
    wh.append_new(days, "dwh", "dim_date", "dt")
    wh.append_new(days.selectExpr("dt", "1999 AS year", "month", "day_of_week"), "dwh", "dim_date", "dt")
    assert [r.year for r in wh.read_snapshot("dwh", "dim_date").collect()] == [2025]


def test_catalog_tables_follow_writes(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create("cat_test_")
    wh.create("cat_test_")  # existing tables are left alone
    assert spark.sql("SELECT count(*) FROM cat_test_dwh.dim_seller").first()[0] == 0
    s = spark.createDataFrame([("s1", "A", None, None), ("s2", "B", None, None)],
                              "seller_id string, name string, country string, joined_date date")
    wh.write_snapshot(s, "dwh", "dim_seller")
    assert spark.sql("SELECT count(*) FROM cat_test_dwh.dim_seller").first()[0] == 2
    wh.replace_dates(_daily(spark, [(D1, 4, 7, Decimal("60.00"), 15.0)]), "analytics",
                     "daily_metrics", [D1])
    assert spark.sql("SELECT orders_count FROM cat_test_analytics.daily_metrics").first()[0] == 4
