"""Hand-worked cases of the KPIs, rules, gate and upserts on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhall.operators import kpis, quality
from tallyhall.operators.upsert import upsert
from tallyhall.functions.dates import date_parts

# made-up orders, sellers and customers for the test
D3, D4, D5 = dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)
FACT_SCHEMA = ("order_id string, seller_id string, customer_id string, product_id string, "
               "dt date, quantity int, total_amount decimal(10,2), status string")


def _fact(spark):
    rows = [("o1", "s1", "c1", "p1", D3, 2, Decimal("20.00"), "completed"),
            ("o2", "s1", "c2", "p2", D3, 1, Decimal("5.50"), "pending"),
            ("o3", "s2", "c1", "p1", D3, 3, Decimal("30.00"), "shipped"),
            ("o4", "s9", "c3", "p9", D3, 1, Decimal("4.50"), "completed"),
            ("o5", "s2", "c2", "p2", D4, 4, Decimal("22.00"), "completed")]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _dims(spark):
    sellers = spark.createDataFrame([("s1", "North"), ("s2", "South")], "seller_id string, name string")
    products = spark.createDataFrame([("p1", "power"), ("p2", "mechanical")],
                                     "product_id string, category string")
    customers = spark.createDataFrame([(f"c{i}", D3.replace(month=1, day=1)) for i in range(1, 5)],
                                      "customer_id string, signup_date date")
    return sellers, products, customers


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "dt date")


def test_daily_metrics_ignore_status_and_keep_orphans(spark):
    row = kpis.daily_metrics(_fact(spark)).where(F.col("dt") == D3).first()
    assert (row.orders_count, row.total_quantity, row.gmv, row.avg_order_value) == \
        (4, 7, Decimal("60.00"), 15.0)


def test_seller_and_category_metrics_drop_orphans(spark):
    sellers, products, _ = _dims(spark)
    s = {r.seller_id: r for r in kpis.seller_metrics(_fact(spark), sellers)
         .where(F.col("dt") == D3).collect()}
    assert set(s) == {"s1", "s2"}
    assert (s["s1"].orders_count, s["s1"].revenue, s["s1"].avg_order_value) == (2, Decimal("25.50"), 12.75)
    c = {r.category: (r.orders_count, r.revenue) for r in
         kpis.category_metrics(_fact(spark), products).where(F.col("dt") == D3).collect()}
    assert c == {"power": (2, Decimal("50.00")), "mechanical": (1, Decimal("5.50"))}


def test_buyers_dormant_and_empty_date(spark):
    _, _, customers = _dims(spark)
    rows = {r.dt: r for r in kpis.active_vs_dormant(_fact(spark), customers,
                                                    _dates(spark, D3, D5)).collect()}
    assert (rows[D3].active_customers, rows[D3].dormant_customers) == (3, 1)
    assert rows[D5].active_customers == 0
    assert kpis.daily_metrics(_fact(spark)).where(F.col("dt") == D5).count() == 0


def test_top_sellers_order(spark):
    sellers, _, _ = _dims(spark)
    ranked = kpis.top_sellers(kpis.seller_metrics(_fact(spark), sellers), 5) \
        .where(F.col("dt") == D3).orderBy("rank").collect()
    assert [r.seller_id for r in ranked] == ["s2", "s1"]


def test_weekday_is_monday_zero(spark):
    row = _dates(spark, D3).select(*date_parts("dt")).first()
    assert (row.year, row.month, row.day_of_week) == (2025, 3, 0)


def _records(spark, rows):
    schema = ("request_date date, delivery_id bigint, position int, order_id string, dt date, "
              "seller_id string, customer_id string, product_id string, quantity int, "
              "total_amount decimal(10,2), status string")
    return spark.createDataFrame(rows, schema)


def _rec(pos, oid, day=D3, qty=1, amount="1.00", status="completed", req=D3):
    return (req, 1, pos, oid, day, "s1", "c1", "p1", qty, Decimal(amount), status)


def test_status_spaces_count_but_tab_does_not(spark):
    recs = _records(spark, [_rec(0, "a", status="   "), _rec(1, "b", status="\t")])
    rules = quality.order_rules("2025-03-10")
    counts = quality.rule_counts(quality.with_key_rows(recs), rules).first()
    assert counts["not_empty_status"] == 1


def test_future_dated_row_and_duplicate_key_block_the_date(spark):
    recs = _records(spark, [_rec(0, "o1", day=dt.date(2025, 3, 11)), _rec(1, "o2"),
                            _rec(2, "o2", req=D4, day=D4), _rec(3, None, qty=0)])
    rules = quality.order_rules("2025-03-10")
    names = [r.name for r in rules]
    counts = quality.rule_counts(quality.with_key_rows(recs), rules, dates=_dates(spark, D3, D4, D5))
    verdicts = {r.dt: (r.verdict, r.failed_rules, r.records)
                for r in quality.gate(counts, names).collect()}
    assert verdicts[D3][0] == "fail"
    assert {"no_future_dates", "unique_order_id", "quantity_positive", "not_null_order_id",
            "date_matches_request"} <= set(verdicts[D3][1])
    assert verdicts[D4] == ("fail", ["unique_order_id"], 1)
    assert verdicts[D5] == ("pass", [], 0)


def test_verdict_cases_and_sql_rules(spark):
    recs = _records(spark, [_rec(0, "a"), _rec(1, "b")])
    zero = quality.SqlRule("zero", "SELECT ds, 0 AS errors FROM {records} GROUP BY ds")
    three = quality.SqlRule("three", "SELECT ds, 3 AS errors FROM {records} GROUP BY ds")
    five = quality.SqlRule("five", "SELECT ds, 5 AS errors FROM {records} GROUP BY ds")
    none = quality.SqlRule("none", "SELECT ds, 1 AS errors FROM {records} WHERE false")

    def verdict(rules):
        counts = quality.rule_counts(recs, rules, dates=_dates(spark, D3))
        report = quality.rule_report(counts, [r.name for r in rules]).collect()
        return quality.gate(counts, [r.name for r in rules]).first().verdict, len(report)

    assert verdict([zero, zero.__class__("zero2", zero.sql)]) == ("pass", 2)
    assert verdict([zero, three])[0] == "fail"
    assert verdict([five, five.__class__("f2", five.sql), five.__class__("f3", five.sql)]) == ("fail", 3)
    assert verdict([none])[0] == "pass"
    assert verdict([])[0] == "pass"


def test_upsert_last_row_wins_and_nulls_overwrite(spark):
    seq = "struct<fetched_at:timestamp_ntz,delivery_id:bigint,position:int>"
    first = spark.createDataFrame(
        [((dt.datetime(2025, 1, 1), 1, 0), "s1", "A", "FR"), ((dt.datetime(2025, 1, 1), 1, 1), "s2", "B2", "DE")],
        f"seq {seq}, seller_id string, name string, country string")
    dim = upsert(first, "seller_id", ["name", "country"])
    later = spark.createDataFrame(
        [((dt.datetime(2025, 2, 1), 2, 0), "s1", "B", None), ((dt.datetime(2025, 2, 1), 2, 1), "s3", "C", "IT")],
        f"seq {seq}, seller_id string, name string, country string")
    out = {r.seller_id: (r.name, r.country) for r in upsert(later, "seller_id", ["name", "country"], dim).collect()}
    assert out == {"s1": ("B", None), "s2": ("B2", "DE"), "s3": ("C", "IT")}


def test_strict_parsers_on_odd_text(spark):
    from tallyhall.functions.parse import money, strict_date, strict_int
    texts = ["37.470000000000006", "0.005", "-0.005", "99999999.994", "99999999.995", "n/a",
             "1e5", "", " 12.5", "-12.50", "12.", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(money("t").alias("m")).collect()]
    assert got == [Decimal("37.47"), Decimal("0.01"), Decimal("-0.01"), Decimal("99999999.99"),
                   None, None, None, None, None, Decimal("-12.50"), None, None]
    ints = ["7", "-3", "2147483648", "1.0", "", " 4", None]
    got = [r.q for r in spark.createDataFrame([(t,) for t in ints], "t string")
           .select(strict_int("t").alias("q")).collect()]
    assert got == [7, -3, None, None, None, None, None]
    days = ["2025-02-28", "2025-02-30", "2025/02/28", "28/02/2025", "2025-2-8", "2062-12-15"]
    got = [r.d for r in spark.createDataFrame([(t,) for t in days], "t string")
           .select(strict_date("t").alias("d")).collect()]
    assert got == [dt.date(2025, 2, 28), None, None, None, None, dt.date(2062, 12, 15)]
