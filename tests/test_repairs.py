"""Runs that once went wrong: late passes, cleared dates, empty segments and short histories."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhall.operators import modeling, quality
from tallyhall.plans import operations
from tallyhall.plans.flow import OrderFlow
from tallyhall.plans.ingest import ingest, load_staging
from tallyhall.sources.warehouse import Warehouse


def test_alerts_go_when_a_date_passes(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    strict = OrderFlow(spark, small_dir, extra_rules=[quality.PredicateRule("never", F.lit(True))])
    failing = ingest(strict, wh, archive=False)
    assert set(failing.verdicts.values()) == {"fail"}
    day = next(d for d, n in failing.staged.items() if n)
    flow = OrderFlow(spark, small_dir)
    passed = [d for d, v in ingest(flow, wh, archive=False).verdicts.items() if v == "pass"]
    alerts = {r.dt for r in wh.read("quality", "alerts").collect()}
    assert passed and not alerts & set(passed)
    assert load_staging(flow, wh, [day]) == {day: failing.staged[day]}


def test_repeated_keys_without_a_window(spark):
    rows = [("a",), ("a",), ("b",), (None,), (None,), ("",), ("",), ("",)]
    counted = quality.with_key_rows(spark.createDataFrame(rows, "order_id string")).collect()
    assert sorted((r[0] or str(r[0]), r[1]) for r in counted) == sorted(
        [("a", 2), ("a", 2), ("b", 1), ("None", 1), ("None", 1), ("", 3), ("", 3), ("", 3)])


def test_segments_are_a_fixed_point(spark):
    rows = [(f"c{i}", i % 90, 1 + i % 7, float(10 + i * i % 997)) for i in range(400)]
    table = spark.createDataFrame(rows, "customer_id string, recency_days int, orders long, revenue double")
    points = {r.customer_id: (r.f0, r.f1, r.f2) for r in modeling.standardised_rfm(table).collect()}
    segment = {r.customer_id: r.segment for r in modeling.segments(table).collect()}
    assert set(segment.values()) == {0, 1, 2, 3}
    means = {s: [sum(v) / len(v) for v in zip(*(points[c] for c in points if segment[c] == s))] for s in range(4)}
    far = lambda c, s: sum((a - b) ** 2 for a, b in zip(points[c], means[s]))
    assert all(far(c, segment[c]) <= min(far(c, s) for s in range(4)) + 1e-9 for c in points)
    assert modeling.segments(table.limit(2)).count() == 2


def test_dormancy_needs_thirty_days_of_labels(spark):
    orders = [("c1", dt.date(2025, 1, 1 + i), 5.0) for i in range(10)]
    fact = spark.createDataFrame(orders, "customer_id string, dt date, total_amount double")
    scores = modeling.dormancy_scores(fact, spark.createDataFrame([("c1",), ("c2",)], "customer_id string")).collect()
    assert {tuple(r) for r in scores} == {("c1", None), ("c2", None)}


def test_malformed_lines_are_set_aside(spark, small_dir):
    from pathlib import Path

    from tallyhall.session import shared_dir

    found = lambda: set(Path(shared_dir(spark).removeprefix("file://"), "tallyhall").glob("event-csv-*/quarantine"))
    before = found()
    operations.event_csv_ingest_job(spark, small_dir)
    (written,) = found() - before
    rejects = operations.event_csv_rejects_job(spark, small_dir)
    table = spark.read.parquet(str(written))
    assert {"file_name", "line_no"} <= set(table.columns) and table.count() == rejects.count()
