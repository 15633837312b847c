"""One-step replacement of dates: what readers, other loads and later steps see."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhall.plans.flow import OrderFlow
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.orders import KpiStreamIngest, OrderStreamIngest
from tests.test_late_and_large import fetches, orders

D1, D2, D3 = (dt.date(2025, 12, day) for day in (1, 2, 3))


def buyers(spark, **days):
    return spark.createDataFrame([(n, dt.date(2025, 12, int(day[1:]))) for day, n in days.items()], "active_customers long, dt date")


def found(df):
    return {r.dt.day: r.active_customers for r in df.collect()}


def test_a_reader_keeps_the_rows_it_started_with(spark, scratch):
    wh = Warehouse(spark, scratch)
    table = ("analytics", "customer_metrics")
    wh.replace_dates(buyers(spark, d1=1, d2=2), *table, [D1, D2])
    reader, first = wh.read(*table), wh.manifest(*table).number
    wh.replace_dates(buyers(spark, d1=10), *table, [D1, D2])
    assert found(reader) == {1: 1, 2: 2} and found(wh.read(*table)) == {1: 10}
    assert found(wh.read(*table, first)) == {1: 1, 2: 2}
    assert wh.changed_dates(*table, first) == ["2025-12-01", "2025-12-02"]


def test_rows_of_an_unfinished_load_are_not_seen(spark, scratch):
    wh = Warehouse(spark, scratch)
    table = ("analytics", "customer_metrics")
    wh.replace_dates(buyers(spark, d1=1), *table, [D1])
    wh._write_load(buyers(spark, d1=5, d2=5), *table)  # written, but never published
    assert found(wh.read(*table)) == {1: 1}


def test_loads_at_the_same_time_both_count(spark, scratch, monkeypatch):
    wh, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    table = ("analytics", "customer_metrics")
    wh.replace_dates(buyers(spark, d1=1, d2=2), *table, [D1, D2])
    write = wh._write_load

    def slow_write(*given):
        load = write(*given)
        other.replace_dates(buyers(spark, d2=20, d3=30), *table, [D2, D3])
        return load

    monkeypatch.setattr(wh, "_write_load", slow_write)
    assert wh.rewrite(*table) == ["2025-12-01"]  # the other date has newer rows by now
    assert found(wh.read(*table)) == {1: 1, 2: 20, 3: 30}
    wh.replace_dates(buyers(spark, d1=7), *table, [D1])
    assert found(wh.read(*table)) == {1: 7, 2: 20, 3: 30}


def test_the_stream_keeps_all_kpis_current(spark, small_dir, scratch):
    wh, feed = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/feed"

    def run(*logged, ingest=KpiStreamIngest):
        flow = OrderFlow(spark, small_dir, fetch_log=fetches(spark, *logged), materialize=False)
        ingest(flow, wh, f"{scratch}/progress").run(feed)
        daily = {r.dt.day: r.orders_count for r in wh.read("analytics", "daily_metrics").collect()}
        alerts = {(r.dt.day, r.rule) for r in wh.read("quality", "alerts").collect()}
        return daily, found(wh.read("analytics", "customer_metrics")), alerts

    def land(delivery, day, ids):
        orders(spark, delivery, day, ids).write.mode("append").parquet(feed)

    land(1, D1, ["a", "b"])
    land(2, D2, ["c"])
    assert run((1, D1), (2, D2)) == ({1: 2, 2: 1}, {1: 1, 2: 1}, set())
    untouched = wh.manifest("analytics", "daily_metrics").dates["2025-12-01"]
    land(3, D2, ["c", "c"])  # a replay that fails clears its date
    repeated = {(2, "unique_order_id")}
    assert run((1, D1), (2, D2), (3, D2)) == ({1: 2}, {1: 1, 2: 0}, repeated)
    assert wh.manifest("analytics", "daily_metrics").dates["2025-12-01"] == untouched
    land(4, D2, ["a"])  # now both dates hold the same order
    log = [(1, D1), (2, D2), (3, D2), (4, D2)]
    assert run(*log) == ({}, {1: 0, 2: 0}, {(1, "unique_order_id"), (2, "unique_order_id")})
    land(5, D2, ["d"])  # which the next replay ends; this run stops before the KPIs
    assert run(*log, (5, D2), ingest=OrderStreamIngest)[:2] == ({}, {1: 0, 2: 0})
    assert run(*log, (5, D2), (6, D3)) == ({1: 2, 2: 1}, {1: 1, 2: 1, 3: 0}, set())


def test_a_rebuild_that_stopped_half_way_is_finished(spark, small_dir, scratch, monkeypatch):
    wh, feed = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/feed"
    log = fetches(spark, (1, D1), (2, D2), (3, D2))
    orders(spark, 1, D1, ["a"]).write.parquet(feed)
    orders(spark, 2, D2, ["a"]).write.mode("append").parquet(feed)
    stream = OrderStreamIngest(OrderFlow(spark, small_dir, fetch_log=log.where("delivery_id < 3"), materialize=False), wh, f"{scratch}/p")
    stream.run(feed)
    assert wh.read("dwh", "fact_orders").count() == 0
    orders(spark, 3, D2, ["b"]).write.mode("append").parquet(feed)
    stream = OrderStreamIngest(OrderFlow(spark, small_dir, fetch_log=log, materialize=False), wh, f"{scratch}/p")
    with monkeypatch.context() as patch:
        patch.setattr("tallyhall.plans.ingest.check_staging", lambda *_: 1 / 0)
        try:
            stream.run(feed)  # stops after the staged rows were replaced
        except Exception:
            pass
    stream.run(feed)
    # the first date passes again too, though its order is no longer repeated in staging
    assert {r.order_id for r in wh.read("dwh", "fact_orders").collect()} == {"a", "b"}


def test_the_fact_table_can_be_read_as_of_any_run(spark, small_dir, scratch):
    from tallyhall.plans.orders import publish_every_run
    wh = Warehouse(spark, scratch)
    runs = publish_every_run(OrderFlow(spark, small_dir), wh).collect()
    passed = sorted((r for r in runs if r.verdict == "pass"), key=lambda r: r.manifest)
    assert passed and all(r.manifest is None for r in runs if r.verdict == "fail")
    for run in passed[::7] + passed[-1:]:
        fact = wh.read("dwh", "fact_orders", run.manifest)
        of_date = fact.where(F.col("dt") == run.dt).agg(F.count("*"), F.coalesce(F.sum("total_amount"), F.lit(0))).first()
        assert tuple(of_date) == (run.orders_count, run.gmv)
        assert fact.agg(F.coalesce(F.sum("total_amount"), F.lit(0))).first()[0] == run.total_gmv


def test_many_turns_are_published_by_one_manifest(spark, scratch):
    wh, table = Warehouse(spark, scratch), ("analytics", "customer_metrics")
    wh.replace_dates(buyers(spark, d1=1, d2=2), *table, [D1, D2])
    # turns: the first day twice, the second cleared, the third new
    rows = spark.createDataFrame([("a", 10, D1), ("b", 11, D1), ("d", 3, D3)], "turn string, active_customers long, dt date")
    turns = wh.replace_in_turn(rows, *table, [("a", D1), ("b", D1), ("c", D2), ("d", D3)])
    assert [found(wh.read(*table, n)) for n in turns] == [{1: 10, 2: 2}, {1: 11, 2: 2}, {1: 11}, {1: 11, 3: 3}]
    assert turns == sorted(turns) and wh.manifest(*table).number == 2
    wh.replace_dates(buyers(spark, d2=5), *table, [D2])
    assert found(wh.read(*table)) == {1: 11, 2: 5, 3: 3} and found(wh.read(*table, turns[0])) == {1: 10, 2: 2}
    assert wh.changed_dates(*table, turns[1]) == ["2025-12-02", "2025-12-03"]
