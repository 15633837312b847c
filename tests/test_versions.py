"""Past versions of dimensions, snapshots applied once, and pairs of products bought together."""

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from tallyhall.operators.analytics import also_bought
from tallyhall.operators.versions import orders_with_versions, versions
from tallyhall.plans.flow import OrderFlow
from tallyhall.plans.snapshots import refresh_dimensions, refresh_history
from tallyhall.schemas import FETCH_LOG
from tallyhall.sources.warehouse import Warehouse


def day(n):
    return dt.datetime(2025, 3, n)


def snapshots(spark, *rows):
    """Made-up seller rows (snapshot and day, position, id, name)."""
    return spark.createDataFrame([((day(n), n, at), key, name) for n, at, key, name in rows],
                                 "seq struct<fetched_at: timestamp_ntz, delivery_id: long, position: int>, seller_id string, name string")


ROWS = [(1, 0, "a", "A"), (1, 1, "b", None), (2, 0, "a", "A"), (3, 0, "a", "wrong"), (3, 1, "a", "A2"), (3, 2, "b", None),
        (4, 0, "a", "A"), (4, 0, "b", "B")]
HISTORY = [("a", "A", 1, day(1), day(3)), ("a", "A", 4, day(4), None), ("a", "A2", 3, day(3), day(4)),
           ("b", "B", 4, day(4), None), ("b", None, 1, day(1), day(4))]


def listed(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_start_where_a_value_changes(spark):
    whole = versions(snapshots(spark, *ROWS), "seller_id", ["name"])
    assert listed(whole) == HISTORY
    for cut in (1, 2, 3):  # the same in two steps
        known = versions(snapshots(spark, *(r for r in ROWS if r[0] <= cut)), "seller_id", ["name"])
        assert listed(versions(snapshots(spark, *(r for r in ROWS if r[0] > cut)), "seller_id", ["name"], known)) == HISTORY


def test_orders_get_the_values_of_their_date(spark):
    fact = spark.createDataFrame([(n, dt.date(2025, 3, n), "a") for n in (2, 3, 5)]
                                 + [(6, dt.date(2025, 2, 1), "b"), (7, dt.date(2025, 3, 3), "x"), (8, dt.date(2025, 3, 3), None)],
                                 "order_id int, dt date, seller_id string")
    history = versions(snapshots(spark, *ROWS), "seller_id", ["name"])
    out = orders_with_versions(fact, {"seller": history}, {"seller": {"name": "seller_name"}})
    assert {r.order_id: (r.seller_name, r.changed) for r in out.collect()} == {
        2: ("A", False), 3: ("A2", True), 5: ("A", False), 6: (None, True), 7: (None, False), 8: (None, False)}


def test_each_snapshot_is_applied_once(spark, scratch, small_dir):
    wh = Warehouse(spark, f"{scratch}/wh")
    log = [(1, "sellers", None, day(1), 200, 1), (2, "sellers", None, day(5), 200, 1), (3, "sellers", None, day(3), 200, 1)]
    feed = spark.createDataFrame([(1, 0, "a", "A", None, None), (2, 0, "a", "A5", None, None), (2, 1, None, "no key", None, None),
                                  (3, 0, "a", "A3", None, None)],
                                 "delivery_id long, position int, id string, name string, country string, joined_date string")

    def refresh(n):
        flow = OrderFlow(spark, small_dir, fetch_log=spark.createDataFrame(log[:n], FETCH_LOG))
        flow.feed = lambda dimension: feed if dimension == "seller" else flow.tables.read(f"{dimension}_feed")
        refresh_history(flow, wh)
        skipped = refresh_dimensions(flow, wh)["seller"]
        return (skipped, wh.read_snapshot("dwh", "dim_seller").first().name,
                sorted((r.name, r.valid_from.day) for r in wh.read_snapshot("history", "dim_seller").collect()))

    assert refresh(1) == (0, "A", [("A", 1)])
    before = wh.current_snapshot("dwh", "dim_seller")
    assert refresh(1)[0] == 0 and wh.current_snapshot("dwh", "dim_seller") == before  # nothing new
    assert refresh(2) == (1, "A5", [("A", 1), ("A5", 5)])
    assert refresh(3) == (1, "A5", [("A", 1), ("A3", 3), ("A5", 5)])  # logged late


def test_companions_of_a_buyer_of_everything(spark):
    baskets = {"all": range(40), "x": [1, 2, 2, 3], "y": [2, 3], "z": [39], "X": [1, 3]}
    fact = spark.createDataFrame([(c, f"p{p}") for c, basket in baskets.items() for p in basket] + [(None, "p1"), ("w", None)],
                                 "customer_id string, product_id string")
    pairs = Counter((a, b) for basket in baskets.values() for a, b in itertools.permutations({f"p{p}" for p in basket}, 2))
    buyers = Counter(f"p{p}" for basket in baskets.values() for p in set(basket))
    want = []
    for product in buyers:
        near = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:10]
        want += [(product, rank, b, -n, -n / buyers[product]) for rank, (n, b) in enumerate(near, 1)]
    assert listed(also_bought(fact, basket_part=7)) == sorted(want, key=str)


def test_histories_of_landed_feeds_end_in_the_dimensions(spark, small_dir, scratch):
    flow, wh = OrderFlow(spark, small_dir), Warehouse(spark, scratch)
    refresh_history(flow, wh)
    for dim in ("seller", "customer", "product"):
        current = flow.dimension(dim)
        open_ones = wh.read_snapshot("history", f"dim_{dim}").where(F.col("valid_to").isNull()).select(*current.columns)
        assert listed(open_ones) == listed(current)
