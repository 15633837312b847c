"""One event table from the event log and landed CSV lines, on rows made up for the test."""

from datetime import datetime, timedelta

from tallyhall.operators import events
from tallyhall.plans import operations


def test_one_candidate_stands_for_each_event(spark):
    day = lambda n: datetime(2025, 1, n)
    body = '{"page": "/a", "duration_ms": 5, "device": "web"}'
    logged = spark.createDataFrame(
        [(1, 7, "view", "{}", day(1), day(3)), (1, 7, "view", body, day(1), day(2)), (2, 99, "view", body, day(1), day(2)),
         (3, None, "view", None, None, day(2))],
        "id long, user_id long, event_type string, event_data string, created_at timestamp_ntz, received_at timestamp_ntz")
    lines = spark.createDataFrame(
        [("b.csv", 2, "4,7,late,/b,1,ios,2025-01-01 00:00:00"), ("a.csv", 9, "4,7,first,/b,1,ios,2025-01-01 00:00:00"),
         ("a.csv", 3, "2,7,view,/b,1,ios,2025-01-01 00:00:00")], "file_name string, line_no int, line string")
    users = spark.createDataFrame([(7,)], "id long")
    rows = events.chosen_events(logged, events.csv_events(lines), users).orderBy("id").collect()
    assert [(r.id, r.source, r.event_type, r.page, r.loaded) for r in rows] == [
        (1, "app", "view", "/a", True), (2, "app", "view", "/a", False), (3, "app", "view", None, True),
        (4, "csv", "first", "/b", True)]


def test_table_holds_each_known_event_once(spark, small_dir):
    rows = operations.event_table_build_job(spark, small_dir)
    users = spark.read.parquet(f"{small_dir}/app_users.parquet")
    assert rows.count() == rows.select("id").distinct().count() > 0
    assert rows.where("user_id IS NOT NULL").join(users, rows.user_id == users.id, "left_anti").isEmpty()


def test_journeys_end_with_each_checkout(spark):
    start = datetime(2025, 1, 1, 23)
    # (user, hours after the start, id, type); ties in time go by id
    rows = [(1, 0, 1, "view"), (1, 2, 3, "checkout"), (1, 2, 2, None), (1, 2, 4, "checkout"), (1, 50, 5, "Checkout"), (1, 51, 6, "checkout"),
            (1, 52, 7, "view"), (2, 0, 8, "checkout"), (3, 0, 9, "view"), (None, 0, 10, "checkout"), (3, None, 11, "checkout")]
    table = spark.createDataFrame(
        [(i, user, kind, f"/{i}" if i % 2 else None, start + timedelta(hours=h) if h is not None else None) for user, h, i, kind in rows],
        "id long, user_id long, event_type string, page string, created_at timestamp_ntz")
    at = lambda h: start + timedelta(hours=h)
    assert sorted(map(tuple, events.checkout_journeys(table).collect())) == [
        (3, 1, at(0), at(2), 3, ["/1", None, "/3"]), (4, 1, at(2), at(2), 1, [None]), (6, 1, at(50), at(51), 2, ["/5", None]),
        (8, 2, at(0), at(0), 1, [None])]


def test_journeys_of_the_landed_events(spark, small_dir):
    table = operations.event_table_build_job(spark, small_dir).collect()
    want, users = {}, {}
    for e in sorted((e for e in table if e.user_id is not None and e.created_at), key=lambda e: (e.created_at, e.id)):
        users.setdefault(e.user_id, []).append(e)
        if e.event_type == "checkout":
            journey = users.pop(e.user_id)
            want[e.id] = (e.user_id, journey[0].created_at, e.created_at, len(journey), [j.page for j in journey])
    assert {r.checkout_id: tuple(r)[1:] for r in operations.checkout_journeys_job(spark, small_dir).collect()} == want and want
