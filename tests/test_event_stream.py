"""The hourly event stream over several arrivals."""

import datetime as dt

from tallyhall.streaming import events


def test_an_event_stamped_in_the_future_closes_no_hour(spark, scratch):
    now, future = dt.datetime(2025, 12, 1, 10, 5), dt.datetime(2031, 1, 1, 8)
    # made-up events: (id, user, created, received)
    arrivals = [[(1, 7, now, now), (2, 7, future, now)],
                [(3, 7, now, now + dt.timedelta(hours=1)), (1, 7, now, now + dt.timedelta(hours=1)),
                 (4, 8, now, now + dt.timedelta(hours=49))]]
    for rows in arrivals:
        (spark.createDataFrame([(i, user, "view", None, created, received) for i, user, created, received in rows],
                               events.APP_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        stream = spark.readStream.schema(events.APP_EVENTS_SCHEMA).parquet(f"{scratch}/in")
        events._run(events.hourly_stream(stream), f"{scratch}/out", f"{scratch}/progress")
    keys = ["seen_start", "window_start", "event_type", "user_id"]
    found = events.latest_versions(spark, f"{scratch}/out", keys).collect()
    assert sorted((r.window_start, r.user_id, r.events) for r in found) == [(now.replace(minute=0), 7, 2), (future, 7, 1)]
