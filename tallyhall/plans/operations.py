"""Operational jobs: fetch-log health, app events and scheduler metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import deliveries, events, timeseries
from tallyhall.session import new_run_dir
from tallyhall.plans.flow import business_cutoff
from tallyhall.sources.tables import InputTables


def _t(spark, root) -> InputTables:
    return InputTables(spark, root)


def late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders deliveries fetched more than a day after their date ended."""
    return deliveries.late_deliveries(_t(spark, root).fetch_log, 24.0)


def delivery_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Business dates of the regular range with no successful delivery."""
    return deliveries.delivery_gaps(_t(spark, root).fetch_log, business_cutoff(spark))


def fetch_reliability_job(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and retries per endpoint, day and status class."""
    return deliveries.fetch_reliability(_t(spark, root).fetch_log)


def delivery_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders added, removed or changed by each replayed delivery."""
    t = _t(spark, root)
    return deliveries.delivery_change_log(t.fetch_log, t.order_feed)


def orphan_event_users_job(spark: SparkSession, root: str) -> DataFrame:
    """App events whose user is absent from the user table."""
    t = _t(spark, root)
    return events.orphan_event_users(t.app_events, t.app_users)


def event_csv_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed events from the landed CSV lines.

    Malformed lines are written to a quarantine table of this run, with file,
    line number and reason."""
    lines = _t(spark, root).event_csv
    events.csv_rejects(lines).write.parquet(f"{new_run_dir(spark, 'event-csv')}/quarantine")
    return events.csv_events(lines)


def event_table_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Events of the log and of the landed CSV files in one table, each once.

    Events of unknown users are written to the same table's ``loaded=false``
    part, and malformed lines to a quarantine table."""
    tables, folder = _t(spark, root), new_run_dir(spark, "event-table")
    events.csv_rejects(tables.event_csv).write.parquet(f"{folder}/quarantine")
    chosen = events.chosen_events(tables.app_events, events.csv_events(tables.event_csv), tables.app_users)
    chosen.write.partitionBy("loaded").parquet(f"{folder}/events")
    return spark.read.schema(chosen.schema).parquet(f"{folder}/events").where("loaded").drop("loaded")


def checkout_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    """The pages and time that led each app user to each checkout."""
    return events.checkout_journeys(event_table_build_job(spark, root))


def event_csv_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV lines that cannot become events, with the reason."""
    return events.csv_rejects(_t(spark, root).event_csv)


def event_json_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    """Flat page, duration and device of each app event body."""
    return events.flatten_bodies(_t(spark, root).app_events)


def event_json_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """JSON bodies of the CSV-landed events."""
    return events.encode_bodies(events.csv_events(_t(spark, root).event_csv))


def user_activity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Events, checkouts and time spent per user and day."""
    return events.user_activity(_t(spark, root).app_events)


def counter_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Scheduler counters on a five-minute grid per worker."""
    return timeseries.counter_series(_t(spark, root).monitor_samples)


def latest_gauge_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest gauge values per worker with an alert level."""
    return timeseries.latest_gauge(_t(spark, root).monitor_samples)


def task_duration_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-minute mean task duration per worker."""
    return timeseries.rate_ratio(_t(spark, root).monitor_samples)


def counter_resets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every drop of a cumulative counter."""
    return timeseries.counter_resets(_t(spark, root).monitor_samples)


# Expected-result SQL (DuckDB) of the jobs above.
LATE_DELIVERIES_SQL = """
SELECT delivery_id, request_date, fetched_at,
       epoch_us(fetched_at - CAST(request_date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600000000.0 AS delay_hours
FROM fetch_log
WHERE endpoint = 'orders' AND http_status = 200
  AND fetched_at > CAST(request_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 24 HOUR
"""

DELIVERY_GAPS_SQL = """
WITH o AS (SELECT * FROM fetch_log WHERE endpoint = 'orders'),
days AS (SELECT CAST(unnest(generate_series(min(request_date),
              least(max(request_date), DATE '2025-12-31'), INTERVAL 1 DAY)) AS DATE) AS dt FROM o)
SELECT d.dt, CAST((SELECT count(*) FROM o WHERE o.request_date = d.dt) AS BIGINT) AS attempts,
       (SELECT http_status FROM o WHERE o.request_date = d.dt
        ORDER BY fetched_at DESC, delivery_id DESC LIMIT 1) AS last_status
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.request_date = d.dt AND o.http_status = 200)
"""

FETCH_RELIABILITY_SQL = """
SELECT endpoint, CAST(fetched_at AS DATE) AS day,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'ok'
            WHEN http_status BETWEEN 400 AND 499 THEN 'client'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server' ELSE 'other' END AS status_class,
       count(*) AS attempts, count(*) FILTER (WHERE attempt > 1) AS retried
FROM fetch_log GROUP BY ALL
"""

DELIVERY_CHANGE_LOG_SQL = """
WITH d AS (SELECT request_date, delivery_id,
                  lag(delivery_id) OVER (PARTITION BY request_date ORDER BY fetched_at, delivery_id) AS prev
           FROM fetch_log WHERE endpoint = 'orders' AND http_status = 200),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, id ORDER BY position DESC) rn
                     FROM order_feed WHERE id IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT * FROM d WHERE prev IS NOT NULL),
n AS (SELECT p.request_date, p.delivery_id, r.* EXCLUDE (delivery_id) FROM pairs p JOIN r ON r.delivery_id = p.delivery_id),
o AS (SELECT p.request_date, p.delivery_id, r.* EXCLUDE (delivery_id) FROM pairs p JOIN r ON r.delivery_id = p.prev)
SELECT coalesce(n.request_date, o.request_date) AS request_date,
       coalesce(n.delivery_id, o.delivery_id) AS delivery_id, coalesce(n.id, o.id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL OUTER JOIN o ON n.delivery_id = o.delivery_id AND n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL
   OR n.date IS DISTINCT FROM o.date OR n.seller_id IS DISTINCT FROM o.seller_id
   OR n.customer_id IS DISTINCT FROM o.customer_id OR n.product_id IS DISTINCT FROM o.product_id
   OR n.quantity IS DISTINCT FROM o.quantity OR n.unit_price IS DISTINCT FROM o.unit_price
   OR n.total IS DISTINCT FROM o.total OR n.status IS DISTINCT FROM o.status
"""

ORPHAN_EVENT_USERS_SQL = """
SELECT id AS event_id, user_id, count(*) AS copies FROM app_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
GROUP BY id, user_id
"""

USER_ACTIVITY_DAILY_SQL = """
WITH once AS (SELECT DISTINCT ON (id) * FROM app_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
b AS (SELECT user_id, CAST(created_at AS DATE) AS day, event_type,
             CASE WHEN json_type(try(json(event_data)), '$.duration_ms') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract(try(json(event_data)), '$.duration_ms') AS INTEGER) END AS d
      FROM once)
SELECT user_id, day, count(*) AS events, count(*) FILTER (WHERE event_type = 'checkout') AS checkouts,
       CAST(sum(d) AS BIGINT) AS duration_ms_total
FROM b GROUP BY user_id, day
"""

COUNTER_SERIES_SQL = """
SELECT metric, instance, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, arg_max(value, ts) AS value
FROM monitor_samples WHERE metric IN ('beats_total', 'task_ok_total', 'task_failed_total')
GROUP BY ALL
"""

LATEST_GAUGE_SQL = """
SELECT metric, instance, max(ts) AS ts, arg_max(value, ts) AS value,
       CASE WHEN metric = 'load_errors' AND arg_max(value, ts) >= 1 THEN 'red' ELSE 'green' END AS level
FROM monitor_samples WHERE metric IN ('runs_active', 'jobs_loaded', 'load_errors')
GROUP BY metric, instance
"""

COUNTER_RESETS_SQL = """
WITH s AS (SELECT DISTINCT metric, instance, ts, value FROM monitor_samples
           WHERE regexp_matches(metric, '(_total|_sum|_count)$')),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, instance ORDER BY ts) AS previous FROM s)
SELECT metric, instance, ts, value, previous FROM p WHERE value < previous
"""

TASK_DURATION_RATE_SQL = """
WITH s AS (SELECT DISTINCT metric, instance, ts, value FROM monitor_samples
           WHERE metric IN ('task_secs_sum', 'task_secs_count')),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, instance ORDER BY ts) AS prev FROM s),
d AS (SELECT metric, instance, ts, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value
                                        ELSE value - prev END AS delta FROM p),
t AS (SELECT DISTINCT instance, ts FROM d WHERE metric = 'task_secs_count')
SELECT t.instance, t.ts,
  CASE WHEN coalesce(sum(d.delta) FILTER (WHERE d.metric = 'task_secs_count'), 0) = 0 THEN NULL
       ELSE coalesce(sum(d.delta) FILTER (WHERE d.metric = 'task_secs_sum'), 0)
            / sum(d.delta) FILTER (WHERE d.metric = 'task_secs_count') END AS mean_secs
FROM t JOIN d ON d.instance = t.instance AND d.ts > t.ts - INTERVAL 5 MINUTE AND d.ts <= t.ts
GROUP BY t.instance, t.ts
"""

EVENT_JSON_FLATTEN_SQL = """
WITH b AS (SELECT id, received_at, try(json(event_data)) AS j FROM app_events)
SELECT id, received_at,
  CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN json_extract_string(j, '$.page') END AS page,
  CASE WHEN json_type(j, '$.duration_ms') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.duration_ms') AS INTEGER) END AS duration_ms,
  CASE WHEN json_type(j, '$.device') = 'VARCHAR' THEN json_extract_string(j, '$.device') END AS device
FROM b
"""
