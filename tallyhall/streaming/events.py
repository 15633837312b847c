"""App events as a stream: first arrivals and hourly counts.

Both jobs keep their running results as a change log: every micro-batch
writes the rows it updated under its batch id, and readers take the latest
version of each key.  A retried batch rewrites its own folder, so the log is
exactly-once without a transactional sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans.context import JobContext
from tallyhall.sources.tables import InputTables
from tallyhall.sources.warehouse import stream_source_path

APP_EVENTS_SCHEMA = ("id bigint, user_id bigint, event_type string, event_data string, "
                     "created_at timestamp_ntz, received_at timestamp_ntz")


def _changelog_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last written version of each key in a change log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), "batch_id").alias("v")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def dedup_stream(events: DataFrame) -> DataFrame:
    """Per event id: the earliest arrival and how many copies arrived."""
    cols = ["user_id", "event_type", "event_data", "created_at", "received_at"]
    return (events.groupBy("id")
            .agg(F.min_by(F.struct(*cols), "received_at").alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("id", *[F.col(f"first.{c}").alias(c) for c in cols], "copies"))


def hourly_stream(events: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per hour of event time, type and user: events counted once per id.

    Arrivals more than ``lateness_hours`` after the event are dropped; the
    watermark has the same bound, so duplicate state and closed hours expire once
    no valid arrival can reach them.  It follows the earlier of event and arrival
    time, as an event stamped in the future would close hours that still go on.
    Such events may give an hour several rows, told apart by ``seen_start``; a
    copy of one counts again if it arrives after its first copy has expired.
    """
    late = F.col("received_at").cast("timestamp") > (
        F.col("created_at").cast("timestamp") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    valid = (events.where(F.col("created_at").isNotNull() & ~late)
             .withColumn("seen", F.least("created_at", "received_at").cast("timestamp"))
             .withWatermark("seen", f"{lateness_hours} hours")
             .dropDuplicatesWithinWatermark(["id"]))
    hour = F.date_trunc("hour", F.col("created_at").cast("timestamp")).cast("timestamp_ntz")
    return (valid.groupBy(F.window("seen", "1 hour").alias("w"), hour.alias("window_start"), "event_type", "user_id")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("seen_start"), "window_start",
                    "event_type", "user_id", "events"))


def _run(stream: DataFrame, path: str, checkpoint: str) -> None:
    query = (stream.writeStream.outputMode("update").foreachBatch(_changelog_sink(path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def event_dedup_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """First copy of each app event from the arriving stream."""
    ctx = JobContext(spark, root, "event_dedup_stream")
    base = ctx.warehouse.root
    source = stream_source_path(spark, InputTables(spark, root).path("app_events"))
    events = spark.readStream.schema(APP_EVENTS_SCHEMA).parquet(source)
    _run(dedup_stream(events), f"{base}/events_first", f"{base}/_checkpoints/dedup")
    return latest_versions(spark, f"{base}/events_first", ["id"]).select(
        "id", "user_id", "event_type", "event_data", "created_at", "received_at", "copies")


def event_hourly_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events and distinct users per type from the arriving stream."""
    ctx = JobContext(spark, root, "event_hourly_stream")
    base = ctx.warehouse.root
    source = stream_source_path(spark, InputTables(spark, root).path("app_events"))
    events = spark.readStream.schema(APP_EVENTS_SCHEMA).parquet(source)
    _run(hourly_stream(events), f"{base}/events_hourly", f"{base}/_checkpoints/hourly")
    per_user = latest_versions(spark, f"{base}/events_hourly",
                               ["seen_start", "window_start", "event_type", "user_id"])
    return (per_user.groupBy("window_start", "event_type")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.count_distinct("user_id").alias("users")))


# Expected-result SQL (DuckDB) of the two stream jobs, computed over the whole table.
EVENT_DEDUP_STREAM_SQL = """
SELECT id, user_id, event_type, event_data, created_at, received_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM app_events) WHERE rn = 1
"""

EVENT_HOURLY_STREAM_SQL = """
WITH ok AS (SELECT DISTINCT ON (id) * FROM app_events
            WHERE created_at IS NOT NULL AND received_at <= created_at + INTERVAL 48 HOUR)
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, event_type,
       CAST(count(*) AS BIGINT) AS events, count(DISTINCT user_id) AS users
FROM ok GROUP BY ALL
"""
