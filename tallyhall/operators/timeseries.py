"""Scheduler metrics as a long table of samples (metric, instance, ts, value).

Counters are cumulative and reset to zero when a worker restarts; a drop is
a reset, so the growth across it is the new value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COUNTERS = ["beats_total", "task_ok_total", "task_failed_total"]
GAUGES = ["runs_active", "jobs_loaded", "load_errors"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    """A sample stored twice is one sample."""
    return samples.dropDuplicates(["metric", "instance", "ts"])


def counter_series(samples: DataFrame, metrics: list[str] = COUNTERS,
                   step: str = "5 minutes") -> DataFrame:
    """Value of the latest sample per metric, worker and grid bucket."""
    bucket = F.window("ts", step).start.cast("timestamp_ntz")
    return (samples.where(F.col("metric").isin(metrics))
            .groupBy("metric", "instance", bucket.alias("bucket_start"))
            .agg(F.max_by("value", "ts").alias("value")))


def latest_gauge(samples: DataFrame, gauges: list[str] = GAUGES,
                 red_metric: str = "load_errors", red_at: float = 1.0) -> DataFrame:
    """Latest sample of each gauge per worker, red when load errors are present."""
    latest = F.max_by(F.struct("ts", "value"), "ts").alias("last")
    level = F.when((F.col("metric") == red_metric) & (F.col("value") >= red_at), "red") \
        .otherwise("green")
    return (samples.where(F.col("metric").isin(gauges)).groupBy("metric", "instance").agg(latest)
            .select("metric", "instance", "last.ts", "last.value")
            .select("*", level.alias("level")))


def with_previous(samples: DataFrame, series: list[str], ts: str = "ts",
                  value: str = "value") -> DataFrame:
    """Adds ``previous``: the value of the series' sample just before each one.

    Work is split by (series, day) so that a series holding a large share of
    all samples still spreads over many tasks: ``lag`` runs inside each day,
    and the first sample of a day takes the last value of the series' latest
    earlier day from a small per-(series, day) table.
    """
    day = F.to_date(ts).alias("_day")
    rows = samples.select("*", day)
    in_day = Window.partitionBy(*series, "_day").orderBy(ts)
    rows = rows.select("*", F.lag(value).over(in_day).alias("_prev_in_day"))
    last = (rows.groupBy(*series, "_day").agg(F.max_by(value, ts).alias("_last")))
    by_day = Window.partitionBy(*series).orderBy("_day")
    carried = last.select(*series, "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    return (rows.join(carried, [*series, "_day"], "left")
            .select(*samples.columns,
                    F.coalesce("_prev_in_day", "_prev_day").alias("previous")))


def _with_previous(samples: DataFrame, metrics: list[str] | None) -> DataFrame:
    rows = distinct_samples(samples)
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(metrics))
    return with_previous(rows, ["metric", "instance"])


def counter_resets(samples: DataFrame) -> DataFrame:
    """Every sample of a counter that is lower than the one before it."""
    counters = samples.where(F.col("metric").rlike(r"(_total|_sum|_count)$"))
    return (_with_previous(counters, None).where(F.col("value") < F.col("previous"))
            .select("metric", "instance", "ts", "value", "previous"))


def rate_ratio(samples: DataFrame, numerator: str = "task_secs_sum",
               denominator: str = "task_secs_count", seconds: int = 300) -> DataFrame:
    """Trailing mean: growth of ``numerator`` over growth of ``denominator``
    in (t - seconds, t], at every ``denominator`` sample t.

    The trailing sums run per (instance, day).  Deltas from the last
    ``seconds`` of a day are also copied into the next day's chunk as a halo,
    so every frame sees all its deltas while a busy instance spreads over
    many tasks.
    """
    prev = _with_previous(samples, [numerator, denominator])
    delta = F.when(F.col("previous").isNull(), F.lit(None)) \
        .when(F.col("value") < F.col("previous"), F.col("value")) \
        .otherwise(F.col("value") - F.col("previous"))
    rows = prev.select("instance", "metric", "ts", delta.alias("delta"),
                       F.unix_micros(F.col("ts").cast("timestamp")).alias("us"),
                       F.to_date("ts").alias("chunk"), F.lit(False).alias("halo"))
    next_day = F.date_add("chunk", 1)
    day_end_us = F.unix_micros(next_day.cast("timestamp"))
    halo = (rows.where(F.col("us") > day_end_us - F.lit(seconds * 1_000_000))
            .select("instance", "metric", "ts", "delta", "us", next_day.alias("chunk"),
                    F.lit(True).alias("halo")))
    w = (Window.partitionBy("instance", "chunk").orderBy("us")
         .rangeBetween(-(seconds * 1_000_000 - 1), 0))
    num = F.sum(F.when(F.col("metric") == numerator, F.col("delta"))).over(w)
    den = F.sum(F.when(F.col("metric") == denominator, F.col("delta"))).over(w)
    return (rows.unionByName(halo)
            .select("instance", "metric", "ts", "halo", num.alias("num"), den.alias("den"))
            .where((F.col("metric") == denominator) & ~F.col("halo"))
            .select("instance", "ts", F.when(F.coalesce(F.col("den"), F.lit(0.0)) != 0,
                                             F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
                    .alias("mean_secs"))
            .dropDuplicates(["instance", "ts"]))
