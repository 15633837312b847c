"""What every single ingestion run published, worked out for all runs together.

Runs follow each other as the daily schedule ran them: each replaces its date in
staging, is checked against what was staged at that moment, and replaces the
date in the fact table if it passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhall.operators.deliveries import successful_fetches
from tallyhall.operators.quality import KEY_ROWS, PredicateRule


def ingestion_runs(fetch_log: DataFrame, as_of: str) -> DataFrame:
    """(run, until, delivery_id, dt) of each successful orders fetch: its place in time, and that of the date's next run."""
    runs = (successful_fetches(fetch_log, "orders").where(F.col("request_date") <= F.lit(as_of).cast("date"))
            .select(F.struct("fetched_at", "delivery_id").alias("run"), "delivery_id", F.col("request_date").alias("dt")))
    return runs.withColumn("until", F.lead("run").over(Window.partitionBy("dt").orderBy("run")))


def repeated_at_run(records: DataFrame, runs: DataFrame, key: str = "order_id") -> DataFrame:
    """(delivery_id, repeated): its records whose key was staged more than once right after its run.

    A key counts from the run that staged it until the next run of that date.  Its
    records are added up per delivery first, so even a key of very many records is
    a short list.
    """
    held = (records.where(F.col(key).isNotNull()).groupBy(key, "delivery_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(runs.select("delivery_id", "run", "until"), "delivery_id"))
    begins = F.struct(F.col("run").alias("at"), F.col("rows").alias("change"), F.col("delivery_id").alias("starts"))
    ends = F.struct(F.col("until").alias("at"), (-F.col("rows")).alias("change"), F.lit(None).cast("long").alias("starts"))
    changes = held.select(key, "rows", F.inline(F.array(begins, ends))).where(F.col("at").isNotNull())
    staged = F.sum("change").over(Window.partitionBy(key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (changes.select("starts", "rows", staged.alias("staged")).where(F.col("starts").isNotNull() & (F.col("staged") > 1))
            .groupBy(F.col("starts").alias("delivery_id")).agg(F.sum("rows").alias("repeated")))


def run_verdicts(records: DataFrame, runs: DataFrame, rules: list[PredicateRule]) -> DataFrame:
    """Each run with its ``verdict``, and the rows and amount that it brought."""
    alone = records.withColumn(KEY_ROWS, F.lit(1))  # repeated keys are counted apart
    broken = F.lit(False)
    for rule in rules:
        broken = broken | F.coalesce(rule.bad, F.lit(False))
    brought = alone.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("amount"), F.count_if(broken).alias("broken"))
    errors = F.coalesce("broken", F.lit(0)) + F.coalesce("repeated", F.lit(0))
    return (runs.join(brought, "delivery_id", "left").join(repeated_at_run(records, runs), "delivery_id", "left")
            .select("run", "delivery_id", "dt", F.when(errors > 0, "fail").otherwise("pass").alias("verdict"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount")))


def publications(verdicts: DataFrame) -> DataFrame:
    """What the run's date, and the whole fact table, held after each run.

    There is one row per fetch of a date, so the running total over all runs stays as short as the calendar.
    """
    of_date = Window.partitionBy("dt").orderBy("run")
    passed = F.when(F.col("verdict") == "pass", F.struct("rows", "amount"))
    after = verdicts.withColumn("held", F.last(passed, ignorenulls=True).over(of_date.rowsBetween(Window.unboundedPreceding, 0)))
    none = F.lit(0).cast("decimal(20,2)")
    gmv = F.coalesce("held.amount", none)
    change = after.withColumn("gmv", gmv).withColumn("change", F.col("gmv") - F.coalesce(F.lag("gmv").over(of_date), none))
    total = F.sum("change").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0))
    return change.select("delivery_id", "dt", "verdict", F.coalesce("held.rows", F.lit(0)).cast("long").alias("orders_count"),
                         "gmv", total.cast("decimal(20,2)").alias("total_gmv"))
