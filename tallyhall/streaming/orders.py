"""Incremental order ingestion with Structured Streaming.

Order records arrive as files of the order feed.  Each micro-batch lands its
rows (idempotently, under its batch id), then rebuilds every date it touched
from that date's effective delivery (per the static fetch log) among the
landed rows: stage, check, gate, publish.  A date is never built from a mix
of deliveries.  After the last batch, dates whose delivery was logged without new
rows are rebuilt too: those of rows that landed before the log knew them, and
those of empty deliveries, which clear their date.  A delivery counts as empty
until its rows land.  Every rebuilt date enters the ingest log, which the KPI
stream follows.  Progress lives in the checkpoint; a restarted query resumes after the last committed batch, and a
batch that is retried rewrites the same folders.

Dates whose staged keys collide with the touched dates (before or after the
rebuild) are checked again in the same batch, so the fact table ends equal to
a one-shot run over the final deliveries: a date that fails is cleared.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.sql import functions as F

from tallyhall.operators import quality
from tallyhall.operators.conform import conform_orders
from tallyhall.operators.deliveries import effective_deliveries
from tallyhall.plans import ingest as ingest_plan
from tallyhall.plans.context import JobContext
from tallyhall.plans.flow import ORDER_FLOW_SQL, OrderFlow
from tallyhall.plans.kpi import build_kpis, follow_fact, kpi_list
from tallyhall.plans.snapshots import refresh_dimensions
from tallyhall.schemas import INGEST_LOG, ORDER_FEED
from tallyhall.sources.warehouse import (Warehouse, observed_dates, path_exists,
                                        stream_source_path)

# landed rows: the feed's columns, then the folders' batch id and request date
LANDED_SCHEMA = StructType(ORDER_FEED.fields + [StructField("batch_id", LongType()),
                                                StructField("request_date", DateType())])


class OrderStreamIngest:
    def __init__(self, flow: OrderFlow, wh: Warehouse, checkpoint: str):
        self.flow = flow
        self.wh = wh
        self.checkpoint = checkpoint
        self.landed = f"{wh.root}/landed/orders"

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available under ``source`` and all newly logged deliveries, then stop."""
        reader = self.flow.spark.readStream.schema(ORDER_FEED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(stream_source_path(self.flow.spark, source))
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.rebuild(ingest_plan.dates_with_new_deliveries(self.flow, self.wh))

    def _landed_rows(self, dates: list) -> DataFrame:
        """Landed rows of the given request dates, and those landed before
        their date was known: the landing is partitioned by request date, so
        other dates are never scanned."""
        spark = self.flow.spark
        schema = LANDED_SCHEMA
        if not path_exists(spark, self.landed):
            return spark.createDataFrame([], schema)
        return (spark.read.schema(schema).option("basePath", self.landed).parquet(self.landed)
                .where(F.col("request_date").isin(dates) | F.col("request_date").isNull()))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land the batch under its id, by request date (a retried batch
        overwrites its own folder), and rebuild the dates it touched."""
        dated = batch.join(self.flow.fetch_log.select("delivery_id", "request_date"), "delivery_id", "left")
        obs = Observation(f"landed_{batch_id}")
        (dated.observe(obs, F.collect_set("request_date").alias("dates"))
         .write.mode("overwrite").partitionBy("request_date")
         .parquet(f"{self.landed}/batch_id={batch_id}"))
        self.rebuild(sorted(d for d in observed_dates(obs, dated, "request_date")
                            if d is not None and str(d) <= str(self.flow.as_of)))

    def rebuild(self, dates: list) -> None:
        """Stage, check and publish dates from their effective delivery among the landed rows."""
        flow, wh = self.flow, self.wh
        log = {r["dt"]: r for r in wh.read("quality", "ingest_log").collect()}  # one row per date
        checked = max((r["staged"] for r in log.values()), default=0)
        # dates that an interrupted rebuild staged but did not finish
        dates = sorted(set(dates) | {_dt.date.fromisoformat(d) for d in wh.changed_dates("staging", "orders", checked)})
        if not dates:
            return
        eff = (effective_deliveries(flow.fetch_log).where(F.col("request_date").isin(dates))
               .select("request_date", "delivery_id"))
        landed = self._landed_rows(dates).drop("batch_id", "request_date")
        recs = (landed.join(F.broadcast(eff), "delivery_id")
                .dropDuplicates(["delivery_id", "position"]))
        ingest_plan.load_staging(flow, wh, dates, records=conform_orders(recs))
        staging = wh.read("staging", "orders")
        keys = (wh.read("staging", "orders", checked).unionByName(staging).where(F.col("stage_date").isin(dates))
                .select("order_id").where(F.col("order_id").isNotNull()).distinct())
        others = (staging.where(~F.col("stage_date").isin(dates))
                  .join(keys, "order_id", "left_semi").select("stage_date"))
        check = sorted(set(dates) | set(ingest_plan.collect_dates(others, "stage_date")))
        counts, report = ingest_plan.check_staging(flow, wh, check)
        ingest_plan.record_findings(wh, report, check)
        # other dates keep their fact rows unless their verdict is a new one
        verdicts = [r for r in quality.gate(counts, flow.rule_names).collect()
                    if r["dt"] in dates or r["dt"] not in log or log[r["dt"]]["verdict"] != r["verdict"]]
        ingest_plan.publish(flow, wh, [r["dt"] for r in verdicts if r["verdict"] == "pass"],
                            cleared=[r["dt"] for r in verdicts if r["verdict"] != "pass"])
        ingest_plan.log_verdicts(flow, wh, verdicts)


class KpiStreamIngest(OrderStreamIngest):
    """Keeps the KPI tables current as well: each batch passes the dates whose
    fact rows it replaced or cleared on to them.  Other dates stay untouched."""

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        refresh_dimensions(self.flow, self.wh)
        super().run(source, max_files_per_trigger)
        follow_fact(self.flow, self.wh)  # for a run that stopped between the two

    def rebuild(self, dates: list) -> None:
        super().rebuild(dates)
        follow_fact(self.flow, self.wh)


def order_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order feed through staging, gate and fact; return the fact."""
    ctx = JobContext(spark, root, "order_stream_ingest")
    wh = ctx.warehouse
    OrderStreamIngest(ctx.flow, wh, f"{wh.root}/_checkpoints/orders").run(
        ctx.flow.tables.path("order_feed"))
    return wh.read("dwh", "fact_orders").select(
        "order_id", "seller_id", "customer_id", "product_id", "dt", "quantity",
        "total_amount", "status", "loaded_at")


def incremental_kpis_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order feed into the fact table and all KPI tables; return the four of them in one list."""
    ctx = JobContext(spark, root, "incremental_kpis_stream")
    wh = ctx.warehouse
    KpiStreamIngest(ctx.flow, wh, f"{wh.root}/_checkpoints/orders").run(ctx.flow.tables.path("order_feed"))
    return kpi_list(wh)


def incremental_refresh(flow: OrderFlow, wh: Warehouse) -> list:
    """Ingest only dates with a new delivery, then rebuild the KPIs of the
    dates whose fact partition was replaced or cleared (the passing ones);
    every other date keeps its KPI rows.  Returns the changed dates."""
    dates = ingest_plan.dates_with_new_deliveries(flow, wh)
    result = ingest_plan.ingest(flow, wh, dates, archive=False)
    changed = [d for d, v in result.verdicts.items() if v == "pass"]
    refresh_dimensions(flow, wh)
    build_kpis(flow, wh, changed)
    return changed


class KpiRefreshStream:
    """Keeps the KPI tables current from the ingest log, as a stream.

    Every ingest run appends (dt, delivery_id, verdict) rows to the ingest
    log; each micro-batch rebuilds the KPIs of the dates in it,
    after refreshing the dimensions, so KPIs follow the fact table without a
    full rebuild.  Progress lives in the checkpoint.
    """

    def __init__(self, flow: OrderFlow, wh: Warehouse, checkpoint: str):
        self.flow = flow
        self.wh = wh
        self.checkpoint = checkpoint

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        dates = ingest_plan.collect_dates(batch)  # a streamed date that fails was cleared
        if dates:
            refresh_dimensions(self.flow, self.wh)
            build_kpis(self.flow, self.wh, dates)

    def run(self) -> None:
        log = self.wh.path("quality", "ingest_log")
        # each load of the log is a folder of its own
        stream = self.flow.spark.readStream.schema(StructType([*INGEST_LOG, StructField("load", StringType())])).parquet(log)
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def kpi_refresh_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every requested date, then let the KPI stream rebuild the KPIs
    of the published dates; returns the daily KPI table."""
    ctx = JobContext(spark, root, "kpi_refresh_stream")
    wh = ctx.warehouse
    ingest_plan.ingest(ctx.flow, wh, archive=False)
    KpiRefreshStream(ctx.flow, wh, f"{wh.root}/_checkpoints/kpis").run()
    return wh.read("analytics", "daily_metrics").select(
        "dt", "orders_count", "total_quantity", "gmv", "avg_order_value")


def _daily_metrics_sql() -> str:
    from tallyhall.plans.kpi import DAILY_METRICS_SQL
    return DAILY_METRICS_SQL


# Expected-result SQL (DuckDB): the streamed KPI table equals a batch build.
KPI_REFRESH_STREAM_SQL = _daily_metrics_sql()

INCREMENTAL_KPIS_STREAM_SQL = ORDER_FLOW_SQL + """
SELECT 'daily' AS kpi, dt, CAST(NULL AS VARCHAR) AS member, count(*) AS orders_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(NULL AS BIGINT) AS active_customers
FROM fact GROUP BY dt
UNION ALL
SELECT 'seller', dt, seller_id, count(*), CAST(sum(total_amount) AS DECIMAL(20,2)), NULL
FROM fact JOIN dim_seller USING (seller_id) GROUP BY dt, seller_id
UNION ALL
SELECT 'category', dt, category, count(*), CAST(sum(total_amount) AS DECIMAL(20,2)), NULL
FROM fact JOIN dim_product USING (product_id) GROUP BY dt, category
UNION ALL
SELECT 'customer', r.dt, NULL, NULL, NULL, CAST(count(DISTINCT customer_id) AS BIGINT)
FROM requested r LEFT JOIN fact f ON f.dt = r.dt GROUP BY r.dt
"""
