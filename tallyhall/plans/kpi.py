"""KPI jobs: the four KPI tables, their cards, and whole-run builds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import kpis
from tallyhall.plans import ingest as ingest_plan
from tallyhall.plans.context import JobContext
from tallyhall.plans.flow import ORDER_FLOW_SQL, OrderFlow
from tallyhall.plans.snapshots import refresh_dimensions
from tallyhall.sources.warehouse import Warehouse

KPI_TABLES = ["daily_metrics", "seller_metrics", "category_metrics", "customer_metrics"]


def kpi_frames(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame,
               dates: DataFrame, loaded_at) -> dict[str, DataFrame]:
    return {
        "daily_metrics": kpis.daily_metrics(fact),
        "seller_metrics": kpis.seller_metrics(fact, dim_seller).select("*", loaded_at),
        "category_metrics": kpis.category_metrics(fact, dim_product).select("*", loaded_at),
        "customer_metrics": kpis.customer_metrics(fact, dates),
    }


def build_kpis(flow: OrderFlow, wh: Warehouse, dates: list,
               tables: list[str] | None = None) -> None:
    """Replace the requested dates of the KPI tables from the written fact
    table and the current dimensions; other dates stay untouched."""
    if not dates:
        return
    source = wh.manifest("dwh", "fact_orders").number
    fact = wh.read("dwh", "fact_orders", source).where(F.col("dt").isin(dates))
    date_frame = flow.spark.createDataFrame([(d,) for d in dates], "dt date")
    frames = kpi_frames(fact, wh.read_snapshot("dwh", "dim_seller"),
                        wh.read_snapshot("dwh", "dim_product"), date_frame, flow.loaded_at)
    for name in tables or KPI_TABLES:
        wh.replace_dates(frames[name], "analytics", name, dates, source)
    flag_null_keys(wh, dates)


def follow_fact(flow: OrderFlow, wh: Warehouse) -> list:
    """Rebuild the KPIs of every date whose fact rows were replaced or cleared since the KPIs were last built.

    The KPI tables' manifests say which state of the fact table they show, so an
    interrupted build is taken up again.  Dates that were ingested without any
    rows get their zero as well.  Returns the rebuilt dates.
    """
    since = min(wh.manifest("analytics", name).source for name in KPI_TABLES)
    changed = set(wh.changed_dates("dwh", "fact_orders", since))
    asked = set(wh.dates("quality", "ingest_log")) - set(wh.dates("analytics", "customer_metrics"))
    dates = sorted(_dt.date.fromisoformat(d) for d in changed | asked)
    build_kpis(flow, wh, dates)
    return dates


def flag_null_keys(wh: Warehouse, dates: list) -> None:
    """Record category KPI rows whose key is NULL: the key column is required,
    so such rows are a constraint breach to be fixed in the product feed.
    The rows stay in the table, grouped under the NULL category."""
    written = wh.read("analytics", "category_metrics").where(F.col("dt").isin(dates))
    breaches = (written.where(F.col("category").isNull()).groupBy("dt")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("analytics.category_metrics").alias("table"),
                        F.lit("category").alias("column"), "rows", "dt"))
    wh.replace_dates(breaches, "quality", "constraint_breaches", dates)


def _fact_and_dims(ctx: JobContext):
    flow = ctx.flow
    return flow.fact, flow.dim_seller, flow.dim_product


def _write_kpi(ctx: JobContext, name: str) -> DataFrame:
    """Compute one KPI table from the published rows, replace the requested
    dates in it, and return the table read back."""
    flow = ctx.flow
    dates = ingest_plan.collect_dates(flow.requested_dates)
    frames = kpi_frames(flow.fact, flow.dim_seller, flow.dim_product,
                        flow.requested_dates, flow.loaded_at)
    ctx.warehouse.replace_dates(frames[name], "analytics", name, dates)
    if name == "category_metrics":
        flag_null_keys(ctx.warehouse, dates)
    return ctx.warehouse.read("analytics", name)


def daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, GMV and average order value per business date."""
    out = _write_kpi(JobContext(spark, root, "daily_metrics"), "daily_metrics")
    return out.select("dt", "orders_count", "total_quantity", "gmv", "avg_order_value")


def seller_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average per date and known seller."""
    out = _write_kpi(JobContext(spark, root, "seller_metrics"), "seller_metrics")
    return out.select("dt", "seller_id", "seller_name", "orders_count", "revenue",
                      "avg_order_value")


def category_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average per date and product category."""
    out = _write_kpi(JobContext(spark, root, "category_metrics"), "category_metrics")
    return out.select("dt", "category", "orders_count", "revenue", "avg_order_value")


def customer_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per requested date, zero when nothing was published."""
    out = _write_kpi(JobContext(spark, root, "customer_metrics"), "customer_metrics")
    return out.select("dt", "active_customers")


def active_vs_dormant_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and silent eligible customers per requested date."""
    flow = JobContext(spark, root, "active_vs_dormant").flow
    return kpis.active_vs_dormant(flow.fact, flow.dim_customer, flow.requested_dates)


def revenue_of_day_job(spark: SparkSession, root: str) -> DataFrame:
    """GMV card of each requested date."""
    flow = JobContext(spark, root, "revenue_of_day").flow
    return kpis.revenue_of_day(flow.fact, flow.requested_dates)


def top_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Top five sellers by revenue per date."""
    flow = JobContext(spark, root, "top_sellers").flow
    return kpis.top_sellers(kpis.seller_metrics(flow.fact, flow.dim_seller), 5)


def kpi_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, refresh dimensions, then build the four KPI tables in one job."""
    ctx = JobContext(spark, root, "kpi_build")
    flow, wh = ctx.flow, ctx.warehouse
    result = ingest_plan.ingest(flow, wh, archive=False)
    refresh_dimensions(flow, wh)
    build_kpis(flow, wh, result.dates)
    return kpi_summary(wh, result.dates, spark)


def kpi_summary(wh: Warehouse, dates: list, spark) -> DataFrame:
    """Per requested date: orders, GMV, buyers and seller/category row counts."""
    date_frame = spark.createDataFrame([(d,) for d in dates], "dt date")
    daily = wh.read("analytics", "daily_metrics").select("dt", "orders_count", "gmv")
    buyers = wh.read("analytics", "customer_metrics").select("dt", "active_customers")
    sellers = wh.read("analytics", "seller_metrics").groupBy("dt").agg(
        F.count(F.lit(1)).alias("seller_rows"))
    cats = wh.read("analytics", "category_metrics").groupBy("dt").agg(
        F.count(F.lit(1)).alias("category_rows"))
    zero = F.lit(0).cast("bigint")
    return (date_frame.join(daily, "dt", "left").join(buyers, "dt", "left")
            .join(sellers, "dt", "left").join(cats, "dt", "left")
            .select("dt", F.coalesce("orders_count", zero).alias("orders_count"), "gmv",
                    F.coalesce("active_customers", zero).alias("active_customers"),
                    F.coalesce("seller_rows", zero).alias("seller_rows"),
                    F.coalesce("category_rows", zero).alias("category_rows")))


def kpi_list(wh: Warehouse) -> DataFrame:
    """The rows of all four KPI tables in one list; ``kpi`` names the table and ``member`` the seller or category."""
    shape = {"kpi": "string", "dt": "date", "member": "string", "orders_count": "bigint", "revenue": "decimal(20,2)",
             "active_customers": "bigint"}
    parts = {"daily": {"orders_count": "orders_count", "revenue": "gmv"},
             "seller": {"member": "seller_id", "orders_count": "orders_count", "revenue": "revenue"},
             "category": {"member": "category", "orders_count": "orders_count", "revenue": "revenue"},
             "customer": {"active_customers": "active_customers"}}
    out = None
    for kpi, given in parts.items():
        values = {"kpi": F.lit(kpi), "dt": F.col("dt")} | {name: F.col(c) for name, c in given.items()}
        rows = wh.read("analytics", f"{kpi}_metrics").select(
            *(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in shape.items()))
        out = rows if out is None else out.unionByName(rows)
    return out


def date_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay all requested dates from raw deliveries to KPIs in one pass."""
    ctx = JobContext(spark, root, "date_backfill")
    flow, wh = ctx.flow, ctx.warehouse
    result = ingest_plan.ingest(flow, wh, archive=True)
    refresh_dimensions(flow, wh)
    build_kpis(flow, wh, result.dates)
    verdicts = spark.createDataFrame(list(result.verdicts.items()), "dt date, verdict string")
    summary = kpi_summary(wh, result.dates, spark)
    return verdicts.join(summary, "dt", "inner").select(
        "dt", "verdict", "orders_count", "gmv", "active_customers")


# Expected-result SQL (DuckDB) of the jobs above, over the shared flow CTEs.
DAILY_METRICS_SQL = ORDER_FLOW_SQL + """
SELECT dt, count(*) AS orders_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM fact GROUP BY dt
"""

SELLER_METRICS_SQL = ORDER_FLOW_SQL + """
SELECT f.dt, f.seller_id, s.name AS seller_name, count(*) AS orders_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM fact f JOIN dim_seller s USING (seller_id) GROUP BY f.dt, f.seller_id, s.name
"""

CATEGORY_METRICS_SQL = ORDER_FLOW_SQL + """
SELECT f.dt, p.category, count(*) AS orders_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM fact f JOIN dim_product p USING (product_id) GROUP BY f.dt, p.category
"""

CUSTOMER_METRICS_SQL = ORDER_FLOW_SQL + """
SELECT r.dt, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS active_customers
FROM requested r LEFT JOIN fact f ON f.dt = r.dt GROUP BY r.dt
"""

REVENUE_OF_DAY_SQL = ORDER_FLOW_SQL + """
SELECT r.dt, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS gmv
FROM requested r LEFT JOIN fact f ON f.dt = r.dt GROUP BY r.dt
"""

TOP_SELLERS_SQL = ORDER_FLOW_SQL + """
, sm AS (
  SELECT f.dt, f.seller_id, s.name AS seller_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
  FROM fact f JOIN dim_seller s USING (seller_id) GROUP BY f.dt, f.seller_id, s.name)
SELECT dt, CAST(rank AS INTEGER) AS rank, seller_id, seller_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY revenue DESC, seller_id ASC) AS rank FROM sm)
WHERE rank <= 5
"""

ACTIVE_VS_DORMANT_SQL = ORDER_FLOW_SQL + """
SELECT r.dt,
  CAST((SELECT count(DISTINCT f.customer_id) FROM fact f WHERE f.dt = r.dt) AS BIGINT) AS active_customers,
  CAST((SELECT count(*) FROM dim_customer c
        WHERE (c.signup_date IS NULL OR c.signup_date <= r.dt)
          AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.dt = r.dt AND f.customer_id = c.customer_id))
       AS BIGINT) AS dormant_customers
FROM requested r
"""

KPI_BUILD_SQL = ORDER_FLOW_SQL + """
SELECT r.dt,
  CAST((SELECT count(*) FROM fact f WHERE f.dt = r.dt) AS BIGINT) AS orders_count,
  (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) FROM fact f WHERE f.dt = r.dt) AS gmv,
  CAST((SELECT count(DISTINCT customer_id) FROM fact f WHERE f.dt = r.dt) AS BIGINT) AS active_customers,
  CAST((SELECT count(DISTINCT f.seller_id) FROM fact f JOIN dim_seller s USING (seller_id)
        WHERE f.dt = r.dt) AS BIGINT) AS seller_rows,
  CAST((SELECT count(DISTINCT coalesce(p.category, chr(0))) FROM fact f JOIN dim_product p USING (product_id)
        WHERE f.dt = r.dt) AS BIGINT) AS category_rows
FROM requested r
"""

DATE_BACKFILL_SQL = ORDER_FLOW_SQL + """
SELECT r.dt, v.verdict,
  CAST((SELECT count(*) FROM fact f WHERE f.dt = r.dt) AS BIGINT) AS orders_count,
  (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) FROM fact f WHERE f.dt = r.dt) AS gmv,
  CAST((SELECT count(DISTINCT customer_id) FROM fact f WHERE f.dt = r.dt) AS BIGINT) AS active_customers
FROM requested r JOIN verdicts v USING (dt)
"""
