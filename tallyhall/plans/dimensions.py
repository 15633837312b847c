"""Dimension jobs: upserts from snapshots, staged snapshots, the date
dimension, the one-job refresh, and the warehouse DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.dates import date_parts
from tallyhall.operators import conform, deliveries
from tallyhall.operators.versions import VALIDITY, orders_with_versions
from tallyhall.plans.context import JobContext
from tallyhall.plans.flow import DIM_VALUE_COLUMNS, ORDER_FLOW_SQL
from tallyhall.plans import ingest as ingest_plan
from tallyhall.plans.kpi import build_kpis
from tallyhall.plans.snapshots import refresh_dimensions, refresh_history
from tallyhall.schemas import columns, table_spec


def _upsert_job(spark: SparkSession, root: str, dim: str) -> DataFrame:
    ctx = JobContext(spark, root, f"upsert_{dim}s")
    wh = ctx.warehouse
    table = f"dim_{dim}"
    current = wh.read_snapshot("dwh", table)
    merged = ctx.flow.dimension(dim, current.select(f"{dim}_id", *DIM_VALUE_COLUMNS[dim]))
    wh.write_snapshot(merged, "dwh", table)
    return wh.read_snapshot("dwh", table)


def upsert_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension after applying every seller snapshot in order."""
    return _upsert_job(spark, root, "seller")


def upsert_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension after applying every customer snapshot in order."""
    return _upsert_job(spark, root, "customer")


def upsert_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension after applying every product snapshot in order."""
    return _upsert_job(spark, root, "product")


def stage_dimension_snapshots(flow, wh) -> DataFrame:
    """Write the latest snapshot of each dimension endpoint, conformed and
    load-stamped, into its staging table (replacing the earlier one); return
    the (dimension, delivery_id, position, id) rows that were staged."""
    listed = []
    for dim, table in (("seller", "sellers"), ("customer", "customers"), ("product", "products")):
        endpoint = conform.DIMENSIONS[dim][0]
        latest = deliveries.latest_snapshot(flow.fetch_log, endpoint).select("delivery_id")
        rows = flow.feed(dim).join(latest, "delivery_id", "left_semi")
        staged = conform.conform_dimension(rows, dim).select("*", flow.loaded_at)
        schema, _ = table_spec("staging", table)
        wh.write_snapshot(staged.select(*columns(schema)), "staging", table)
        listed.append(rows.select(F.lit(dim).alias("dimension"), "delivery_id", "position",
                                  "id"))
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out


def stage_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the latest snapshot of each dimension endpoint, load-stamped."""
    ctx = JobContext(spark, root, "stage_dimensions")
    return stage_dimension_snapshots(ctx.flow, ctx.warehouse)


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension holding every run date with year, month and weekday."""
    ctx = JobContext(spark, root, "dim_date")
    wh = ctx.warehouse
    wh.append_new(ctx.flow.run_dates.select("dt", *date_parts("dt")), "dwh", "dim_date", "dt")
    return wh.read_snapshot("dwh", "dim_date")


def dimension_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all four dimensions; report their sizes and skipped NULL keys."""
    ctx = JobContext(spark, root, "dimension_refresh")
    wh = ctx.warehouse
    skipped = refresh_dimensions(ctx.flow, wh)
    # a marker file tells downstream jobs that the dimensions are current
    spark.createDataFrame([(ctx.flow.run_ts,)], "refreshed_at timestamp_ntz") \
        .write.mode("overwrite").json(f"{wh.root}/dwh/_dimensions_current")
    parts = []
    for dim in ("seller", "customer", "product", "date"):
        n = wh.read_snapshot("dwh", f"dim_{dim}").groupBy().count().select(
            F.lit(dim).alias("dimension"), F.col("count").cast("bigint").alias("rows"),
            F.lit(int(skipped[dim])).cast("bigint").alias("keys_null"))
        parts.append(n)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the three layers and thirteen catalog tables (a second create
    leaves them alone), load them from the landed tables, and list every
    table with the rows SQL reads from it by name."""
    ctx = JobContext(spark, root, "create_warehouse")
    wh = ctx.warehouse
    prefix = wh.root.rsplit("/", 1)[-1].replace("-", "_") + "_"
    listing = wh.create(prefix).collect()
    wh.create(prefix)
    result = ingest_plan.ingest(ctx.flow, wh, archive=False)
    stage_dimension_snapshots(ctx.flow, wh)
    refresh_dimensions(ctx.flow, wh)
    build_kpis(ctx.flow, wh, result.dates)
    parts = [spark.sql(f"SELECT '{r.layer}' AS layer, '{r.table}' AS table, "
                       f"'{r.partition_column or ''}' AS partition_column, count(*) AS rows "
                       f"FROM `{r.database}`.`{r.table}`") for r in listing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each seller, customer and product, from one history table per dimension."""
    ctx = JobContext(spark, root, "dimension_history")
    refresh_history(ctx.flow, ctx.warehouse)
    out = None
    for dim, values in DIM_VALUE_COLUMNS.items():
        rows = ctx.warehouse.read_snapshot("history", f"dim_{dim}").select(
            F.lit(dim).alias("dimension"), F.col(f"{dim}_id").alias("id"), *VALIDITY,
            F.array(*(F.col(v).cast("string") for v in values)).alias("attributes"))
        out = rows if out is None else out.unionByName(rows)
    return out


def fact_at_order_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders with the seller, product and customer values of their own date."""
    ctx = JobContext(spark, root, "fact_at_order_time")
    refresh_history(ctx.flow, ctx.warehouse)
    wanted = {"seller": {"name": "seller_name"}, "product": {"category": "category", "base_price": "base_price"},
              "customer": {"city": "customer_city"}}
    histories = {dim: ctx.warehouse.read_snapshot("history", f"dim_{dim}") for dim in wanted}
    return orders_with_versions(ctx.flow.fact, histories, wanted).select(
        "order_id", "dt", "total_amount", *(name for names in wanted.values() for name in names.values()), "changed")


def customer_email_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Emails shared by several customers once case and outer spaces are ignored."""
    from tallyhall.operators.analytics import email_conflicts
    return email_conflicts(JobContext(spark, root, "customer_email_conflicts").flow.dim_customer)


UPSERT_SELLERS_SQL = ORDER_FLOW_SQL + "SELECT seller_id, name, country, joined_date FROM dim_seller"
UPSERT_CUSTOMERS_SQL = ORDER_FLOW_SQL + "SELECT customer_id, email, city, signup_date FROM dim_customer"
UPSERT_PRODUCTS_SQL = ORDER_FLOW_SQL + "SELECT product_id, name, category, base_price FROM dim_product"

DIM_DATE_SQL = """
SELECT DISTINCT request_date AS dt, CAST(year(request_date) AS INTEGER) AS year,
       CAST(month(request_date) AS INTEGER) AS month,
       CAST(isodow(request_date) - 1 AS INTEGER) AS day_of_week
FROM fetch_log
WHERE endpoint = 'orders' AND http_status = 200 AND request_date <= DATE '2025-12-31'
"""

STAGE_DIMENSIONS_SQL = """
WITH latest AS (
  SELECT endpoint, delivery_id FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, delivery_id DESC) rn
    FROM fetch_log WHERE http_status = 200 AND endpoint IN ('sellers', 'customers', 'products'))
  WHERE rn = 1)
SELECT 'seller' AS dimension, delivery_id, position, id FROM seller_feed
  WHERE delivery_id IN (SELECT delivery_id FROM latest WHERE endpoint = 'sellers')
UNION ALL
SELECT 'customer', delivery_id, position, id FROM customer_feed
  WHERE delivery_id IN (SELECT delivery_id FROM latest WHERE endpoint = 'customers')
UNION ALL
SELECT 'product', delivery_id, position, id FROM product_feed
  WHERE delivery_id IN (SELECT delivery_id FROM latest WHERE endpoint = 'products')
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = ORDER_FLOW_SQL + r"""
SELECT email, CAST(count(*) AS BIGINT) AS customers, list_sort(list(customer_id)) AS customer_ids FROM (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id
  FROM dim_customer WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2
"""

DIMENSION_REFRESH_SQL = ORDER_FLOW_SQL + """
SELECT 'seller' AS dimension, CAST((SELECT count(*) FROM dim_seller) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM seller_feed f JOIN fetch_log l USING (delivery_id)
        WHERE l.http_status = 200 AND f.id IS NULL) AS BIGINT) AS keys_null
UNION ALL
SELECT 'customer', CAST((SELECT count(*) FROM dim_customer) AS BIGINT),
  CAST((SELECT count(*) FROM customer_feed f JOIN fetch_log l USING (delivery_id)
        WHERE l.http_status = 200 AND f.id IS NULL) AS BIGINT)
UNION ALL
SELECT 'product', CAST((SELECT count(*) FROM dim_product) AS BIGINT),
  CAST((SELECT count(*) FROM product_feed f JOIN fetch_log l USING (delivery_id)
        WHERE l.http_status = 200 AND f.id IS NULL) AS BIGINT)
UNION ALL
SELECT 'date', CAST((SELECT count(DISTINCT request_date) FROM fetch_log WHERE endpoint = 'orders'
        AND http_status = 200 AND request_date <= DATE '2025-12-31') AS BIGINT), CAST(0 AS BIGINT)
"""


def _conformed_snapshots(spark: SparkSession, root: str, dim: str) -> DataFrame:
    flow = JobContext(spark, root, f"conform_{dim}s").flow
    fetches = (flow.fetch_log.where(F.col("http_status") == 200)
               .where(F.col("endpoint") == conform.DIMENSIONS[dim][0]).select("delivery_id"))
    return conform.conform_dimension(flow.feed(dim).join(fetches, "delivery_id", "left_semi"), dim)


def conform_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every successful seller snapshot row in the dimension's typed shape."""
    return _conformed_snapshots(spark, root, "seller")


def conform_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every successful customer snapshot row in the dimension's typed shape."""
    return _conformed_snapshots(spark, root, "customer")


def conform_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Every successful product snapshot row in the dimension's typed shape."""
    return _conformed_snapshots(spark, root, "product")


# Every version, worked out from row numbers over the whole feeds.
DIMENSION_HISTORY_SQL = ORDER_FLOW_SQL + r"""
, snapshot_rows AS (
  SELECT 'seller' AS dimension, id, delivery_id, position, [name, country,
    CASE WHEN regexp_full_match(joined_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(joined_date, 1, 4) <> '0000'
         THEN CAST(CAST(try_strptime(joined_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END] AS attributes
  FROM seller_feed WHERE id IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT 'customer', id, delivery_id, position, [email, city,
    CASE WHEN regexp_full_match(registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(registered_date, 1, 4) <> '0000'
         THEN CAST(CAST(try_strptime(registered_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END]
  FROM customer_feed WHERE id IS NOT NULL
  UNION ALL
  SELECT 'product', id, delivery_id, position, [name, category,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(price AS DECIMAL(38,12)), 2)) < 100000000
         THEN CAST(CAST(round(TRY_CAST(price AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS VARCHAR) END]
  FROM product_feed WHERE id IS NOT NULL AND name IS NOT NULL),
seen AS (
  SELECT dimension, id, delivery_id, fetched_at, attributes, CAST(attributes AS VARCHAR) AS text FROM (
    SELECT s.*, l.fetched_at, row_number() OVER (PARTITION BY dimension, id, s.delivery_id ORDER BY position DESC) AS rn
    FROM snapshot_rows s JOIN fetch_log l ON l.delivery_id = s.delivery_id AND l.endpoint = s.dimension || 's' AND l.http_status = 200)
  WHERE rn = 1),
started AS (
  SELECT * FROM (SELECT *, lag(attributes) OVER (PARTITION BY dimension, id ORDER BY fetched_at, delivery_id) AS before,
                        row_number() OVER (PARTITION BY dimension, id ORDER BY fetched_at, delivery_id) AS n FROM seen)
  WHERE n = 1 OR attributes[1] IS DISTINCT FROM before[1] OR attributes[2] IS DISTINCT FROM before[2]
     OR attributes[3] IS DISTINCT FROM before[3]),
history AS (
  SELECT dimension, id, delivery_id, fetched_at AS valid_from,
         lead(fetched_at) OVER (PARTITION BY dimension, id ORDER BY fetched_at, delivery_id) AS valid_to, attributes FROM started)
SELECT dimension, id, delivery_id, valid_from, valid_to, attributes FROM history
"""

FACT_AT_ORDER_TIME_SQL = DIMENSION_HISTORY_SQL.rsplit("SELECT", 1)[0] + """
, keyed AS (
  SELECT order_id, dt, 'seller' AS dimension, seller_id AS id FROM fact
  UNION ALL SELECT order_id, dt, 'product', product_id FROM fact
  UNION ALL SELECT order_id, dt, 'customer', customer_id FROM fact),
valid AS (
  SELECT order_id, dimension, attributes FROM (
    SELECT k.order_id, k.dimension, h.attributes, row_number() OVER (
      PARTITION BY k.order_id, k.dimension
      ORDER BY CASE WHEN h.valid_from < k.dt + INTERVAL 1 DAY THEN 0 ELSE 1 END,
               CASE WHEN h.valid_from < k.dt + INTERVAL 1 DAY THEN -epoch_us(h.valid_from) ELSE epoch_us(h.valid_from) END,
               CASE WHEN h.valid_from < k.dt + INTERVAL 1 DAY THEN -h.delivery_id ELSE h.delivery_id END) AS rn
    FROM keyed k JOIN history h ON h.dimension = k.dimension AND h.id = k.id) WHERE rn = 1)
SELECT f.order_id, f.dt, f.total_amount, s.attributes[1] AS seller_name, p.attributes[2] AS category,
       CAST(p.attributes[3] AS DECIMAL(10,2)) AS base_price, c.attributes[2] AS customer_city,
       s.attributes[1] IS DISTINCT FROM ds.name OR p.attributes[2] IS DISTINCT FROM dp.category
       OR CAST(p.attributes[3] AS DECIMAL(10,2)) IS DISTINCT FROM dp.base_price
       OR c.attributes[2] IS DISTINCT FROM dc.city AS changed
FROM fact f
LEFT JOIN valid s ON s.order_id = f.order_id AND s.dimension = 'seller'
LEFT JOIN valid p ON p.order_id = f.order_id AND p.dimension = 'product'
LEFT JOIN valid c ON c.order_id = f.order_id AND c.dimension = 'customer'
LEFT JOIN dim_seller ds ON ds.seller_id = f.seller_id
LEFT JOIN dim_product dp ON dp.product_id = f.product_id
LEFT JOIN dim_customer dc ON dc.customer_id = f.customer_id
"""
