"""Analytics jobs over the published orders and the current dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.dates import date_parts
from tallyhall.operators import analytics, kpis, modeling, sketches
from tallyhall.plans.context import JobContext
from tallyhall.plans.flow import ORDER_FLOW_SQL


def _flow(spark, root, name):
    return JobContext(spark, root, name).flow


def _enriched(flow):
    return analytics.enriched_fact(flow.fact, flow.dim_seller, flow.dim_product)


def enriched_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders with current seller name and category."""
    return _enriched(_flow(spark, root, "enriched_fact"))


def orphan_fact_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders whose seller, product or customer is unknown."""
    flow = _flow(spark, root, "orphan_fact_keys")
    return analytics.orphan_fact_keys(flow.fact, {
        "seller": (flow.dim_seller, "seller_id"),
        "product": (flow.dim_product, "product_id"),
        "customer": (flow.dim_customer, "customer_id")})


def status_mix_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per date and delivered status."""
    return analytics.status_mix(_flow(spark, root, "status_mix_daily").fact)


def gmv_rolling_7d_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day orders and GMV of each requested date."""
    flow = _flow(spark, root, "gmv_rolling_7d")
    return analytics.trailing_days(flow.fact, flow.requested_dates, 7)


def month_to_date_gmv_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date orders and GMV of each requested date."""
    flow = _flow(spark, root, "month_to_date_gmv")
    return analytics.month_to_date(flow.fact, flow.requested_dates)


def new_vs_returning_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """First-time and returning buyers per date."""
    return analytics.new_vs_returning(_flow(spark, root, "new_vs_returning_customers").fact)


def also_bought_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten products that most buyers of each product also bought."""
    return analytics.also_bought(_flow(spark, root, "also_bought").fact)


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of every buying customer."""
    flow = _flow(spark, root, "customer_rfm")
    return analytics.customer_rfm(flow.fact, flow.as_of)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue that each month's new customers bring in later months."""
    return analytics.cohort_retention(_flow(spark, root, "cohort_retention").fact)


def seller_category_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by seller and category with subtotals and a grand total."""
    return analytics.seller_category_rollup(_enriched(_flow(spark, root, "seller_category_rollup")))


def top_products_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products by revenue within each category."""
    return analytics.top_products_by_category(
        _enriched(_flow(spark, root, "top_products_by_category")), 10)


def price_mismatch_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders whose amount differs from quantity x unit price."""
    flow = _flow(spark, root, "price_mismatch_report")
    return analytics.price_mismatches(flow.passing_records)


def seller_monthly_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's share of monthly GMV."""
    return analytics.seller_monthly_share(_flow(spark, root, "seller_monthly_share").fact)


def seller_revenue_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Seller-days far from the seller's own recent revenue."""
    flow = _flow(spark, root, "seller_revenue_anomalies")
    return analytics.seller_revenue_anomalies(kpis.seller_metrics(flow.fact, flow.dim_seller))


def kpi_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Seller and category revenue plus unknown keys against daily GMV."""
    flow = _flow(spark, root, "kpi_reconciliation")
    fact = flow.fact
    return analytics.kpi_reconciliation(
        kpis.daily_metrics(fact), kpis.seller_metrics(fact, flow.dim_seller),
        kpis.category_metrics(fact, flow.dim_product), fact, flow.dim_seller, flow.dim_product)


def weekday_gmv_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Average daily GMV per weekday, Monday = 0."""
    flow = _flow(spark, root, "weekday_gmv_profile")
    dim_date = flow.run_dates.select("dt", *date_parts("dt"))
    return analytics.weekday_profile(kpis.daily_metrics(flow.fact), dim_date)


def audit_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """Up to twenty random published orders per date."""
    return analytics.audit_sample(_flow(spark, root, "audit_sample").fact, 20)


def approx_monthly_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per month from mergeable sketches."""
    return sketches.approx_monthly_buyers(_flow(spark, root, "approx_monthly_buyers").fact)


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 order amount per category."""
    return sketches.order_value_quantiles(
        _enriched(_flow(spark, root, "approx_order_value_quantiles")))


def heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all published orders."""
    return sketches.heavy_hitters(_flow(spark, root, "heavy_hitter_products").fact,
                                  "product_id", 0.01)


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means behaviour segments over standardised RFM features."""
    flow = _flow(spark, root, "customer_segments")
    return modeling.segments(analytics.customer_rfm(flow.fact, flow.as_of), 4)


def gmv_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV forecast for the fourteen days after the last published date."""
    flow = _flow(spark, root, "gmv_forecast")
    return modeling.daily_gmv_forecast(kpis.daily_metrics(flow.fact), 14)


def dormancy_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the modelled chance of no order in the next thirty days."""
    flow = _flow(spark, root, "dormancy_model")
    return modeling.dormancy_scores(flow.fact, flow.dim_customer, 30)


# Expected-result SQL (DuckDB) of the jobs above, over the shared flow CTEs.
ENRICHED_FACT_SQL = ORDER_FLOW_SQL + """
SELECT f.order_id, f.dt, f.seller_id, s.name AS seller_name, f.product_id, p.category,
       f.quantity, f.total_amount
FROM fact f JOIN dim_seller s USING (seller_id) JOIN dim_product p USING (product_id)
"""

ORPHAN_FACT_KEYS_SQL = ORDER_FLOW_SQL + """
SELECT order_id, dt, 'seller' AS ref, seller_id AS value FROM fact
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller)
UNION ALL
SELECT order_id, dt, 'product', product_id FROM fact
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL
SELECT order_id, dt, 'customer', customer_id FROM fact
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
"""

STATUS_MIX_DAILY_SQL = ORDER_FLOW_SQL + """
SELECT dt, status, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY dt, status
"""

GMV_ROLLING_7D_SQL = ORDER_FLOW_SQL + """
SELECT r.dt, CAST(count(f.order_id) AS BIGINT) AS orders_7d,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS gmv_7d,
       CAST(count(DISTINCT f.dt) AS INTEGER) AS days_with_orders
FROM requested r LEFT JOIN fact f ON f.dt BETWEEN r.dt - INTERVAL 6 DAY AND r.dt
GROUP BY r.dt
"""

MONTH_TO_DATE_GMV_SQL = ORDER_FLOW_SQL + """
SELECT r.dt, CAST(count(f.order_id) AS BIGINT) AS orders_mtd,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS gmv_mtd
FROM requested r LEFT JOIN fact f ON f.dt BETWEEN date_trunc('month', r.dt) AND r.dt
GROUP BY r.dt
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = ORDER_FLOW_SQL + """
, firsts AS (SELECT customer_id, min(dt) AS first_dt FROM fact GROUP BY customer_id)
SELECT f.dt, count(DISTINCT f.customer_id) AS buyers,
       count(DISTINCT CASE WHEN x.first_dt = f.dt THEN f.customer_id END) AS new_buyers,
       count(DISTINCT f.customer_id)
         - count(DISTINCT CASE WHEN x.first_dt = f.dt THEN f.customer_id END) AS returning_buyers
FROM fact f JOIN firsts x USING (customer_id) GROUP BY f.dt
"""

CUSTOMER_RFM_SQL = ORDER_FLOW_SQL + """
SELECT customer_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(DATE '2025-12-31' - max(dt) AS INTEGER) AS recency_days
FROM fact GROUP BY customer_id
"""

COHORT_RETENTION_SQL = ORDER_FLOW_SQL + """
, firsts AS (SELECT customer_id, CAST(date_trunc('month', min(dt)) AS DATE) AS cohort FROM fact GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, cohort_customers, CAST(unnest(generate_series(
           0, date_diff('month', cohort, (SELECT max(dt) FROM fact)))) AS INTEGER) AS month_no FROM sizes),
seen AS (SELECT cohort, date_diff('month', cohort, dt) AS month_no, count(DISTINCT customer_id) AS active,
                sum(total_amount) AS revenue FROM fact JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT g.cohort, g.month_no, g.cohort_customers, coalesce(s.active, 0) AS active_customers,
       coalesce(s.active, 0) / g.cohort_customers AS retention,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM grid g LEFT JOIN seen s ON s.cohort = g.cohort AND s.month_no = g.month_no
"""

SELLER_CATEGORY_ROLLUP_SQL = ORDER_FLOW_SQL + """
, e AS (SELECT f.seller_id, p.category, f.total_amount
        FROM fact f JOIN dim_seller s USING (seller_id) JOIN dim_product p USING (product_id))
SELECT CASE grouping(seller_id, category) WHEN 0 THEN 'seller_category' WHEN 1 THEN 'seller'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       seller_id, category, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM e GROUP BY GROUPING SETS ((seller_id, category), (seller_id), (category), ())
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = ORDER_FLOW_SQL + """
, per AS (SELECT p.category, f.product_id, count(*) AS orders,
                 CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
          FROM fact f JOIN dim_seller s USING (seller_id) JOIN dim_product p USING (product_id)
          GROUP BY p.category, f.product_id)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, orders, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank
  FROM per) WHERE rank <= 10
"""

PRICE_MISMATCH_REPORT_SQL = ORDER_FLOW_SQL + """
SELECT order_id, dt, quantity, unit_price, total_amount,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(20,2)) AS expected
FROM fact WHERE unit_price IS NOT NULL AND total_amount <> round(quantity * unit_price, 2)
"""

SELLER_MONTHLY_SHARE_SQL = ORDER_FLOW_SQL + """
, per AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, seller_id,
                 CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM fact GROUP BY ALL)
SELECT month, seller_id, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM per
"""

KPI_RECONCILIATION_SQL = ORDER_FLOW_SQL + """
, d AS (SELECT dt, CAST(sum(total_amount) AS DECIMAL(20,2)) AS gmv FROM fact GROUP BY dt),
x AS (SELECT d.dt, d.gmv,
  CAST(coalesce((SELECT sum(f.total_amount) FROM fact f JOIN dim_seller s USING (seller_id)
                 WHERE f.dt = d.dt), 0) AS DECIMAL(20,2)) AS seller_revenue,
  CAST(coalesce((SELECT sum(f.total_amount) FROM fact f JOIN dim_product p USING (product_id)
                 WHERE f.dt = d.dt), 0) AS DECIMAL(20,2)) AS category_revenue,
  CAST(coalesce((SELECT sum(f.total_amount) FROM fact f WHERE f.dt = d.dt
                 AND f.seller_id NOT IN (SELECT seller_id FROM dim_seller)), 0) AS DECIMAL(20,2))
       AS unknown_seller_revenue,
  CAST(coalesce((SELECT sum(f.total_amount) FROM fact f WHERE f.dt = d.dt
                 AND f.product_id NOT IN (SELECT product_id FROM dim_product)), 0) AS DECIMAL(20,2))
       AS unknown_product_revenue
  FROM d)
SELECT *, (seller_revenue + unknown_seller_revenue = gmv
           AND category_revenue + unknown_product_revenue = gmv) AS balanced FROM x
"""

WEEKDAY_GMV_PROFILE_SQL = ORDER_FLOW_SQL + """
, d AS (SELECT dt, sum(total_amount) AS gmv FROM fact GROUP BY dt)
SELECT CAST(isodow(dt) - 1 AS INTEGER) AS day_of_week, count(*) AS days,
       avg(CAST(gmv AS DOUBLE)) AS avg_gmv
FROM d WHERE dt IN (SELECT request_date FROM fetch_log WHERE endpoint = 'orders'
                    AND http_status = 200 AND request_date <= DATE '2025-12-31')
GROUP BY 1
"""

SELLER_REVENUE_ANOMALIES_SQL = ORDER_FLOW_SQL + """
, sm AS (SELECT f.dt, f.seller_id, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
         FROM fact f JOIN dim_seller s USING (seller_id) GROUP BY f.dt, f.seller_id),
st AS (SELECT a.dt, a.seller_id, a.revenue, count(b.dt) AS n,
              avg(CAST(b.revenue AS DOUBLE)) AS mean_28d, stddev_pop(CAST(b.revenue AS DOUBLE)) AS sd_28d
       FROM sm a LEFT JOIN sm b ON b.seller_id = a.seller_id
            AND b.dt >= a.dt - INTERVAL 28 DAY AND b.dt < a.dt
       GROUP BY a.dt, a.seller_id, a.revenue)
SELECT dt, seller_id, revenue, mean_28d, sd_28d, (CAST(revenue AS DOUBLE) - mean_28d) / sd_28d AS z
FROM st WHERE n >= 7 AND sd_28d > 0 AND abs((CAST(revenue AS DOUBLE) - mean_28d) / sd_28d) > 3
"""

ALSO_BOUGHT_SQL = ORDER_FLOW_SQL + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM fact),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, shared_buyers, shared_buyers / buyers AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, companion_id) AS rank FROM pairs)
JOIN buyers USING (product_id) WHERE rank <= 10
"""
