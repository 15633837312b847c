"""The four KPI tables and the dashboard cards built on them.

Every breakdown aggregates the fact rows first and joins the (small) result
to its dimension afterwards, so a seller that carries a large share of all
orders is summed map-side instead of flooding one join task.  Sums of money
stay exact decimals; averages are the exact sum as double over the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _avg(total: str, count: str):
    return (F.col(total).cast("double") / F.col(count)).alias("avg_order_value")


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Per date: order count, units, GMV and average order value."""
    return (fact.groupBy("dt").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").alias("gmv"))
        .select("dt", "orders_count", "total_quantity", "gmv", _avg("gmv", "orders_count")))


def _by(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy("dt", key).agg(F.count(F.lit(1)).alias("orders_count"),
                                       F.sum("total_amount").alias("revenue"))


def seller_metrics(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per date and known seller: name, order count, revenue, average."""
    names = dim_seller.select("seller_id", F.col("name").alias("seller_name"))
    return (_by(fact, "seller_id").join(names, "seller_id", "inner")
            .select("dt", "seller_id", "seller_name", "orders_count", "revenue",
                    _avg("revenue", "orders_count")))


def category_metrics(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per date and category as stored (NULL is its own group)."""
    cats = dim_product.select("product_id", "category")
    per_product = _by(fact, "product_id").join(cats, "product_id", "inner")
    return (per_product.groupBy("dt", "category").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        .select("dt", "category", "orders_count", "revenue", _avg("revenue", "orders_count")))


def distinct_buyers(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dt").agg(F.count_distinct("customer_id").alias("active_customers"))


def customer_metrics(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct buyers of every requested date, 0 when it has no fact rows."""
    return (dates.select("dt").join(distinct_buyers(fact), "dt", "left")
            .select("dt", F.coalesce("active_customers", F.lit(0)).cast("bigint")
                    .alias("active_customers")))


def revenue_of_day(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """GMV of each requested date (NULL when it has no fact rows)."""
    gmv = fact.groupBy("dt").agg(F.sum("total_amount").alias("gmv"))
    return dates.select("dt").join(gmv, "dt", "left").select("dt", "gmv")


def top_sellers(seller_kpis: DataFrame, k: int = 5) -> DataFrame:
    """The k sellers with the highest revenue per date, ties by seller_id.

    ``row_number() <= k`` lets Spark keep a partial top-k per date before the
    shuffle, so a busy date never gathers all its sellers in one task.
    """
    w = Window.partitionBy("dt").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (seller_kpis.select("dt", "seller_id", "seller_name", "revenue",
                               F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("dt", "rank", "seller_id", "seller_name", "revenue"))


def active_vs_dormant(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Per requested date: distinct buyers, and known customers signed up by
    then (or with unknown signup) who bought nothing that day.

    Eligible customers are a running total of signups per day, read off at
    each requested date.  The running total runs over one row per calendar
    day (signup days and requested days), never over customers, so its single
    ordered window stays as small as the calendar.  Unknown signups count from
    the start.  Known buyers come from distinct (date, customer) pairs.
    """
    start = F.lit("0001-01-01").cast("date")
    signups = (customers.groupBy(F.coalesce("signup_date", start).alias("d"))
               .agg(F.count(F.lit(1)).alias("n")).select("d", "n", F.lit(0).alias("kind")))
    asks = dates.select(F.col("dt").alias("d"), F.lit(0).cast("bigint").alias("n"),
                        F.lit(1).alias("kind"))
    running = Window.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    eligible = (signups.unionByName(asks)
                .select("d", "kind", F.sum("n").over(running).alias("eligible"))
                .where(F.col("kind") == 1)
                .select(F.col("d").alias("dt"), "eligible"))
    pairs = fact.select("dt", "customer_id").distinct()
    known = (pairs.join(customers.select("customer_id", "signup_date"), "customer_id", "inner")
             .where(F.col("signup_date").isNull() | (F.col("signup_date") <= F.col("dt")))
             .groupBy("dt").agg(F.count(F.lit(1)).alias("eligible_buyers")))
    active = customer_metrics(fact, dates)
    return (active.join(eligible, "dt", "left").join(known, "dt", "left")
            .select("dt", "active_customers",
                    (F.coalesce("eligible", F.lit(0))
                     - F.coalesce("eligible_buyers", F.lit(0))).cast("bigint")
                    .alias("dormant_customers")))
