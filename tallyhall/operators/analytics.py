"""Analytics over published orders: enrichment, orphans, mixes, rolling
windows, customer profiles, rollups, rankings, reconciliation and anomalies.

Aggregations run on fact rows first and join dimensions afterwards; calendar
windows are expressed as "each day contributes to the days it covers" so
they stay distributed instead of ordering every date in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhall.operators.joins import bounded_broadcast


def enriched_fact(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows with the current seller name and category; orders of
    unknown sellers or products are dropped (inner joins).

    Dimensions are broadcast when their checked size allows, so the fact is
    never shuffled by seller, where one seller may hold a large share."""
    sellers = bounded_broadcast(dim_seller.select("seller_id", F.col("name").alias("seller_name")))
    cats = bounded_broadcast(dim_product.select("product_id", "category"))
    return (fact.join(sellers, "seller_id", "inner").join(cats, "product_id", "inner")
            .select("order_id", "dt", "seller_id", "seller_name", "product_id", "category",
                    "quantity", "total_amount"))


def orphan_fact_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per fact row and dimension its key does not match exactly.

    The fact's distinct keys (aggregated map-side) are anti-joined with the
    dimension first; only that set of unknown keys, broadcast behind a size
    check, is then matched against the fact rows."""
    out = None
    for ref, (dim, key) in dims.items():
        used = fact.where(F.col(key).isNotNull()).select(key).distinct()
        unknown = bounded_broadcast(used.join(dim.select(key), key, "left_anti"))
        missing = (fact.join(unknown, key, "left_semi")
                   .select("order_id", "dt", F.lit(ref).alias("ref"), F.col(key).alias("value")))
        out = missing if out is None else out.unionByName(missing)
    return out


def email_conflicts(customers: DataFrame) -> DataFrame:
    """Normalised emails (outer white space trimmed, lower case) held by two
    or more customers, with their ids in ascending order."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    return (customers.where(F.col("email").isNotNull())
            .groupBy(email.alias("email"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def status_mix(fact: DataFrame) -> DataFrame:
    """Orders and revenue per date and status exactly as stored."""
    return fact.groupBy("dt", "status").agg(F.count(F.lit(1)).alias("orders"),
                                            F.sum("total_amount").alias("revenue"))


def _daily(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dt").agg(F.count(F.lit(1)).alias("n"),
                                  F.sum("total_amount").alias("gmv"))


def trailing_days(fact: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Orders and GMV of the trailing ``days`` calendar days of each requested
    date, and how many of those days had orders.  Each day's totals are
    copied to the ``days`` dates whose window covers it, then summed."""
    spread = (_daily(fact).select(
        F.explode(F.sequence("dt", F.date_add("dt", days - 1))).alias("target"), "n", "gmv")
        .groupBy("target").agg(F.sum("n").alias("orders"), F.sum("gmv").alias("gmv"),
                               F.count(F.lit(1)).alias("days_with_orders")))
    return (dates.select("dt").join(spread, F.col("dt") == F.col("target"), "left")
            .select("dt", F.coalesce("orders", F.lit(0)).cast("bigint").alias(f"orders_{days}d"),
                    F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)").alias(f"gmv_{days}d"),
                    F.coalesce("days_with_orders", F.lit(0)).cast("int").alias("days_with_orders")))


def month_to_date(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders and GMV from the first of the month through each requested date."""
    spread = (_daily(fact).select(
        F.explode(F.sequence("dt", F.last_day("dt"))).alias("target"), "n", "gmv")
        .groupBy("target").agg(F.sum("n").alias("orders"), F.sum("gmv").alias("gmv")))
    return (dates.select("dt").join(spread, F.col("dt") == F.col("target"), "left")
            .select("dt", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders_mtd"),
                    F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)").alias("gmv_mtd")))


def new_vs_returning(fact: DataFrame) -> DataFrame:
    """Buyers per date split into first-time and returning customers."""
    pairs = fact.select("dt", "customer_id").distinct()
    first = pairs.groupBy("customer_id").agg(F.min("dt").alias("first_dt"))
    marked = pairs.join(first, "customer_id").select(
        "dt", (F.col("dt") == F.col("first_dt")).alias("is_new"))
    return (marked.groupBy("dt").agg(F.count(F.lit(1)).alias("buyers"),
                                     F.count_if("is_new").alias("new_buyers"))
            .select("dt", "buyers", "new_buyers",
                    (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers")))


def customer_rfm(fact: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and spend of every buying customer."""
    return (fact.groupBy("customer_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
        .select("customer_id", "first_dt", "last_dt", "orders", "revenue",
                F.datediff(F.lit(as_of).cast("date"), "last_dt").alias("recency_days")))


def seller_category_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue by (seller, category), by seller, by category and in total.

    Rows are pre-aggregated by (seller, category) before the grouping sets
    expand them, so the expansion touches one row per pair, not per order.
    """
    pairs = enriched.groupBy("seller_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    levels = F.when(F.col("g") == 0, "seller_category").when(F.col("g") == 1, "seller") \
        .otherwise("category")
    sets = (pairs.rollup("seller_id", "category").agg(F.grouping_id().alias("g"),
                                                      F.sum("n").alias("orders"),
                                                      F.sum("r").alias("revenue"))
            .where(F.col("g") < 3)
            .unionByName(pairs.groupBy("category").agg(F.lit(2).alias("g"), F.sum("n").alias("orders"),
                                                       F.sum("r").alias("revenue"))
                         .select(F.lit(None).cast("string").alias("seller_id"), "category", "g",
                                 "orders", "revenue")))
    # the grand total is a global aggregate: one row even when there are no orders
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
                      F.sum("r").alias("revenue")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("seller_id"),
        F.lit(None).cast("string").alias("category"), "orders", "revenue")
    return (sets.select(levels.alias("level"), "seller_id", "category", "orders", "revenue")
            .unionByName(total)
            .select("level", "seller_id", "category", F.col("orders").cast("bigint").alias("orders"),
                    F.col("revenue").cast("decimal(20,2)").alias("revenue")))


def top_products_by_category(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue within each category (NULL included)."""
    per = enriched.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (per.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "orders", "revenue"))


def price_mismatches(fact_with_price: DataFrame) -> DataFrame:
    """Published orders whose amount is not quantity x unit price (to the cent)."""
    expected = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2) \
        .cast("decimal(20,2)")
    return (fact_with_price.where(F.col("unit_price").isNotNull())
            .select("order_id", "dt", "quantity", "unit_price", "total_amount",
                    expected.alias("expected"))
            .where(F.col("total_amount") != F.col("expected")))


def seller_monthly_share(fact: DataFrame) -> DataFrame:
    """Each seller's share of its month's GMV."""
    month = F.trunc("dt", "month").alias("month")
    per = fact.groupBy(month, "seller_id").agg(F.sum("total_amount").alias("revenue"))
    totals = per.groupBy("month").agg(F.sum("revenue").alias("total"))  # a row for each month
    return per.join(F.broadcast(totals), "month").select(
        "month", "seller_id", "revenue", (F.col("revenue").cast("double") / F.col("total").cast("double")).alias("share"))


def seller_revenue_anomalies(seller_kpis: DataFrame, days: int = 28, min_history: int = 7,
                             z_limit: float = 3.0) -> DataFrame:
    """Seller-days whose revenue lies more than ``z_limit`` population
    standard deviations from the seller's mean over the previous ``days`` days
    (with at least ``min_history`` such days).  One row per seller-day enters
    the window, so a busy seller costs no more than a quiet one."""
    day = F.datediff("dt", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("seller_id").orderBy(day).rangeBetween(-days, -1)
    rev = F.col("revenue").cast("double")
    stats = seller_kpis.select("dt", "seller_id", "revenue",
                               F.count(F.lit(1)).over(w).alias("n"),
                               F.avg(rev).over(w).alias("mean_28d"),
                               F.stddev_pop(rev).over(w).alias("sd_28d"))
    z = (rev - F.col("mean_28d")) / F.col("sd_28d")
    return (stats.where((F.col("n") >= min_history) & (F.col("sd_28d") > 0))
            .select("dt", "seller_id", "revenue", "mean_28d", "sd_28d", z.alias("z"))
            .where(F.abs("z") > z_limit))


def kpi_reconciliation(daily: DataFrame, sellers: DataFrame, categories: DataFrame,
                       fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per date: seller and category revenue plus revenue of unknown keys
    against GMV.  Unknown keys are found on per-(date, key) sums, not rows."""
    zero = F.lit(0).cast("decimal(20,2)")
    s = sellers.groupBy("dt").agg(F.sum("revenue").alias("seller_revenue"))
    c = categories.groupBy("dt").agg(F.sum("revenue").alias("category_revenue"))
    by_seller = fact.groupBy("dt", "seller_id").agg(F.sum("total_amount").alias("r"))
    us = (by_seller.join(dim_seller.select("seller_id"), "seller_id", "left_anti")
          .groupBy("dt").agg(F.sum("r").alias("unknown_seller_revenue")))
    by_product = fact.groupBy("dt", "product_id").agg(F.sum("total_amount").alias("r"))
    up = (by_product.join(dim_product.select("product_id"), "product_id", "left_anti")
          .groupBy("dt").agg(F.sum("r").alias("unknown_product_revenue")))
    cols = ["seller_revenue", "category_revenue", "unknown_seller_revenue",
            "unknown_product_revenue"]
    joined = daily.select("dt", "gmv")
    for part in (s, c, us, up):
        joined = joined.join(part, "dt", "left")
    out = joined.select("dt", "gmv", *[F.coalesce(F.col(x), zero).cast("decimal(20,2)").alias(x)
                                       for x in cols])
    balanced = ((F.col("seller_revenue") + F.col("unknown_seller_revenue") == F.col("gmv"))
                & (F.col("category_revenue") + F.col("unknown_product_revenue") == F.col("gmv")))
    return out.select("*", balanced.alias("balanced"))


def weekday_profile(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily GMV per weekday of the date dimension (Monday = 0)."""
    return (daily.join(dim_date.select("dt", "day_of_week"), "dt", "inner")
            .groupBy("day_of_week").agg(F.count(F.lit(1)).alias("days"),
                                        F.avg(F.col("gmv").cast("double")).alias("avg_gmv")))


def audit_sample(fact: DataFrame, per_date: int = 20, seed: int | None = None) -> DataFrame:
    """A uniform sample without replacement of up to ``per_date`` orders per
    date.  ``row_number() <= n`` over a random key lets Spark keep a partial
    top-n per date before the shuffle, so a busy date is never gathered whole."""
    keyed = fact.select("dt", "order_id", F.rand(seed).alias("_r"))
    w = Window.partitionBy("dt").orderBy("_r")
    return (keyed.select("dt", "order_id", F.row_number().over(w).alias("_n"))
            .where(F.col("_n") <= per_date).select("dt", "order_id"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase, how many customers bought in each later month, and for how much.

    Months in which nobody of a cohort bought are listed with zeros, up to the
    last month with orders."""
    buyers = fact.groupBy("customer_id", F.trunc("dt", "month").alias("month")).agg(
        F.sum("total_amount").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    seen = buyers.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    # from here on there is one row per cohort and month, a size bounded by the calendar
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue"))))
    cohorts = (seen.withColumn("last", F.max("month").over(Window.partitionBy(F.lit(0))))
               .groupBy("cohort").agg(F.max("last").alias("last"), by_month.alias("by_month")))
    months = cohorts.select("cohort", "by_month", F.posexplode(
        F.expr("sequence(cohort, last, interval 1 month)")).alias("month_no", "month"))
    of = lambda month: F.try_element_at("by_month", F.col(month))
    active = F.coalesce(of("month")["active"], F.lit(0)).cast("bigint")
    return months.select(
        "cohort", "month_no", of("cohort")["active"].alias("cohort_customers"), active.alias("active_customers"),
        (active / of("cohort")["active"]).alias("retention"),
        F.coalesce(of("month")["revenue"], F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def also_bought(fact: DataFrame, most: int = 10, basket_part: int = 500) -> DataFrame:
    """The ``most`` products that share the most buyers with each product, ties by id.

    Pairs are counted over what each buyer bought at any time.  The products of a
    buyer are cut into parts of about ``basket_part``, and each two parts are
    joined under a key of their own, so a buyer of very many products is spread
    over many tasks; counts are added up before the shuffle.  No buyer is left out.
    """
    bought = fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct()
    bought = bought.checkpoint()  # read four times
    large = (bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > basket_part)
             .select("customer_id", F.ceil(F.col("size") / basket_part).cast("int").alias("parts")))
    cut = (bought.join(large, "customer_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
           .withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    left = cut.select("customer_id", "product_id", F.col("part").alias("a"), F.explode(others).alias("b"))
    right = cut.select("customer_id", F.col("product_id").alias("companion_id"), F.col("part").alias("b"), F.explode(others).alias("a"))
    pairs = (left.join(right, ["customer_id", "a", "b"]).where(F.col("product_id") != F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared_buyers")))
    best = Window.partitionBy("product_id").orderBy(F.col("shared_buyers").desc(), "companion_id")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(buyers, "product_id")
            .select("product_id", "rank", "companion_id", "shared_buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share")))
