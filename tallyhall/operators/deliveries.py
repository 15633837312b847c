"""Which delivery stands for each business date, and what it contains.

A date may be fetched many times.  The delivery that stands for it is the
successful fetch with the latest ``fetched_at`` (ties to the higher
``delivery_id``); its records replace every earlier fetch of the date, and an
empty replay clears the date.  ``fetch_log`` has one row per fetch, so these
aggregates are small; the order feed is only ever semi-joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def successful_fetches(fetch_log: DataFrame, endpoint: str) -> DataFrame:
    return fetch_log.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))


def effective_deliveries(fetch_log: DataFrame, endpoint: str = "orders") -> DataFrame:
    """(request_date, delivery_id, fetched_at) of the delivery standing for each date."""
    latest = F.max(F.struct("fetched_at", "delivery_id")).alias("latest")
    return (successful_fetches(fetch_log, endpoint)
            .groupBy("request_date").agg(latest)
            .select("request_date", F.col("latest.delivery_id").alias("delivery_id"),
                    F.col("latest.fetched_at").alias("fetched_at")))


def latest_snapshot(fetch_log: DataFrame, endpoint: str) -> DataFrame:
    """(delivery_id, fetched_at) of the latest successful snapshot of an endpoint."""
    latest = F.max(F.struct("fetched_at", "delivery_id")).alias("latest")
    return (successful_fetches(fetch_log, endpoint).agg(latest)
            .select(F.col("latest.delivery_id").alias("delivery_id"),
                    F.col("latest.fetched_at").alias("fetched_at"))
            .where(F.col("delivery_id").isNotNull()))


def delivery_summary(fetch_log: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Effective delivery per date with its stored record count and fetch count.

    Rows of the feed are counted per delivery with a map-side partial
    aggregate, so only one small row per delivery crosses the shuffle.
    """
    eff = effective_deliveries(fetch_log)
    stored = order_feed.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("records"))
    fetches = (fetch_log.where(F.col("endpoint") == "orders")
               .groupBy("request_date").agg(F.count(F.lit(1)).alias("fetches")))
    return (eff.join(stored, "delivery_id", "left").join(fetches, "request_date", "left")
            .select("request_date", "delivery_id", "fetched_at",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches")))


def effective_records(fetch_log: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Feed rows of effective deliveries with their request_date, each
    (delivery_id, position) once.

    A record landed twice is an exact copy, so keeping any row per
    (delivery_id, position) is exact; the shuffle for it is keyed by record,
    which spreads evenly whatever the seller or date.  The effective-delivery
    side has one row
    per business date, a size bounded by the calendar, so it is broadcast
    and the feed is never shuffled for this join.
    """
    eff = effective_deliveries(fetch_log).select("request_date", "delivery_id")
    return (order_feed.join(F.broadcast(eff), "delivery_id", "inner")
            .dropDuplicates(["delivery_id", "position"]))


def late_deliveries(fetch_log: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Successful orders fetches that came more than ``max_hours`` after the
    end of their business date, with the delay in hours."""
    day_end = F.to_timestamp_ntz(F.date_add("request_date", 1).cast("string"))
    delay = (F.unix_micros(F.col("fetched_at").cast("timestamp"))
             - F.unix_micros(day_end.cast("timestamp"))) / F.lit(3_600_000_000.0)
    return (successful_fetches(fetch_log, "orders")
            .select("delivery_id", "request_date", "fetched_at", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(max_hours)))


def delivery_gaps(fetch_log: DataFrame, last_date) -> DataFrame:
    """Days of the regular range with no successful orders delivery.

    The range runs from the first to the last requested date (capped at
    ``last_date``); days come from ``sequence`` over that one-row range, so the
    calendar is built on executors and grows only with the number of days.
    """
    orders = fetch_log.where(F.col("endpoint") == "orders")
    cap = F.lit(last_date).cast("date")
    bounds = orders.agg(F.min("request_date").alias("lo"),
                        F.least(F.max("request_date"), cap).alias("hi"))
    days = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("dt"))
    per_day = (orders.groupBy(F.col("request_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.max(F.struct("fetched_at", "delivery_id", "http_status")).alias("last")))
    return (days.join(per_day, "dt", "left")
            .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
            .select("dt", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last.http_status").alias("last_status")))


def fetch_reliability(fetch_log: DataFrame) -> DataFrame:
    """Attempts and retries per endpoint, fetch day and status class."""
    status = F.col("http_status")
    klass = (F.when(status.isNull(), "timeout").when(status == 200, "ok")
             .when((status >= 400) & (status < 500), "client")
             .when((status >= 500) & (status < 600), "server").otherwise("other"))
    return (fetch_log.groupBy("endpoint", F.to_date("fetched_at").alias("day"),
                              klass.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("attempt") > 1).alias("retried")))


def delivery_change_log(fetch_log: DataFrame, order_feed: DataFrame) -> DataFrame:
    """What each replayed orders delivery changed against the one it replaced.

    The deliveries of a date are numbered, one short row per fetch, and broadcast.
    Only records of dates with several deliveries go on, as a digest of what is
    compared.  One shuffle by date and order id then brings an order's records
    together, and each is compared with the ones of the deliveries next to its own.
    """
    of_date = Window.partitionBy("request_date").orderBy("fetched_at", "delivery_id")
    chain = (successful_fetches(fetch_log, "orders")
             .select("delivery_id", "request_date", F.row_number().over(of_date).alias("turn"),
                     F.lead("delivery_id").over(of_date).alias("next_id"))
             .where((F.col("turn") > 1) | F.col("next_id").isNotNull()))
    compared = ["date", "seller_id", "customer_id", "product_id", "quantity",
                "unit_price", "total", "status"]
    # each value with its length, so that no two records read the same
    content = F.concat(*(F.coalesce(F.concat(F.octet_length(name), F.lit(":"), name), F.lit("-")) for name in compared))
    records = (order_feed.where(F.col("id").isNotNull()).join(F.broadcast(chain), "delivery_id")
               .select("request_date", F.col("id").alias("order_id"), "turn", "position", "delivery_id", "next_id",
                       F.unhex(F.md5(content)).alias("content")))
    of_order = Window.partitionBy("request_date", "order_id").orderBy("turn", "position")
    latest = (records.withColumn("following", F.lead("turn").over(of_order))  # an id's highest position in its delivery
              .where(~F.col("following").eqNullSafe(F.col("turn"))))
    before = F.lag(F.struct("turn", "content")).over(of_order)
    near = latest.withColumn("before", before)
    own = (F.when(F.col("turn") == 1, None)
           .when(~F.col("before.turn").eqNullSafe(F.col("turn") - 1), "added")
           .when(F.col("before.content") != F.col("content"), "changed"))
    gone = F.when(F.col("next_id").isNotNull() & ~F.col("following").eqNullSafe(F.col("turn") + 1), "removed")
    changes = F.array(F.struct("delivery_id", own.alias("change")), F.struct(F.col("next_id").alias("delivery_id"), gone.alias("change")))
    return (near.select("request_date", "order_id", F.inline(changes)).where(F.col("change").isNotNull())
            .select("request_date", "delivery_id", "order_id", "change"))
