"""The order flow shared by every job: delivery -> records -> rules -> fact.

``OrderFlow`` wires the operators lazily.  Nothing runs until a job writes or
returns a result, so Catalyst sees each job as one plan and prunes whatever
that job does not need.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import conform, deliveries, quality
from tallyhall.operators.upsert import upsert
from tallyhall.session import new_run_dir, shared_dir
from tallyhall.sources.tables import InputTables


def business_cutoff(spark: SparkSession) -> str:
    """The last business date that jobs request.

    It is the session setting ``tallyhall.as_of``, else the environment
    variable ``TALLYHALL_AS_OF``, else the current date.
    """
    return (spark.conf.get("tallyhall.as_of", None) or os.environ.get("TALLYHALL_AS_OF")
            or _dt.date.today().isoformat())


FACT_COLUMNS = ["order_id", "seller_id", "customer_id", "product_id", "dt", "quantity",
                "total_amount", "status"]

DIM_VALUE_COLUMNS = {
    "seller": ["name", "country", "joined_date"],
    "customer": ["email", "city", "signup_date"],
    "product": ["name", "category", "base_price"],
}
FEEDS = {"seller": "seller_feed", "customer": "customer_feed", "product": "product_feed"}


class OrderFlow:
    """Lazy DataFrames of one run over the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None,
                 run_ts: _dt.datetime | None = None, fetch_log: DataFrame | None = None,
                 order_feed: DataFrame | None = None, materialize: bool = True,
                 extra_rules: list | None = None):
        self.spark = spark
        # user rules (predicate or SQL) checked with the nine built-in ones
        self.extra_rules = list(extra_rules or [])
        self.materialize = materialize
        if materialize:
            shared_dir(spark)  # checkpoints go to the cluster's shared folder
        self.tables = InputTables(spark, root)
        self._fetch_log = fetch_log
        self._order_feed = order_feed
        self.as_of = as_of or business_cutoff(spark)
        self.run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    @property
    def loaded_at(self):
        return F.lit(self.run_ts).cast("timestamp_ntz").alias("loaded_at")

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self._fetch_log if self._fetch_log is not None else self.tables.fetch_log

    @cached_property
    def order_feed(self) -> DataFrame:
        return self._order_feed if self._order_feed is not None else self.tables.order_feed

    @cached_property
    def effective(self) -> DataFrame:
        return deliveries.effective_deliveries(self.fetch_log)

    @cached_property
    def records(self) -> DataFrame:
        """Conformed records of every effective delivery (all request dates)."""
        recs = deliveries.effective_records(self.fetch_log, self.order_feed)
        return conform.conform_orders(recs, keep_unit_price=True)

    @cached_property
    def requested_dates(self) -> DataFrame:
        """Request dates of effective deliveries up to as_of, as column ``dt``."""
        cutoff = F.lit(self.as_of).cast("date")
        return self.effective.where(F.col("request_date") <= cutoff).select(
            F.col("request_date").alias("dt"))

    @cached_property
    def staged(self) -> DataFrame:
        """Records of the requested dates (what staging holds), with the
        number of records sharing each order id.

        The deduplicated records are written once per run to the shared folder,
        and the few repeated ids are counted from that table.  The rule counts, the
        gate and the published rows all read its columns instead of scanning and
        shuffling the feed again, and a lost executor costs a re-read.
        """
        cutoff = F.lit(self.as_of).cast("date")
        rows = self.records.where(F.col("request_date") <= cutoff)
        if not self.materialize:
            return quality.with_key_rows(rows)
        folder = new_run_dir(self.spark, "staged")
        rows.write.parquet(f"{folder}/records")
        rows = self.spark.read.schema(rows.schema).parquet(f"{folder}/records")
        repeated = quality.repeated_keys(rows)
        repeated.write.parquet(f"{folder}/repeated")
        return quality.with_key_rows(rows, self.spark.read.schema(repeated.schema).parquet(f"{folder}/repeated"))

    def rules_for(self, date_col: str) -> list:
        return quality.order_rules(self.as_of, date_col) + self.extra_rules

    @cached_property
    def rules(self) -> list:
        return self.rules_for("request_date")

    @property
    def rule_names(self) -> list[str]:
        return [r.name for r in self.rules]

    @property
    def checked(self) -> DataFrame:
        return self.staged

    @cached_property
    def counts(self) -> DataFrame:
        return quality.rule_counts(self.checked, self.rules, "request_date",
                                   self.requested_dates)

    @cached_property
    def report(self) -> DataFrame:
        return quality.rule_report(self.counts, self.rule_names)

    @cached_property
    def gate(self) -> DataFrame:
        return quality.gate(self.counts, self.rule_names)

    @cached_property
    def passing_records(self) -> DataFrame:
        """Records of passing dates.  The verdicts have one row per requested
        date (bounded by the calendar), so they are broadcast; records are
        never shuffled by date, where one busy date would load one task."""
        passing = self.gate.where(F.col("verdict") == "pass").select(
            F.col("dt").alias("request_date"))
        return self.staged.join(F.broadcast(passing), "request_date", "left_semi")

    @cached_property
    def fact(self) -> DataFrame:
        """Rows the fact table holds after publishing every passing date."""
        return self.passing_records.select(*FACT_COLUMNS, self.loaded_at)

    @cached_property
    def verdicts(self) -> dict:
        """Verdict per requested date (one small row per date)."""
        return {r["dt"]: r["verdict"] for r in self.gate.collect()}

    # dimensions ---------------------------------------------------------
    def feed(self, dimension: str) -> DataFrame:
        return self.tables.read(FEEDS[dimension])

    def updates(self, dimension: str) -> DataFrame:
        return conform.snapshot_updates(self.feed(dimension), self.fetch_log, dimension)

    def dimension(self, dimension: str, current: DataFrame | None = None) -> DataFrame:
        key = conform.DIMENSIONS[dimension][1]
        return upsert(self.updates(dimension), key, DIM_VALUE_COLUMNS[dimension], current)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self.dimension("seller")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.dimension("customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.dimension("product")

    @cached_property
    def run_dates(self) -> DataFrame:
        """Dates the daily run covered: successful orders fetches up to as_of."""
        cutoff = F.lit(self.as_of).cast("date")
        return (deliveries.successful_fetches(self.fetch_log, "orders")
                .where(F.col("request_date") <= cutoff)
                .select(F.col("request_date").alias("dt")).distinct())


# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# shared part of the flow: effective deliveries, conformed records, rule
# counts, verdicts and published fact rows.  Query SQL appends its own SELECT.
ORDER_FLOW_SQL = r"""
WITH eff AS (
  SELECT request_date, delivery_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_date
                                 ORDER BY fetched_at DESC, delivery_id DESC) AS rn
    FROM fetch_log WHERE endpoint = 'orders' AND http_status = 200) WHERE rn = 1),
recs AS (
  SELECT DISTINCT ON (o.delivery_id, o.position) e.request_date, o.*
  FROM order_feed o JOIN eff e USING (delivery_id)),
conformed AS (
  SELECT request_date, delivery_id, position, id AS order_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS dt,
    seller_id, customer_id, product_id,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(total AS DECIMAL(38,12)), 2)) < 100000000
         THEN CAST(round(TRY_CAST(total AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) END AS total_amount,
    status,
    CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(unit_price AS DECIMAL(38,12)), 2)) < 100000000
         THEN CAST(round(TRY_CAST(unit_price AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) END AS unit_price
  FROM recs),
requested AS (SELECT request_date AS dt FROM eff WHERE request_date <= DATE '2025-12-31'),
staged AS (
  SELECT c.*, count(*) OVER (PARTITION BY order_id) AS id_rows
  FROM conformed c WHERE request_date <= DATE '2025-12-31'),
counts AS (
  SELECT r.dt,
    count(s.request_date) AS records,
    count(*) FILTER (WHERE s.request_date IS NOT NULL AND s.order_id IS NULL) AS not_null_order_id,
    count(*) FILTER (WHERE s.request_date IS NOT NULL AND (s.status IS NULL OR trim(s.status, ' ') = '')) AS not_empty_status,
    count(*) FILTER (WHERE s.dt > DATE '2025-12-31') AS no_future_dates,
    count(*) FILTER (WHERE s.quantity <= 0) AS quantity_positive,
    count(*) FILTER (WHERE s.total_amount <= 0) AS total_amount_positive,
    count(*) FILTER (WHERE s.request_date IS NOT NULL AND (s.seller_id IS NULL OR s.customer_id IS NULL
                     OR s.product_id IS NULL OR s.dt IS NULL OR s.quantity IS NULL
                     OR s.total_amount IS NULL OR s.status IS NULL)) AS required_fields,
    count(*) FILTER (WHERE s.order_id IS NOT NULL AND s.id_rows > 1) AS unique_order_id,
    count(*) FILTER (WHERE length(s.order_id) > 30 OR length(s.seller_id) > 30
                     OR length(s.customer_id) > 30 OR length(s.product_id) > 30
                     OR length(s.status) > 20) AS text_lengths,
    count(*) FILTER (WHERE s.dt IS NOT NULL AND s.dt <> s.request_date) AS date_matches_request
  FROM requested r LEFT JOIN staged s ON s.request_date = r.dt
  GROUP BY r.dt),
report AS (
  UNPIVOT counts ON not_null_order_id, not_empty_status, no_future_dates, quantity_positive,
    total_amount_positive, required_fields, unique_order_id, text_lengths, date_matches_request
  INTO NAME rule VALUE errors),
verdicts AS (
  SELECT dt, CASE WHEN sum(CASE WHEN errors > 0 THEN 1 ELSE 0 END) = 0 THEN 'pass' ELSE 'fail' END AS verdict,
         list_sort(list(rule) FILTER (WHERE errors > 0)) AS failed_rules, any_value(records) AS records
  FROM report GROUP BY dt),
fact AS (
  SELECT s.order_id, s.seller_id, s.customer_id, s.product_id, s.dt, s.quantity,
         s.total_amount, s.status, s.unit_price, s.request_date
  FROM staged s JOIN verdicts v ON v.dt = s.request_date AND v.verdict = 'pass'),
seller_updates AS (
  SELECT f.id AS seller_id, f.name, f.country,
    CASE WHEN regexp_full_match(f.joined_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f.joined_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(f.joined_date, '%Y-%m-%d') AS DATE) END AS joined_date,
    row_number() OVER (PARTITION BY f.id ORDER BY l.fetched_at DESC, f.delivery_id DESC, f.position DESC) AS rn
  FROM seller_feed f JOIN fetch_log l ON l.delivery_id = f.delivery_id AND l.endpoint = 'sellers' AND l.http_status = 200
  WHERE f.id IS NOT NULL AND f.name IS NOT NULL),
dim_seller AS (SELECT seller_id, name, country, joined_date FROM seller_updates WHERE rn = 1),
product_updates AS (
  SELECT f.id AS product_id, f.name, f.category,
    CASE WHEN regexp_full_match(f.price, '-?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(f.price AS DECIMAL(38,12)), 2)) < 100000000
         THEN CAST(round(TRY_CAST(f.price AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) END AS base_price,
    row_number() OVER (PARTITION BY f.id ORDER BY l.fetched_at DESC, f.delivery_id DESC, f.position DESC) AS rn
  FROM product_feed f JOIN fetch_log l ON l.delivery_id = f.delivery_id AND l.endpoint = 'products' AND l.http_status = 200
  WHERE f.id IS NOT NULL AND f.name IS NOT NULL),
dim_product AS (SELECT product_id, name, category, base_price FROM product_updates WHERE rn = 1),
customer_updates AS (
  SELECT f.id AS customer_id, f.email, f.city,
    CASE WHEN regexp_full_match(f.registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f.registered_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(f.registered_date, '%Y-%m-%d') AS DATE) END AS signup_date,
    row_number() OVER (PARTITION BY f.id ORDER BY l.fetched_at DESC, f.delivery_id DESC, f.position DESC) AS rn
  FROM customer_feed f JOIN fetch_log l ON l.delivery_id = f.delivery_id AND l.endpoint = 'customers' AND l.http_status = 200
  WHERE f.id IS NOT NULL),
dim_customer AS (SELECT customer_id, email, city, signup_date FROM customer_updates WHERE rn = 1)
"""
