"""Order ingestion jobs: deliveries, conforming, quality, staging and fact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import deliveries, publications, quality
from tallyhall.operators.conform import CONFORMED_ORDER_COLUMNS, conform_orders
from tallyhall.plans import ingest as ingest_plan
from tallyhall.plans.context import JobContext
from tallyhall.plans.flow import ORDER_FLOW_SQL, OrderFlow
from tallyhall.operators.joins import bounded_broadcast
from tallyhall.sources import archive
from tallyhall.sources.warehouse import Warehouse


def effective_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """The delivery standing for each date, with record and fetch counts."""
    flow = JobContext(spark, root, "effective_deliveries").flow
    return deliveries.delivery_summary(flow.fetch_log, flow.order_feed)


def conform_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Effective records of all request dates in the typed staging shape."""
    return JobContext(spark, root, "conform_orders").flow.records.select(
        *CONFORMED_ORDER_COLUMNS)


def dq_rule_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Status and error count of each rule on each requested date."""
    return JobContext(spark, root, "dq_rule_report").flow.report


def staging_rules(as_of: str) -> list[quality.SqlRule]:
    """Rules on staged orders as users write them: one query each that counts the errors of a date."""
    errors = {
        "not_null_order_id": "order_id IS NULL AND dt = '{{ ds }}'",
        "not_empty_status": "(status IS NULL OR TRIM(status) = '') AND dt = '{{ ds }}'",
        "no_future_dates": f"dt > DATE '{as_of}'",
        "quantity_positive": "quantity <= 0 AND dt = '{{ ds }}'",
        "total_amount_positive": "total_amount <= 0 AND dt = '{{ ds }}'",
    }
    return [quality.SqlRule(name, f"SELECT COUNT(*) FROM staging.orders WHERE {error}") for name, error in errors.items()]


def sql_rule_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Load staging, run user-written SQL rules on it for every requested date, and keep the report.

    All rules run, also after one fails; each date's verdict goes to the log.
    """
    ctx = JobContext(spark, root, "sql_rule_report")
    wh, rules = ctx.warehouse, staging_rules(ctx.as_of)
    dates = ingest_plan.collect_dates(ctx.flow.requested_dates)
    ingest_plan.load_staging(ctx.flow, wh, dates)
    staging = wh.read("staging", "orders")
    counts = quality.rule_counts(staging, rules, "stage_date", spark.createDataFrame([(d,) for d in dates], "dt date"),
                                 {"staging.orders": staging}).checkpoint(eager=True)
    names = [r.name for r in rules]
    for row in quality.gate(counts, names).where("verdict = 'fail'").collect():  # at most one row per date
        logging.getLogger(__name__).warning("Orders of %s break the rules %s", row["dt"], ", ".join(row["failed_rules"]))
    wh.replace_dates(quality.rule_report(counts, names), "quality", "rule_report", dates)
    return wh.read("quality", "rule_report").select("dt", "rule", "status", "errors")


def publish_every_run(flow: OrderFlow, wh: Warehouse) -> DataFrame:
    """Publish every delivery in the order of its run; return what each run left in the fact table.

    All runs are staged, checked and published together.  The column ``manifest``
    has a number for each passing run, by which the fact table can be read as it
    was after that run; a failing run leaves what the run before it left.
    """
    folder = f"{wh.root}/runs"
    runs = publications.ingestion_runs(flow.fetch_log, flow.as_of)
    feed = flow.order_feed.join(F.broadcast(runs.select("delivery_id", F.col("dt").alias("request_date"))), "delivery_id")
    conform_orders(feed.dropDuplicates(["delivery_id", "position"])).write.parquet(f"{folder}/records")
    records = flow.spark.read.parquet(f"{folder}/records")
    publications.run_verdicts(records, runs, quality.order_rules(flow.as_of)).write.parquet(f"{folder}/verdicts")
    verdicts = flow.spark.read.parquet(f"{folder}/verdicts")
    passing = verdicts.where("verdict = 'pass'")
    rows = records.drop("dt").join(F.broadcast(passing.select("delivery_id", "dt")), "delivery_id").select(
        "*", flow.loaded_at, F.col("delivery_id").alias("turn"))
    turns = [(str(r["delivery_id"]), r["dt"]) for r in passing.orderBy("run").collect()]  # one row per fetch
    numbers = wh.replace_in_turn(rows, "dwh", "fact_orders", turns)
    manifests = flow.spark.createDataFrame([(int(turn), n) for (turn, _), n in zip(turns, numbers)], "delivery_id long, manifest long")
    return publications.publications(verdicts).join(manifests, "delivery_id", "left")


def publication_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every ingestion run, and what its date and the whole fact table held after it."""
    ctx = JobContext(spark, root, "publication_history")
    return publish_every_run(ctx.flow, ctx.warehouse).drop("manifest")


def dq_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per requested date, with the failed rules."""
    return JobContext(spark, root, "dq_gate").flow.gate


def dq_future_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Records dated after as_of across every staged date (blocks all dates)."""
    ctx = JobContext(spark, root, "dq_future_dates")
    return quality.future_records(ctx.flow.records, ctx.as_of)


def dq_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed rules of blocked dates, written one folder per date."""
    ctx = JobContext(spark, root, "dq_alerts")
    wh = ctx.warehouse
    alerts = quality.alerts(ctx.flow.report)
    failing = ingest_plan.collect_dates(ctx.flow.gate.where(F.col("verdict") == "fail"))
    wh.replace_dates(alerts, "quality", "alerts", failing)
    return wh.read("quality", "alerts").select("dt", "rule", "errors")


def bad_record_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Records breaking any row-level rule, with reasons, written by date."""
    ctx = JobContext(spark, root, "bad_record_quarantine")
    flow = ctx.flow
    rows = quality.quarantine(flow.checked, flow.rules)
    dates = ingest_plan.collect_dates(flow.requested_dates)
    ctx.warehouse.replace_dates(rows, "quality", "quarantine", dates)
    return ctx.warehouse.read("quality", "quarantine").select(
        "request_date", "delivery_id", "position", "order_id", "reasons")


def load_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging after loading every requested date from empty."""
    ctx = JobContext(spark, root, "load_staging")
    dates = ingest_plan.collect_dates(ctx.flow.requested_dates)
    ingest_plan.load_staging(ctx.flow, ctx.warehouse, dates)
    return _staging_view(ctx)


def _staging_view(ctx: JobContext) -> DataFrame:
    return ctx.warehouse.read("staging", "orders").select(
        "stage_date", "order_id", "dt", "seller_id", "customer_id", "product_id", "quantity",
        "total_amount", "status", "loaded_at")


def publish_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after one ingest run over all requested dates."""
    ctx = JobContext(spark, root, "publish_fact")
    ingest_plan.ingest(ctx.flow, ctx.warehouse, archive=False)
    return _fact_view(ctx)


def _fact_view(ctx: JobContext) -> DataFrame:
    return ctx.warehouse.read("dwh", "fact_orders").select(
        "order_id", "seller_id", "customer_id", "product_id", "dt", "quantity",
        "total_amount", "status", "loaded_at")


def daily_order_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive, stage, check, gate and publish every requested date."""
    ctx = JobContext(spark, root, "daily_order_ingest")
    result = ingest_plan.ingest(ctx.flow, ctx.warehouse, archive=True)
    verdicts = spark.createDataFrame(
        [(d, v, int(result.staged.get(d, 0))) for d, v in result.verdicts.items()],
        "dt date, verdict string, records bigint")
    published = ctx.warehouse.read("dwh", "fact_orders").groupBy("dt").agg(
        F.count(F.lit(1)).alias("published"))
    eff = ctx.flow.effective.select(F.col("request_date").alias("dt"), "delivery_id")
    return (verdicts.join(eff, "dt", "left").join(published, "dt", "left")
            .select("dt", "delivery_id", "records", "verdict",
                    F.coalesce("published", F.lit(0)).cast("bigint").alias("published")))


def raw_order_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every effective delivery, one folder per request date."""
    ctx = JobContext(spark, root, "raw_order_archive")
    path = f"{ctx.warehouse.root}/raw/orders"
    archive.write_archive(ctx.flow.fetch_log, ctx.flow.order_feed, path)
    return archive.read_archive(spark, path)


def archive_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging rebuilt from the raw archive instead of the source."""
    ctx = JobContext(spark, root, "archive_replay")
    flow = ctx.flow
    path = f"{ctx.warehouse.root}/raw/orders"
    dates = ingest_plan.collect_dates(flow.requested_dates)
    archive.write_archive(flow.fetch_log, flow.order_feed, path, dates)
    records = conform_orders(archive.read_archive_records(spark, path, dates))
    ingest_plan.load_staging(flow, ctx.warehouse, dates, records=records)
    return _staging_view(ctx)


def fact_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish, then rewrite each fact date into few files without changing a row."""
    from tallyhall.operators.maintenance import compact_dates
    ctx = JobContext(spark, root, "fact_compaction")
    ingest_plan.ingest(ctx.flow, ctx.warehouse, archive=False)
    compact_dates(ctx.warehouse, "dwh", "fact_orders")
    return _fact_view(ctx)


# Expected-result SQL (DuckDB) of the jobs above, over the shared flow CTEs.
EFFECTIVE_DELIVERIES_SQL = ORDER_FLOW_SQL + """
SELECT e.request_date, e.delivery_id, e.fetched_at,
       CAST((SELECT count(*) FROM order_feed o WHERE o.delivery_id = e.delivery_id) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM fetch_log l WHERE l.endpoint = 'orders'
             AND l.request_date = e.request_date) AS BIGINT) AS fetches
FROM eff e
"""

CONFORM_ORDERS_SQL = ORDER_FLOW_SQL + """
SELECT request_date, delivery_id, position, order_id, dt, seller_id, customer_id, product_id,
       quantity, total_amount, status FROM conformed
"""

DQ_RULE_REPORT_SQL = ORDER_FLOW_SQL + """
SELECT dt, rule, CASE WHEN errors > 0 THEN 'FAIL' ELSE 'OK' END AS status,
       CAST(errors AS BIGINT) AS errors FROM report
"""

DQ_GATE_SQL = ORDER_FLOW_SQL + """
SELECT dt, verdict, coalesce(failed_rules, []) AS failed_rules, CAST(records AS BIGINT) AS records
FROM verdicts
"""

DQ_FUTURE_DATES_SQL = ORDER_FLOW_SQL + """
SELECT DATE '2025-12-31' AS as_of, CAST(count(*) FILTER (WHERE dt > DATE '2025-12-31') AS BIGINT)
       AS future_records,
       CASE WHEN count(*) FILTER (WHERE dt > DATE '2025-12-31') > 0 THEN 'FAIL' ELSE 'OK' END AS status
FROM conformed
"""

DQ_ALERTS_SQL = ORDER_FLOW_SQL + """
SELECT dt, rule, CAST(errors AS BIGINT) AS errors FROM report WHERE errors > 0
"""

BAD_RECORD_QUARANTINE_SQL = ORDER_FLOW_SQL + """
SELECT request_date, delivery_id, position, order_id, reasons FROM (
  SELECT request_date, delivery_id, position, order_id, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'not_null_order_id' END,
    CASE WHEN status IS NULL OR trim(status, ' ') = '' THEN 'not_empty_status' END,
    CASE WHEN dt > DATE '2025-12-31' THEN 'no_future_dates' END,
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN total_amount <= 0 THEN 'total_amount_positive' END,
    CASE WHEN seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR dt IS NULL
              OR quantity IS NULL OR total_amount IS NULL OR status IS NULL THEN 'required_fields' END,
    CASE WHEN order_id IS NOT NULL AND id_rows > 1 THEN 'unique_order_id' END,
    CASE WHEN length(order_id) > 30 OR length(seller_id) > 30 OR length(customer_id) > 30
              OR length(product_id) > 30 OR length(status) > 20 THEN 'text_lengths' END,
    CASE WHEN dt IS NOT NULL AND dt <> request_date THEN 'date_matches_request' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM staged)
WHERE len(reasons) > 0
"""

DAILY_ORDER_INGEST_SQL = ORDER_FLOW_SQL + """
SELECT v.dt, e.delivery_id, CAST(v.records AS BIGINT) AS records, v.verdict,
       CAST(CASE WHEN v.verdict = 'pass' THEN v.records ELSE 0 END AS BIGINT) AS published
FROM verdicts v JOIN eff e ON e.request_date = v.dt
"""


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields of the staged orders, per column."""
    flow = JobContext(spark, root, "check_not_null").flow
    required = ["order_id", "seller_id", "customer_id", "product_id", "dt", "quantity",
                "total_amount", "status"]
    counts = quality.not_null_violations(flow.staged, required)
    return counts.unpivot([], required, "column", "missing").select(
        "column", F.col("missing").cast("bigint").alias("missing"))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by more than one staged record across retained dates."""
    flow = JobContext(spark, root, "check_primary_key").flow
    staged = flow.staged.where(F.col("order_id").isNotNull())
    dupes = quality.duplicate_keys(staged, ["order_id"])
    dates = (staged.join(dupes.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.array_sort(F.collect_set("request_date")).alias("dates")))
    return dupes.join(dates, "order_id").select("order_id", "rows", "dates")


def check_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Per requested date: delivered order fields that break the staging types
    (over-long text, numbers out of range, dates that are not real days)."""
    from tallyhall.functions.parse import DATE_TEXT, DECIMAL_TEXT, INT_TEXT, money, strict_date, strict_int
    flow = JobContext(spark, root, "check_types").flow
    recs = deliveries.effective_records(flow.fetch_log, flow.order_feed).where(
        F.col("request_date") <= F.lit(flow.as_of).cast("date"))
    c = F.col
    checks = {
        "text_too_long": (F.length("id") > 30) | (F.length("seller_id") > 30)
        | (F.length("customer_id") > 30) | (F.length("product_id") > 30) | (F.length("status") > 20),
        "quantity_not_int": c("quantity").isNotNull() & strict_int("quantity").isNull(),
        "quantity_out_of_range": c("quantity").rlike(INT_TEXT) & strict_int("quantity").isNull(),
        "amount_not_decimal": c("total").isNotNull() & ~c("total").rlike(DECIMAL_TEXT),
        "amount_out_of_range": c("total").rlike(DECIMAL_TEXT) & money("total").isNull(),
        "date_not_iso": c("date").isNotNull() & ~c("date").rlike(DATE_TEXT),
        "date_not_real": c("date").rlike(DATE_TEXT) & strict_date("date").isNull(),
    }
    counts = recs.groupBy(F.col("request_date").alias("dt")).agg(
        *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()])
    return counts.unpivot("dt", list(checks), "check", "violations").select(
        "dt", "check", F.col("violations").cast("bigint").alias("violations"))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Child keys with no parent: published orders against the dimensions,
    app events against the user table (report only)."""
    from tallyhall.operators.analytics import orphan_fact_keys
    flow = JobContext(spark, root, "check_foreign_keys").flow
    fact = orphan_fact_keys(flow.fact, {"seller": (flow.dim_seller, "seller_id"),
                                        "product": (flow.dim_product, "product_id"),
                                        "customer": (flow.dim_customer, "customer_id")})
    by_ref = fact.groupBy(F.concat(F.lit("fact_orders."), F.col("ref"), F.lit("_id")).alias("child"),
                          "value").agg(F.count(F.lit(1)).alias("rows"))
    events = flow.tables.app_events
    users = flow.tables.app_users
    ev = (quality.orphans(events, users, "user_id", "id")
          .groupBy(F.lit("app_events.user_id").alias("child"),
                   F.col("user_id").cast("string").alias("value"))
          .agg(F.count(F.lit(1)).alias("rows")))
    return by_ref.unionByName(ev)


def join_seller_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders with the current seller name (orders of unknown sellers drop)."""
    flow = JobContext(spark, root, "join_seller").flow
    names = flow.dim_seller.select("seller_id", F.col("name").alias("seller_name"))
    return flow.fact.join(bounded_broadcast(names), "seller_id", "inner").select(
        "order_id", "dt", "seller_id", "seller_name", "total_amount")


def join_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Published orders with the current category (orders of unknown products drop)."""
    flow = JobContext(spark, root, "join_product").flow
    categories = bounded_broadcast(flow.dim_product.select("product_id", "category"))
    return flow.fact.join(categories, "product_id", "inner").select(
        "order_id", "dt", "product_id", "category", "total_amount")


def date_slice_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish, then read one business date back: the last requested date,
    selected by a partition filter so only its folder is scanned."""
    ctx = JobContext(spark, root, "date_slice")
    result = ingest_plan.ingest(ctx.flow, ctx.warehouse, archive=False)
    last = max(result.dates) if result.dates else None
    fact = _fact_view(ctx)
    return fact.where(F.col("dt") == F.lit(last)) if last else fact.where(F.lit(False))


CHECK_NOT_NULL_SQL = ORDER_FLOW_SQL + """
SELECT "column", CAST(missing AS BIGINT) AS missing FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE seller_id IS NULL) AS seller_id,
                  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                  count(*) FILTER (WHERE dt IS NULL) AS dt,
                  count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
                  count(*) FILTER (WHERE status IS NULL) AS status FROM staged)
  ON COLUMNS(*) INTO NAME "column" VALUE missing)
"""

CHECK_PRIMARY_KEY_SQL = ORDER_FLOW_SQL + """
SELECT order_id, count(*) AS rows, list_sort(list(DISTINCT request_date)) AS dates
FROM staged WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

JOIN_SELLER_SQL = ORDER_FLOW_SQL + """
SELECT f.order_id, f.dt, f.seller_id, s.name AS seller_name, f.total_amount
FROM fact f JOIN dim_seller s USING (seller_id)
"""

JOIN_PRODUCT_SQL = ORDER_FLOW_SQL + """
SELECT f.order_id, f.dt, f.product_id, p.category, f.total_amount
FROM fact f JOIN dim_product p USING (product_id)
"""

RAW_ORDER_ARCHIVE_SQL = ORDER_FLOW_SQL + """
, a AS (SELECT DISTINCT ON (e.request_date, o.position) e.request_date, o.*
        FROM order_feed o JOIN eff e USING (delivery_id))
SELECT request_date, position,
       CAST(to_json(json_merge_patch(
         json_object('id', id, 'date', date, 'seller_id', seller_id, 'customer_id', customer_id,
                     'product_id', product_id, 'product', product, 'quantity', quantity,
                     'unit_price', unit_price, 'total', total, 'status', status),
         coalesce(try(json(extra)), '{}'))) AS VARCHAR) AS record
FROM a
"""

SQL_RULE_REPORT_SQL = ORDER_FLOW_SQL + """
SELECT dt, rule, CASE WHEN errors > 0 THEN 'FAIL' ELSE 'OK' END AS status, errors FROM (
  UNPIVOT (SELECT r.dt,
             (SELECT count(*) FROM staged s WHERE s.order_id IS NULL AND s.dt = r.dt) AS not_null_order_id,
             (SELECT count(*) FROM staged s WHERE (s.status IS NULL OR trim(s.status, ' ') = '') AND s.dt = r.dt) AS not_empty_status,
             (SELECT count(*) FROM staged s WHERE s.dt > DATE '2025-12-31') AS no_future_dates,
             (SELECT count(*) FROM staged s WHERE s.quantity <= 0 AND s.dt = r.dt) AS quantity_positive,
             (SELECT count(*) FROM staged s WHERE s.total_amount <= 0 AND s.dt = r.dt) AS total_amount_positive
           FROM requested r)
  ON not_null_order_id, not_empty_status, no_future_dates, quantity_positive, total_amount_positive
  INTO NAME rule VALUE errors)
"""

# Every run checked by itself against what the other dates had staged at that moment.
PUBLICATION_HISTORY_SQL = """
WITH runs AS (
  SELECT delivery_id, request_date AS dt, row_number() OVER (ORDER BY fetched_at, delivery_id) AS run FROM fetch_log
  WHERE endpoint = 'orders' AND http_status = 200 AND request_date <= DATE '2025-12-31'),
timed AS (SELECT *, coalesce(lead(run) OVER (PARTITION BY dt ORDER BY run), 1000000000) AS until FROM runs),
recs AS (SELECT DISTINCT ON (o.delivery_id, o.position) r.run, r.until, r.dt AS request_date, o.*
         FROM order_feed o JOIN timed r USING (delivery_id)),
conformed AS (
  SELECT *, id AS order_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS dt,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS units,
    CASE WHEN regexp_full_match(total, '-?[0-9]+([.][0-9]+)?') AND abs(round(TRY_CAST(total AS DECIMAL(38,12)), 2)) < 100000000
         THEN CAST(round(TRY_CAST(total AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) END AS total_amount
  FROM recs),
keys AS (SELECT order_id, run, until, count(*) AS rows FROM conformed WHERE order_id IS NOT NULL GROUP BY order_id, run, until),
repeated AS (
  SELECT a.run, a.order_id FROM keys a JOIN keys b ON a.order_id = b.order_id AND b.run <= a.run AND a.run < b.until
  GROUP BY a.run, a.order_id HAVING sum(b.rows) > 1),
bad AS (
  SELECT DISTINCT run FROM conformed
  WHERE order_id IS NULL OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR dt IS NULL OR units IS NULL
     OR total_amount IS NULL OR status IS NULL OR trim(status, ' ') = '' OR dt <> request_date OR units <= 0 OR total_amount <= 0
     OR length(order_id) > 30 OR length(seller_id) > 30 OR length(customer_id) > 30 OR length(product_id) > 30 OR length(status) > 20
  UNION SELECT run FROM repeated),
judged AS (
  SELECT r.run, r.delivery_id, r.dt, CASE WHEN r.run IN (SELECT run FROM bad) THEN 'fail' ELSE 'pass' END AS verdict,
         (SELECT count(*) FROM conformed c WHERE c.run = r.run) AS rows,
         (SELECT coalesce(sum(total_amount), 0) FROM conformed c WHERE c.run = r.run) AS amount FROM runs r),
held AS (  -- the last passing run of each date at every moment
  SELECT a.run, b.dt, max(b.run) AS source FROM judged a JOIN judged b ON b.run <= a.run AND b.verdict = 'pass' GROUP BY a.run, b.dt),
filled AS (SELECT h.run, h.dt, j.rows, j.amount FROM held h JOIN judged j ON j.run = h.source)
SELECT j.delivery_id, j.dt, j.verdict, CAST(coalesce(own.rows, 0) AS BIGINT) AS orders_count,
       CAST(coalesce(own.amount, 0) AS DECIMAL(20,2)) AS gmv,
       CAST((SELECT coalesce(sum(amount), 0) FROM filled f WHERE f.run = j.run) AS DECIMAL(20,2)) AS total_gmv
FROM judged j LEFT JOIN filled own ON own.run = j.run AND own.dt = j.dt
"""
