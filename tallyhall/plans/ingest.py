"""Set-based daily ingestion: archive, stage, check, gate and publish.

One pass handles any set of business dates; a daily run is the one-date
case.  Rows stay on the executors; the driver sees one verdict per date.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators import quality
from tallyhall.operators.conform import conform_orders
from tallyhall.plans.flow import FACT_COLUMNS, OrderFlow
from tallyhall.session import new_run_dir
from tallyhall.sources.archive import read_array_archive, write_archive
from tallyhall.sources.warehouse import Warehouse, list_dirs

STAGING_COLUMNS = ["order_id", "dt", "seller_id", "customer_id", "product_id", "quantity",
                   "total_amount", "status"]


@dataclass
class IngestResult:
    dates: list
    verdicts: dict = field(default_factory=dict)
    staged: dict = field(default_factory=dict)
    archive_error: str | None = None


def collect_dates(df: DataFrame, col: str = "dt") -> list:
    """Distinct dates of a small per-date frame (one row per business date)."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def load_staging(flow: OrderFlow, wh: Warehouse, dates: list,
                 records: DataFrame | None = None) -> dict:
    """Replace each requested date in staging with its conformed records.

    Returns the number of rows now staged for each date."""
    recs = flow.records if records is None else records
    rows = (recs.where(F.col("request_date").isin(dates))
            .select(*STAGING_COLUMNS, flow.loaded_at, F.col("request_date").alias("stage_date")))
    wh.replace_dates(rows, "staging", "orders", dates)
    counts = wh.read("staging", "orders").where(F.col("stage_date").isin(dates)).groupBy("stage_date").count()
    return dict.fromkeys(dates, 0) | {r["stage_date"]: r["count"] for r in counts.collect()}


def import_array_archive(flow: OrderFlow, wh: Warehouse, path: str) -> DataFrame:
    """Replace each date that an archive of JSON arrays holds in staging; return the imported records.

    A date whose array is empty is cleared.
    """
    dates = [_dt.date.fromisoformat(name[3:]) for name in list_dirs(flow.spark, path) if name.startswith("dt=")]
    folder = f"{new_run_dir(flow.spark, 'import')}/records"
    records = conform_orders(read_array_archive(flow.spark, path))
    records.write.parquet(folder)  # read for staging and for the caller
    records = flow.spark.read.schema(records.schema).parquet(folder)
    load_staging(flow, wh, dates, records=records)
    return records


def staged_key_rows(staging: DataFrame, requested: DataFrame, key: str = "order_id") -> DataFrame:
    """Adds, for each requested record, how many staged rows share its key.

    Only keys that occur in the requested dates are looked up in the rest of
    staging (a semi-join on the key), so a daily run does not regroup the
    whole table's keys.
    """
    keys = requested.select(key).where(F.col(key).isNotNull()).distinct()
    shared = (staging.select(key).join(keys, key, "left_semi")
              .groupBy(key).agg(F.count(F.lit(1)).alias(quality.KEY_ROWS)))
    return requested.join(shared, key, "left")


def check_staging(flow: OrderFlow, wh: Warehouse, dates: list) -> tuple[DataFrame, DataFrame]:
    """Rule counts (wide) and the long report of the requested staged dates.

    When the run covers every staged date (a backfill), keys are counted over
    the requested records; otherwise only the requested keys
    are looked up in the rest of staging.
    """
    staging = wh.read("staging", "orders")
    requested = staging.where(F.col("stage_date").isin(dates))
    if set(wh.dates("staging", "orders")) <= {str(d) for d in dates}:
        checked = quality.with_key_rows(requested)
    else:
        checked = staged_key_rows(staging, requested)
    rules = flow.rules_for("stage_date")
    names = [r.name for r in rules]
    date_frame = flow.spark.createDataFrame([(d,) for d in dates], "dt date")
    # one small row per date; checkpointed so the verdicts, the report and the
    # alerts all read it instead of re-running the checks
    counts = quality.rule_counts(checked, rules, "stage_date", date_frame).checkpoint(eager=True)
    return counts, quality.rule_report(counts, names)


def ingest(flow: OrderFlow, wh: Warehouse, dates: list | None = None,
           archive: bool = True) -> IngestResult:
    """Take the requested dates through archive, staging, rules, gate and fact."""
    if dates is None:
        dates = collect_dates(flow.requested_dates)
    result = IngestResult(dates=dates)
    if not dates:
        return result
    if archive:
        try:
            write_archive(flow.fetch_log, flow.order_feed, f"{wh.root}/raw/orders", dates)
        except Exception as err:  # an archive failure must not stop the load
            result.archive_error = repr(err)
            logging.getLogger(__name__).warning("The raw archive was not written: %s", err)
    load_staging(flow, wh, dates)
    counts, report = check_staging(flow, wh, dates)
    rule_names = [r.name for r in flow.rules]
    verdicts = quality.gate(counts, rule_names).collect()
    result.verdicts = {r["dt"]: r["verdict"] for r in verdicts}
    result.staged = {r["dt"]: r["records"] for r in verdicts}
    record_findings(wh, report, dates)
    publish(flow, wh, [d for d, v in result.verdicts.items() if v == "pass"])
    log_verdicts(flow, wh, verdicts)
    return result


def record_findings(wh: Warehouse, report: DataFrame, dates: list) -> None:
    """Replace the rule report and the alerts of the checked dates; a date that passes has no alerts left."""
    wh.replace_dates(report, "quality", "rule_report", dates)
    wh.replace_dates(quality.alerts(report), "quality", "alerts", dates)


def log_verdicts(flow: OrderFlow, wh: Warehouse, verdicts: list) -> None:
    """Note which delivery was taken in for each date, and how it was judged."""
    log = (flow.spark.createDataFrame([(r["dt"], r["verdict"], r["records"]) for r in verdicts],
                                      "dt date, verdict string, records bigint")
           .join(flow.effective.select(F.col("request_date").alias("dt"), "delivery_id"), "dt")
           .select("delivery_id", "verdict", "records", flow.loaded_at,
                   F.lit(wh.manifest("staging", "orders").number).cast("long").alias("staged"), "dt"))
    wh.replace_dates(log, "quality", "ingest_log", [r["dt"] for r in verdicts])


def dates_with_new_deliveries(flow: OrderFlow, wh: Warehouse) -> list:
    """Requested dates whose effective delivery is not the one last ingested."""
    eff = flow.effective.where(F.col("request_date") <= F.lit(flow.as_of).cast("date")) \
        .select(F.col("request_date").alias("dt"), "delivery_id")
    seen = wh.read("quality", "ingest_log").select("dt", "delivery_id")
    return collect_dates(eff.join(seen, ["dt", "delivery_id"], "left_anti"))


def publish(flow: OrderFlow, wh: Warehouse, passing: list, cleared: list | None = None) -> None:
    """Replace every passing date in the fact table with its staged rows, and clear others, in one step."""
    if not passing and not cleared:
        return
    staged = wh.read("staging", "orders").where(F.col("stage_date").isin(passing))
    rows = staged.select(*[c for c in FACT_COLUMNS if c != "dt"],
                         F.col("stage_date").alias("dt"), flow.loaded_at)
    wh.replace_dates(rows, "dwh", "fact_orders", [*passing, *(cleared or [])])
