"""Dimensions and their history, kept current from the snapshots that were fetched since the last run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhall.functions.dates import date_parts
from tallyhall.operators.conform import DIMENSIONS, snapshot_updates
from tallyhall.operators.deliveries import successful_fetches
from tallyhall.operators.upsert import upsert
from tallyhall.operators.versions import versions
from tallyhall.plans.flow import DIM_VALUE_COLUMNS, OrderFlow
from tallyhall.sources.warehouse import Warehouse


def apply_snapshots(flow: OrderFlow, wh: Warehouse, dimension: str, layer: str,
                    merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> int:
    """Bring the table ``dim_<dimension>`` up to date with ``merge`` (new rows, current table).

    Each snapshot of the table notes which deliveries it holds, so only new ones
    are read.  If one was logged that is older than the last applied one, the
    table is built afresh from all of them.  Returns how many of the rows read had
    no key.
    """
    table, endpoint = f"dim_{dimension}", DIMENSIONS[dimension][0]
    applied = wh.snapshot_note(layer, table).get("deliveries", [])
    fetched = [r["delivery_id"] for r in successful_fetches(flow.fetch_log, endpoint)
               .orderBy("fetched_at", "delivery_id").select("delivery_id").collect()]  # one row per snapshot
    if fetched == applied:
        return 0
    newer = fetched[:len(applied)] == applied
    new = fetched[len(applied):] if newer else fetched
    obs = Observation(f"{layer}_{table}_{len(fetched)}_{id(flow)}")
    feed = flow.feed(dimension).where(F.col("delivery_id").isin(new)).observe(obs, F.count_if(F.col("id").isNull()).alias("no_key"))
    current = wh.read_snapshot(layer, table) if applied and newer else None
    wh.write_snapshot(merge(snapshot_updates(feed, flow.fetch_log, dimension), current), layer, table, {"deliveries": fetched})
    return obs.get["no_key"]


def refresh_dimensions(flow: OrderFlow, wh: Warehouse) -> dict[str, int]:
    """Upsert new seller, customer and product snapshots into the current dimensions, and
    add the run dates to the date dimension.  Returns how many rows without a key were skipped."""
    skipped = {dim: apply_snapshots(flow, wh, dim, "dwh", lambda updates, current, dim=dim: upsert(
        updates, f"{dim}_id", DIM_VALUE_COLUMNS[dim], current)) for dim in DIM_VALUE_COLUMNS}
    wh.append_new(flow.run_dates.select("dt", *date_parts("dt")), "dwh", "dim_date", "dt")
    return skipped | {"date": 0}


def refresh_history(flow: OrderFlow, wh: Warehouse) -> None:
    """Add the versions that new snapshots started to the history of each dimension."""
    for dim, values in DIM_VALUE_COLUMNS.items():
        apply_snapshots(flow, wh, dim, "history", lambda updates, current: versions(updates, f"{dim}_id", values, current))
