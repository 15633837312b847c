"""JSON array files cut at record borders, wherever Spark splits them."""

import datetime as dt
import json
import os
import random

import pytest

from tallyhall.plans.flow import OrderFlow
from tallyhall.plans.ingest import import_array_archive
from tallyhall.sources.warehouse import Warehouse

# made-up notes that look like the structure around them
NOTES = ["", "}, {", '"}, {"', "\\", '\\"{', "[{]}", "é{" * 50, None, 5, [{"a": {"b": "}"}}, {}], {"n": [{"o": "{"}]}, "x" * 400]


def test_import_replaces_each_date(spark, scratch, small_dir):
    flow, wh = OrderFlow(spark, small_dir), Warehouse(spark, f"{scratch}/wh")

    def load(**days):
        folder = f"{scratch}/{len(os.listdir(scratch))}"
        for day, records in days.items():
            os.makedirs(f"{folder}/dt=2025-12-0{day[1]}")
            with open(f"{folder}/dt=2025-12-0{day[1]}/orders.json", "w") as out:
                json.dump(records, out)
        import_array_archive(flow, wh, folder)
        return sorted((r.stage_date.day, r.order_id, r.quantity, str(r.total_amount)) for r in wh.read("staging", "orders").collect())

    order = {"id": "o", "date": "2025-12-01", "quantity": 2, "total": 37.470000000000006, "new field": {"x": 1}}
    assert load(d1=[order, order], d2=[{**order, "quantity": "1E1", "total": "5"}]) == [
        (1, "o", 2, "37.47"), (1, "o", 2, "37.47"), (2, "o", None, "5.00")]
    assert load(d1=[]) == [(2, "o", None, "5.00")]
    assert dt.date(2025, 12, 2).isoformat() in wh.dates("staging", "orders")
