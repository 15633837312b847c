"""What every job starts from: the order flow and a fresh warehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from tallyhall.plans.flow import OrderFlow, business_cutoff
from tallyhall.session import new_run_dir
from tallyhall.sources.warehouse import Warehouse


class JobContext:
    def __init__(self, spark: SparkSession, root: str, name: str, as_of: str | None = None):
        self.spark = spark
        self.root = root
        self.name = name
        self.as_of = as_of or business_cutoff(spark)
        self.flow = OrderFlow(spark, root, self.as_of)

    @cached_property
    def warehouse(self) -> Warehouse:
        """A new warehouse under the shared folder, for this run only."""
        return Warehouse(self.spark, new_run_dir(self.spark, self.name))
