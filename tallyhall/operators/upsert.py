"""Upsert by key without MERGE: the last applied row per key wins.

Rows carry their apply order (``seq``).  One aggregate picks, per key, the
values of the row with the highest order; rows already in the dimension rank
below every update.  NULL values of the winning row overwrite, and keys are
never deleted.  ``max_by`` aggregates map-side, so a key present in every
snapshot costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(updates: DataFrame, key: str, value_cols: list[str],
           current: DataFrame | None = None) -> DataFrame:
    order = F.struct(F.lit(1).alias("src"), F.col("seq").alias("seq")).alias("_order")
    rows = updates.select(key, *value_cols, order)
    if current is not None:
        seq_type = updates.schema["seq"].dataType
        base = F.struct(F.lit(0).alias("src"), F.lit(None).cast(seq_type).alias("seq"))
        rows = current.select(key, *value_cols, base.alias("_order")).unionByName(rows)
    latest = F.max_by(F.struct(*value_cols), F.col("_order")).alias("_row")
    return rows.groupBy(key).agg(latest).select(key, *[F.col(f"_row.{c}").alias(c)
                                                      for c in value_cols])


def add_new_keys(current: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is not present yet (an existing row wins)."""
    return candidates.join(current.select(key), key, "left_anti")
