"""Table maintenance: compacting the files of date partitions."""

from __future__ import annotations

from tallyhall.sources.warehouse import Warehouse


def compact_dates(wh: Warehouse, layer: str, table: str) -> list[str]:
    """Rewrite a date-partitioned table into few files for each date.

    The write is rebalanced by date: adaptive execution sizes the files to
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a small date
    becomes one file and a very large date a few large ones.  All dates move to
    their new files in a single step, but for those that a load replaced
    meanwhile.  Rows, ``loaded_at`` included, are unchanged.  Returns the dates.
    """
    return wh.rewrite(layer, table)
