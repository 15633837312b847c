"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The frame is checkpointed to the shared checkpoint folder first, so the
    count and the join read the same materialised rows (and the lineage is
    cut).  Above the limit the frame is returned unmarked and Spark plans a
    shuffle join, where adaptive execution splits skewed keys.
    """
    materialised = df.checkpoint(eager=True)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
