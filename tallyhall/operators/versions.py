"""All versions of a dimension's rows, each with its period of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhall.operators.joins import bounded_broadcast

VALIDITY = ["delivery_id", "valid_from", "valid_to"]


def versions(updates: DataFrame, key: str, values: list[str], known: DataFrame | None = None) -> DataFrame:
    """One row for each version of a key: its values, the snapshot that started it, and from when to when it held.

    ``updates`` are snapshot rows with their apply order ``seq``.  Within a snapshot
    the last applied row of a key counts.  A version starts where any value
    differs from the one before; NULL equals NULL.  It ends when the next one
    starts; the open one has no end.

    ``known`` are versions of earlier snapshots than any in ``updates``.  Only their
    open ones are compared with the new rows, the others stay as they are.
    """
    row = F.struct(*values).alias("row")
    seen = (updates.groupBy(key, F.col("seq.fetched_at").alias("valid_from"), F.col("seq.delivery_id").alias("delivery_id"))
            .agg(F.max_by(row, "seq.position").alias("row")))
    if known is not None:
        seen = known.where("valid_to IS NULL").select(key, "valid_from", "delivery_id", row).unionByName(seen)
    order = Window.partitionBy(key).orderBy("valid_from", "delivery_id")  # as many rows as there are snapshots
    started = (seen.withColumn("before", F.lag("row").over(order))
               .where(F.col("before").isNull() | ~F.col("row").eqNullSafe(F.col("before"))))
    out = started.select(key, "row.*", "delivery_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
    return out if known is None else known.where("valid_to IS NOT NULL").select(*out.columns).unionByName(out)


def version_lists(history: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key with its versions in order, so that a join finds each key once."""
    version = F.struct("valid_from", "delivery_id", *values)
    return history.groupBy(key).agg(F.array_sort(F.collect_list(version)).alias("versions"))


def valid_before(versions: Column, moment: Column) -> Column:
    """The version that held just before ``moment``; the first one if all started later."""
    return F.coalesce(F.try_element_at(F.filter(versions, lambda v: v["valid_from"] < moment), F.lit(-1)),
                      F.try_element_at(versions, F.lit(1)))


def orders_with_versions(fact: DataFrame, histories: dict[str, DataFrame], wanted: dict[str, dict[str, str]]) -> DataFrame:
    """Fact rows with the dimension values that held at the end of their date.

    ``wanted`` names for each dimension the values to attach and their new names.
    ``changed`` tells whether any of them has another value by now.  Unknown keys
    give NULLs.  Each history is joined as one row per key, broadcast only if short,
    so that a key of very many orders is not gathered in one task.
    """
    out, changed = fact, F.lit(False)
    end = F.date_add("dt", 1).cast("timestamp_ntz")
    for dimension, names in wanted.items():
        key = f"{dimension}_id"
        lists = version_lists(histories[dimension], key, list(names))
        then, now = valid_before(F.col("versions"), end), F.try_element_at("versions", F.lit(-1))
        out = out.join(bounded_broadcast(lists, 200_000), key, "left").withColumn("_then", then).withColumn("_now", now)
        for value, name in names.items():
            out = out.withColumn(name, F.col(f"_then.{value}"))
            changed = changed | ~F.col(name).eqNullSafe(F.col(f"_{name}_now"))
            out = out.withColumn(f"_{name}_now", F.col(f"_now.{value}"))
        out = out.drop("versions", "_then", "_now")
    return out.withColumn("changed", changed)
