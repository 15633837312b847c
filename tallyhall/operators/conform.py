"""Conform delivered records to the typed warehouse shapes.

Fields arrive as text.  Each is parsed strictly (see ``functions.parse``);
IDs and status are kept exactly as delivered so that the quality rules, not
the loader, decide what is acceptable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.parse import money, strict_date, strict_int

CONFORMED_ORDER_COLUMNS = ["request_date", "delivery_id", "position", "order_id", "dt",
                           "seller_id", "customer_id", "product_id", "quantity",
                           "total_amount", "status"]


def conform_orders(records: DataFrame, keep_unit_price: bool = False) -> DataFrame:
    """Typed order rows: id -> order_id, date -> dt, total -> total_amount.

    ``product``, ``unit_price`` and ``extra`` are dropped (``unit_price`` can
    be kept, parsed like the amount, for price checks).
    """
    cols = [F.col("request_date"), F.col("delivery_id"), F.col("position"),
            F.col("id").alias("order_id"), strict_date("date").alias("dt"),
            F.col("seller_id"), F.col("customer_id"), F.col("product_id"),
            strict_int("quantity").alias("quantity"),
            money("total").alias("total_amount"), F.col("status")]
    if keep_unit_price:
        cols.append(money("unit_price").alias("unit_price"))
    return records.select(*cols)


def seller_columns() -> list[Column]:
    return [F.col("id").alias("seller_id"), F.col("name"), F.col("country"),
            strict_date("joined_date").alias("joined_date")]


def customer_columns() -> list[Column]:
    return [F.col("id").alias("customer_id"), F.col("email"), F.col("city"),
            strict_date("registered_date").alias("signup_date")]


def product_columns() -> list[Column]:
    return [F.col("id").alias("product_id"), F.col("name"), F.col("category"),
            money("price").alias("base_price")]


# Dimension -> (endpoint, key, conformed columns, fields a row needs to be applied).
DIMENSIONS = {
    "seller": ("sellers", "seller_id", seller_columns, ["id", "name"]),
    "customer": ("customers", "customer_id", customer_columns, ["id"]),
    "product": ("products", "product_id", product_columns, ["id", "name"]),
}


def conform_dimension(feed: DataFrame, dimension: str) -> DataFrame:
    """Conformed columns of a dimension feed, keeping delivery_id and position."""
    return feed.select("delivery_id", "position", *DIMENSIONS[dimension][2]())


def snapshot_updates(feed: DataFrame, fetch_log: DataFrame, dimension: str) -> DataFrame:
    """Conformed rows of every successful snapshot, tagged with apply order.

    Apply order is (fetched_at, delivery_id, position); it travels with each
    row as the struct ``seq`` so that the last applied row per key is found
    with one aggregate instead of a row-by-row replay.  Rows missing a
    required field are not applied.
    """
    endpoint, _, columns, required = DIMENSIONS[dimension]
    fetches = (fetch_log.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
               .select("delivery_id", "fetched_at"))
    rows = feed.join(fetches, "delivery_id", "inner")
    for name in required:
        rows = rows.where(F.col(name).isNotNull())
    seq = F.struct("fetched_at", "delivery_id", "position").alias("seq")
    return rows.select(seq, *columns())
