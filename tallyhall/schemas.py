"""Schemas of the raw feeds and of the warehouse tables.

Every table is read back with its schema so that partition columns keep their
types and nothing depends on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)
DBL = T.DoubleType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs as delivered.
FETCH_LOG = struct(("delivery_id", L), ("endpoint", S), ("request_date", D),
                   ("fetched_at", TS), ("http_status", I), ("attempt", I))

ORDER_FIELDS = ("id", "date", "seller_id", "customer_id", "product_id", "product",
                "quantity", "unit_price", "total", "status")
ORDER_FEED = struct(("delivery_id", L), ("position", I),
                    *[(f, S) for f in ORDER_FIELDS], ("extra", S))

SELLER_FEED = struct(("delivery_id", L), ("position", I), ("id", S), ("name", S),
                     ("country", S), ("joined_date", S))
CUSTOMER_FEED = struct(("delivery_id", L), ("position", I), ("id", S), ("name", S),
                       ("email", S), ("city", S), ("registered_date", S), ("active", B))
PRODUCT_FEED = struct(("delivery_id", L), ("position", I), ("id", S), ("name", S),
                      ("category", S), ("price", S), ("stock", I), ("active", B))

# Warehouse tables.
STAGING_ORDERS = struct(("order_id", S), ("dt", D), ("seller_id", S), ("customer_id", S),
                        ("product_id", S), ("quantity", I), ("total_amount", MONEY),
                        ("status", S), ("loaded_at", TS), ("stage_date", D))
FACT_ORDERS = struct(("order_id", S), ("seller_id", S), ("customer_id", S), ("product_id", S),
                     ("quantity", I), ("total_amount", MONEY), ("status", S),
                     ("loaded_at", TS), ("dt", D))
DIM_SELLER = struct(("seller_id", S), ("name", S), ("country", S), ("joined_date", D))
DIM_CUSTOMER = struct(("customer_id", S), ("email", S), ("city", S), ("signup_date", D))
DIM_PRODUCT = struct(("product_id", S), ("name", S), ("category", S), ("base_price", MONEY))
DIM_DATE = struct(("dt", D), ("year", I), ("month", I), ("day_of_week", I))
STAGING_SELLERS = struct(*[(f.name, f.dataType) for f in DIM_SELLER.fields], ("loaded_at", TS))
STAGING_CUSTOMERS = struct(*[(f.name, f.dataType) for f in DIM_CUSTOMER.fields], ("loaded_at", TS))
STAGING_PRODUCTS = struct(*[(f.name, f.dataType) for f in DIM_PRODUCT.fields], ("loaded_at", TS))

DAILY_METRICS = struct(("orders_count", L), ("total_quantity", L), ("gmv", SUM_MONEY),
                       ("avg_order_value", DBL), ("dt", D))
SELLER_METRICS = struct(("seller_id", S), ("seller_name", S), ("orders_count", L),
                        ("revenue", SUM_MONEY), ("avg_order_value", DBL), ("loaded_at", TS),
                        ("dt", D))
CATEGORY_METRICS = struct(("category", S), ("orders_count", L), ("revenue", SUM_MONEY),
                          ("avg_order_value", DBL), ("loaded_at", TS), ("dt", D))
CUSTOMER_METRICS = struct(("active_customers", L), ("dt", D))

RULE_REPORT = struct(("rule", S), ("status", S), ("errors", L), ("dt", D))
ALERTS = struct(("rule", S), ("errors", L), ("dt", D))
QUARANTINE = struct(("delivery_id", L), ("position", I), ("order_id", S),
                    ("reasons", T.ArrayType(S)), ("request_date", D))

# Layer -> table -> (schema, partition column or None).
WAREHOUSE = {
    "staging": {
        "orders": (STAGING_ORDERS, "stage_date"),
        "sellers": (STAGING_SELLERS, None),
        "customers": (STAGING_CUSTOMERS, None),
        "products": (STAGING_PRODUCTS, None),
    },
    "dwh": {
        "dim_seller": (DIM_SELLER, None),
        "dim_customer": (DIM_CUSTOMER, None),
        "dim_product": (DIM_PRODUCT, None),
        "dim_date": (DIM_DATE, None),
        "fact_orders": (FACT_ORDERS, "dt"),
    },
    "analytics": {
        "daily_metrics": (DAILY_METRICS, "dt"),
        "seller_metrics": (SELLER_METRICS, "dt"),
        "category_metrics": (CATEGORY_METRICS, "dt"),
        "customer_metrics": (CUSTOMER_METRICS, "dt"),
    },
}


# ``staged`` is the manifest of staging.orders that the verdict was given on
INGEST_LOG = struct(("delivery_id", L), ("verdict", S), ("records", L), ("loaded_at", TS),
                    ("staged", L), ("dt", D))

def with_validity(dimension: T.StructType) -> T.StructType:
    """A dimension's columns with the snapshot that started the version, and from when to when it held."""
    return T.StructType([*dimension, *struct(("delivery_id", L), ("valid_from", TS), ("valid_to", TS))])


CONSTRAINT_BREACHES = struct(("table", S), ("column", S), ("rows", L), ("dt", D))

# Operational tables next to the warehouse: rule reports, alerts, quarantine, past versions of the dimensions.
OPERATIONS = {
    "quality": {
        "rule_report": (RULE_REPORT, "dt"),
        "alerts": (ALERTS, "dt"),
        "quarantine": (QUARANTINE, "request_date"),
        "ingest_log": (INGEST_LOG, "dt"),
        "constraint_breaches": (CONSTRAINT_BREACHES, "dt"),
    },
    "history": {
        "dim_seller": (with_validity(DIM_SELLER), None),
        "dim_customer": (with_validity(DIM_CUSTOMER), None),
        "dim_product": (with_validity(DIM_PRODUCT), None),
    },
}


def table_spec(layer: str, table: str):
    """(schema, partition column or None) of a warehouse or operational table."""
    if layer in WAREHOUSE:
        return WAREHOUSE[layer][table]
    return OPERATIONS[layer][table]


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
