"""The JSON body of app events: ``{page, duration_ms, device}``.

Bodies are parsed as VARIANT so that the JSON type of each value is known: a
duration is kept only when it is a JSON integer, never a quoted number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _typed(body: Column, path: str, json_types: list[str], spark_type: str) -> Column:
    value = F.variant_get(body, path, "variant")
    return F.when(F.schema_of_variant(value).isin(json_types),
                  F.try_variant_get(body, path, spark_type))


def event_body_fields(c) -> list[Column]:
    """page, duration_ms and device from a JSON object text; NULL when absent."""
    c = F.col(c) if isinstance(c, str) else c
    body = F.try_parse_json(c)
    return [
        _typed(body, "$.page", ["STRING"], "string").alias("page"),
        _typed(body, "$.duration_ms", _INTEGER_TYPES, "int").alias("duration_ms"),
        _typed(body, "$.device", ["STRING"], "string").alias("device"),
    ]


def encode_event_body(page="page", duration_ms="duration_ms", device="device") -> Column:
    """JSON object with exactly the three keys; NULL fields become JSON null."""
    cols = [F.col(x) if isinstance(x, str) else x for x in (page, duration_ms, device)]
    body = F.struct(cols[0].alias("page"), cols[1].alias("duration_ms"), cols[2].alias("device"))
    return F.to_json(body, {"ignoreNullFields": "false"})
