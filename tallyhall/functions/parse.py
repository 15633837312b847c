"""Strict parsers for text fields as delivered.

All of them return NULL instead of failing, so one bad field never breaks a
load; the quality rules then decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
MONEY_LIMIT = 100_000_000  # amounts of 10^8 or more do not fit decimal(10,2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Date from text that is exactly YYYY-MM-DD and a real calendar day."""
    c = _col(c)
    ok = c.rlike(DATE_TEXT) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def strict_int(c) -> Column:
    """Integer from an optional minus and digits; NULL outside the int range."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def strict_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("bigint"))


def money(c) -> Column:
    """Decimal text rounded half-up to cents as decimal(10,2).

    Half-up rounding to cents depends only on the first three decimals, so the
    text is cut there before the cast; a long float tail such as
    ``37.470000000000006`` can never round twice.
    """
    c = _col(c)
    head = F.regexp_extract(c, r"^(-?[0-9]+(\.[0-9]{1,3})?)", 1)
    value = F.round(head.try_cast("decimal(38,3)"), 2)
    ok = c.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(MONEY_LIMIT))
    return F.when(ok, value.cast("decimal(10,2)"))


def strict_timestamp(c) -> Column:
    """Timestamp without zone from exactly YYYY-MM-DDTHH:MM:SS."""
    c = _col(c)
    return F.when(c.rlike(ISO_SECONDS_TEXT),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz"))
