"""Column expressions shared by the operators."""

from tallyhall.functions.parse import money, strict_date, strict_int, strict_timestamp
from tallyhall.functions.dates import date_parts, day_of_week_monday0
from tallyhall.functions.json_body import event_body_fields, encode_event_body

__all__ = ["money", "strict_date", "strict_int", "strict_timestamp", "date_parts",
           "day_of_week_monday0", "event_body_fields", "encode_event_body"]
