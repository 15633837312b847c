"""App events: JSON bodies, landed CSV lines, dedup of repeated arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhall.functions.json_body import encode_event_body, event_body_fields
from tallyhall.functions.parse import INT_TEXT, strict_int, strict_long, strict_timestamp

CSV_HEADER = "id,user_id,event_type,page,duration_ms,device,created_at"
CSV_FIELDS = ["id", "user_id", "event_type", "page", "duration_ms", "device", "created_at"]
# a comma splits fields only when an even number of quotes follows it
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def flatten_bodies(events: DataFrame) -> DataFrame:
    """page, duration_ms and device of each event's JSON body."""
    return events.select("id", "received_at", *event_body_fields("event_data"))


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Landed lines split on commas outside double quotes, quotes removed.
    Header lines and empty lines are skipped."""
    kept = lines.where((F.col("line") != CSV_HEADER) & (F.col("line") != ""))
    fields = F.transform(F.split("line", _SPLIT_OUTSIDE_QUOTES, -1),
                         lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    return kept.select("file_name", "line_no", "line", fields.alias("fields"))


def _well_formed():
    return (F.size("fields") == 7) & F.coalesce(F.col("fields")[0].rlike(INT_TEXT), F.lit(False)) \
        & strict_long(F.col("fields")[0]).isNotNull()


def csv_events(lines: DataFrame) -> DataFrame:
    """Typed events from well-formed lines; values are not trimmed."""
    f = F.col("fields")
    return (split_csv_lines(lines).where(_well_formed())
            .select("file_name", "line_no", strict_long(f[0]).alias("id"),
                    strict_long(f[1]).alias("user_id"), f[2].alias("event_type"),
                    f[3].alias("page"), strict_int(f[4]).alias("duration_ms"),
                    f[5].alias("device"), strict_timestamp(f[6]).alias("created_at")))


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events, with the reason."""
    reason = F.when(F.size("fields") != 7, "field_count").otherwise("bad_id")
    return (split_csv_lines(lines).where(~_well_formed())
            .select("file_name", "line_no", "line", reason.alias("reason")))


def encode_bodies(csv_rows: DataFrame) -> DataFrame:
    """JSON body of each CSV-landed event from its flat fields."""
    return csv_rows.select("file_name", "line_no", encode_event_body().alias("event_data"))


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest arrival, with the number of copies.

    A ``min_by`` per id aggregates map-side; the shuffle is on the event id,
    which spreads evenly whatever the user or type."""
    cols = ["user_id", "event_type", "event_data", "created_at", "received_at"]
    first = F.min_by(F.struct(*cols), "received_at").alias("first")
    return (events.groupBy("id").agg(first, F.count(F.lit(1)).alias("copies"))
            .select("id", *[F.col(f"first.{c}").alias(c) for c in cols], "copies"))


def user_activity(events: DataFrame) -> DataFrame:
    """Events, checkouts and time spent per user and day, each event once."""
    once = (events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .dropDuplicates(["id"]))
    body = once.select("user_id", F.to_date("created_at").alias("day"), "event_type",
                       event_body_fields("event_data")[1])
    return body.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
        F.sum("duration_ms").cast("bigint").alias("duration_ms_total"))


def orphan_event_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose user is not in the user table, with their copy counts."""
    copies = (events.where(F.col("user_id").isNotNull())
              .groupBy("id", "user_id").agg(F.count(F.lit(1)).alias("copies")))
    return (copies.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
            .select(F.col("id").alias("event_id"), "user_id", "copies"))


def chosen_events(events: DataFrame, csv_rows: DataFrame, users: DataFrame) -> DataFrame:
    """One row per event id of both sources, and whether its user is known (``loaded``).

    A logged event goes before a CSV one, an earlier arrival or line before a
    later one.  An event without a user counts as known."""
    values = ["source", "user_id", "event_type", "page", "duration_ms", "device", "created_at"]
    logged = events.select("id", F.lit("app").alias("source"), "user_id", "event_type", *event_body_fields("event_data"),
                           "created_at", "received_at", F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast(csv_rows.schema["line_no"].dataType).alias("line_no"))
    landed = csv_rows.withColumns({"source": F.lit("csv"),
                                   "received_at": F.lit(None).cast(events.schema["received_at"].dataType)})
    first = F.min_by(F.struct(*values), F.struct("source", "received_at", "file_name", "line_no"))
    chosen = (logged.unionByName(landed.select(logged.columns)).groupBy("id").agg(first.alias("first"))
              .select("id", "first.*"))
    known = users.select(F.col("id").alias("known_id")).distinct()
    return (chosen.join(known, F.col("user_id") == F.col("known_id"), "left")
            .withColumn("loaded", F.col("user_id").isNull() | F.col("known_id").isNotNull()).drop("known_id"))


def checkout_journeys(events: DataFrame) -> DataFrame:
    """One row per checkout: the user's events since the checkout before it, in order of time and id.

    Checkouts are counted per user and day first, so the events of a very busy user
    are numbered day by day, in many tasks.  Events after the last checkout belong
    to no journey and are dropped before the rest is gathered.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    checkout = F.coalesce((F.col("event_type") == "checkout").cast("long"), F.lit(0))
    days = known.groupBy("user_id", "day").agg(F.sum(checkout).alias("checkouts"))
    of_user = Window.partitionBy("user_id")
    days = days.select("user_id", "day", F.sum("checkouts").over(of_user).alias("total"),
                       (F.sum("checkouts").over(of_user.orderBy("day")) - F.col("checkouts")).alias("earlier"))
    of_day = Window.partitionBy("user_id", "day").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (known.withColumn("journey", F.sum(checkout).over(of_day) - checkout).join(days, ["user_id", "day"])
                .withColumn("journey", F.col("journey") + F.col("earlier")).where(F.col("journey") < F.col("total")))
    steps = F.array_sort(F.collect_list(F.struct("created_at", "id", "page"))).alias("steps")
    last = F.element_at("steps", -1)
    return (numbered.groupBy("user_id", "journey").agg(steps)
            .select(last["id"].alias("checkout_id"), "user_id", F.col("steps")[0]["created_at"].alias("started_at"),
                    last["created_at"].alias("checkout_at"), F.size("steps").cast("long").alias("events"), F.col("steps.page").alias("pages")))
