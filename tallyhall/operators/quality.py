"""Quality rules, the per-date report, the publication gate and quarantine.

A rule counts the bad records of each business date.  Predicate rules are
fused into one aggregate (one scan, one small shuffle of per-date partial
counts); SQL rules written by users run as their own queries and join in by
date.  Every rule runs even after another fails.  A date with no records, or
a rule that returns no row for a date, counts zero.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_ROWS = "_key_rows"


@dataclass(frozen=True)
class PredicateRule:
    """Counts the rows for which ``bad`` is true (NULL counts as not bad)."""
    name: str
    bad: Column


@dataclass(frozen=True)
class SqlRule:
    """User SQL that counts errors, in one of two forms.

    SQL that returns one number is asked for each business date.  The mark
    ``{{ ds }}`` in a quoted text stands for that date, as in ``SELECT COUNT(*) FROM
    staging.orders WHERE dt = '{{ ds }}' AND quantity < 0``; without it, every date gets
    the same number.  A negative number, or none, counts as 0.  SQL that returns
    the columns (ds, errors) counts for all dates by itself.

    Both may read the view ``{records}``, where the business date being checked is
    the column ``ds``, and any table of the session or of the warehouse.
    """
    name: str
    sql: str


LITERAL = re.compile(r"(?:\b(DATE|TIMESTAMP)\s*)?'((?:[^']|'')*)'", re.IGNORECASE)
DATE_MARK = re.compile(r"\{\{\s*ds\s*\}\}")
_view_ids = itertools.count()


def with_date(sql: str, day: str) -> str:
    """``sql`` with the column ``day`` in place of the date mark in its quoted texts."""
    def fill(found: re.Match) -> str:
        kind, text = found.groups()
        parts = DATE_MARK.split(text)
        if len(parts) == 1:
            return found[0]
        value = day if parts == ["", ""] else f"concat({f', CAST({day} AS STRING), '.join(f"'{part}'" for part in parts)})"
        return f"CAST({value} AS {kind})" if kind else value
    return LITERAL.sub(fill, sql)


def with_views(sql: str, views: dict[str, str]) -> str:
    """``sql`` reading ``views`` in place of the tables that they are named for; quoted text stays as it is."""
    if not views:
        return sql
    names = "|".join(re.escape(name) for name in views)
    return re.sub(rf"'(?:[^']|'')*'|(?<![\w.`])({names})(?![\w.`])",
                  lambda found: views[found[1].lower()] if found[1] else found[0], sql, flags=re.IGNORECASE)


def order_rules(as_of, date_col: str = "request_date") -> list[PredicateRule]:
    """The nine rules every staged date must pass before it is published."""
    c = F.col
    as_of = F.lit(as_of).cast("date")
    required = ["seller_id", "customer_id", "product_id", "dt", "quantity",
                "total_amount", "status"]
    missing = F.lit(False)
    for name in required:
        missing = missing | c(name).isNull()
    too_long = ((F.length("order_id") > 30) | (F.length("seller_id") > 30)
                | (F.length("customer_id") > 30) | (F.length("product_id") > 30)
                | (F.length("status") > 20))
    return [
        PredicateRule("not_null_order_id", c("order_id").isNull()),
        PredicateRule("not_empty_status", c("status").isNull() | (F.trim(c("status")) == "")),
        PredicateRule("no_future_dates", c("dt") > as_of),
        PredicateRule("quantity_positive", c("quantity") <= 0),
        PredicateRule("total_amount_positive", c("total_amount") <= 0),
        PredicateRule("required_fields", missing),
        PredicateRule("unique_order_id", c("order_id").isNotNull() & (c(KEY_ROWS) > 1)),
        PredicateRule("text_lengths", F.coalesce(too_long, F.lit(False))),
        PredicateRule("date_matches_request", c("dt").isNotNull() & (c("dt") != c(date_col))),
    ]


def repeated_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """(_key, how many rows hold it) of each key of several rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
            .agg(F.count(F.lit(1)).alias(KEY_ROWS)).where(F.col(KEY_ROWS) > 1))


def with_key_rows(df: DataFrame, repeated: DataFrame | None = None, key: str = "order_id") -> DataFrame:
    """Adds how many rows share each non-NULL key across the whole frame.

    Keys are counted before the shuffle, and only those of several rows are
    joined back, so a key of very many rows never gathers in one task.  NULL
    keys count 1.  ``repeated`` are the frame's ``repeated_keys``, if they are at hand.
    """
    repeated = repeated_keys(df, key) if repeated is None else repeated
    return (df.join(repeated, F.col(key) == F.col("_key"), "left").drop("_key")
            .withColumn(KEY_ROWS, F.coalesce(KEY_ROWS, F.lit(1))))


def rule_counts(records: DataFrame, rules: list, date_col: str = "request_date",
                dates: DataFrame | None = None, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Wide per-date counts: (dt, records, <rule>...) for every rule.

    ``dates`` (column ``dt``) lists the dates to report; dates without records
    get zeros.  Without it, the dates present in ``records`` are reported.
    ``tables`` are what SQL rules read under warehouse names such as ``staging.orders``.
    """
    preds = [r for r in rules if isinstance(r, PredicateRule)]
    if unknown := [r for r in rules if not isinstance(r, (PredicateRule, SqlRule))]:
        raise TypeError(f"not a rule: {unknown[0]!r}")
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count_if(r.bad).alias(r.name) for r in preds]
    wide = records.groupBy(F.col(date_col).alias("dt")).agg(*aggs)
    views = {}
    for name, table in (tables or {}).items():
        views[name.lower()] = f"tallyhall_rule_table_{next(_view_ids)}"
        table.createOrReplaceTempView(views[name.lower()])
    for rule in rules:
        if isinstance(rule, SqlRule):
            wide = wide.join(_sql_rule_counts(records, rule, date_col, dates, views), "dt", "full_outer")
    if dates is not None:
        wide = dates.select("dt").join(wide, "dt", "left")
    names = [r.name for r in rules]
    return wide.select("dt", *[F.greatest(F.coalesce(F.col(n), F.lit(0)), F.lit(0)).cast("bigint").alias(n)
                               for n in ["records", *names]])


def _sql_rule_counts(records: DataFrame, rule: SqlRule, date_col: str, dates: DataFrame | None, views: dict) -> DataFrame:
    """(dt, <rule>) for every asked date, in one query.

    What the SQL returns tells its form: one column is a number for one date.
    """
    spark, view = records.sparkSession, f"tallyhall_rule_records_{next(_view_ids)}"
    records.withColumnRenamed(date_col, "ds").createOrReplaceTempView(view)
    asked = records.select(F.col(date_col).alias("dt")).distinct() if dates is None else dates
    asked.select(F.col("dt").alias("ds")).createOrReplaceTempView(f"{view}_dates")
    sql = with_views(rule.sql.replace("{records}", view), views)
    if (dated := with_date(sql, "asked_date.ds")) != sql:
        sql = f"SELECT asked_date.ds, found.errors FROM {view}_dates AS asked_date, LATERAL ({dated}) AS found(errors)"
    elif len(spark.sql(sql).columns) == 1:
        sql = f"SELECT ds, ({sql}) AS errors FROM {view}_dates"
    return spark.sql(sql).groupBy(F.col("ds").alias("dt")).agg(F.sum("errors").alias(rule.name))


def rule_report(counts: DataFrame, rule_names: list[str]) -> DataFrame:
    """Long report: one row per date and rule with status OK or FAIL."""
    if not rule_names:
        return counts.select("dt", F.lit(None).cast("string").alias("rule"),
                             F.lit(None).cast("string").alias("status"),
                             F.lit(None).cast("bigint").alias("errors")).where(F.lit(False))
    long = counts.unpivot("dt", rule_names, "rule", "errors")
    status = F.when(F.col("errors") > 0, "FAIL").otherwise("OK")
    return long.select("dt", "rule", status.alias("status"), "errors")


def gate(counts: DataFrame, rule_names: list[str]) -> DataFrame:
    """Verdict per date: pass when every rule counts zero; failed rules sorted."""
    flagged = [F.when(F.col(n) > 0, F.lit(n)) for n in rule_names]
    failed = (F.array_sort(F.filter(F.array(*flagged), lambda x: x.isNotNull()))
              if flagged else F.array().cast("array<string>"))
    return (counts.select("dt", failed.alias("failed_rules"), "records")
            .select("dt", F.when(F.size("failed_rules") == 0, "pass").otherwise("fail")
                    .alias("verdict"), "failed_rules", "records"))


def alerts(report: DataFrame) -> DataFrame:
    """Failed rules of blocked dates, for the on-call reader."""
    return report.where(F.col("status") == "FAIL").select("dt", "rule", "errors")


def future_records(records: DataFrame, as_of) -> DataFrame:
    """Records dated after ``as_of`` across everything given: one row."""
    as_of = F.lit(as_of).cast("date")
    n = F.count_if(F.col("dt") > as_of)
    return records.agg(n.alias("future_records")).select(
        as_of.alias("as_of"), "future_records",
        F.when(F.col("future_records") > 0, "FAIL").otherwise("OK").alias("status"))


def broken_rules(rules: list[PredicateRule]) -> Column:
    """Sorted names of the predicate rules a row breaks."""
    names = F.array(*[F.when(F.coalesce(r.bad, F.lit(False)), F.lit(r.name)) for r in rules])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def quarantine(records: DataFrame, rules: list) -> DataFrame:
    """Every record breaking at least one row-level rule, with the reasons.
    SQL rules count per date, not per record, so they take no part here."""
    rules = [r for r in rules if isinstance(r, PredicateRule)]
    return (records.select("request_date", "delivery_id", "position", "order_id",
                           broken_rules(rules).alias("reasons"))
            .where(F.size("reasons") > 0))


def not_null_violations(df: DataFrame, required: list[str]) -> DataFrame:
    """One row: how many rows miss each required column (NOT NULL check)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row (PRIMARY KEY check)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def type_violations(raw: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row of counts, one column per named type or length check."""
    return raw.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()])


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL key matches no ``parent`` row."""
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")
