"""Approximate aggregates with stated error bounds.

* Distinct buyers: HyperLogLog sketches (``hll_sketch_agg``), which merge by
  union, so per-part sketches combine into the whole's estimate.
* Order value quantiles: ``percentile_approx`` with an accuracy whose rank
  error (1/accuracy) is far inside 1% of n; returned values are amounts
  that occur in the data.
* Heavy hitters: Misra-Gries summaries of fixed size per partition, merged
  into one bounded candidate set, then counted exactly for the candidates
  only.  Memory per task is bounded by the summary size, whatever the
  number of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error, far inside 5%


def monthly_buyer_sketches(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(month, sketch) of distinct customer ids; sketches merge by union."""
    return fact.groupBy(F.trunc("dt", "month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))


def approx_monthly_buyers(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return monthly_buyer_sketches(fact, lg_k).select(
        "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("buyers_estimate"))


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches of parts (e.g. months) into one estimate."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint")
                        .alias("buyers_estimate"))


QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def order_value_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (enriched.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("category", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One summary per partition: at most ``k`` (key, count) pairs, plus a
    row with a NULL key holding the partition's row count."""
    counters: dict = {}
    rows = 0
    for batch in batches:
        rows += len(batch)
        for key, n in batch["key"].value_counts(dropna=True).items():
            counters[key] = counters.get(key, 0) + int(n)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {key: n - cut for key, n in counters.items() if n > cut}
    keys = [None, *counters.keys()]
    yield pd.DataFrame({"key": pd.Series(keys, dtype="object"),
                        "count": pd.Series([rows, *counters.values()], dtype="int64")})


def heavy_hitters(fact: DataFrame, key: str = "product_id", share: float = 0.01,
                  summary_size: int = 1000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with exact counts.

    Each partition keeps a Misra-Gries summary of ``summary_size`` counters
    (a key with more than 1/summary_size of a partition's rows always
    survives, so every key above ``share`` survives somewhere).  The
    summaries, a few rows per partition, are checkpointed; they give the row
    count and at most ``summary_size`` candidates per partition, which are
    then counted exactly in one more pass.
    """
    import sys
    from tallyhall.session import ship_by_value
    ship_by_value(sys.modules[__name__])
    keys = fact.select(F.col(key).cast("string").alias("key"))
    summaries = keys.mapInPandas(lambda it: _misra_gries(it, summary_size),
                                 "key string, count long").checkpoint(eager=True)
    n = summaries.where(F.col("key").isNull()).agg(F.sum("count")).first()[0] or 0
    candidates = summaries.where(F.col("key").isNotNull()).select("key").distinct()
    counted = (keys.join(candidates, "key", "left_semi").groupBy("key")
               .agg(F.count(F.lit(1)).alias("orders_estimate")))
    return (counted.where(F.col("orders_estimate") >= F.lit(share * n))
            .select(F.col("key").alias(key), "orders_estimate"))
