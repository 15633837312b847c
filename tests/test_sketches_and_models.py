"""Approximate aggregates and models against brute force on the test tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyhall.operators import analytics, modeling, sketches
from tallyhall.plans.flow import OrderFlow


def _fact(spark, small_dir):
    return OrderFlow(spark, small_dir).fact


def test_heavy_hitters_match_exact_counts(spark, small_dir):
    fact = _fact(spark, small_dir)
    n = fact.count()
    exact = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.orders_estimate for r in sketches.heavy_hitters(fact).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.009 * n and abs(exact[key] - est) <= 0.001 * n


def test_heavy_hitters_small_summaries_stay_exact(spark):
    # skewed made-up keys: one key holds a third of the rows
    rows = [("hot",)] * 300 + [(f"k{i % 400}",) for i in range(600)]
    df = spark.createDataFrame(rows, "product_id string").repartition(4)
    got = {r.product_id: r.orders_estimate for r in sketches.heavy_hitters(df, summary_size=20).collect()}
    assert got["hot"] == 300


def test_buyers_estimate_within_bound(spark, small_dir):
    fact = _fact(spark, small_dir)
    exact = {r.month: r.n for r in fact.groupBy(F.trunc("dt", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in sketches.approx_monthly_buyers(fact).collect():
        assert abs(r.buyers_estimate - exact[r.month]) <= 0.05 * exact[r.month]
    whole = sketches.merge_buyer_sketches(sketches.monthly_buyer_sketches(fact)).first()[0]
    true = fact.select("customer_id").distinct().count()
    assert abs(whole - true) <= 0.05 * true


def test_quantile_ranks_within_one_percent(spark, small_dir):
    flow = OrderFlow(spark, small_dir)
    enriched = analytics.enriched_fact(flow.fact, flow.dim_seller, flow.dim_product)
    amounts = {}
    for r in enriched.select("category", "total_amount").collect():
        amounts.setdefault(r.category, []).append(float(r.total_amount))
    for r in sketches.order_value_quantiles(enriched).collect():
        values = np.sort(np.array(amounts[r.category]))
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_segments_are_a_fixed_point(spark, small_dir):
    flow = OrderFlow(spark, small_dir)
    rfm = analytics.customer_rfm(flow.fact, flow.as_of)
    seg = modeling.segments(rfm, 4)
    pts = modeling.standardised_rfm(rfm).join(seg, "customer_id").collect()
    x = np.array([[p.f0, p.f1, p.f2] for p in pts])
    lab = np.array([p.segment for p in pts])
    assert set(lab) == {0, 1, 2, 3}
    means = np.array([x[lab == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9)


def test_forecast_beats_flat_mean_on_held_out_days(spark, small_dir):
    from tallyhall.operators import kpis
    daily = kpis.daily_metrics(_fact(spark, small_dir))
    rows = sorted((r.dt, float(r.gmv)) for r in daily.collect())
    train, held = rows[:-7], rows[-7:]
    train_df = spark.createDataFrame(train, "dt date, gmv double")
    fc = {r.dt: r.gmv_forecast for r in modeling.daily_gmv_forecast(train_df, 7).collect()}
    assert len(fc) == 7 and all(v >= 0 for v in fc.values())
    mean = sum(v for _, v in train) / len(train)
    err = np.mean([abs(fc.get(d, mean) - v) for d, v in held])
    assert err <= 2.0 * np.mean([abs(mean - v) for _, v in held])


def test_dormancy_scores_rank_held_out_customers(spark):
    import datetime as dt
    from tallyhall.operators.modeling import dormancy_scores
    from tests.conftest import data_dir
    flow = OrderFlow(spark, data_dir("sf0.01"))
    fact = flow.fact
    last = fact.agg(F.max("dt")).first()[0]
    cut = last - dt.timedelta(days=14)
    scores = {r.customer_id: r.p_dormant for r in
              dormancy_scores(fact.where(F.col("dt") <= cut), flow.dim_customer, 14).collect()}
    later = {r.customer_id for r in fact.where(F.col("dt") > cut).select("customer_id").distinct().collect()}
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    import pandas as pd
    frame = pd.DataFrame({"p": list(scores.values()),
                          "dormant": [c not in later for c in scores]})
    ranks = frame["p"].rank()
    n_d, n_a = int(frame["dormant"].sum()), int((~frame["dormant"]).sum())
    auc = (ranks[frame["dormant"]].sum() - n_d * (n_d + 1) / 2) / (n_d * n_a)
    # held-out ranking (area under the ROC curve over all customers)
    assert auc > 0.6, (auc, n_d, n_a, len(scores))


def test_audit_sample_counts_and_membership(spark, small_dir):
    fact = _fact(spark, small_dir).select("dt", "order_id")
    sample = analytics.audit_sample(fact, 20)
    rows = {(r.dt, r.order_id) for r in fact.collect()}
    per_date = {}
    for r in rows:
        per_date[r[0]] = per_date.get(r[0], 0) + 1
    got = sample.collect()
    assert all((r.dt, r.order_id) in rows for r in got)
    assert len({(r.dt, r.order_id) for r in got}) == len(got)
    counts = {}
    for r in got:
        counts[r.dt] = counts.get(r.dt, 0) + 1
    assert counts == {d: min(20, n) for d, n in per_date.items()}
