"""Models on published orders: customer segments, a GMV forecast and a
dormancy score.  Training runs on Spark ML over one row per customer or per
day; nothing is collected but model parameters and a handful of centres."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardised_rfm(rfm: DataFrame) -> DataFrame:
    """recency_days, ln(1 + orders), ln(1 + revenue), each scaled to mean 0
    and population standard deviation 1 over all customers."""
    raw = rfm.select("customer_id", F.col("recency_days").cast("double").alias("f0"),
                     F.log1p(F.col("orders").cast("double")).alias("f1"),
                     F.log1p(F.col("revenue").cast("double")).alias("f2"))
    stats = raw.agg(*[F.avg(c).alias(f"m{c}") for c in ("f0", "f1", "f2")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("f0", "f1", "f2")]).first()
    cols = []
    for c in ("f0", "f1", "f2"):
        sd = stats[f"s{c}"] or 1.0
        cols.append(((F.col(c) - F.lit(stats[f"m{c}"])) / F.lit(sd)).alias(c))
    return raw.select("customer_id", *cols)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    dists = [sum((F.col(f"f{j}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return points.select("*", best.alias("segment"))


def segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments that are a fixed point: every customer is nearest to
    its own segment's mean.  Spark ML's k-means gives the start; Lloyd rounds
    on the DataFrame then run until no assignment changes.  A segment that is
    or becomes empty restarts at the customer farthest from its own mean, so
    with ``k`` different customers or more no segment stays empty."""
    points = standardised_rfm(rfm).checkpoint(eager=True)
    if points.isEmpty():
        return points.select("customer_id", F.lit(0).alias("segment"))
    if points.select("f0", "f1", "f2").distinct().limit(k).count() < k:  # k-means cannot start
        assigned = _assign(points, [[0.0, 0.0, 0.0]])
    else:
        vec = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec)
        assigned = _assign(points, [list(map(float, c)) for c in model.clusterCenters()]).checkpoint(eager=True)
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(f"f{j}").alias(f"c{j}") for j in range(3)]).collect()
        centres = [[r["c0"], r["c1"], r["c2"]] for r in sorted(means)]
        if missing := k - len(centres):
            distance = sum((F.col(f"f{j}") - F.element_at(F.array(*(F.lit(c[j]) for c in centres)), F.col("segment") + 1)) ** 2
                           for j in range(3))
            ranked = _assign(points, centres).select("f0", "f1", "f2", distance.alias("d")).where("d > 1e-12").distinct()
            centres += [[r["f0"], r["f1"], r["f2"]] for r in ranked.orderBy(F.desc("d"), "f0", "f1", "f2").limit(missing).collect()]
        moved = _assign(assigned.withColumnRenamed("segment", "old"), centres).checkpoint(eager=True)
        assigned = moved.drop("old")
        if moved.where("old != segment").isEmpty():
            return assigned.select("customer_id", F.col("segment").cast("int").alias("segment"))


def daily_gmv_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """GMV of the next ``horizon`` days from a linear model of trend and
    weekday, fitted on every published day (one row each)."""
    last = daily.agg(F.max("dt").alias("last")).first()["last"]
    if last is None:
        return daily.sparkSession.createDataFrame([], "dt date, gmv_forecast double")
    base = F.lit(last).cast("date")
    hist = daily.select("dt", F.col("gmv").cast("double").alias("label"))
    feats = _calendar_features
    train = feats(hist)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(train)
    future = daily.sparkSession.range(1, horizon + 1).select(
        F.date_add(base, F.col("id").cast("int")).alias("dt"))
    prediction = _linear(model.coefficients, model.intercept, CALENDAR_FEATURES)
    return feats(future).select("dt", F.greatest(prediction, F.lit(0.0)).alias("gmv_forecast"))


def _linear(coefficients, intercept: float, names: list[str]):
    """intercept + sum of coefficient x feature, as a plain column expression.

    Scoring from the fitted numbers keeps the model object (and its training
    summary) out of the tasks; only a few doubles travel in the plan."""
    out = F.lit(float(intercept))
    for w, name in zip(coefficients.toArray().tolist(), names):
        out = out + F.lit(float(w)) * F.col(name)
    return out


CALENDAR_FEATURES = ["t", *[f"w{i}" for i in range(6)]]


def _calendar_features(df: DataFrame) -> DataFrame:
    t = F.datediff("dt", F.lit("2000-01-01").cast("date")).cast("double")
    dows = [(F.weekday("dt") == i).cast("double").alias(f"w{i}") for i in range(6)]
    out = df.select("*", t.alias("t"), *dows)
    return VectorAssembler(inputCols=CALENDAR_FEATURES, outputCol="features").transform(out)


def _customer_features(fact: DataFrame, cutoff) -> DataFrame:
    c = F.lit(cutoff).cast("date")
    hist = fact.where(F.col("dt") <= c)
    return (hist.groupBy("customer_id").agg(
        F.datediff(c, F.max("dt")).cast("double").alias("recency"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.log1p(F.sum("total_amount").cast("double")).alias("spend"),
        F.datediff(c, F.min("dt")).cast("double").alias("tenure"),
        F.count_if(F.col("dt") > F.date_sub(c, 30)).cast("double").alias("orders_30d")))


def dormancy_scores(fact: DataFrame, customers: DataFrame, horizon: int = 30) -> DataFrame:
    """Chance that each customer places no order in the next ``horizon`` days.

    Labels come from history: features at ``last - horizon`` and whether the
    customer bought in the following ``horizon`` days.  The model then scores
    features at the last published date.  Customers who never bought get
    recency and tenure measured from their signup (or the history start).
    A history that cannot label ``horizon`` days gives NULL scores.
    """
    span = fact.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
    last = span["last"]
    if last is None:
        return customers.select("customer_id", F.lit(None).cast("double").alias("p_dormant"))
    cutoff = last - _dt.timedelta(days=horizon)
    nobody = customers.select("customer_id").union(fact.select("customer_id")).distinct().select(
        "customer_id", F.lit(None).cast("double").alias("p_dormant"))
    if span["first"] > cutoff:
        return nobody
    names = ["recency", "orders", "spend", "tenure", "orders_30d"]
    train = _customer_features(fact, cutoff)
    later = (fact.where((F.col("dt") > F.lit(cutoff)) & (F.col("dt") <= F.lit(last)))
             .select("customer_id").distinct().select("customer_id", F.lit(0.0).alias("bought")))
    labelled = (train.join(later, "customer_id", "left")
                .select(*train.columns, F.when(F.col("bought").isNull(), 1.0).otherwise(0.0)
                        .alias("label")))
    if labelled.select("label").distinct().count() < 2:
        return nobody
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(maxIter=1000, regParam=0.01).fit(assembler.transform(labelled))
    current = _customer_features(fact, last)
    signup = F.col("signup_date") if "signup_date" in customers.columns else F.lit(None).cast("date")
    everyone = customers.select("customer_id", signup.alias("signup")).unionByName(
        current.select("customer_id", F.lit(None).cast("date").alias("signup"))).groupBy("customer_id").agg(F.min("signup").alias("signup"))
    since = F.greatest(F.datediff(F.lit(last), F.coalesce("signup", F.lit(span["first"]))), F.lit(0)).cast("double")
    filled = everyone.join(current, "customer_id", "left").select(
        "customer_id", *[F.coalesce(F.col(n), since if n in ("recency", "tenure") else F.lit(0.0)).alias(n) for n in names])
    margin = _linear(model.coefficients, model.intercept, names)
    return filled.select("customer_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
                         .alias("p_dormant"))
