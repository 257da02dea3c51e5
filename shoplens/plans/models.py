"""Learned member scores and segments, trained and applied with Spark MLlib.

Features are per-member aggregates of the fact tables up to a point in time, built with
one conditional hash aggregate per table and joined on ``member_id``.  Models are fitted
with distributed MLlib jobs; only the fitted parameters (a few numbers per feature or
centre) come back to the driver, and scoring is a plain Column expression of them, so it
runs inside whole-stage code generation with no per-row function call.

The repeat-buyer score is learned without looking at its own target window: the model
is fitted on features up to ``cutoff - horizon`` with labels from
``[cutoff - horizon, cutoff)``, then applied to features up to ``cutoff``.  Nothing dated
on or after ``cutoff`` enters the score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.tags import whole_seconds
from shoplens.plans.trends import AS_OF, date_lit, ntz
from shoplens.sources.tables import read_tables

HORIZON_DAYS = 30
# Stand-in for "never" in day counts, such as days since the last order of a non-buyer.
NEVER_DAYS = 3650

PROPENSITY_FEATURES = [
    "days_registered",
    "orders",
    "orders_30",
    "orders_90",
    "days_since_order",
    "paid",
    "goods_lines",
    "grants",
    "grants_30",
    "deliveries",
    "actions",
    "actions_30",
]


def _before(c: str, t: dt.date) -> Column:
    return F.col(c) < ntz(t)


def _within(c: str, t: dt.date, days: int) -> Column:
    return (F.col(c) < ntz(t)) & (F.col(c) >= ntz(t - dt.timedelta(days=days)))


def member_features(
    members: DataFrame,
    orders: DataFrame,
    goods: DataFrame,
    grants: DataFrame,
    deliveries: DataFrame,
    actions: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Behaviour of every member registered before ``as_of``, from facts dated before it."""
    people = members.where(_before("create_time", as_of)).select(
        F.col("id").alias("member_id"),
        F.datediff(date_lit(as_of), F.to_date("create_time")).alias("days_registered"),
    )
    past_orders = orders.where(F.col("member_id").isNotNull() & _before("create_time", as_of))
    o = past_orders.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(_within("create_time", as_of, 30), 1)).alias("orders_30"),
        F.count(F.when(_within("create_time", as_of, 90), 1)).alias("orders_90"),
        F.datediff(date_lit(as_of), F.to_date(F.max("create_time"))).alias("days_since_order"),
        F.log1p(F.coalesce(F.sum("pay_price"), F.lit(0)).cast("double")).alias("paid"),
    )
    g = (
        past_orders.select("order_id", "member_id")
        .join(goods.select("order_id"), "order_id")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("goods_lines"))
    )
    c = (
        grants.where(F.col("member_id").isNotNull() & _before("create_time", as_of))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("grants"),
            F.count(F.when(_within("create_time", as_of, 30), 1)).alias("grants_30"),
        )
    )
    d = (
        deliveries.where(_before("pick_time", as_of))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    a = (
        actions.where(F.col("member_id").isNotNull() & _before("ts", as_of))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count(F.when(_within("ts", as_of, 30), 1)).alias("actions_30"),
        )
    )
    out = people
    for part in (o, g, c, d, a):
        out = out.join(part, "member_id", "left")
    return out.select(
        "member_id",
        *[
            F.coalesce(F.col(f).cast("double"), F.lit(float(NEVER_DAYS if f == "days_since_order" else 0))).alias(f)
            for f in PROPENSITY_FEATURES
        ],
    )


def ordered_within(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Members with an order of any status dated in ``[start, end)``."""
    return (
        orders.where(F.col("member_id").isNotNull() & (F.col("create_time") >= ntz(start)) & _before("create_time", end))
        .select("member_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def repeat_buyer_propensity(
    members: DataFrame,
    orders: DataFrame,
    goods: DataFrame,
    grants: DataFrame,
    deliveries: DataFrame,
    actions: DataFrame,
    as_of: dt.date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Each member's chance, in [0, 1], of ordering in the ``horizon`` days before ``as_of``,
    learned from behaviour before that window."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    train_at = cutoff - dt.timedelta(days=horizon_days)
    tables = (members, orders, goods, grants, deliveries, actions)
    train = (
        member_features(*tables, train_at)
        .join(ordered_within(orders, train_at, cutoff), "member_id", "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
        .persist()  # the scaler and the model both read it
    )
    fitted = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    ).fit(train)
    train.unpersist()
    scaler, lr = fitted.stages[1], fitted.stages[2]
    margin = F.lit(float(lr.intercept))
    for name, mean, std, w in zip(PROPENSITY_FEATURES, scaler.mean, scaler.std, lr.coefficients):
        if std > 0:
            margin = margin + F.lit(float(w) / float(std)) * (F.col(name) - F.lit(float(mean)))
    return member_features(*tables, cutoff).select("member_id", (1.0 / (1.0 + F.exp(-margin))).alias("score"))


SEGMENT_FEATURES = ["orders", "paid", "days_since_order", "grants", "deliveries", "delivery_hours"]


def segment_features(
    members: DataFrame, orders: DataFrame, grants: DataFrame, deliveries: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Order, coupon and delivery behaviour of every member up to ``as_of``."""
    end = as_of + dt.timedelta(days=1)
    o = (
        orders.where(F.col("member_id").isNotNull() & _before("create_time", end))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.log1p(F.coalesce(F.sum("pay_price"), F.lit(0)).cast("double")).alias("paid"),
            F.datediff(date_lit(as_of), F.to_date(F.max("create_time"))).alias("days_since_order"),
        )
    )
    c = (
        grants.where(F.col("member_id").isNotNull() & _before("create_time", end))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("grants"))
    )
    seconds = whole_seconds(F.col("arrive_time")) - whole_seconds(F.col("pick_time"))
    d = (
        deliveries.where(_before("pick_time", end))
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg(F.when(seconds >= 0, seconds)).alias("delivery_seconds"),
        )
        .select("member_id", "deliveries", (F.col("delivery_seconds") / 3600.0).alias("delivery_hours"))
    )
    out = members.select(F.col("id").alias("member_id"))
    for part in (o, c, d):
        out = out.join(part, "member_id", "left")
    return out.select(
        "member_id",
        *[
            F.coalesce(F.col(f).cast("double"), F.lit(float(NEVER_DAYS if f == "days_since_order" else 0))).alias(f)
            for f in SEGMENT_FEATURES
        ],
    )


def member_segments_kmeans(
    members: DataFrame,
    orders: DataFrame,
    grants: DataFrame,
    deliveries: DataFrame,
    k: int = 5,
    seed: int = 7,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Every member's segment (0 to k-1) from k-means on standardised behaviour features,
    with the features themselves for profiling the segments."""
    feats = segment_features(members, orders, grants, deliveries, as_of)
    train = feats.select("*").persist()  # the scaler and the model both read it
    fitted = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    ).fit(train)
    train.unpersist()
    scaler, kmeans = fitted.stages[1], fitted.stages[2]
    scaled = [
        (F.col(f) - F.lit(float(m))) / F.lit(float(sd) if sd > 0 else 1.0)
        for f, m, sd in zip(SEGMENT_FEATURES, scaler.mean, scaler.std)
    ]
    distances = F.array(
        *[
            sum(((z - F.lit(float(c))) * (z - F.lit(float(c))) for z, c in zip(scaled, center)), F.lit(0.0))
            for center in kmeans.clusterCenters()
        ]
    )
    segment = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return feats.select("member_id", segment.alias("segment"), *SEGMENT_FEATURES)


# ---- runners over a folder of tables -------------------------------------------------


def run_repeat_buyer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_buyer_propensity(
        *read_tables(spark, folder, "members", "shop_orders", "order_goods", "coupon_grants", "deliveries", "member_actions")
    )


def run_member_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return member_segments_kmeans(*read_tables(spark, folder, "members", "shop_orders", "coupon_grants", "deliveries"))
