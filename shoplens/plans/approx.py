"""Approximate dashboard figures for very large tables, and stratified member samples.

Distinct counts use theta sketches and quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``.  Both are mergeable aggregation
buffers of fixed size: every map task builds a sketch per group, and only the sketches
cross the shuffle, so a day holding a third of all orders costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.distinct import approx_distinct_by
from shoplens.operators.sampling import bernoulli_by_key
from shoplens.plans.tags import whole_seconds
from shoplens.sources.tables import read_tables

# Rank accuracy of the quantile sketch: error at most N / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
COMPLETED_STATUS = 2


def approx_daily_buyers(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per order day, exact for days with few buyers; the set
    of days is exact."""
    return approx_distinct_by(orders, [F.to_date("create_time").alias("day")], "member_id", "buyers")


def approx_order_value_quantiles(
    orders: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    completed_status: int = COMPLETED_STATUS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the paid amount of completed orders, one row per quantile."""
    values = orders.where((F.col("order_status") == completed_status) & F.col("pay_price").isNotNull())
    sketch = values.agg(
        F.percentile_approx("pay_price", [float(q) for q in quantiles], accuracy).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.value").cast("decimal(18,2)").alias("value")
    ).where(F.col("value").isNotNull())


def approx_delivery_percentiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup day: deliveries with a duration, and approximate median and 90th
    percentile of the duration in whole seconds (times cut to the second)."""
    duration = whole_seconds(F.col("arrive_time")) - whole_seconds(F.col("pick_time"))
    rows = deliveries.where(
        F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull() & (F.col("arrive_time") >= F.col("pick_time"))
    ).select(F.to_date("pick_time").alias("day"), duration.alias("seconds"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("p"),
    ).select(
        "day",
        "deliveries",
        F.col("p")[0].cast("long").alias("p50_seconds"),
        F.col("p")[1].cast("long").alias("p90_seconds"),
    )


def member_sample_by_channel(members: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the members of every registration channel, rows unchanged.

    Each member is kept independently with probability ``fraction``, decided by a hash
    of its id and the seed; within every channel (NULL included) the kept share is
    therefore ``fraction`` up to binomial noise, and the same seed on the same table
    keeps the same members however the table is partitioned.
    """
    return bernoulli_by_key(members, "id", fraction, seed)


# ---- runners over a folder of tables -------------------------------------------------


def run_approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_buyers(*read_tables(spark, folder, "shop_orders"))


def run_approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles(*read_tables(spark, folder, "shop_orders"))


def run_approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delivery_percentiles(*read_tables(spark, folder, "deliveries"))


def run_member_sample_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return member_sample_by_channel(*read_tables(spark, folder, "members"))
