"""What to expect: unusual days, how long buyers take to come back, and what they will still buy.

Tables are first brought down to a row per day (or per member and day).  Windows run over days only, of
which there are a few thousand however large the tables are.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.workspace import checkpoint_root
from shoplens.plans.journeys import COMPLETED_STATUS
from shoplens.plans.trends import AS_OF, date_lit, ntz
from shoplens.sources.tables import read_tables


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two for an even number; NULLs are skipped."""
    ordered = F.sort_array(F.array_compact(values))
    size = F.size(ordered)
    middle = F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))
    return F.when(size > 0, middle / 2)


def daily_alerts(members: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF, limit: float = 5) -> DataFrame:
    """Days whose registrations or orders are unusual for their weekday and the current level of business.

    A day's level is its count over the sum of the seven days before.  What is expected is the median level of
    its weekday in the seven weeks before; the spread is the median distance of these weeks' days from the
    median of their weekday.  Medians leave both alone when single days were unusual before.  A day is
    flagged if it is off by more than ``limit`` spreads and by more than half of what was expected.
    """
    rows = [
        df.where(F.col("create_time") < ntz(as_of)).groupBy(F.lit(name).alias("metric"), F.to_date("create_time").alias("day")).agg(F.count("*").alias("count"))
        for name, df in (("registrations", members), ("orders", orders))
    ]
    counts = rows[0].unionByName(rows[1])
    spans = counts.groupBy("metric").agg(F.min("day").alias("first"))
    days = spans.select("metric", "first", F.explode(F.sequence("first", date_lit(as_of - dt.timedelta(days=1)))).alias("day"))
    days = days.join(counts, ["metric", "day"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))

    order = Window.partitionBy("metric").orderBy("day")
    days = days.withColumn("base", F.sum("count").over(order.rowsBetween(-7, -1)))
    days = days.withColumn("level", F.when(F.col("base") > 0, F.col("count") / F.col("base")))
    past = F.collect_list(F.struct(F.weekday("day").alias("weekday"), "level")).over(order.rowsBetween(-49, -1))
    days = days.where("base IS NOT NULL").withColumn("past", past).where(F.col("day") >= F.date_add("first", 56))
    # The 49 days before hold each weekday seven times; the day's own weekday is the first of them.
    usual = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda w: _median(F.transform(F.filter("past", lambda p: p["weekday"] == w), lambda p: p["level"])))
    days = days.withColumn("usual", usual)
    away = F.transform("past", lambda p: F.abs(p["level"] - F.get("usual", p["weekday"])))
    figures = days.select(
        "metric",
        "day",
        "count",
        (F.col("base") * F.get("usual", F.weekday("day"))).alias("expected"),
        (F.col("base") * _median(away)).alias("spread"),
    )
    off = F.abs(F.col("count") - F.col("expected"))
    slack = 1e-9 * (F.col("count") + F.col("expected"))  # far above rounding errors, far below any real difference
    unusual = (off > limit * F.col("spread") + slack) & (off > F.col("expected") / 2 + slack)
    return figures.withColumn("alert", F.coalesce(unusual, F.lit(False)))


def second_order_curve(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How many buyers are still waiting for their second order a number of days after the first.

    Buyers with a single order are counted for as long as they were observed, then left out (a Kaplan-Meier
    estimate), so recent buyers do not look as if they never came back.
    """
    known = orders.where(F.col("member_id").isNotNull() & (F.col("create_time") < ntz(as_of)))
    per_day = known.groupBy("member_id", F.to_date("create_time").alias("day")).agg(F.count("*").alias("orders"))
    buyers = per_day.groupBy("member_id").agg(
        F.min(F.struct("day", "orders")).alias("first"), F.sort_array(F.collect_list("day")).alias("days")
    )
    wait = F.when(F.col("first.orders") > 1, 0).otherwise(F.date_diff(F.get("days", F.lit(1)), F.col("first.day")))
    observed = F.date_diff(date_lit(as_of), F.col("first.day")) - 1
    ends = buyers.select(F.coalesce(wait, observed).alias("days"), wait.isNotNull().alias("again"))
    ends = ends.groupBy("days").agg(F.count("*").alias("left"), F.count_if("again").alias("reordered"))
    every = ends.agg(F.max("days").alias("last")).where("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "last")).alias("days"))
    rows = every.join(ends, "days", "left").fillna(0)
    onwards = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("at_risk", F.sum("left").over(onwards))
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(so_far)
    return rows.select("days", "at_risk", "reordered", share.alias("waiting_share"))


def fit_rates(by_repeats: dict[int, int], by_days: dict[int, tuple[int, int]]) -> tuple[float, float]:
    """Shape and rate of the gamma distribution of buyers' order rates per day, by maximum likelihood.

    Buyers order at constant rates of their own, so their numbers of repeat orders are negative binomial.
    The likelihood needs no single buyers, only how many there are ``by_repeats``, and ``by_days`` of
    observation how many buyers and repeat orders there are.
    """
    repeats, buyers = np.array(list(by_repeats)), np.array(list(by_repeats.values()))
    days, counts = np.array(list(by_days), dtype=float), np.array(list(by_days.values()), dtype=float)

    def likelihood(shape: float, rate: float) -> float:
        gammas = np.array([math.lgamma(shape + x) for x in repeats.tolist()]) - math.lgamma(shape)
        terms = counts[:, 0] * shape * math.log(rate) - (counts[:, 0] * shape + counts[:, 1]) * np.log(rate + days)
        return float((buyers * gammas).sum() + terms.sum())

    best, step = (0.0, 4.0), 4.0
    while step > 1e-3:
        around = [(best[0] + i * step, best[1] + j * step) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        top = max((p for p in around if max(map(abs, p)) < 25), key=lambda p: likelihood(math.exp(p[0]), math.exp(p[1])))
        best, step = top, step / 2 if top == best else step
    return math.exp(best[0]), math.exp(best[1])


def _history(buyers: DataFrame, orders: str, cutoff: dt.date) -> tuple[float, float, float]:
    """Fitted shape and rate of buyers with ``orders`` before ``cutoff``, and what a day brings of all of them then."""
    seen = buyers.where(F.col(orders) > 0).withColumn("repeats", F.col(orders) - 1)
    by_repeats = {r.repeats: r.n for r in seen.groupBy("repeats").agg(F.count("*").alias("n")).collect()}
    days = F.date_diff(date_lit(cutoff), "first_day").alias("days")
    per_day = seen.groupBy(days).agg(F.count("*").alias("n"), F.sum("repeats").alias("repeats")).collect()
    if not per_day:
        return 1.0, 1.0, 0.0
    shape, rate = fit_rates(by_repeats, {r.days: (r.n, r.repeats) for r in per_day})
    return shape, rate, sum((shape * r.n + r.repeats) / (rate + r.days) for r in per_day)


def member_lifetime_value(orders: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 90) -> DataFrame:
    """Completed orders and money expected of each buyer in the ``horizon_days`` before ``as_of``, from earlier orders only.

    A buyer's rate is estimated from their own repeat orders and, the less there is of them, from what all
    buyers do (see :func:`fit_rates`).  Business grows or shrinks, so the forecast is also made for the
    period before, whose orders are known, and corrected by how far it was off in total.  Money per
    order is the buyer's average, drawn to that of all orders likewise.
    """
    checkpoint_root(orders.sparkSession)
    cutoff = as_of - dt.timedelta(days=horizon_days)
    before = cutoff - dt.timedelta(days=horizon_days)
    known = orders.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull() & (F.col("create_time") < ntz(cutoff)))
    buyers = known.groupBy("member_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("create_time") < ntz(before)).alias("early_orders"),
        F.coalesce(F.sum("pay_price"), F.lit(0)).cast("double").alias("money"),
        F.to_date(F.min("create_time")).alias("first_day"),
    )
    buyers = buyers.checkpoint()
    shape, rate, _ = _history(buyers, "orders", cutoff)
    *_, foreseen = _history(buyers, "early_orders", before)
    came = F.sum(F.when(F.col("early_orders") > 0, F.col("orders") - F.col("early_orders")))
    totals = buyers.agg(F.sum("money").alias("money"), F.sum("orders").alias("orders"), came.alias("came")).first()
    trend = (totals["came"] or 0) / (foreseen * horizon_days) if foreseen and totals["came"] else 1.0
    usual = (totals["money"] or 0.0) / (totals["orders"] or 1)
    per_day = (shape - 1 + F.col("orders")) / (rate + F.date_diff(date_lit(cutoff), "first_day"))
    price = F.greatest((F.col("money") + 50 * usual) / (F.col("orders") + 50), F.lit(0.0))
    expected = per_day * horizon_days * trend
    return buyers.select("member_id", expected.alias("expected_orders"), (expected * price).alias("expected_money"))


def run_member_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return member_lifetime_value(*read_tables(spark, folder, "shop_orders"))


def run_daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_alerts(*read_tables(spark, folder, "members", "shop_orders"))


def run_second_order_curve(spark: SparkSession, folder: str) -> DataFrame:
    return second_order_curve(*read_tables(spark, folder, "shop_orders"))
