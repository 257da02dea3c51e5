"""Daily trend reports: registrations, orders, week over week, coupon reminders, growth.

Every report filters the raw timestamp column against zone-less timestamp literals, so
the range reaches the Parquet scan as a pushed filter and row groups outside it are
skipped.  Days are the calendar dates of the stored times, with no zone conversion.

Aggregates are grouped by day, so partial aggregation leaves at most one row per day in
each map task and the shuffles carry a few rows per task whatever the table size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.workspace import new_run_folder
from shoplens.sources.sinks import deliver_json_lines, read_json_lines, write_json_lines
from shoplens.sources.tables import read_tables

# The report date of the shop's jobs ("today").
AS_OF = dt.date(2019, 11, 30)
PERIOD_DAYS = 7
VALIDITY_DAYS = 8
LOOKBACK_DAYS = 8
FREE_COUPON_ID = 1
FREE_CHANNEL = 2


def ntz(value: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a date means its midnight."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast(T.DateType())


def in_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start <= c < end`` on midnights of the two dates."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= ntz(start)) & (c < ntz(end))


def _day(c: str = "create_time") -> Column:
    return F.to_date(F.col(c)).alias("day")


def daily_registrations(members: DataFrame, as_of: dt.date = AS_OF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Registrations per day in ``[as_of - 2 periods, as_of)``; days without any are absent."""
    start = as_of - dt.timedelta(days=2 * period_days)
    return (
        members.where(in_range("create_time", start, as_of))
        .groupBy(_day())
        .agg(F.count(F.lit(1)).alias("reg_count"))
    )


def daily_orders(orders: DataFrame, as_of: dt.date = AS_OF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Orders of any status and any member per day in ``[as_of - 2 periods, as_of)``."""
    start = as_of - dt.timedelta(days=2 * period_days)
    return (
        orders.where(in_range("create_time", start, as_of))
        .groupBy(_day())
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


DAILY_SERIES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("count", T.LongType()),
    ]
)


def daily_series(members: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Daily registrations and orders of the two periods as one ``(metric, day, count)`` series."""
    regs = daily_registrations(members, as_of, period_days).select(
        F.lit("registrations").alias("metric"), "day", F.col("reg_count").alias("count")
    )
    ords = daily_orders(orders, as_of, period_days).select(
        F.lit("orders").alias("metric"), "day", F.col("order_count").alias("count")
    )
    return regs.unionByName(ords)


def week_over_week(series: DataFrame, as_of: dt.date = AS_OF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Previous and current period totals per metric, and their relative change.

    ``series`` is the output of :func:`daily_series`.  ``change`` is
    ``(current - previous) / previous`` and NULL when the previous period is empty.
    Both metrics always appear, with zero counts when a period has no rows.
    """
    spark = series.sparkSession
    split = date_lit(as_of - dt.timedelta(days=period_days))
    seeds = spark.createDataFrame([("registrations", None, 0), ("orders", None, 0)], DAILY_SERIES)
    totals = (
        series.select("metric", "day", "count")
        .unionByName(seeds)
        .groupBy("metric")
        .agg(
            F.sum(F.when(F.col("day") < split, F.col("count")).otherwise(0)).cast("long").alias("previous_count"),
            F.sum(F.when(F.col("day") >= split, F.col("count")).otherwise(0)).cast("long").alias("current_count"),
        )
    )
    return totals.select(
        "metric",
        "previous_count",
        "current_count",
        F.try_divide(
            (F.col("current_count") - F.col("previous_count")).cast("double"), F.col("previous_count").cast("double")
        ).alias("change"),
    )


def _valid_grants(grants: DataFrame, as_of: dt.date, validity_days: int, as_written: bool = False) -> DataFrame:
    end = as_of + dt.timedelta(days=1)
    start = end - dt.timedelta(days=validity_days)
    if as_written:
        # The legacy rule had no upper bound, so grants dated after as_of count too.
        return grants.where(F.col("member_id").isNotNull() & (F.col("create_time") >= ntz(start)))
    return grants.where(F.col("member_id").isNotNull() & in_range("create_time", start, end))


def free_coupon_reminders(
    grants: DataFrame,
    as_of: dt.date = AS_OF,
    validity_days: int = VALIDITY_DAYS,
    free_coupon_id: int = FREE_COUPON_ID,
    free_channel: int = FREE_CHANNEL,
    as_written: bool = False,
) -> DataFrame:
    """Free coupons given away per grant day that are still valid on ``as_of``.

    Grants of the free coupon through the give-away channel, with a member, dated in
    ``[as_of + 1 day - validity, as_of + 1 day)``.  Every grant row counts, repeats included.
    ``as_written`` keeps the legacy rule, which had no upper bound.
    """
    return (
        _valid_grants(grants, as_of, validity_days, as_written)
        .where((F.col("coupon_id") == free_coupon_id) & (F.col("coupon_channel") == free_channel))
        .groupBy(_day())
        .agg(F.count(F.lit(1)).alias("free_count"))
    )


def coupon_reminders(
    grants: DataFrame,
    as_of: dt.date = AS_OF,
    validity_days: int = VALIDITY_DAYS,
    free_coupon_id: int = FREE_COUPON_ID,
    as_written: bool = False,
) -> DataFrame:
    """Grants of every coupon but the free one per grant day, still valid on ``as_of``.

    ``as_written`` keeps the legacy rule, which had no upper bound.
    """
    return (
        _valid_grants(grants, as_of, validity_days, as_written)
        .where(F.col("coupon_id") != free_coupon_id)
        .groupBy(_day())
        .agg(F.count(F.lit(1)).alias("coupon_count"))
    )


def coupon_grant_repeats(grants: DataFrame) -> DataFrame:
    """Per grant day: grant rows, and rows recorded again (identical to an earlier row).

    The grant feed sometimes records a grant twice; this measures how often, per day, so
    that reports counting grant rows can be read with that in mind.  Identical rows are
    counted with one aggregate over all columns (partially combined in every task).
    """
    per_row = grants.groupBy(*grants.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(F.to_date("create_time").alias("day")).agg(
        F.sum("n").cast("long").alias("grants"), F.sum(F.col("n") - 1).cast("long").alias("repeated")
    )


def growth_curve_as_written(
    members: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The growth curve by the legacy rule.

    Days from ``as_of - lookback`` on with no upper bound; ``member_count`` and
    ``order_count`` are the day's highest member id and order id (standing in for running
    counts); only days with both registrations and orders appear (an inner join), so the
    GMV of other days never enters the running total, which starts from all orders
    before the first day.  A NULL price counts as 0.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    zero = F.lit(0).cast("decimal(18,2)")
    regs = (
        members.where(F.col("create_time") >= ntz(start))
        .groupBy(_day())
        .agg(F.count(F.lit(1)).alias("reg_count"), F.max("id").alias("member_count"))
    )
    sales = (
        orders.where(F.col("create_time") >= ntz(start))
        .groupBy(_day())
        .agg(F.max("order_id").alias("order_count"), F.sum(F.coalesce("origin_price", zero)).alias("value"))
    )
    opening = orders.where(F.col("create_time") < ntz(start)).agg(
        F.lit(start - dt.timedelta(days=1)).cast("date").alias("day"),
        F.lit(None).cast("long").alias("reg_count"),
        F.lit(None).cast("long").alias("member_count"),
        F.lit(None).cast("long").alias("order_count"),
        F.coalesce(F.sum(F.coalesce("origin_price", zero)), zero).alias("value"),
    )
    # The opening total is one more row before the first day; the running sum over the
    # days (a few rows) starts from it.
    series = regs.join(sales, "day").select("day", "reg_count", "member_count", "order_count", "value")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        series.unionByName(opening)
        .select(
            "day",
            F.col("reg_count").cast("long").alias("reg_count"),
            F.col("member_count").cast("long").alias("member_count"),
            F.col("order_count").cast("long").alias("order_count"),
            F.sum("value").over(running).cast("decimal(28,2)").alias("gmv"),
        )
        .where(F.col("day") >= date_lit(start))
    )


def growth_curve(
    members: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Daily growth from ``as_of - lookback`` to ``as_of`` inclusive, every day present.

    ``reg_count``: members registered that day; ``member_count``, ``order_count`` and
    ``gmv``: running totals over all history up to the end of the day (GMV sums
    ``origin_price`` of orders of any status, NULL as 0).

    All history before the first day is folded into one opening bucket, so each table is
    scanned once and the running sums run over at most ``lookback + 2`` rows.
    """
    spark = members.sparkSession
    start = as_of - dt.timedelta(days=lookback_days)
    opening = start - dt.timedelta(days=1)
    end = as_of + dt.timedelta(days=1)
    bucket = F.greatest(F.to_date("create_time"), date_lit(opening)).alias("day")
    regs = members.where(F.col("create_time") < ntz(end)).groupBy(bucket).agg(F.count(F.lit(1)).alias("reg"))
    sales = (
        orders.where(F.col("create_time") < ntz(end))
        .groupBy(bucket)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce(F.col("origin_price"), F.lit(0).cast("decimal(18,2)"))).alias("value"),
        )
    )
    calendar = spark.range(1).select(F.explode(F.sequence(date_lit(opening), date_lit(as_of))).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = calendar.join(regs, "day", "left").join(sales, "day", "left").select(
        "day",
        F.coalesce("reg", F.lit(0)).alias("reg"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("value", F.lit(0).cast("decimal(28,2)")).alias("value"),
    )
    return (
        daily.select(
            "day",
            F.col("reg").cast("long").alias("reg_count"),
            F.sum("reg").over(running).cast("long").alias("member_count"),
            F.sum("orders").over(running).cast("long").alias("order_count"),
            F.sum("value").over(running).cast("decimal(28,2)").alias("gmv"),
        )
        .where(F.col("day") >= date_lit(start))
    )


# ---- runners over a folder of tables -------------------------------------------------


def run_daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    (members,) = read_tables(spark, folder, "members")
    return daily_registrations(members)


def run_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    (orders,) = read_tables(spark, folder, "shop_orders")
    return daily_orders(orders)


def run_week_over_week(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Deliver the daily series as JSON lines, then compare the two periods from the delivery."""
    members, orders = read_tables(spark, folder, "members", "shop_orders")
    path = write_json_lines(daily_series(members, orders), out or new_run_folder(spark, "daily_series"))
    return week_over_week(read_json_lines(spark, path, DAILY_SERIES))


def run_free_coupon_reminders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    (grants,) = read_tables(spark, folder, "coupon_grants")
    return deliver_json_lines(free_coupon_reminders(grants), out or new_run_folder(spark, "free_coupon_reminders"))


def run_coupon_reminders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    (grants,) = read_tables(spark, folder, "coupon_grants")
    return deliver_json_lines(coupon_reminders(grants), out or new_run_folder(spark, "coupon_reminders"))


def run_coupon_grant_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_grant_repeats(*read_tables(spark, folder, "coupon_grants"))


def run_growth_curve(spark: SparkSession, folder: str) -> DataFrame:
    return growth_curve(*read_tables(spark, folder, "members", "shop_orders"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

DAILY_REGISTRATIONS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS reg_count FROM members
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
GROUP BY 1
"""

DAILY_ORDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS order_count FROM shop_orders
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
GROUP BY 1
"""

WEEK_OVER_WEEK_SQL = """
WITH c AS (
  SELECT 'registrations' AS metric,
    count(*) FILTER (WHERE create_time >= TIMESTAMP '2019-11-16' AND create_time < TIMESTAMP '2019-11-23') AS p,
    count(*) FILTER (WHERE create_time >= TIMESTAMP '2019-11-23' AND create_time < TIMESTAMP '2019-11-30') AS c
  FROM members
  UNION ALL
  SELECT 'orders',
    count(*) FILTER (WHERE create_time >= TIMESTAMP '2019-11-16' AND create_time < TIMESTAMP '2019-11-23'),
    count(*) FILTER (WHERE create_time >= TIMESTAMP '2019-11-23' AND create_time < TIMESTAMP '2019-11-30')
  FROM shop_orders
)
SELECT metric, p::BIGINT AS previous_count, c::BIGINT AS current_count,
       CASE WHEN p = 0 THEN NULL ELSE (c - p)::DOUBLE / p END AS change
FROM c
"""

FREE_COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS free_count FROM coupon_grants
WHERE coupon_id = 1 AND coupon_channel = 2 AND member_id IS NOT NULL
  AND create_time >= TIMESTAMP '2019-11-23 00:00:00' AND create_time < TIMESTAMP '2019-12-01 00:00:00'
GROUP BY 1
"""

COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS coupon_count FROM coupon_grants
WHERE coupon_id <> 1 AND member_id IS NOT NULL
  AND create_time >= TIMESTAMP '2019-11-23 00:00:00' AND create_time < TIMESTAMP '2019-12-01 00:00:00'
GROUP BY 1
"""

GROWTH_CURVE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-11-22', DATE '2019-12-01', INTERVAL 1 DAY) t(d)
)
SELECT day,
  (SELECT count(*) FROM members WHERE CAST(create_time AS DATE) = day)::BIGINT AS reg_count,
  (SELECT count(*) FROM members WHERE create_time < day + INTERVAL 1 DAY)::BIGINT AS member_count,
  (SELECT count(*) FROM shop_orders WHERE create_time < day + INTERVAL 1 DAY)::BIGINT AS order_count,
  (SELECT coalesce(sum(coalesce(origin_price, 0)), 0) FROM shop_orders
    WHERE create_time < day + INTERVAL 1 DAY)::DECIMAL(28,2) AS gmv
FROM days
"""

COUPON_GRANT_REPEATS_SQL = """
SELECT CAST(create_time AS DATE) AS day, sum(n)::BIGINT AS grants, sum(n - 1)::BIGINT AS repeated FROM (
  SELECT member_id, coupon_id, coupon_channel, create_time, count(*) AS n
  FROM coupon_grants GROUP BY ALL
) GROUP BY 1
"""
