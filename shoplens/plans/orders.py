"""Order, goods, delivery and feedback analytics.

Per-member figures are hash aggregates on ``member_id``; per-day figures aggregate on
the calendar day.  Where a join follows an aggregation (cohorts, channel conversion,
first-order delay) the fact side is reduced to one row per member (or per member and
month) first, so a member that owns a third of all orders crosses the join as a handful
of rows, not as a third of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import dates as D
from shoplens.operators.pairs import top_pairs
from shoplens.plans.trends import AS_OF, VALIDITY_DAYS, date_lit, in_range, ntz
from shoplens.sources.tables import read_tables

COMPLETED_STATUS = 2


def _buyers(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("member_id").isNotNull())


def latest_order_per_member(orders: DataFrame) -> DataFrame:
    """Each buyer's most recent order (ties to the highest order id) as stored."""
    latest = _buyers(orders).groupBy("member_id").agg(
        F.max(F.struct("create_time", "order_id", "order_status", "pay_price")).alias("o")
    )
    return latest.select("member_id", "o.order_id", "o.order_status", "o.pay_price", "o.create_time")


def top_commodities(goods: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commodities found in the most distinct orders, ties by commodity id."""
    counts = (
        goods.where(F.col("commodity_id").isNotNull())
        .select("commodity_id", "order_id")
        .distinct()
        .groupBy("commodity_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return counts.orderBy(F.desc("order_count"), F.asc("commodity_id")).limit(k)


def commodity_pairs(goods: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs of different commodities bought together in the most orders."""
    baskets = goods.where(F.col("commodity_id").isNotNull()).select("order_id", "commodity_id").distinct()
    return top_pairs(baskets, "order_id", "commodity_id", k).select(
        F.col("item_a").alias("commodity_a"), F.col("item_b").alias("commodity_b"), F.col("together").alias("pair_orders")
    )


def daily_order_totals(orders: DataFrame, completed_status: int = COMPLETED_STATUS) -> DataFrame:
    """Per order day: orders, completed orders, distinct buyers, list value and paid value."""
    return orders.groupBy(F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status") == completed_status, 1)).alias("completed"),
        F.countDistinct("member_id").alias("buyers"),
        F.sum("origin_price").cast("decimal(28,2)").alias("gmv"),
        F.sum("pay_price").cast("decimal(28,2)").alias("paid"),
    )


def monthly_cohort_retention(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Registration-month cohorts and how many of their members ordered in each later month."""
    cohorts = members.where(F.col("create_time").isNotNull()).select(
        F.col("id").alias("member_id"), F.trunc(F.to_date("create_time"), "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        _buyers(orders)
        .select("member_id", F.trunc(F.to_date("create_time"), "month").alias("order_month"))
        .distinct()
    )
    months = (F.year("order_month") - F.year("cohort_month")) * 12 + (F.month("order_month") - F.month("cohort_month"))
    active = (
        cohorts.join(active_months, "member_id")
        .select("cohort_month", months.alias("months_since"), "member_id")
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_members"
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Repeat buyers' mean days between consecutive orders: (last - first) / (orders - 1)."""
    per = _buyers(orders).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("create_time").alias("first"),
        F.max("create_time").alias("last"),
    )
    span_days = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")).cast("double") / 86_400_000_000.0
    return per.where(F.col("order_count") >= 2).select(
        "member_id", "order_count", (span_days / (F.col("order_count") - 1)).alias("mean_gap_days")
    )


def channel_conversion(members: DataFrame, orders: DataFrame, completed_status: int = COMPLETED_STATUS) -> DataFrame:
    """Per registration channel: members, buyers and repeat buyers of completed orders, and
    the share who bought.  Orders of unknown members are ignored."""
    bought = (
        _buyers(orders)
        .where(F.col("order_status") == completed_status)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = members.select(F.col("id").alias("member_id"), "member_channel").join(bought, "member_id", "left")
    return joined.groupBy("member_channel").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("n") >= 1, 1)).alias("buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"),
    ).withColumn("conversion", F.col("buyers").cast("double") / F.col("members").cast("double"))


def open_deliveries(deliveries: DataFrame, as_of: dt.date | dt.datetime = AS_OF, max_hours: int = 24) -> DataFrame:
    """Deliveries picked up more than ``max_hours`` before ``as_of`` with no arrival yet."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    cutoff = as_of - dt.timedelta(hours=max_hours)
    rows = (
        deliveries.where(F.col("pick_time").isNotNull() & (F.col("pick_time") < ntz(cutoff)) & F.col("arrive_time").isNull())
        .select("member_id", "pick_time")
        .distinct()
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("pick_time"), ntz(as_of)).cast("double") / 3_600_000_000.0
    return rows.select("member_id", "pick_time", hours.alias("hours_open"))


def feedback_type_breakdown(feedback: DataFrame) -> DataFrame:
    """Members per type of their latest (highest-id) feedback entry; NULL is its own type."""
    latest = (
        feedback.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.max_by("feedback_type", "id").alias("feedback_type"))
    )
    return latest.groupBy("feedback_type").agg(F.count(F.lit(1)).alias("members"))


def recency_frequency_money(
    orders: DataFrame, as_of: dt.date = AS_OF, completed_status: int = COMPLETED_STATUS
) -> DataFrame:
    """Recency (days), frequency and money of each buyer's completed orders up to ``as_of``."""
    end = as_of + dt.timedelta(days=1)
    per = (
        _buyers(orders)
        .where((F.col("order_status") == completed_status) & (F.col("create_time") < ntz(end)))
        .groupBy("member_id")
        .agg(
            F.max("create_time").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("pay_price").cast("decimal(28,2)").alias("monetary"),
        )
    )
    return per.select(
        "member_id", F.datediff(date_lit(as_of), F.to_date("last")).alias("recency_days"), "frequency", "monetary"
    )


def order_count_histogram(orders: DataFrame) -> DataFrame:
    """How many buyers placed exactly ``n`` orders, for every ``n`` that occurs."""
    per = _buyers(orders).groupBy("member_id").agg(F.count(F.lit(1)).alias("order_count"))
    return per.groupBy("order_count").agg(F.count(F.lit(1)).alias("buyers"))


def weekday_order_profile(orders: DataFrame) -> DataFrame:
    """Orders, distinct buyers and list value per weekday (1 Monday to 7 Sunday)."""
    return (
        orders.where(F.col("create_time").isNotNull())
        .groupBy(D.weekday_number("create_time").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("member_id").alias("buyers"),
            F.sum("origin_price").cast("decimal(28,2)").alias("gmv"),
        )
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            F.element_at(F.array(*[F.lit(x) for x in D.WEEKDAY_NAMES]), F.col("weekday")).alias("weekday_name"),
            "order_count",
            "buyers",
            "gmv",
        )
    )


def first_order_delay_days(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from each member's registration to their first order (any status)."""
    first = _buyers(orders).groupBy("member_id").agg(F.to_date(F.min("create_time")).alias("first_order_day"))
    regs = members.select(F.col("id").alias("member_id"), F.to_date("create_time").alias("reg_day"))
    return regs.join(first, "member_id").select(
        "member_id", "reg_day", "first_order_day", F.datediff("first_order_day", "reg_day").alias("delay_days")
    )


def expiring_coupons_by_member(grants: DataFrame, as_of: dt.date = AS_OF, validity_days: int = VALIDITY_DAYS) -> DataFrame:
    """Per member, grants still valid on ``as_of`` and when the first of them expires."""
    end = as_of + dt.timedelta(days=1)
    start = end - dt.timedelta(days=validity_days)
    return (
        grants.where(F.col("member_id").isNotNull() & in_range("create_time", start, end))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("valid_count"), F.min("create_time").alias("first"))
        .select("member_id", "valid_count", D.shift("first", "DAY", validity_days).alias("next_expiry"))
    )


def delivery_sla_breaches(deliveries: DataFrame, limit_seconds: float = 3600) -> DataFrame:
    """Per pickup day, completed deliveries and those that took longer than ``limit_seconds``."""
    taken = F.timestamp_diff("MICROSECOND", F.col("pick_time"), F.col("arrive_time"))
    done = deliveries.where(F.col("arrive_time") >= F.col("pick_time")).distinct()
    breaches = F.count_if(taken > F.lit(round(limit_seconds * 1_000_000)))
    return done.groupBy(F.to_date("pick_time").alias("day")).agg(
        F.count("*").alias("deliveries"), breaches.alias("breaches"), (breaches / F.count("*")).alias("breach_share")
    )


def commodity_recommendations(
    orders: DataFrame, goods: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 30, k: int = 10
) -> DataFrame:
    """For every buyer the ``k`` commodities with the most buyers that they have not bought yet.

    Only orders before ``as_of`` less ``horizon_days`` are learned from, so the days after can judge
    the result.  A buyer of ``m`` commodities is matched with the first ``k + m`` places of the
    ranking, which always hold ``k`` new ones: the work grows with what was bought, not with buyers
    times commodities.  The ranking itself is one task over one row a commodity.
    """
    past = orders.where(F.col("member_id").isNotNull() & (F.col("create_time") < ntz(as_of - dt.timedelta(days=horizon_days))))
    lines = goods.where(F.col("commodity_id").isNotNull())
    bought = past.select("order_id", "member_id").join(lines, "order_id").select("member_id", "commodity_id").distinct()
    buyers = bought.groupBy("commodity_id").agg(F.count("*").alias("buyers"))
    place = F.row_number().over(Window.orderBy(F.desc("buyers"), "commodity_id"))
    ranking = buyers.select("commodity_id", place.alias("place"))
    offered = bought.groupBy("member_id").agg(F.count("*").alias("own"))
    offered = offered.select("member_id", F.explode(F.sequence(F.lit(1), F.col("own").cast("int") + k)).alias("place"))
    new = offered.join(ranking, "place").join(bought, ["member_id", "commodity_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("member_id", "rank", "commodity_id")


# ---- runners over a folder of tables -------------------------------------------------


def run_latest_order_per_member(spark: SparkSession, folder: str) -> DataFrame:
    return latest_order_per_member(*read_tables(spark, folder, "shop_orders"))


def run_top_commodities(spark: SparkSession, folder: str) -> DataFrame:
    return top_commodities(*read_tables(spark, folder, "order_goods"))


def run_commodity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return commodity_pairs(*read_tables(spark, folder, "order_goods"))


def run_daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_totals(*read_tables(spark, folder, "shop_orders"))


def run_monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_cohort_retention(*read_tables(spark, folder, "members", "shop_orders"))


def run_reorder_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_gaps(*read_tables(spark, folder, "shop_orders"))


def run_channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return channel_conversion(*read_tables(spark, folder, "members", "shop_orders"))


def run_open_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return open_deliveries(*read_tables(spark, folder, "deliveries"))


def run_feedback_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_type_breakdown(*read_tables(spark, folder, "feedback"))


def run_recency_frequency_money(spark: SparkSession, folder: str) -> DataFrame:
    return recency_frequency_money(*read_tables(spark, folder, "shop_orders"))


def run_order_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return order_count_histogram(*read_tables(spark, folder, "shop_orders"))


def run_weekday_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_order_profile(*read_tables(spark, folder, "shop_orders"))


def run_first_order_delay_days(spark: SparkSession, folder: str) -> DataFrame:
    return first_order_delay_days(*read_tables(spark, folder, "members", "shop_orders"))


def run_expiring_coupons_by_member(spark: SparkSession, folder: str) -> DataFrame:
    return expiring_coupons_by_member(*read_tables(spark, folder, "coupon_grants"))


def run_delivery_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_sla_breaches(*read_tables(spark, folder, "deliveries"))


def run_commodity_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return commodity_recommendations(*read_tables(spark, folder, "shop_orders", "order_goods"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

LATEST_ORDER_PER_MEMBER_SQL = """
SELECT member_id, order_id, order_status, pay_price, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY create_time DESC, order_id DESC) AS rn
  FROM shop_orders WHERE member_id IS NOT NULL
) WHERE rn = 1
"""

TOP_COMMODITIES_SQL = """
SELECT commodity_id, count(DISTINCT order_id)::BIGINT AS order_count FROM order_goods
WHERE commodity_id IS NOT NULL GROUP BY commodity_id ORDER BY order_count DESC, commodity_id LIMIT 10
"""

COMMODITY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, commodity_id FROM order_goods WHERE commodity_id IS NOT NULL)
SELECT x.commodity_id AS commodity_a, y.commodity_id AS commodity_b, count(*)::BIGINT AS pair_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.commodity_id < y.commodity_id
GROUP BY 1, 2 ORDER BY pair_orders DESC, commodity_a, commodity_b LIMIT 100
"""

DAILY_ORDER_TOTALS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE order_status = 2)::BIGINT AS completed,
       count(DISTINCT member_id)::BIGINT AS buyers,
       sum(origin_price)::DECIMAL(28,2) AS gmv, sum(pay_price)::DECIMAL(28,2) AS paid
FROM shop_orders GROUP BY 1
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT id AS member_id, date_trunc('month', create_time)::DATE AS cohort_month FROM members
  WHERE create_time IS NOT NULL
), s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT c.cohort_month,
         (date_part('year', o.create_time) - date_part('year', c.cohort_month)) * 12
           + date_part('month', o.create_time) - date_part('month', c.cohort_month) AS months_since,
         c.member_id
  FROM c JOIN shop_orders o ON o.member_id = c.member_id
)
SELECT a.cohort_month, months_since::INT AS months_since, s.cohort_size,
       count(DISTINCT member_id)::BIGINT AS active_members
FROM a JOIN s USING (cohort_month) WHERE months_since >= 0 GROUP BY 1, 2, 3
"""

REORDER_GAPS_SQL = """
SELECT member_id, count(*)::BIGINT AS order_count,
       (epoch_us(max(create_time)) - epoch_us(min(create_time)))::DOUBLE / 86400000000.0 / (count(*) - 1)
         AS mean_gap_days
FROM shop_orders WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) >= 2
"""

CHANNEL_CONVERSION_SQL = """
WITH b AS (
  SELECT member_id, count(*) AS n FROM shop_orders
  WHERE member_id IS NOT NULL AND order_status = 2 GROUP BY member_id
)
SELECT m.member_channel, count(*)::BIGINT AS members,
       count(*) FILTER (WHERE b.n >= 1)::BIGINT AS buyers,
       count(*) FILTER (WHERE b.n >= 2)::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE b.n >= 1))::DOUBLE / count(*) AS conversion
FROM members m LEFT JOIN b ON b.member_id = m.id GROUP BY m.member_channel
"""

OPEN_DELIVERIES_SQL = """
SELECT DISTINCT member_id, pick_time,
       (epoch_us(TIMESTAMP '2019-11-30 00:00:00') - epoch_us(pick_time))::DOUBLE / 3600000000.0 AS hours_open
FROM deliveries
WHERE pick_time IS NOT NULL AND pick_time < TIMESTAMP '2019-11-29 00:00:00' AND arrive_time IS NULL
"""

FEEDBACK_TYPE_BREAKDOWN_SQL = """
WITH l AS (
  SELECT f.member_id, f.feedback_type FROM feedback f
  JOIN (SELECT member_id, max(id) AS id FROM feedback WHERE member_id IS NOT NULL GROUP BY 1) m USING (member_id, id)
)
SELECT feedback_type, count(*)::BIGINT AS members FROM l GROUP BY feedback_type
"""

RECENCY_FREQUENCY_MONEY_SQL = """
SELECT member_id, date_diff('day', CAST(max(create_time) AS DATE), DATE '2019-11-30')::INT AS recency_days,
       count(*)::BIGINT AS frequency, sum(pay_price)::DECIMAL(28,2) AS monetary
FROM shop_orders
WHERE member_id IS NOT NULL AND order_status = 2 AND create_time < TIMESTAMP '2019-12-01 00:00:00'
GROUP BY member_id
"""

ORDER_COUNT_HISTOGRAM_SQL = """
SELECT n::BIGINT AS order_count, count(*)::BIGINT AS buyers FROM (
  SELECT member_id, count(*) AS n FROM shop_orders WHERE member_id IS NOT NULL GROUP BY member_id
) GROUP BY n
"""

WEEKDAY_ORDER_PROFILE_SQL = """
SELECT isodow(create_time)::INT AS weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(create_time)] AS weekday_name,
       count(*)::BIGINT AS order_count, count(DISTINCT member_id)::BIGINT AS buyers,
       sum(origin_price)::DECIMAL(28,2) AS gmv
FROM shop_orders WHERE create_time IS NOT NULL GROUP BY 1, 2
"""

FIRST_ORDER_DELAY_DAYS_SQL = """
SELECT m.id AS member_id, CAST(m.create_time AS DATE) AS reg_day, f.d AS first_order_day,
       date_diff('day', CAST(m.create_time AS DATE), f.d)::INT AS delay_days
FROM members m JOIN (
  SELECT member_id, CAST(min(create_time) AS DATE) AS d FROM shop_orders WHERE member_id IS NOT NULL GROUP BY 1
) f ON f.member_id = m.id
"""

EXPIRING_COUPONS_BY_MEMBER_SQL = """
SELECT member_id, count(*)::BIGINT AS valid_count, min(create_time) + INTERVAL 8 DAY AS next_expiry
FROM coupon_grants
WHERE member_id IS NOT NULL
  AND create_time >= TIMESTAMP '2019-11-23 00:00:00' AND create_time < TIMESTAMP '2019-12-01 00:00:00'
GROUP BY member_id
"""

DELIVERY_SLA_BREACHES_SQL = """
SELECT CAST(pick_time AS DATE) AS day, count(*)::BIGINT AS deliveries,
       count(*) FILTER (arrive_time - pick_time > INTERVAL 3600 SECOND)::BIGINT AS breaches,
       count(*) FILTER (arrive_time - pick_time > INTERVAL 3600 SECOND) / count(*) AS breach_share
FROM (SELECT DISTINCT * FROM deliveries WHERE arrive_time >= pick_time) GROUP BY 1
"""
