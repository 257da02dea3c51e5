"""What members did before and after: carts left behind, visits that sell, coupons that bring orders.

All jobs match events of one member by time.  A store's walk-in account can hold a large part of
all events, so no job sorts or joins a whole member: rows meet per member and day, and only one
row a day is carried over to the member's other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import action_stage, present
from shoplens.plans.reports import FUNNEL_STAGES
from shoplens.plans.trends import AS_OF, LOOKBACK_DAYS, VALIDITY_DAYS, in_range
from shoplens.sources.tables import read_tables

COMPLETED_STATUS = 2
CART_STAGE = "add_cart"


def cart_reminders(
    actions: DataFrame, orders: DataFrame, members: DataFrame, as_of: dt.date = AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Members who put goods in the cart in the last ``days`` days and have not ordered since."""
    end = as_of + dt.timedelta(days=1)
    carts = (
        actions.where(
            F.col("member_id").isNotNull()
            & in_range("ts", end - dt.timedelta(days=days), end)
            & (action_stage("stage") == CART_STAGE)
        )
        .groupBy("member_id")
        .agg(F.max("ts").alias("last_cart_time"), F.count_distinct("action_id").alias("cart_events"))
    )
    last_orders = (
        orders.where(in_range("create_time", end - dt.timedelta(days=days), end))
        .groupBy("member_id")
        .agg(F.max("create_time").alias("last_order"))
    )
    phones = members.select(F.col("id").alias("member_id"), present("phone").alias("phone"))
    return (
        carts.join(last_orders, "member_id", "left")
        .where(F.col("last_order").isNull() | (F.col("last_order") < F.col("last_cart_time")))
        .join(phones, "member_id", "left")
        .select("member_id", "phone", "last_cart_time", "cart_events")
    )


def funnel_by_day(actions: DataFrame) -> DataFrame:
    """Distinct members per event day and funnel stage, however late an event was received."""
    stage = action_stage("stage")
    known = actions.where(F.col("member_id").isNotNull() & stage.isin(*FUNNEL_STAGES))
    return known.groupBy(F.to_date("ts").alias("day"), stage.alias("stage")).agg(
        F.count_distinct("member_id").alias("members")
    )


def funnel_late_events(actions: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per event day and funnel stage, its members, and those whose rows all came later than ``max_delay_hours``.

    These are the members that a streaming funnel with this delay limit leaves out.
    """
    stage = action_stage("stage")
    late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_time")) > max_delay_hours * 3_600_000_000
    known = actions.where(F.col("member_id").isNotNull() & stage.isin(*FUNNEL_STAGES))
    per_member = known.groupBy(F.to_date("ts").alias("day"), stage.alias("stage"), "member_id").agg(F.every(late).alias("late"))
    return per_member.groupBy("day", "stage").agg(F.count("*").alias("members"), F.count_if("late").alias("left_out"))


def _funnel_events(actions: DataFrame) -> DataFrame:
    """``(member_id, ts, stage)`` of each event's earliest-received copy, if it has a member and a funnel stage."""
    first = actions.groupBy("action_id").agg(F.min_by(F.struct("member_id", "stage", "ts"), "received_time").alias("e"))
    events = first.select("e.member_id", "e.ts", action_stage("e.stage").alias("stage"))
    return events.where(F.col("member_id").isNotNull() & F.col("stage").isin(*FUNNEL_STAGES))


def paths_to_order(actions: DataFrame, orders: DataFrame, lookback_days: int = 7, max_steps: int = 4) -> DataFrame:
    """How many completed orders each sequence of up to ``max_steps`` funnel stages led to.

    A sequence leads to an order if its member has events of these stages, one after the other, in the
    ``lookback_days`` before the order.  It does so exactly if its latest possible beginning lies in that time.  The
    latest beginning of a sequence that ends with some event is that of the sequence without its last stage, just
    before the event.  So one pass over a member's events in order of time, with a running maximum for each
    sequence, finds all of them, and neither events nor orders are paired with each other.

    Events are filed under the period of ``lookback_days`` they lie in and under the next one, which is all that the orders of
    a period look back on.  A member with a large part of all rows is thus spread over many tasks.
    """
    length = lookback_days * 86_400_000_000
    sold = orders.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull())
    # An order sees events of its own microsecond; an event only sees earlier ones.
    placed = sold.select("member_id", (_micros("create_time") + 1).alias("at"), F.lit(None).cast("string").alias("stage"))
    placed = placed.withColumn("period", F.expr(f"(at - 1) div {length}"))
    events = _funnel_events(actions).select("member_id", _micros("ts").alias("at"), "stage").distinct()
    filed = events.withColumn("period", F.explode(F.array(F.expr(f"at div {length}"), F.expr(f"at div {length} + 1"))))
    filed = filed.join(placed.select("member_id", "period").distinct(), ["member_id", "period"], "left_semi")

    earlier = Window.partitionBy("member_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows, begins = placed.unionByName(filed), {(): F.col("at")}
    names: list[tuple[str, ...]] = []
    for _ in range(max_steps):
        longer = {(*path, stage): F.max(F.when(F.col("stage") == stage, begin)).over(earlier) for path, begin in begins.items() for stage in FUNNEL_STAGES}
        columns = {f"p{len(names) + i}": begin for i, begin in enumerate(longer.values())}
        rows = rows.withColumns(columns)
        begins = dict(zip(longer, map(F.col, columns), strict=True))
        names += longer
    found = [
        F.when(F.col(f"p{i}") >= F.col("at") - 1 - length, F.struct(F.lit(" > ".join(path)).alias("path"), F.lit(len(path)).alias("steps")))
        for i, path in enumerate(names)
    ]
    # Every order also counts for the empty path, whose orders are thus all there are.
    found.append(F.struct(F.lit("").alias("path"), F.lit(0).alias("steps")))
    paths = rows.where("stage IS NULL").select(F.explode(F.array_compact(F.array(*found))).alias("p"))
    counts = paths.groupBy("p").agg(F.count("*").alias("orders"))
    share = F.col("orders") / F.max(F.when(F.col("p.steps") == 0, F.col("orders"))).over(Window.partitionBy())
    return counts.select("p.path", "p.steps", "orders", share.alias("order_share")).where("steps > 0")


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))


def order_attribution(orders: DataFrame, actions: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Every completed order with its member's latest funnel event in the ``lookback_days`` before it.

    The event is looked for among the member's events of the order's own day first, then as the
    last event of the latest day before that has one.
    """
    first = actions.groupBy("action_id").agg(
        F.min_by(F.struct("member_id", "stage", "ts"), "received_time").alias("e")
    )
    seen = F.struct(F.col("e.ts").alias("ts"), "action_id", action_stage("e.stage").alias("stage"))
    events = first.where(F.col("e.member_id").isNotNull() & action_stage("e.stage").isin(*FUNNEL_STAGES)).select(
        F.col("e.member_id").alias("member_id"), F.col("e.ts").alias("at"), seen.alias("seen")
    )
    sold = orders.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull())
    both = events.unionByName(
        sold.select("member_id", F.col("create_time").alias("at"), "order_id", F.lit(True).alias("sold")),
        allowMissingColumns=True,
    ).withColumn("day", F.to_date("at"))

    same_day = Window.partitionBy("member_id", "day").orderBy("at", F.col("sold").asc_nulls_first(), "seen.action_id")
    placed = both.withColumn("latest", F.last("seen", ignorenulls=True).over(same_day)).where("sold")
    earlier = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("member_id", "day").agg(F.max("seen").alias("seen"))
    days = days.select("member_id", "day", F.last("seen", ignorenulls=True).over(earlier).alias("before"))

    found = placed.join(days, ["member_id", "day"]).withColumn("event", F.coalesce("latest", "before"))
    recent = F.col("event.ts") >= F.timestamp_add("DAY", F.lit(-lookback_days), F.col("at"))
    event = found.withColumn("event", F.when(recent, F.col("event")))
    return event.select(
        "order_id", "member_id", "event.action_id", "event.stage", F.col("event.ts").alias("action_time")
    )


def _totals_before(points: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """``points`` with ``before``: the aggregates ``totals`` over the member's earlier points of the same period.

    Of points at the same time, those of orders (with ``sold_at``) come last.
    """
    earlier = Window.partitionBy("member_id", "period").orderBy("at", F.col("sold_at").asc_nulls_first())
    earlier = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.withColumn("before", F.struct(*[total.over(earlier).alias(name) for name, total in totals.items()]))


def coupon_response(grants: DataFrame, orders: DataFrame, validity_days: int = VALIDITY_DAYS) -> DataFrame:
    """Per coupon: grants, how many were followed by a completed order while valid, and these orders' money.

    Orders are counted as differences of running totals and never joined with the grants.  Grants of a coupon
    that follow each other while valid make one stretch of time, so each order counts once a coupon.

    Grants and orders are filed under the period they lie in and under that of ``validity_days`` later, often the same
    one.  So a period has all grants that its orders can answer, and all orders that can answer a grant that ends in
    it.  A member with a large part of all rows is thus spread over many tasks.
    """

    def period(days_later: int) -> Column:
        return F.floor((F.unix_date(F.to_date("at")) + days_later) / (2 * max(validity_days, 1)))

    def expiry(at: str) -> Column:
        return F.timestamp_add("DAY", F.lit(validity_days), F.col(at))

    def filed(rows: DataFrame) -> DataFrame:
        periods = F.array_distinct(F.array(period(0), period(validity_days)))
        return rows.where("at is not null").withColumn("period", F.explode(periods))

    given = grants.where(F.col("member_id").isNotNull() & F.col("coupon_id").isNotNull()).distinct()
    given = filed(given.select("member_id", "coupon_id", F.col("create_time").alias("at")))
    of_coupon = Window.partitionBy("member_id", "coupon_id", "period").orderBy("at")
    given = given.withColumns({"previous": F.lag("at").over(of_coupon), "next": F.lead("at").over(of_coupon)})
    begins = F.col("previous").isNull() | (expiry("previous") < F.col("at"))
    ends = F.col("next").isNull() | (expiry("at") < F.col("next"))
    # A stretch counts the orders before its end (1) without those before its beginning (-1).
    start = F.when(begins, F.struct("at", F.lit(-1).alias("sign"), F.lit(None).cast("timestamp_ntz").alias("given_at")))
    end = F.struct(expiry("at").alias("at"), ends.cast("int").alias("sign"), F.col("at").alias("given_at"))
    marks = given.select("member_id", "period", "coupon_id", F.inline(F.array_compact(F.array(start, end))))

    # What lies in another period is counted there.
    here = F.col("period") == period(0)
    marks = marks.withColumn("given_at", F.when(here, F.col("given_at"))).where("sign <> 0 or given_at is not null")
    sold = orders.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull())
    sold = filed(sold.select("member_id", F.col("create_time").alias("at"), F.col("pay_price").cast("decimal(18,2)").alias("money")))
    sold = sold.select("member_id", "period", "at", F.col("at").alias("sold_at"), F.when(here, 1).alias("own"), F.when(here, F.col("money")).alias("money"))

    totals = {"orders": F.count("own"), "priced": F.count("money"), "money": F.sum("money"), "sold_at": F.max("sold_at")}
    marks = _totals_before(marks.unionByName(sold, allowMissingColumns=True), totals).where("coupon_id is not null")
    total = {c: F.sum(F.col("sign") * F.col(f"before.{c}")) for c in ("orders", "priced", "money")}
    answered = F.count_if(F.col("before.sold_at") >= F.col("given_at"))
    return marks.groupBy("coupon_id").agg(
        F.count("given_at").alias("grants"),
        answered.alias("answered"),
        (answered / F.count("given_at")).alias("answered_share"),
        total["orders"].alias("orders"),
        F.when(total["priced"] > 0, total["money"]).cast("decimal(28,2)").alias("order_money"),
    )


# ---- runners over a folder of tables -------------------------------------------------


def run_funnel_late_events(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_late_events(*read_tables(spark, folder, "member_actions"))


def run_paths_to_order(spark: SparkSession, folder: str) -> DataFrame:
    return paths_to_order(*read_tables(spark, folder, "member_actions", "shop_orders"))


def run_cart_reminders(spark: SparkSession, folder: str) -> DataFrame:
    return cart_reminders(*read_tables(spark, folder, "member_actions", "shop_orders", "members"))


def run_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_by_day(*read_tables(spark, folder, "member_actions"))


def run_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return order_attribution(*read_tables(spark, folder, "shop_orders", "member_actions"))


def run_coupon_response(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_response(*read_tables(spark, folder, "coupon_grants", "shop_orders"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

CART_REMINDERS_SQL = """
WITH carts AS (
  SELECT member_id, max(ts) AS last_cart_time, count(DISTINCT action_id)::BIGINT AS cart_events
  FROM member_actions
  WHERE member_id IS NOT NULL AND lower(trim(stage)) = 'add_cart' AND ts >= '2019-11-23' AND ts < '2019-12-01'
  GROUP BY member_id
)
SELECT c.member_id, nullif(m.phone, 'null') AS phone, last_cart_time, cart_events
FROM carts c LEFT JOIN members m ON m.id = c.member_id
WHERE NOT EXISTS (
  SELECT 1 FROM shop_orders o
  WHERE o.member_id = c.member_id AND o.create_time >= c.last_cart_time AND o.create_time < '2019-12-01'
)
"""

FUNNEL_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, lower(trim(stage)) AS stage, count(DISTINCT member_id)::BIGINT AS members
FROM member_actions
WHERE member_id IS NOT NULL AND lower(trim(stage)) IN ('present', 'click', 'add_cart')
GROUP BY 1, 2
"""

ORDER_ATTRIBUTION_SQL = """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_time) AS copy FROM member_actions
), events AS (
  SELECT action_id, member_id, lower(trim(stage)) AS stage, ts FROM copies
  WHERE copy = 1 AND member_id IS NOT NULL AND lower(trim(stage)) IN ('present', 'click', 'add_cart')
), ranked AS (
  SELECT o.order_id, o.member_id, e.action_id, e.stage, e.ts,
         row_number() OVER (PARTITION BY o.order_id ORDER BY e.ts DESC NULLS LAST, e.action_id DESC) AS n
  FROM shop_orders o LEFT JOIN events e
    ON e.member_id = o.member_id AND e.ts BETWEEN o.create_time - INTERVAL 7 DAY AND o.create_time
  WHERE o.order_status = 2 AND o.member_id IS NOT NULL
)
SELECT order_id, member_id, action_id, stage, ts AS action_time FROM ranked WHERE n = 1
"""

COUPON_RESPONSE_SQL = """
WITH given AS (
  SELECT *, row_number() OVER () AS grant_no FROM (SELECT DISTINCT * FROM coupon_grants WHERE member_id IS NOT NULL)
), pairs AS (
  SELECT g.coupon_id, g.grant_no, o.order_id, o.pay_price
  FROM given g JOIN shop_orders o
    ON o.member_id = g.member_id AND o.order_status = 2
   AND o.create_time >= g.create_time AND o.create_time < g.create_time + INTERVAL 8 DAY
), money AS (
  SELECT coupon_id, count(*) AS orders, sum(pay_price) AS order_money
  FROM (SELECT DISTINCT coupon_id, order_id, pay_price FROM pairs) GROUP BY coupon_id
), answers AS (
  SELECT coupon_id, count(DISTINCT grant_no) AS answered FROM pairs GROUP BY coupon_id
)
SELECT coupon_id, count(*)::BIGINT AS grants, coalesce(any_value(answered), 0)::BIGINT AS answered,
       coalesce(any_value(answered), 0) / count(*) AS answered_share,
       coalesce(any_value(orders), 0)::BIGINT AS orders, any_value(order_money)::DECIMAL(28,2) AS order_money
FROM given LEFT JOIN answers USING (coupon_id) LEFT JOIN money USING (coupon_id)
GROUP BY coupon_id
"""

FUNNEL_LATE_EVENTS_SQL = """
SELECT day, stage, count(*)::BIGINT AS members, count(*) FILTER (WHERE late)::BIGINT AS left_out FROM (
  SELECT CAST(ts AS DATE) AS day, lower(trim(stage)) AS stage, member_id,
         bool_and(epoch_us(received_time) - epoch_us(ts) > 86400000000) AS late
  FROM member_actions
  WHERE member_id IS NOT NULL AND lower(trim(stage)) IN ('present', 'click', 'add_cart') GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""
