"""The wide per-member tag table and its seven parts.

Every part is aggregated to one row per ``member_id`` before it meets the members, so
the final left joins pair unique keys and no member's facts can multiply another
part's rows.  All parts are hash-partitioned on ``member_id`` by their aggregation, and
the joins reuse that partitioning instead of shuffling them again.

Skew: list-valued tags are pre-aggregated below the member grain (distinct goods per
member, grant counts per member and day) with map-side partial aggregation, so a member
that owns a third of all facts sends one small row per distinct value, not one per fact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import present
from shoplens.sources.tables import read_tables

FREE_COUPON_ID = 1
RECHARGE_CHANNEL = 1
# Money paid per unit of face value of a recharge coupon.
RECHARGE_RATIO = Decimal("0.5")

TAG_COLUMNS = [
    "member_id",
    "phone",
    "sex",
    "channel",
    "sub_open_id",
    "address",
    "reg_time",
    "order_count",
    "order_time",
    "order_money",
    "fav_goods",
    "free_coupon_time",
    "coupon_times",
    "charge_money",
    "over_time",
    "feedback",
]

TAG_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("sub_open_id", T.StringType()),
        T.StructField("address", T.LongType()),
        T.StructField("reg_time", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("order_time", T.DateType()),
        T.StructField("order_money", T.DecimalType(28, 2)),
        T.StructField("fav_goods", T.ArrayType(T.LongType())),
        T.StructField("free_coupon_time", T.DateType()),
        T.StructField("coupon_times", T.ArrayType(T.DateType())),
        T.StructField("charge_money", T.DecimalType(32, 6)),
        T.StructField("over_time", T.LongType()),
        T.StructField("feedback", T.IntegerType()),
    ]
)

def whole_seconds(c: Column) -> Column:
    """Seconds from the epoch of a zone-less timestamp, fractions cut off."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()), c)


def _with_member(df: DataFrame) -> DataFrame:
    return df.where(F.col("member_id").isNotNull())


def tag_profile(members: DataFrame, as_written: bool = False) -> DataFrame:
    """Profile tags: missing-marker texts become NULL, registration time becomes a day.

    ``as_written`` keeps the legacy rule: the marker text is exported unchanged.
    """
    text = (lambda c: F.col(c)) if as_written else present
    return members.select(
        F.col("id").alias("member_id"),
        text("phone").alias("phone"),
        "sex",
        F.col("member_channel").alias("channel"),
        text("mp_open_id").alias("sub_open_id"),
        F.col("address_default_id").alias("address"),
        F.to_date("create_time").alias("reg_time"),
    )


def tag_orders(orders: DataFrame, goods: DataFrame, as_written: bool = False) -> DataFrame:
    """Order tags per buyer, orders of any status.

    Counts and money come from the orders alone, so an order with several goods lines
    is counted and charged once.  ``fav_goods`` is the ascending distinct commodities of
    the buyer's orders, ``[]`` for a buyer whose orders have no lines.

    ``as_written`` keeps the legacy rule: counts and sums run after joining the goods
    lines, so an order with n lines is counted and charged n times.
    """
    buyers = _with_member(orders)
    if as_written:
        lines = buyers.join(goods.select("order_id", "commodity_id"), "order_id", "left")
        return lines.groupBy("member_id").agg(
            F.to_date(F.max("create_time")).alias("order_time"),
            F.count(F.lit(1)).alias("order_count"),
            F.sort_array(F.collect_set("commodity_id")).alias("fav_goods"),
            F.sum("pay_price").cast(T.DecimalType(28, 2)).alias("order_money"),
        )
    stats = buyers.groupBy("member_id").agg(
        F.to_date(F.max("create_time")).alias("order_time"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("pay_price").alias("order_money"),
    )
    bought = (
        buyers.select("order_id", "member_id")
        .join(goods.where(F.col("commodity_id").isNotNull()).select("order_id", "commodity_id"), "order_id")
        .select("member_id", "commodity_id")
        .distinct()
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_list("commodity_id")).alias("goods"))
    )
    return stats.join(bought, "member_id", "left").select(
        "member_id",
        "order_time",
        "order_count",
        F.coalesce("goods", F.array().cast(T.ArrayType(T.LongType()))).alias("fav_goods"),
        F.col("order_money").cast(T.DecimalType(28, 2)).alias("order_money"),
    )


def tag_free_coupon(grants: DataFrame, free_coupon_id: int = FREE_COUPON_ID, as_written: bool = False) -> DataFrame:
    """Day of each member's earliest grant of the free coupon, any channel.

    ``as_written`` keeps the legacy rule: one row per such grant.
    """
    if as_written:
        return (
            _with_member(grants)
            .where(F.col("coupon_id") == free_coupon_id)
            .select("member_id", F.to_date("create_time").alias("free_coupon_time"))
        )
    return (
        _with_member(grants)
        .where(F.col("coupon_id") == free_coupon_id)
        .groupBy("member_id")
        .agg(F.to_date(F.min("create_time")).alias("free_coupon_time"))
    )


def tag_coupon_dates(grants: DataFrame, free_coupon_id: int = FREE_COUPON_ID) -> DataFrame:
    """Ascending grant days of every other coupon, one entry per grant row.

    Grants are first counted per member and day, then each day is repeated by its count,
    so the shuffle carries one row per member and day instead of one per grant.
    """
    per_day = (
        _with_member(grants)
        .where(F.col("coupon_id") != free_coupon_id)
        .groupBy("member_id", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("member_id").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("day", "n"))),
                lambda x: F.array_repeat(x["day"], x["n"].cast("int")),
            )
        ).alias("coupon_times")
    )


def tag_recharge(
    grants: DataFrame,
    coupons: DataFrame,
    recharge_channel: int = RECHARGE_CHANNEL,
    ratio: Decimal = RECHARGE_RATIO,
) -> DataFrame:
    """Money paid for recharge coupons: ``ratio`` of the face value, summed exactly.

    One row per member with a recharge-channel grant; NULL when none of them matches a
    priced coupon.  The coupon lookup is a small dimension table; the planner broadcasts
    it when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    priced = coupons.where(F.col("coupon_price").isNotNull()).select(
        F.col("id").alias("coupon_id"), "coupon_price"
    )
    return (
        _with_member(grants)
        .where(F.col("coupon_channel") == recharge_channel)
        .select("member_id", "coupon_id")
        .join(priced, "coupon_id", "left")
        .groupBy("member_id")
        .agg(
            F.sum(F.col("coupon_price") * F.lit(ratio))
            .cast(T.DecimalType(32, 6))
            .alias("charge_money")
        )
    )


def tag_delivery_time(deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Seconds from pickup to arrival of each member's latest-picked complete delivery.

    Ties on pickup go to the later arrival; both times are cut to the second.  Negative
    when arrival is recorded before pickup; NULL when no delivery has both times.

    ``as_written`` keeps the legacy rule: the latest pickup is subtracted from the latest
    arrival over all of the member's deliveries; the two can come from different
    deliveries.
    """
    if as_written:
        return deliveries.groupBy("member_id").agg(
            (whole_seconds(F.max("arrive_time")) - whole_seconds(F.max("pick_time"))).alias("over_time")
        )
    complete = F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull()
    latest = deliveries.groupBy("member_id").agg(
        F.max(F.when(complete, F.struct("pick_time", "arrive_time"))).alias("d")
    )
    return latest.select(
        "member_id",
        (whole_seconds(F.col("d.arrive_time")) - whole_seconds(F.col("d.pick_time"))).alias("over_time"),
    )


def tag_feedback(feedback: DataFrame, as_written: bool = False) -> DataFrame:
    """Type of each member's highest-id feedback entry, even when that type is NULL.

    ``as_written`` keeps the legacy rule, which returned every feedback row of members
    with feedback.
    """
    if as_written:
        return _with_member(feedback).select("member_id", F.col("feedback_type").alias("feedback"))
    return _with_member(feedback).groupBy("member_id").agg(F.max_by("feedback_type", "id").alias("feedback"))


def member_tags(
    members: DataFrame,
    orders: DataFrame,
    goods: DataFrame,
    grants: DataFrame,
    coupons: DataFrame,
    deliveries: DataFrame,
    feedback: DataFrame,
    as_written: bool = False,
) -> DataFrame:
    """One row per member with all 16 tags; a tag without facts is NULL.

    Facts about member ids absent from ``members`` are dropped by the left joins.
    ``as_written`` builds the table from the legacy variants of the parts, so a member has
    one row per combination of free grants and feedback rows.
    """
    out = tag_profile(members, as_written)
    for part in (
        tag_orders(orders, goods, as_written),
        tag_free_coupon(grants, as_written=as_written),
        tag_coupon_dates(grants),
        tag_recharge(grants, coupons),
        tag_delivery_time(deliveries, as_written),
        tag_feedback(feedback, as_written),
    ):
        out = out.join(part, "member_id", "left")
    return out.select(*TAG_COLUMNS)


def tag_coverage(tags: DataFrame) -> DataFrame:
    """Per tag column, how many members carry the tag and their share of all members.

    One global aggregate over the tag table (partial counts per task), then one row per
    tag; a falling share points at a broken feed behind that tag.
    """
    tag_columns = [c for c in TAG_COLUMNS if c != "member_id"]
    counts = tags.agg(
        F.count(F.lit(1)).alias("members"), *[F.count(F.col(c)).alias(c) for c in tag_columns]
    )
    stacked = counts.select(
        "members",
        F.explode(F.array(*[F.struct(F.lit(c).alias("tag"), F.col(c).alias("tagged")) for c in tag_columns])).alias("t"),
    )
    return stacked.select(
        F.col("t.tag").alias("tag"),
        F.col("t.tagged").alias("tagged_members"),
        F.col("members"),
        F.try_divide(F.col("t.tagged").cast("double"), F.col("members").cast("double")).alias("share"),
    )


TAG_TABLES = ("members", "shop_orders", "order_goods", "coupon_grants", "coupons", "deliveries", "feedback")


def read_member_tags(spark: SparkSession, folder: str) -> DataFrame:
    return member_tags(*read_tables(spark, folder, *TAG_TABLES))


# ---- runners over a folder of tables -------------------------------------------------


def run_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    (members,) = read_tables(spark, folder, "members")
    return tag_profile(members)


def run_tag_orders(spark: SparkSession, folder: str) -> DataFrame:
    return tag_orders(*read_tables(spark, folder, "shop_orders", "order_goods"))


def run_tag_free_coupon(spark: SparkSession, folder: str) -> DataFrame:
    return tag_free_coupon(*read_tables(spark, folder, "coupon_grants"))


def run_tag_coupon_dates(spark: SparkSession, folder: str) -> DataFrame:
    return tag_coupon_dates(*read_tables(spark, folder, "coupon_grants"))


def run_tag_recharge(spark: SparkSession, folder: str) -> DataFrame:
    return tag_recharge(*read_tables(spark, folder, "coupon_grants", "coupons"))


def run_tag_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    return tag_delivery_time(*read_tables(spark, folder, "deliveries"))


def run_tag_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return tag_feedback(*read_tables(spark, folder, "feedback"))


def run_member_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_member_tags(spark, folder)


def run_tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return tag_coverage(read_member_tags(spark, folder))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

TAG_PROFILE_SQL = """
SELECT id AS member_id, nullif(phone, 'null') AS phone, sex, member_channel AS channel,
       nullif(mp_open_id, 'null') AS sub_open_id, address_default_id AS address,
       CAST(create_time AS DATE) AS reg_time
FROM members
"""

TAG_ORDERS_SQL = """
WITH stats AS (
  SELECT member_id, CAST(max(create_time) AS DATE) AS order_time, count(*)::BIGINT AS order_count,
         sum(pay_price)::DECIMAL(28,2) AS order_money
  FROM shop_orders WHERE member_id IS NOT NULL GROUP BY member_id
), goods AS (
  SELECT o.member_id, list(DISTINCT g.commodity_id ORDER BY g.commodity_id) AS goods
  FROM shop_orders o JOIN order_goods g USING (order_id)
  WHERE o.member_id IS NOT NULL AND g.commodity_id IS NOT NULL GROUP BY o.member_id
)
SELECT s.member_id, order_time, order_count, coalesce(goods, []::BIGINT[]) AS fav_goods, order_money
FROM stats s LEFT JOIN goods USING (member_id)
"""

TAG_FREE_COUPON_SQL = """
SELECT member_id, CAST(min(create_time) AS DATE) AS free_coupon_time FROM coupon_grants
WHERE coupon_id = 1 AND member_id IS NOT NULL GROUP BY member_id
"""

TAG_COUPON_DATES_SQL = """
SELECT member_id, list(CAST(create_time AS DATE) ORDER BY CAST(create_time AS DATE)) AS coupon_times
FROM coupon_grants WHERE coupon_id <> 1 AND member_id IS NOT NULL GROUP BY member_id
"""

TAG_RECHARGE_SQL = """
SELECT g.member_id, sum(c.coupon_price * 0.5)::DECIMAL(32,6) AS charge_money
FROM coupon_grants g LEFT JOIN coupons c ON g.coupon_id = c.id AND c.coupon_price IS NOT NULL
WHERE g.coupon_channel = 1 AND g.member_id IS NOT NULL GROUP BY g.member_id
"""

TAG_DELIVERY_TIME_SQL = """
WITH ranked AS (
  SELECT member_id, pick_time, arrive_time,
         row_number() OVER (PARTITION BY member_id ORDER BY pick_time DESC, arrive_time DESC) AS rn
  FROM deliveries WHERE pick_time IS NOT NULL AND arrive_time IS NOT NULL
)
SELECT m.member_id,
       (epoch(date_trunc('second', r.arrive_time)) - epoch(date_trunc('second', r.pick_time)))::BIGINT AS over_time
FROM (SELECT DISTINCT member_id FROM deliveries) m LEFT JOIN ranked r ON r.member_id = m.member_id AND r.rn = 1
"""

TAG_FEEDBACK_SQL = """
SELECT member_id, arg_max(feedback_type, id) AS feedback FROM (
  SELECT f.member_id, f.feedback_type, f.id FROM feedback f
  JOIN (SELECT member_id, max(id) AS id FROM feedback WHERE member_id IS NOT NULL GROUP BY member_id) m
  USING (member_id, id)
) GROUP BY member_id
"""

MEMBER_TAGS_SQL = f"""
SELECT p.member_id, p.phone, p.sex, p.channel, p.sub_open_id, p.address, p.reg_time,
       o.order_count, o.order_time, o.order_money, o.fav_goods, fc.free_coupon_time, cd.coupon_times,
       r.charge_money, d.over_time, f.feedback
FROM ({TAG_PROFILE_SQL}) p
LEFT JOIN ({TAG_ORDERS_SQL}) o USING (member_id)
LEFT JOIN ({TAG_FREE_COUPON_SQL}) fc USING (member_id)
LEFT JOIN ({TAG_COUPON_DATES_SQL}) cd USING (member_id)
LEFT JOIN ({TAG_RECHARGE_SQL}) r USING (member_id)
LEFT JOIN ({TAG_DELIVERY_TIME_SQL}) d USING (member_id)
LEFT JOIN ({TAG_FEEDBACK_SQL}) f USING (member_id)
"""

TAG_COVERAGE_SQL = f"""
WITH t AS ({MEMBER_TAGS_SQL})
SELECT tag, tagged_members, members, tagged_members::DOUBLE / members AS share FROM (
  SELECT count(*)::BIGINT AS members,
         count(phone)::BIGINT AS phone, count(sex)::BIGINT AS sex, count(channel)::BIGINT AS channel,
         count(sub_open_id)::BIGINT AS sub_open_id, count(address)::BIGINT AS address,
         count(reg_time)::BIGINT AS reg_time, count(order_count)::BIGINT AS order_count,
         count(order_time)::BIGINT AS order_time, count(order_money)::BIGINT AS order_money,
         count(fav_goods)::BIGINT AS fav_goods, count(free_coupon_time)::BIGINT AS free_coupon_time,
         count(coupon_times)::BIGINT AS coupon_times, count(charge_money)::BIGINT AS charge_money,
         count(over_time)::BIGINT AS over_time, count(feedback)::BIGINT AS feedback
  FROM t
) UNPIVOT (tagged_members FOR tag IN (phone, sex, channel, sub_open_id, address, reg_time, order_count,
  order_time, order_money, fav_goods, free_coupon_time, coupon_times, charge_money, over_time, feedback))
"""
