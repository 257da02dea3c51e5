"""Dashboard member reports: breakdowns, subscription split, engagement counts, funnel.

Each report is one lazy plan.  One-row reports that combine several sources are built
as a union of narrow, already-aggregated branches followed by a single global
aggregate, so no cross join is needed and each source is scanned once.  Per-member
counts are hash aggregates with map-side partial aggregation, so a member that owns a
third of all orders (the shop's walk-in account) is pre-combined inside every map task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import MISSING_TEXT, action_stage, is_missing
from shoplens.operators.workspace import new_run_folder
from shoplens.sources.tables import read_tables

COMPLETED_STATUS = 2
RECHARGE_CHANNEL = 1
FUNNEL_STAGES = ("present", "click", "add_cart")


def member_sex_breakdown(members: DataFrame) -> DataFrame:
    """Members per sex code; NULL is a group of its own.  Codes stay opaque."""
    return members.groupBy("sex").agg(F.count(F.lit(1)).alias("sex_count"))


def member_channel_breakdown(members: DataFrame) -> DataFrame:
    """Members per registration channel code; NULL is a group of its own."""
    return members.groupBy("member_channel").agg(F.count(F.lit(1)).alias("channel_count"))


def _missing_rule(column: str, as_written: bool):
    """(missing, present) predicates for a text column.

    By default both NULL and the text ``'null'`` are missing.  ``as_written`` keeps the
    legacy rule, which compared with the text only: NULL is then in neither bucket.
    """
    if as_written:
        return F.col(column) == MISSING_TEXT, F.col(column) != MISSING_TEXT
    missing = is_missing(column)
    return missing, ~missing


def member_subscription_split(members: DataFrame, as_written: bool = False) -> DataFrame:
    """Members who follow the shop's official account, and who do not.

    ``mp_open_id`` is missing when NULL or the text ``'null'``; an empty text counts as
    present.  With ``as_written`` only the text ``'null'`` is missing and NULL counts nowhere.
    """
    missing, present_ = _missing_rule("mp_open_id", as_written)
    return members.agg(
        F.count(F.when(present_, F.lit(1))).alias("mp_sub_count"),
        F.count(F.when(missing, F.lit(1))).alias("un_sub_count"),
    )


def _orders_per_member(orders: DataFrame, status: int | None = None, keep_unknown: bool = False) -> DataFrame:
    rows = orders if keep_unknown else orders.where(F.col("member_id").isNotNull())
    if status is not None:
        rows = rows.where(F.col("order_status") == status)
    return rows.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))


def member_heat(members: DataFrame, orders: DataFrame, grants: DataFrame, as_written: bool = False) -> DataFrame:
    """One row of overlapping engagement counts.

    ``reg``: members without a phone (NULL or ``'null'``); ``complete``: the others;
    ``ordered``: buyers with exactly one order of any status; ``order_again``: buyers with
    two or more; ``coupon``: distinct members holding any coupon grant.  Order and grant
    members need not exist in ``members``.  With ``as_written`` only the text ``'null'``
    marks a missing phone and a NULL phone counts in neither ``reg`` nor ``complete``.
    """
    missing, present_ = _missing_rule("phone", as_written)
    flag = F.when(missing, 1).when(present_, 0)
    profile = members.select(F.lit("m").alias("src"), flag.alias("flag"), F.lit(None).cast("long").alias("n"))
    buyers = _orders_per_member(orders).select(F.lit("o").alias("src"), F.lit(None).cast("int").alias("flag"), "n")
    holders = (
        grants.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.lit(None).cast("long").alias("n"))
        .select(F.lit("g").alias("src"), F.lit(None).cast("int").alias("flag"), "n")
    )
    src = F.col("src")
    return (
        profile.unionByName(buyers)
        .unionByName(holders)
        .agg(
            F.count(F.when((src == "m") & (F.col("flag") == 1), 1)).alias("reg"),
            F.count(F.when((src == "m") & (F.col("flag") == 0), 1)).alias("complete"),
            F.count(F.when((src == "o") & (F.col("n") == 1), 1)).alias("ordered"),
            F.count(F.when((src == "o") & (F.col("n") >= 2), 1)).alias("order_again"),
            F.count(F.when(src == "g", 1)).alias("coupon"),
        )
    )


def member_overview(members: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """The four member reports as one JSON document in a single ``report`` column.

    Keys: ``memberSexes`` and ``memberChannels`` (arrays of code and count),
    ``memberMpSubs`` and ``memberHeat`` (objects).  The breakdown arrays hold one element
    per distinct code, so the document stays small whatever the table size.
    """
    sexes = member_sex_breakdown(members).select(
        F.lit("sex").alias("src"), F.col("sex").alias("code"), F.col("sex_count").alias("cnt")
    )
    channels = member_channel_breakdown(members).select(
        F.lit("channel").alias("src"), F.col("member_channel").alias("code"), F.col("channel_count").alias("cnt")
    )
    parts = sexes.unionByName(channels).groupBy().agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("src") == "sex", F.struct(F.col("code").alias("memberSex"), F.col("cnt").alias("sexCount")))
            )
        ).alias("memberSexes"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("src") == "channel",
                    F.struct(F.col("code").alias("memberChannel"), F.col("cnt").alias("channelCount")),
                )
            )
        ).alias("memberChannels"),
    )
    subs = member_subscription_split(members).select(
        F.struct(F.col("mp_sub_count").alias("mpSubCount"), F.col("un_sub_count").alias("unSubCount")).alias(
            "memberMpSubs"
        )
    )
    heat = member_heat(members, orders, grants).select(
        F.struct(
            "reg",
            "complete",
            F.col("ordered").alias("order"),
            F.col("order_again").alias("orderAgain"),
            "coupon",
        ).alias("memberHeat")
    )
    # Each branch is exactly one row; stacking them and taking the first non-null value of
    # each column merges them without a cross join.
    stacked = (
        parts.select("memberSexes", "memberChannels", F.lit(None).alias("memberMpSubs"), F.lit(None).alias("memberHeat"))
        .unionByName(subs, allowMissingColumns=True)
        .unionByName(heat, allowMissingColumns=True)
    )
    merged = stacked.agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("memberSexes", "memberChannels", "memberMpSubs", "memberHeat")]
    )
    return merged.select(
        F.to_json(F.struct("memberSexes", "memberChannels", "memberMpSubs", "memberHeat")).alias("report")
    )


def conversion_funnel(
    actions: DataFrame,
    orders: DataFrame,
    grants: DataFrame,
    completed_status: int = COMPLETED_STATUS,
    recharge_channel: int = RECHARGE_CHANNEL,
    as_written: bool = False,
) -> DataFrame:
    """Distinct members at each funnel stage, in one row.

    ``present``, ``click``, ``add_cart``: members with an action of that stage (trimmed,
    case-folded; other spellings count nowhere).  ``ordered``: members with a completed
    order; ``order_again``: two or more; ``charge_coupon``: repeat buyers who also hold a
    recharge-channel grant.  Stages are not ordered in time.  Rows without a member count nowhere; with
    ``as_written`` all orders without one are those of a single buyer, who never holds a coupon.
    """
    stage = action_stage("stage")
    seen = (
        actions.where(F.col("member_id").isNotNull() & stage.isin(*FUNNEL_STAGES))
        .groupBy("member_id", stage.alias("src"))
        .agg(F.lit(None).cast("long").alias("n"))
        .select("src", "n", F.lit(None).cast("boolean").alias("charged"))
    )
    rechargers = (
        grants.where(F.col("member_id").isNotNull() & (F.col("coupon_channel") == recharge_channel))
        .groupBy("member_id")
        .agg(F.lit(True).alias("charged"))
    )
    buyers = (
        _orders_per_member(orders, completed_status, keep_unknown=as_written)
        .join(rechargers, "member_id", "left")
        .select(F.lit("orders").alias("src"), "n", "charged")
    )
    src, n, charged = F.col("src"), F.col("n"), F.coalesce(F.col("charged"), F.lit(False))
    return seen.unionByName(buyers).agg(
        *[F.count(F.when(src == s, 1)).alias(s) for s in FUNNEL_STAGES],
        F.count(F.when(src == "orders", 1)).alias("ordered"),
        F.count(F.when((src == "orders") & (n >= 2), 1)).alias("order_again"),
        F.count(F.when((src == "orders") & (n >= 2) & charged, 1)).alias("charge_coupon"),
    )


# ---- runners over a folder of tables -------------------------------------------------


def run_member_sex_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    (members,) = read_tables(spark, folder, "members")
    return member_sex_breakdown(members)


def run_member_channel_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    (members,) = read_tables(spark, folder, "members")
    return member_channel_breakdown(members)


def run_member_subscription_split(spark: SparkSession, folder: str) -> DataFrame:
    (members,) = read_tables(spark, folder, "members")
    return member_subscription_split(members)


def run_member_heat(spark: SparkSession, folder: str) -> DataFrame:
    return member_heat(*read_tables(spark, folder, "members", "shop_orders", "coupon_grants"))


def run_member_overview(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the overview as one JSON document into the new folder ``target`` and return it as read back."""
    target = target or new_run_folder(spark, "member_overview")
    member_overview(*read_tables(spark, folder, "members", "shop_orders", "coupon_grants")).write.text(target)
    return spark.read.text(target).withColumnRenamed("value", "report")


def run_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_funnel(*read_tables(spark, folder, "member_actions", "shop_orders", "coupon_grants"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

MEMBER_SEX_BREAKDOWN_SQL = """
SELECT sex, count(*)::BIGINT AS sex_count FROM members GROUP BY sex
"""

MEMBER_CHANNEL_BREAKDOWN_SQL = """
SELECT member_channel, count(*)::BIGINT AS channel_count FROM members GROUP BY member_channel
"""

MEMBER_SUBSCRIPTION_SPLIT_SQL = """
SELECT count(*) FILTER (WHERE mp_open_id IS NOT NULL AND mp_open_id <> 'null')::BIGINT AS mp_sub_count,
       count(*) FILTER (WHERE mp_open_id IS NULL OR mp_open_id = 'null')::BIGINT AS un_sub_count
FROM members
"""

MEMBER_HEAT_SQL = """
WITH per_buyer AS (
  SELECT member_id, count(*) AS n FROM shop_orders WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT
  (SELECT count(*) FROM members WHERE phone IS NULL OR phone = 'null')::BIGINT AS reg,
  (SELECT count(*) FROM members WHERE phone IS NOT NULL AND phone <> 'null')::BIGINT AS complete,
  (SELECT count(*) FROM per_buyer WHERE n = 1)::BIGINT AS ordered,
  (SELECT count(*) FROM per_buyer WHERE n >= 2)::BIGINT AS order_again,
  (SELECT count(DISTINCT member_id) FROM coupon_grants)::BIGINT AS coupon
"""

CONVERSION_FUNNEL_SQL = """
WITH st AS (
  SELECT DISTINCT member_id, lower(trim(stage)) AS s FROM member_actions WHERE member_id IS NOT NULL
), buyers AS (
  SELECT member_id, count(*) AS n FROM shop_orders
  WHERE member_id IS NOT NULL AND order_status = 2 GROUP BY member_id
), charged AS (
  SELECT DISTINCT member_id FROM coupon_grants WHERE coupon_channel = 1 AND member_id IS NOT NULL
)
SELECT
  (SELECT count(*) FROM st WHERE s = 'present')::BIGINT AS present,
  (SELECT count(*) FROM st WHERE s = 'click')::BIGINT AS click,
  (SELECT count(*) FROM st WHERE s = 'add_cart')::BIGINT AS add_cart,
  (SELECT count(*) FROM buyers)::BIGINT AS ordered,
  (SELECT count(*) FROM buyers WHERE n >= 2)::BIGINT AS order_again,
  (SELECT count(*) FROM buyers b JOIN charged c USING (member_id) WHERE n >= 2)::BIGINT AS charge_coupon
"""
