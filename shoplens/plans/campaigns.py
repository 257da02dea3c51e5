"""Campaign control: what coupons change, which segments overlap, and who misuses the free coupon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.asof import asof_join
from shoplens.operators.workspace import checkpoint_root
from shoplens.plans.identity import member_identity_groups
from shoplens.plans.journeys import COMPLETED_STATUS
from shoplens.plans.tags import read_member_tags
from shoplens.plans.trends import AS_OF, FREE_COUPON_ID, VALIDITY_DAYS, in_range, ntz
from shoplens.sources.tables import read_tables


def coupon_uplift(
    members: DataFrame, grants: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF, validity_days: int = VALIDITY_DAYS
) -> DataFrame:
    """Per registration channel, how much more often coupon holders order than similar members without a coupon.

    Holders got a coupon in the ``validity_days`` from ``start``, two validity periods before ``as_of``.  Each is
    matched with the member of the same channel, with as many completed orders before ``start`` and no coupon,
    who registered at the nearest time (ties to the smallest id).  Both are watched for one validity period from the
    holder's first grant on.  The match is a join on the nearest time, so holders never meet all other members.
    """
    days = dt.timedelta(days=validity_days)
    start = as_of - 2 * days
    granted = grants.where(F.col("member_id").isNotNull() & in_range("create_time", start - days, as_of))
    first = F.min(F.when(in_range("create_time", start, start + days), F.col("create_time")))
    granted = granted.groupBy(F.col("member_id").alias("id")).agg(first.alias("granted"), F.lit(True).alias("any_grant"))
    completed = orders.where((F.col("order_status") == COMPLETED_STATUS) & F.col("member_id").isNotNull())
    before = completed.where(F.col("create_time") < ntz(start)).groupBy(F.col("member_id").alias("id")).agg(F.count("*").alias("orders"))
    people = (
        members.where(F.col("create_time") < ntz(start))
        .select("id", "member_channel", "create_time")
        .join(granted, "id", "left")
        .join(before, "id", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)))
    )
    holders = people.where("granted IS NOT NULL").select("id", "member_channel", "create_time", "orders", "granted")
    others = people.where("any_grant IS NULL")
    alike = ["member_channel", "orders"]
    earlier = asof_join(holders, others, alike, "create_time", F.col("id")).withColumnRenamed("found", "earlier")
    both = asof_join(earlier, others, alike, "create_time", F.col("id"), after=True)

    def away(other: str):
        gap = F.abs(F.timestamp_diff("MICROSECOND", F.col(f"{other}.at"), F.col("create_time")))
        return F.when(F.col(other).isNotNull(), F.struct(gap.alias("gap"), F.col(f"{other}.value").alias("id")))

    matched = both.select("id", "member_channel", "granted", F.least(away("earlier"), away("found"))["id"].alias("match"))
    bought = completed.select(F.col("member_id").alias("who"), F.col("create_time").alias("granted"))

    def ordered(rows: DataFrame, who: str, name: str) -> DataFrame:
        asked = rows.withColumn("who", F.col(who))
        found = asof_join(asked, bought, ["who"], "granted", F.lit(0), after=True)
        in_time = F.col("found.at") < F.timestamp_add("DAY", F.lit(validity_days), F.col("granted"))
        return found.withColumn(name, F.coalesce(in_time, F.lit(False)).cast("int")).drop("found", "who")

    seen = ordered(ordered(matched, "id", "own"), "match", "other")
    pair = F.col("match").isNotNull()
    shares = seen.groupBy("member_channel").agg(
        F.count("*").alias("holders"),
        F.count("match").alias("matched"),
        F.avg(F.when(pair, F.col("own"))).alias("ordered_share"),
        F.avg(F.when(pair, F.col("other"))).alias("match_ordered_share"),
    )
    return shares.withColumn("uplift", F.col("ordered_share") - F.col("match_ordered_share"))


def audience_overlap(tags: DataFrame, by_value: tuple[str, ...] = ("sex", "channel", "feedback")) -> DataFrame:
    """For every two segments of the tag table, the members of each and of both.

    Columns in ``by_value`` give a segment for each of their values, all others one of the members that have the
    tag.  Members are first counted by the whole set of segments they are in.  There are few such
    sets, so the pairs are formed within them and not within members, in one scan of the table.
    """
    checkpoint_root(tags.sparkSession)
    names = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c).cast("string")) if c in by_value else F.lit(c))
        for c in tags.columns
        if c != "member_id"
    ]
    sets = tags.groupBy(F.array_compact(F.array(*names)).alias("segments")).agg(F.count("*").alias("members"))
    pairs = sets.withColumn("a", F.explode("segments")).select("a", F.explode("segments").alias("b"), "members")
    counts = pairs.where("a <= b").groupBy("a", "b").agg(F.sum("members").alias("members")).checkpoint()
    sizes = counts.where("a = b").select("a", "members")
    every = sizes.agg(F.sort_array(F.collect_list(F.struct("a", "members"))).alias("every"))
    all_pairs = every.select(F.explode("every").alias("x"), "every").select("x", F.explode("every").alias("y")).where("x.a < y.a")
    all_pairs = all_pairs.select(
        F.col("x.a").alias("a"), F.col("y.a").alias("b"), F.col("x.members").alias("members_a"), F.col("y.members").alias("members_b")
    )
    return all_pairs.join(counts, ["a", "b"], "left").select(
        F.col("a").alias("segment_a"),
        F.col("b").alias("segment_b"),
        "members_a",
        "members_b",
        F.coalesce("members", F.lit(0)).alias("members_both"),
    )


def free_coupon_repeats(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Customers with two or more free coupons, on one account or on several linked ones.

    A grant recorded twice (rows that agree in every column) counts once.
    """
    free = grants.where((F.col("coupon_id") == FREE_COUPON_ID) & F.col("member_id").isNotNull()).distinct()
    per_account = free.groupBy(F.col("member_id").alias("id")).agg(
        F.count("*").alias("grants"), F.min("create_time").alias("first_time"), F.max("create_time").alias("last_time")
    )
    groups = member_identity_groups(members).select(F.col("member_id").alias("id"), "group_id")
    accounts = members.select("id").join(per_account, "id").join(groups, "id", "left")
    return (
        accounts.groupBy(F.coalesce("group_id", "id").alias("customer_id"))
        .agg(
            F.count("*").alias("accounts"),
            F.sum("grants").alias("grants"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .where("grants >= 2")
    )


def run_coupon_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_uplift(*read_tables(spark, folder, "members", "coupon_grants", "shop_orders"))


def run_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return audience_overlap(read_member_tags(spark, folder))


def run_free_coupon_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return free_coupon_repeats(*read_tables(spark, folder, "members", "coupon_grants"))


# ---- reference SQL (DuckDB dialect) over the raw tables, used by the tests ------------

COUPON_UPLIFT_SQL = """
WITH bought AS (
  SELECT member_id, create_time FROM shop_orders WHERE order_status = 2 AND member_id IS NOT NULL
), people AS (
  SELECT id, member_channel, create_time,
    (SELECT count(*) FROM bought b WHERE b.member_id = m.id AND b.create_time < TIMESTAMP '2019-11-14') AS orders,
    (SELECT min(create_time) FROM coupon_grants g WHERE g.member_id = m.id
      AND create_time >= TIMESTAMP '2019-11-14' AND create_time < TIMESTAMP '2019-11-22') AS granted,
    (SELECT count(*) FROM coupon_grants g WHERE g.member_id = m.id
      AND create_time >= TIMESTAMP '2019-11-06' AND create_time < TIMESTAMP '2019-11-30') AS grants
  FROM members m WHERE create_time < TIMESTAMP '2019-11-14'
), matched AS (
  SELECT h.id, h.member_channel, h.granted, o.id AS match,
    row_number() OVER (PARTITION BY h.id ORDER BY abs(epoch_us(h.create_time) - epoch_us(o.create_time)), o.id) AS place
  FROM people h LEFT JOIN people o
    ON o.grants = 0 AND h.member_channel IS NOT DISTINCT FROM o.member_channel AND h.orders = o.orders
  WHERE h.granted IS NOT NULL
), seen AS (
  SELECT *,
    EXISTS (SELECT 1 FROM bought b WHERE b.member_id = m.id AND b.create_time >= granted
      AND b.create_time < granted + INTERVAL 8 DAY)::INTEGER AS own,
    EXISTS (SELECT 1 FROM bought b WHERE b.member_id = m.match AND b.create_time >= granted
      AND b.create_time < granted + INTERVAL 8 DAY)::INTEGER AS other
  FROM matched m WHERE place = 1
)
SELECT member_channel, count(*)::BIGINT AS holders, count(match)::BIGINT AS matched,
  avg(own) FILTER (WHERE match IS NOT NULL) AS ordered_share, avg(other) FILTER (WHERE match IS NOT NULL) AS match_ordered_share,
  avg(own) FILTER (WHERE match IS NOT NULL) - avg(other) FILTER (WHERE match IS NOT NULL) AS uplift
FROM seen GROUP BY member_channel
"""
