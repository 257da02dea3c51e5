"""Member accounts that belong together: shared phone, official-account id or address.

Links are kept as a member-to-key table (one row per member and shared value), and the
groups are the connected components of that table, so a popular value such as a store
address shared by a third of all members costs one row per member instead of one row
per pair of members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import MISSING_TEXT
from shoplens.operators.components import connected_components
from shoplens.sources.tables import read_tables


def identity_links(members: DataFrame) -> DataFrame:
    """``(member_id, key)``: one row per member and present identifying value.

    Phones are compared with spaces removed, and NULL, ``'null'`` and empty phones are
    absent; official-account ids are absent when NULL or ``'null'``; addresses when NULL.
    """
    phone = F.regexp_replace(F.col("phone"), " ", "")
    keys = [
        F.when(phone.isNotNull() & ~phone.isin("", MISSING_TEXT), F.concat(F.lit("phone:"), phone)),
        F.when(
            F.col("mp_open_id").isNotNull() & (F.col("mp_open_id") != MISSING_TEXT),
            F.concat(F.lit("mp:"), F.col("mp_open_id")),
        ),
        F.when(F.col("address_default_id").isNotNull(), F.concat(F.lit("addr:"), F.col("address_default_id").cast("string"))),
    ]
    return (
        members.select(F.col("id").alias("member_id"), F.explode(F.array(*keys)).alias("key"))
        .where(F.col("key").isNotNull())
    )


def member_identity_groups(members: DataFrame) -> DataFrame:
    """Members in groups of two or more linked accounts: group id (smallest member id in
    the group) and group size.  Members without links are absent."""
    links = identity_links(members)
    # Values held by a single member link nothing; dropping them first keeps lone members
    # out of the propagation rounds.
    shared = links.join(
        links.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2).select("key"),
        "key",
        "left_semi",
    )
    groups = connected_components(shared, node="member_id", key="key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        groups.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select("member_id", F.col("component").alias("group_id"), "group_size")
    )


def customer_master(members: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per customer: linked accounts merged, with all their orders and money."""
    bought = orders.groupBy(F.col("member_id").alias("id")).agg(F.count("*").alias("orders"), F.sum("pay_price").alias("money"))
    groups = member_identity_groups(members).select(F.col("member_id").alias("id"), "group_id")
    accounts = members.select("id", "create_time").join(groups, "id", "left").join(bought, "id", "left")
    return accounts.groupBy(F.coalesce("group_id", "id").alias("customer_id")).agg(
        F.count("*").alias("accounts"),
        F.min("create_time").alias("first_registered"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.sum("money").cast("decimal(28,2)").alias("order_money"),
    )


def run_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return customer_master(*read_tables(spark, folder, "members", "shop_orders"))


def run_member_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return member_identity_groups(*read_tables(spark, folder, "members"))
