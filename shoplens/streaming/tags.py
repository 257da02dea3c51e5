"""The member tag table kept current from streams of every fact table.

All fact tables are read as one stream of changes.  Every tag is a count, sum, minimum, maximum or
set of a member's facts, so a micro-batch is reduced on its own to *parts* of tags, one or a few
rows for each member it touches, and earlier facts are not read again.  A member's tags are its parts
put together (:func:`merge_parts`), in whatever order the facts arrived.

``<tags>/changes``
    the parts of every micro-batch (partition ``batch_id=N``, replaced if the batch is replayed);
``<tags>/merged``
    after every ``merge_every`` batches, all parts so far as one row a member, from which readers
    and the next merge go on.  Parts merged before stay on disk until someone clears them.

Only favourite goods need facts of two tables: goods lines name an order, and the order its member.
The ids of both are kept as links, stored by range of order ids.  Order ids rise in time, so a batch
of recent orders and lines meets the links of recent ranges only.

Members without a row in ``members`` keep their parts and show up once that row arrives.  Coupons are
a fixed lookup table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.workspace import new_run_folder
from shoplens.plans.tags import TAG_COLUMNS, tag_coupon_dates, tag_free_coupon, tag_profile, tag_recharge, whole_seconds
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.streaming.upserts import BATCH_COLUMN, is_unwritten, stream_table, write_batch

FACT_TABLES = ("members", "shop_orders", "order_goods", "coupon_grants", "deliveries", "feedback")
_MEMBER_COLUMN = {
    "members": "id",
    "shop_orders": "member_id",
    "coupon_grants": "member_id",
    "deliveries": "member_id",
    "feedback": "member_id",
}
PROFILE = ["phone", "sex", "channel", "sub_open_id", "address", "reg_time"]
PARTS = """
    member_id long,
    profile struct<batch: long, phone: string, sex: int, channel: int, sub_open_id: string, address: long, reg_time: date>,
    order_count long, order_time date, order_money decimal(28,2), fav_goods array<long>,
    free_coupon_time date, coupon_times array<date>, charge_money decimal(32,6),
    delivery struct<pick_time: timestamp_ntz, arrive_time: timestamp_ntz>,
    feedback struct<id: long, feedback_type: int>,
    batch_id long
"""
LINKS = "order_id long, member_id long, commodity_id long, id_range long, batch_id long"
IDS_PER_RANGE = 10_000_000
MERGE_EVERY = 20


def _field(table: str, column: str) -> str:
    return f"{table}__{column}"


def change_envelopes(streams: dict[str, DataFrame]) -> DataFrame:
    """All fact streams as one stream of changes.

    Each row carries its ``source`` table, the member it touches (``touched``, NULL for
    goods lines) and its own columns under table-prefixed names; the other tables'
    columns are NULL.  The rows stay typed, so nothing is serialised on the way.
    """
    parts = []
    for name, df in streams.items():
        member = F.col(_MEMBER_COLUMN[name]) if name in _MEMBER_COLUMN else F.lit(None).cast("long")
        parts.append(
            df.select(
                F.lit(name).alias("source"),
                member.alias("touched"),
                *[F.col(c).alias(_field(name, c)) for c in df.columns],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _rows_of(batch: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` in a batch of change envelopes, with their own columns."""
    return batch.where(F.col("source") == name).select(
        *[F.col(_field(name, c)).alias(c) for c in SCHEMAS[name].fieldNames()]
    )


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What micro-batches have written to ``path``, if anything."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_unwritten(error):
            raise
        return spark.createDataFrame([], schema)


def _links(batch: DataFrame) -> DataFrame:
    """The order ids of a batch with the member of the order or a commodity in it, each once."""
    order = F.coalesce(_field("shop_orders", "order_id"), _field("order_goods", "order_id"))
    links = batch.select(
        order.alias("order_id"),
        F.col(_field("shop_orders", "member_id")).alias("member_id"),
        F.col(_field("order_goods", "commodity_id")).alias("commodity_id"),
        F.floor(order / IDS_PER_RANGE).alias("id_range"),
    )
    return links.where("order_id is not null and (member_id is not null or commodity_id is not null)").distinct()


def _bought(links: DataFrame, batch_id: int, store: str) -> DataFrame:
    """``(member_id, fav_goods)`` of the orders and goods lines that meet through the ``links`` of this batch.

    Stores the links for later batches, and joins them with each other and with those of earlier batches.
    """
    write_batch(links.hint("rebalance", F.col("id_range")), batch_id, store, ["id_range"])
    ranges = [r[0] for r in links.select("id_range").distinct().collect()]
    earlier = _stored(links.sparkSession, store, LINKS)
    earlier = earlier.where((F.col(BATCH_COLUMN) < batch_id) & F.col("id_range").isin(ranges)).drop(BATCH_COLUMN)

    def met(orders: DataFrame, lines: DataFrame) -> DataFrame:
        lines = lines.where("commodity_id is not null").select("order_id", "commodity_id")
        return orders.where("member_id is not null").select("order_id", "member_id").join(lines, "order_id")

    pairs = met(links, links.unionByName(earlier))
    if not earlier.isEmpty():
        pairs = pairs.union(met(earlier, links))
    return pairs.groupBy("member_id").agg(F.collect_set("commodity_id").alias("fav_goods"))


def _greatest(table: str, *columns: str) -> Column:
    """The greatest row of ``columns`` of a table; rows without the first column do not count."""
    row = F.struct(*[F.col(_field(table, c)).alias(c) for c in columns])
    return F.max(F.when(F.col(_field(table, columns[0])).isNotNull(), row))


def batch_parts(batch: DataFrame, links: DataFrame, batch_id: int, store: str, coupons: DataFrame) -> DataFrame:
    """The parts of tags that one micro-batch of changes adds, one or a few rows a member."""
    profiles = tag_profile(_rows_of(batch, "members")).where("member_id is not null")
    grants = _rows_of(batch, "coupon_grants")
    arrived = (F.col("source") != "deliveries") | F.col(_field("deliveries", "arrive_time")).isNotNull()
    summed = F.col("source").isin("shop_orders", "deliveries", "feedback") & F.col("touched").isNotNull()
    facts = batch.where(summed & arrived).groupBy(F.col("touched").alias("member_id")).agg(
        F.sum(F.when(F.col("source") == "shop_orders", F.lit(1))).alias("order_count"),
        F.to_date(F.max(_field("shop_orders", "create_time"))).alias("order_time"),
        F.sum(_field("shop_orders", "pay_price")).cast("decimal(28,2)").alias("order_money"),
        _greatest("deliveries", "pick_time", "arrive_time").alias("delivery"),
        _greatest("feedback", "id", "feedback_type").alias("feedback"),
    )
    parts = profiles.select("member_id", F.struct(F.lit(batch_id).cast("long").alias("batch"), *PROFILE).alias("profile"))
    for more in (
        facts,
        _bought(links, batch_id, store),
        tag_free_coupon(grants),
        tag_coupon_dates(grants),
        tag_recharge(grants, coupons),
    ):
        parts = parts.unionByName(more, allowMissingColumns=True)
    return parts


def merge_parts(parts: DataFrame) -> DataFrame:
    """All parts of each member as one.  The profile that arrived last counts."""

    def joined(column: str) -> Column:
        return F.flatten(F.collect_list(column))

    return parts.groupBy("member_id").agg(
        F.max("profile").alias("profile"),
        F.sum("order_count").alias("order_count"),
        F.max("order_time").alias("order_time"),
        F.sum("order_money").cast("decimal(28,2)").alias("order_money"),
        F.sort_array(F.array_distinct(joined("fav_goods"))).alias("fav_goods"),
        F.min("free_coupon_time").alias("free_coupon_time"),
        F.when(F.count("coupon_times") > 0, F.sort_array(joined("coupon_times"))).alias("coupon_times"),
        F.sum("charge_money").cast("decimal(32,6)").alias("charge_money"),
        F.max("delivery").alias("delivery"),
        F.max("feedback").alias("feedback"),
    )


def _parts_so_far(spark: SparkSession, tags_out: str, last: int | None = None) -> DataFrame:
    """The newest merged parts and all later ones; with ``last``, as they were when that batch had been
    stored and not yet merged."""
    merged = _stored(spark, os.path.join(tags_out, "merged"), PARTS)
    changes = _stored(spark, os.path.join(tags_out, "changes"), PARTS)
    if last is not None:
        merged, changes = merged.where(F.col(BATCH_COLUMN) < last), changes.where(F.col(BATCH_COLUMN) <= last)
    newest = merged.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return changes
    return merged.where(F.col(BATCH_COLUMN) == newest).union(changes.where(F.col(BATCH_COLUMN) > newest))


def apply_batch(
    batch: DataFrame, batch_id: int, store: str, tags_out: str, coupons: DataFrame, merge_every: int = MERGE_EVERY
) -> None:
    """Add one micro-batch of fact changes to the tag table."""
    batch = batch.persist()
    links = _links(batch).persist()
    try:
        write_batch(batch_parts(batch, links, batch_id, store, coupons), batch_id, os.path.join(tags_out, "changes"))
    finally:
        links.unpersist()
        batch.unpersist()
    if (batch_id + 1) % merge_every == 0:
        merged = merge_parts(_parts_so_far(batch.sparkSession, tags_out, batch_id))
        write_batch(merged, batch_id, os.path.join(tags_out, "merged"))


def start_member_tags_stream(
    spark: SparkSession,
    folder: str,
    coupons: DataFrame,
    store: str,
    tags_out: str,
    checkpoint: str,
    processing_time: str | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Start the tag-table stream over the fact tables of ``folder``.

    ``store`` keeps the links between orders and goods, ``tags_out`` the tag table.
    By default it processes everything available and stops; pass ``processing_time``
    (e.g. ``"1 minute"``) to keep it running.
    """
    envelopes = change_envelopes({name: stream_table(spark, folder, name) for name in FACT_TABLES})
    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: apply_batch(b, i, store, tags_out, coupons, merge_every)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_member_tags_table(spark: SparkSession, tags_out: str) -> DataFrame:
    """The current tag table: one row for every member that has arrived."""
    seconds = whole_seconds(F.col("delivery.arrive_time")) - whole_seconds(F.col("delivery.pick_time"))
    ready = {
        **{c: F.col(f"profile.{c}") for c in PROFILE},
        "fav_goods": F.when(F.col("order_count") > 0, F.col("fav_goods")),
        "over_time": seconds,
        "feedback": F.col("feedback.feedback_type"),
    }
    members = merge_parts(_parts_so_far(spark, tags_out)).where("profile is not null")
    return members.select(*[ready.get(c, F.col(c)).alias(c) for c in TAG_COLUMNS])


def run_member_tags_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The tag table built by the stream from all fact tables of ``folder``; a run with the folder
    ``state`` of an earlier one goes on from there."""
    run = os.path.join(state, "member_tag_parts") if state else new_run_folder(spark, "member_tag_parts")
    links, tags_out = os.path.join(run, "links"), os.path.join(run, "tags")
    coupons = read_table(spark, folder, "coupons")
    query = start_member_tags_stream(spark, folder, coupons, links, tags_out, os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return read_member_tags_table(spark, tags_out)
