"""Load-time checks of the raw shop tables, with bad rows set aside.

Each table is read with its declared schema (a mismatch stops the job before any row is
read).  Rows whose non-null references find no match (an order of an unknown member, a
goods line of an unknown order, a grant of an unknown coupon) are written to a
quarantine folder per table.  The counts of rows, NULL keys and orphans are observed
while the quarantine is written, so they cost no extra pass; tables without references
are counted together in one job, and repeated rows of all tables in one aggregate over
the full rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.sinks import EXACT_JSON_OPTIONS
from shoplens.sources.tables import KEYS, REFERENCES, read_table

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("repeated_rows", T.LongType()),
        T.StructField("null_key_rows", T.LongType()),
        T.StructField("orphan_rows", T.LongType()),
    ]
)

SHOP_TABLES = (
    "members",
    "shop_orders",
    "order_goods",
    "coupons",
    "coupon_grants",
    "deliveries",
    "feedback",
    "member_actions",
    "search_log",
    "user_docs",
)


def orphan_flag(df: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus a boolean ``orphan`` column: some non-null reference has no match."""
    flagged = df
    misses = []
    for i, (column, target, target_key) in enumerate(REFERENCES.get(name, [])):
        hit = f"__hit{i}"
        keys = tables[target].where(F.col(target_key).isNotNull()).select(F.col(target_key).alias(hit)).distinct()
        flagged = flagged.join(keys, flagged[column] == keys[hit], "left")
        misses.append(F.col(column).isNotNull() & F.col(hit).isNull())
    orphan = F.lit(False)
    for m in misses:
        orphan = orphan | m
    return flagged.select(*[F.col(c) for c in df.columns], orphan.alias("orphan"))


def repeated_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Per table, rows identical in every column to an earlier row: rows minus distinct rows.

    All tables are counted in one job: each row becomes its table name and a 128-bit digest of
    its full text (JSON keeps NULL apart from every value), and equal digests are counted with
    one partially aggregated shuffle.
    """
    rows = None
    for name, df in tables.items():
        part = df.select(
            F.lit(name).alias("table_name"),
            F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXACT_JSON_OPTIONS))).alias("row"),
        )
        rows = part if rows is None else rows.unionByName(part)
    counts = (
        rows.groupBy("table_name", "row")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table_name")
        .agg(F.sum(F.col("n") - 1).alias("repeated"))
    )
    found = {r.table_name: int(r.repeated) for r in counts.collect()}
    return {name: found.get(name, 0) for name in tables}


def validate_tables(tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """One row of counts per table; orphan rows are written under ``quarantine/<table>``."""
    spark = next(iter(tables.values())).sparkSession
    repeats = repeated_rows(tables)
    counts: dict[str, tuple[int, int, int]] = {}
    plain = []
    for name, df in tables.items():
        if not REFERENCES.get(name):
            plain.append(name)
            continue
        flagged = orphan_flag(df, name, tables)
        obs = Observation()
        observed = flagged.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(KEYS[name]).isNull(), 1)).alias("null_keys"),
            F.count(F.when(F.col("orphan"), 1)).alias("orphans"),
        )
        (
            observed.where("orphan")
            .drop("orphan")
            .write.mode("overwrite")
            .parquet(os.path.join(quarantine, name))
        )
        m = obs.get
        counts[name] = (int(m["rows"]), int(m["null_keys"]), int(m["orphans"]))
    if plain:
        # Tables without references have no orphans to set aside: count them in one job.
        stacked = None
        for name in plain:
            part = tables[name].select(F.lit(name).alias("t"), F.col(KEYS[name]).isNull().alias("null_key"))
            stacked = part if stacked is None else stacked.unionByName(part)
        per_table = stacked.groupBy("t").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("null_key"), 1)).alias("k")
        )
        for r in per_table.collect():
            counts[r.t] = (int(r.n), int(r.k), 0)
    rows = []
    for name in tables:
        n, null_keys, orphans = counts.get(name, (0, 0, 0))
        rows.append((name, n, repeats[name], null_keys, orphans))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def read_validated(spark: SparkSession, folder: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    """Every named table read with exactly its declared schema; raises on the first mismatch."""
    return {name: read_table(spark, folder, name, exact=True) for name in names}
