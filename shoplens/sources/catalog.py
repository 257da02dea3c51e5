"""The shop's tables in the warehouse catalog: storing them, and a profile of what is stored.

Every load writes new files and points the table at them in one step, so readers never find a
table half replaced.  Files lie in the database's own location; those of earlier loads stay until the
warehouse's clean-up removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import CATALOG, read_table

WAREHOUSE_TABLES = (
    "members",
    "shop_orders",
    "order_goods",
    "coupons",
    "coupon_grants",
    "deliveries",
    "feedback",
    "member_actions",
)


def store_table(df: DataFrame, database: str, name: str, files: str) -> None:
    """Store ``df`` in the new folder ``files`` and make it the catalog table ``database.name``."""
    spark = df.sparkSession
    table = f"`{database}`.`{name}`"
    df.write.parquet(files)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        spark.catalog.createTable(f"{database}.{name}", path=files, source="parquet", schema=df.schema)
        return
    if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
        raise ValueError(f"table {database}.{name} was not stored by this job and is left as it is")
    location = files.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(f"{database}.{name}")


def load_warehouse(tables: dict[str, DataFrame], database: str = "shop") -> DataFrame:
    """Store ``tables`` in the catalog and return the :func:`profile` of what it then holds."""
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    run = os.path.join(spark.catalog.getDatabase(database).locationUri, "loads", uuid.uuid4().hex)
    for name, df in tables.items():
        store_table(df, database, name, os.path.join(run, name))
    return profile({name: read_table(spark, CATALOG + database, name) for name in tables})


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_count, filled, distinct_values)``, a row for each column."""
    return reduce(DataFrame.unionByName, [_profile(name, df.columns, df) for name, df in tables.items()])


def _profile(name: str, columns: Sequence[str], df: DataFrame) -> DataFrame:
    figures = df.agg(
        F.count("*").alias("row_count"),
        *[F.count(c).alias(f"filled_{c}") for c in columns],
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in columns],
    )
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            "row_count",
            F.col(f"filled_{c}").alias("filled"),
            F.col(f"distinct_{c}").alias("distinct_values"),
        )
        for c in columns
    ]
    return figures.select(F.explode(F.array(*per_column)).alias("c")).select(F.lit(name).alias("table_name"), "c.*")


#: Tables stored by member, with the column that holds the member.
MEMBER_TABLES = {
    "members": "id",
    "shop_orders": "member_id",
    "coupon_grants": "member_id",
    "deliveries": "member_id",
    "feedback": "member_id",
    "member_actions": "member_id",
}


def store_by_member(tables: dict[str, DataFrame], database: str = "shop_by_member", buckets: int = 32, spread: int = 4) -> DataFrame:
    """Store tables in ``buckets`` by member, so that jobs that join or group them by member shuffle none of them.

    Each bucket is written by ``spread`` tasks, so that a member with a large part of all rows does not leave one task
    to write it.  Returns ``(table_name, row_count, largest_bucket)``; a bucket is read by one task, so its size shows
    whether there are enough of them.  Each run stores new files and then points the tables at them.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    run = os.path.join(spark.catalog.getDatabase(database).locationUri, "loads", uuid.uuid4().hex)
    sizes = []
    for name, df in tables.items():
        table, member = f"{database}.{name}", MEMBER_TABLES[name]
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} was not stored by this job and is left as it is")
        bucket = F.pmod(F.hash(member), F.lit(buckets))
        dealt = df.repartition(buckets * spread, bucket, F.pmod(F.xxhash64(*df.columns), F.lit(spread)))
        writer = dealt.write.format("parquet").bucketBy(buckets, member).option("path", os.path.join(run, name))
        writer.mode("overwrite").saveAsTable(table)  # the files of an earlier load are elsewhere and stay
        stored = spark.table(table).groupBy(F.pmod(F.hash(member), F.lit(buckets)).alias("bucket")).agg(F.count("*").alias("rows"))
        rows = F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count")
        sizes.append(stored.agg(rows, F.coalesce(F.max("rows"), F.lit(0)).alias("largest_bucket")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, sizes)


def run_bucketed_shop_tables(spark: SparkSession, folder: str, database: str = "shop_by_member") -> DataFrame:
    return store_by_member({name: read_table(spark, folder, name, exact=True) for name in MEMBER_TABLES}, database)


def run_warehouse_load(spark: SparkSession, folder: str, database: str = "shop") -> DataFrame:
    """Load all raw tables; one with a column that is not declared fails the job, as it would not be stored whole."""
    return load_warehouse({name: read_table(spark, folder, name, exact=True) for name in WAREHOUSE_TABLES}, database)
