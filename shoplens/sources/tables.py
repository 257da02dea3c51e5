"""The shop's raw tables and their declared schemas.

Every job reads its inputs through :func:`read_table`, which checks the stored schema
against the declared one before any row is read, so a renamed or retyped column fails
the job at planning time instead of producing quietly wrong numbers.  Only the file
footers are inspected; column pruning and filter pushdown still reach the scan because
the result is a plain ``spark.read`` DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("id", T.LongType()),
        ("phone", T.StringType()),
        ("sex", T.IntegerType()),
        ("member_channel", T.IntegerType()),
        ("mp_open_id", T.StringType()),
        ("address_default_id", T.LongType()),
        ("create_time", TS),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("member_id", T.LongType()),
        ("order_status", T.IntegerType()),
        ("origin_price", MONEY),
        ("pay_price", MONEY),
        ("create_time", TS),
    ),
    "order_goods": _schema(("order_id", T.LongType()), ("commodity_id", T.LongType())),
    "coupons": _schema(("id", T.LongType()), ("coupon_price", MONEY)),
    "coupon_grants": _schema(
        ("member_id", T.LongType()),
        ("coupon_id", T.LongType()),
        ("coupon_channel", T.IntegerType()),
        ("create_time", TS),
    ),
    "deliveries": _schema(("member_id", T.LongType()), ("pick_time", TS), ("arrive_time", TS)),
    "feedback": _schema(("id", T.LongType()), ("member_id", T.LongType()), ("feedback_type", T.IntegerType())),
    "member_actions": _schema(
        ("action_id", T.LongType()),
        ("member_id", T.LongType()),
        ("stage", T.StringType()),
        ("ts", TS),
        ("received_time", TS),
    ),
    "search_log": _schema(("value", T.StringType())),
    "user_docs": _schema(("doc_id", T.StringType()), ("body", T.StringType())),
}

# Key column of each table, and the references that must resolve to another table.
KEYS: dict[str, str] = {
    "members": "id",
    "shop_orders": "order_id",
    "order_goods": "order_id",
    "coupons": "id",
    "coupon_grants": "member_id",
    "deliveries": "member_id",
    "feedback": "id",
    "member_actions": "action_id",
    "search_log": "value",
    "user_docs": "doc_id",
}

REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "shop_orders": [("member_id", "members", "id")],
    "coupon_grants": [("member_id", "members", "id"), ("coupon_id", "coupons", "id")],
    "deliveries": [("member_id", "members", "id")],
    "feedback": [("member_id", "members", "id")],
    "member_actions": [("member_id", "members", "id")],
    "order_goods": [("order_id", "shop_orders", "order_id")],
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # A zone-aware timestamp is accepted for a zone-less one; it is read in the session zone.
    return isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.TimestampType)


def check_schema(df: DataFrame, name: str, exact: bool = False) -> DataFrame:
    """Return ``df`` with exactly the declared columns of table ``name``, in order.

    Raises :class:`SchemaMismatch` when a declared column is missing or has another type.
    Extra stored columns are dropped and zone-aware times converted; with ``exact`` they are
    mismatches too.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType and (exact or not _compatible(stored[field.name], field.dataType)):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if exact:
        problems += [f"undeclared column {column}" for column in stored if column not in declared.fieldNames()]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(
        *[
            df[f.name] if stored[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a Parquet file or folder of files)."""
    return os.path.join(folder, f"{name}.parquet")


#: A folder argument that starts with this names a database of the catalog: ``catalog:shop``.
CATALOG = "catalog:"

#: A folder argument that starts with this is a search log in plain text files: ``text:hdfs:///logs``.
TEXT_LOG = "text:"


def read_table(spark: SparkSession, folder: str, name: str, exact: bool = False) -> DataFrame:
    """Read table ``name`` and check it against its declared schema (see :func:`check_schema`).

    ``folder`` is a folder of Parquet tables, ``catalog:<database>`` for tables of the catalog, or
    ``text:<folder>`` for a search log in text files.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    if folder.startswith(CATALOG):
        return check_schema(spark.table(f"`{folder.removeprefix(CATALOG)}`.`{name}`"), name, exact)
    if folder.startswith(TEXT_LOG) and name == "search_log":
        return spark.read.option("lineSep", "\n").text(folder.removeprefix(TEXT_LOG))  # a carriage return is part of a field
    return check_schema(spark.read.parquet(table_path(folder, name)), name, exact)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [read_table(spark, folder, n) for n in names]


def load_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """All (or the named) shop tables of ``folder`` by name, each checked against its schema."""
    return {name: read_table(spark, folder, name) for name in (names or list(SCHEMAS))}
