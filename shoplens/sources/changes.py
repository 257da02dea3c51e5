"""Differences between two loads of a table, to bring copies of it up to date without a full rewrite.

Both loads meet once, by key, in one shuffle join; rows that agree drop out there.  What is left is as
large as the changes, and is all that a warehouse copy or a search index needs: :func:`apply_changes`
gives the new load from the old one, :func:`publish_changes` updates and deletes documents of an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.documents import INDEX_FORMAT, delete_documents, write_documents

ADDED, DELETED, CHANGED = "added", "deleted", "changed"


def _quoted(columns: list[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in columns]


def changes_between(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per key that differs: ``key, change, changed_columns`` and the new load's other columns.

    NULL equals NULL and no value.  Deleted rows have NULL in the other columns, and ``changed_columns``
    (in ascending order) is empty unless the row is in both loads.  Keys are not NULL and not repeated, and both
    loads have the same columns.
    """
    columns = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*_quoted(columns)).alias("before"))
    after = new.select(key, F.struct(*_quoted(columns)).alias("after"))
    differs = [F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in sorted(columns)]
    in_both = F.col("before").isNotNull() & F.col("after").isNotNull()
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("after").isNull(), DELETED).otherwise(CHANGED)
    changed = F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    met = before.join(after, key, "full").select(key, change.alias("change"), changed.alias("changed_columns"), "after")
    return met.where((F.col("change") != CHANGED) | (F.size("changed_columns") > 0)).select(
        key, "change", "changed_columns", *[F.col(f"after.`{c}`").alias(c) for c in columns]
    )


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The new load: the old one's untouched rows, and the added and changed rows as ``changes`` has them."""
    columns = _quoted(old.columns)
    fresh = changes.where(F.col("change") != DELETED).select(*columns)
    return old.join(changes.select(key), key, "left_anti").select(*columns).unionByName(fresh)


def publish_changes(
    changes: DataFrame, target: str, key: str = "id", fmt: str = INDEX_FORMAT, options: dict[str, str] | None = None
) -> None:
    """Bring the documents of an index up to date: added and changed ones are written, deleted ones removed."""
    kept = changes.where(F.col("change") != DELETED).drop("change", "changed_columns")
    write_documents(kept, target, key, fmt, options)
    delete_documents(changes.where(F.col("change") == DELETED), target, key, fmt, options)
