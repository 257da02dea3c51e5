"""Nearest-in-time joins: for each point, the last event up to it or the first event from it on.

One key may hold a large part of all rows, so rows meet per key and day.  What a point does not find on
its own day comes from the nearest other day that has events, of which only one row a day is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(points: DataFrame, events: DataFrame, keys: list[str], at: str, value: Column, after: bool = False) -> DataFrame:
    """``points`` with a struct ``found`` (``at``, ``value``) of the nearest event with the same ``keys``, or NULL.

    The event lies at or before the point's time ``at``, or with ``after`` at or after it.  Of events at one
    time, the one with the smallest ``value`` counts.  NULL keys equal each other.
    """
    nearest = F.min if after else F.max
    slim = events.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.min(value).alias("value"))
    slim = slim.select(*keys, F.to_date(at).alias("day"), F.struct(F.col(at).alias("at"), "value").alias("event"))

    per_day = slim.groupBy(*keys, "day").agg(nearest("event").alias("event"))
    marked = points.withColumn("day", F.to_date(at))
    days = marked.select(*keys, "day").distinct().withColumn("event", F.lit(None).cast(per_day.schema["event"].dataType))
    days = days.unionByName(per_day).groupBy(*keys, "day").agg(F.first("event", ignorenulls=True).alias("event"))
    span = (1, Window.unboundedFollowing) if after else (Window.unboundedPreceding, -1)
    elsewhere = nearest("event").over(Window.partitionBy(*keys).orderBy("day").rowsBetween(*span))
    days = days.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("day").alias("_day"), elsewhere.alias("_elsewhere"))

    columns = [F.col(c) for c in marked.columns]
    both = marked.select(*keys, "day", F.col(at).alias("_at"), F.struct(*columns).alias("_point")).unionByName(
        slim.select(*keys, "day", F.col("event.at").alias("_at"), "event"), allowMissingColumns=True
    )
    same_day = Window.partitionBy(*keys, "day").orderBy(F.col("_at").desc() if after else F.col("_at").asc())
    # The range takes in all rows of the point's own time.
    found = both.withColumn("_here", nearest("event").over(same_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    same = F.col("day") == F.col("_day")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    found = found.where("_point IS NOT NULL").join(days, same, "left")
    return found.select(*[F.col(f"_point.`{c}`") for c in points.columns], F.coalesce("_here", "_elsewhere").alias("found"))
