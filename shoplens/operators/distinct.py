"""Approximate distinct counts per group, exact for small groups.

A theta sketch keeps the smallest hashes of a group's values, and counts them exactly until it is
full.  Every task builds one sketch of bounded size per group, and only the sketches cross the
shuffle, so one pass serves groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame, groups: Sequence[str | Column], value: str | Column, name: str, log_entries: int = 14
) -> DataFrame:
    """``groups`` columns plus ``name``: distinct non-null ``value`` per group.

    Counts are exact below about ``2 ** log_entries``; above, the standard error is one part in
    ``sqrt(2 ** log_entries)`` (0.8% for 14).
    """
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.groupBy(*groups).agg(F.theta_sketch_estimate(sketch).alias(name))
