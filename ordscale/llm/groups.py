"""Joins of rows with what is known about their group, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is joined by broadcast.
HOT_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one row per ``key`` whose ``size`` is its number of rows.

    Fewer than ``HOT_PART`` groups can be hot, so those are broadcast, and only
    the rows of all others are shuffled.  ``groups`` should be a written table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * HOT_PART > total).drop(size))
    rest = groups.where(F.col(size) * HOT_PART <= total).drop(size)
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key))
