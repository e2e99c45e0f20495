"""Joining rows to one row about their group, where a group may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this part of all rows are joined apart from the others.
HOT_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], members: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``; rows of no group are left out.

    ``groups`` has one row for each value of ``keys``, which hold no nulls, and how many of
    the ``total`` rows it has as ``members``. At most ``HOT_PART`` groups can hold more than
    that part of the rows. These few are broadcast; the others meet their rows in a shuffle,
    where none of them is large.
    """
    hot = F.col(members) * HOT_PART > total
    large, small = F.broadcast(groups.filter(hot)), groups.filter(~hot)
    return rows.join(large, keys).unionByName(rows.join(large.select(*keys), keys, "left_anti").join(small, keys))
