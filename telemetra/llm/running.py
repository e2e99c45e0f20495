"""Running totals over orders that are too long for one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import materialize


def ranges_for(rows: int) -> int:
    """Ranges to cut an order of ``rows`` rows into: as many as rows in each."""
    return max(1, math.isqrt(rows))


def shuffled_range(key: Column, ranges: int, seed: int = 0) -> tuple[Column, Column]:
    """(range, place): a repeatable random order by ``key`` and its cut into ranges."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 33)
    return F.floor(place * ranges / (1 << 31)).cast("long"), place


def running_total(df: DataFrame, group: str, cut: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the group before this one.

    Rows are ordered by ``cut``, a number that follows the order, then by ``order``.
    Sums of the cuts are added up first, so a task sorts one cut of one group and
    adds what the earlier cuts hold; a group with most of the rows is spread likewise.
    ``group``, ``cut`` and ``value`` hold no nulls.
    """
    earlier = Window.partitionBy(group).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, cut).agg(F.sum(value).alias("cut_sum"))
    starts = sums.select(group, cut, F.coalesce(F.sum("cut_sum").over(earlier), F.lit(0)).alias("cut_start"))
    inside = Window.partitionBy(group, cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(materialize(starts), [group, cut])
        .withColumn(name, F.col("cut_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("cut_start")
    )
