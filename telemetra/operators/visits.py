"""Visits split by inactivity, and the paths through the product that many of them follow."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket

VISIT_SCHEMA = "user_id string, visit_start timestamp, visit_end timestamp, events bigint, steps array<string>"


def with_visit_start(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``events`` with the start of the visit that each belongs to.

    An event more than ``gap_minutes`` after its user's previous one opens a new visit.
    Events without user are left out. Each user's hours are handled apart from each other
    and then linked by one row per hour, so a very busy user never fills one task.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    events = events.where(F.col("user_id").isNotNull()).withColumn("_hour", epoch_bucket(F.col("event_time"), 3600))
    within = Window.partitionBy("user_id", "_hour").orderBy("event_time", "event_id")
    opens = F.when(F.col("event_time") > F.lag("event_time").over(within) + gap, F.col("event_time"))
    events = events.withColumn("_opens", opens)
    hours = events.groupBy("user_id", "_hour").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.max("_opens").alias("_opened")
    )
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    before = F.lag("_last").over(by_hour)
    hours = hours.withColumn("_new", F.when(before.isNull() | (F.col("_first") > before + gap), F.col("_first")))
    earlier = F.last(F.coalesce("_opened", "_new"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("user_id", "_hour", F.coalesce("_new", earlier).alias("_running"))
    latest = F.max("_opens").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        events.withColumn("_latest", latest)
        .join(hours, ["user_id", "_hour"])
        .withColumn("visit_start", F.coalesce("_latest", "_running"))
        .drop("_hour", "_opens", "_latest", "_running")
    )


def visits(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: user, start, end, number of events and the features passed, in order.

    Events without feature count but make no step, and neighbouring equal features make one.
    The steps of one visit are held in one row.
    """
    events = with_visit_start(silver.select("user_id", "event_id", "event_time", "feature"), gap_minutes)
    # Repeats within an hour are dropped before the shuffle by visit; the rest is dropped from the ordered steps.
    order = Window.partitionBy("user_id", epoch_bucket(F.col("event_time"), 3600)).orderBy("event_time", "event_id")
    before = F.last(F.when(F.col("feature").isNotNull(), F.struct("visit_start", "feature")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeated = before.eqNullSafe(F.struct("visit_start", "feature"))
    step = F.when(F.col("feature").isNotNull() & ~F.col("_repeated"), F.struct("event_time", "event_id", "feature"))
    found = events.withColumn("_repeated", repeated).groupBy("user_id", "visit_start").agg(
        F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("events"), F.sort_array(F.collect_list(step)).alias("_steps")
    )
    names = F.transform("_steps", lambda s: s["feature"])
    changed = F.filter(F.col("_names"), lambda name, i: (i == 0) | (name != F.get(F.col("_names"), i - 1)))
    return found.withColumn("_names", names).select("user_id", "visit_start", "visit_end", "events", changed.alias("steps"))


def common_paths(visited: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more features that at least ``min_share`` of all visits follow.

    A visit follows a path when its features occur among its steps in that order, with
    any others between. Paths of every length are found, by prefix projection.
    """
    total = visited.count()
    sequences = visited.select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    # The search rounds its own threshold up, which must not lose a path exactly at the share.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(sequences) if total else sequences.withColumn("freq", F.lit(0).cast("bigint"))
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("visits"), F.try_divide("freq", F.lit(total)).alias("share")
    )
