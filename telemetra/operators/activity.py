"""What users did, and when nothing arrived: session funnels and traffic outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket, minutes_between

FUNNEL = ("page_view", "checkout", "payment")


def session_steps(silver: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Per session, the time at which it passed each of ``steps`` in order.

    A step is passed at its earliest event that is not before the time the step ahead
    was passed; the column of a step not passed is NULL. Sessions that miss the first
    step give no row. Every step is a minimum per session, combined before the shuffle.
    """
    events = silver.where(F.col("session_id").isNotNull() & F.col("event_type").isin(*steps))

    def times(step: str) -> DataFrame:
        return events.where(F.col("event_type") == step).select("session_id", "event_time")

    passed = times(steps[0]).groupBy("session_id").agg(F.min("event_time").alias(steps[0]))
    for before, step in zip(steps, steps[1:]):
        reached = (
            times(step)
            .join(passed.select("session_id", before), "session_id")
            .where(F.col("event_time") >= F.col(before))
            .groupBy("session_id")
            .agg(F.min("event_time").alias(step))
        )
        passed = passed.join(reached, "session_id", "left")
    return passed


def session_funnel(silver: DataFrame) -> DataFrame:
    """Per hour of the first page view: sessions that viewed, checked out and paid."""
    return (
        session_steps(silver)
        .groupBy(epoch_bucket(F.col("page_view"), 3600).alias("hour"))
        .agg(F.count("page_view").alias("viewed"), F.count("checkout").alias("checked_out"), F.count("payment").alias("paid"))
        .withColumn("conversion", F.col("paid") / F.col("viewed"))
    )


def active_minutes(silver: DataFrame, dimensions: Sequence[str] = ("region", "feature", "os")) -> DataFrame:
    """Minutes with events of each value of each dimension: (dimension, value, minute)."""
    together = silver.select(epoch_bucket(F.col("event_time"), 60).alias("minute"), *dimensions).distinct()
    each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return (
        together.select("minute", F.explode(each).alias("s"))
        .select("s.dimension", "s.value", "minute")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def outages(active: DataFrame, last_minute: DataFrame, longer_than_minutes: int = 15) -> DataFrame:
    """Silences of a series that last longer than the limit.

    ``active`` comes from ``active_minutes``; ``last_minute`` is one row with the latest
    minute of all traffic, at whose end a silence still going on is measured.
    """
    minute = F.make_dt_interval(mins=F.lit(1))
    following = F.lead("minute").over(Window.partitionBy("dimension", "value").orderBy("minute"))
    return (
        active.withColumn("_next", following)
        .select(
            "dimension",
            "value",
            (F.col("minute") + minute).alias("outage_start"),
            F.coalesce(F.col("_next"), last_minute.scalar() + minute).alias("outage_end"),
            F.col("_next").isNull().alias("ongoing"),
        )
        .withColumn("minutes", minutes_between(F.col("outage_end"), F.col("outage_start")).cast("bigint"))
        .where(F.col("minutes") > longer_than_minutes)
        .select("dimension", "value", "outage_start", "outage_end", "minutes", "ongoing")
    )
