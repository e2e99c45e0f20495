"""How many users come back, from a table of who was active on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.tables import Table


def activity_table(path: str, fmt: str = "parquet") -> Table:
    """A table of active users, one partition for each day."""
    return Table(path, fmt, ("day",))


def active_users(events: DataFrame, day: F.Column) -> DataFrame:
    """Each user (``user_id``) once for each ``day`` with an event."""
    return events.select("user_id", day.alias("day")).dropna().distinct()


def retention(active: DataFrame) -> DataFrame:
    """Per day of first use and days since: users active then, all users of the cohort, and their ratio.

    A user's days are brought together once, so there is no join and no user takes more
    room than the days there are.
    """
    users = active.groupBy("user_id").agg(F.collect_set("day").alias("days")).select(F.array_min("days").alias("cohort_day"), "days")
    counts = (
        users.select("cohort_day", F.explode("days").alias("day"))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("users"))
    )
    cohorts = users.groupBy("cohort_day").agg(F.count("*").alias("cohort_users"))
    return counts.join(cohorts, "cohort_day").withColumn("retention", F.col("users") / F.col("cohort_users"))
