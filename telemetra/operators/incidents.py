"""Incidents: runs of neighbouring flagged minutes of one feature and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.scoring import top_zscore
from telemetra.functions.timeutil import minutes_between

_GROUP = ["feature", "region"]


def incidents(anomalies: DataFrame, alerts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """One row per incident, with its duration, peak z-score and first escalation.

    A flagged window that starts at most ``gap_minutes`` after the previous one of
    its feature and region belongs to the same incident. Copies of a window are
    merged first, so a group's history is at most one row a minute.
    ``first_escalated_at`` is NULL while no window of the incident was escalated.
    """
    windows = (
        anomalies.where(F.col("is_anomaly"))
        .groupBy(*_GROUP, "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.max(top_zscore(F.col("event_count_zscore"), F.col("latency_zscore"))).alias("top_zscore"),
        )
    )
    escalated = alerts.groupBy(*_GROUP, "window_start").agg(F.min("escalated_at").alias("escalated_at"))
    in_order = Window.partitionBy(*_GROUP).orderBy("window_start")
    since_last = minutes_between(F.col("window_start"), F.lag("window_start").over(in_order))
    opens = F.coalesce(since_last > F.lit(gap_minutes), F.lit(True)).cast("int")
    return (
        windows.join(escalated, [*_GROUP, "window_start"], "left")
        .withColumn("_opens", opens)
        .withColumn("_incident", F.sum("_opens").over(in_order))
        .groupBy(*_GROUP, "_incident")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.count(F.lit(1)).alias("flagged_windows"),
            F.max("top_zscore").alias("top_zscore"),
            F.min("escalated_at").alias("first_escalated_at"),
        )
        .drop("_incident")
    )
