"""Alerts: escalation, replay and compaction of the alerts table.

An alert is a scored anomaly row plus the stamp of the run that emitted it:
``escalated_at`` for the periodic escalation, ``replayed_at`` for a manual
replay of a time range. One table holds both kinds, with both stamps
nullable, so either job can append to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timeutil import ts_literal
from telemetra.operators.anomaly import ESCALATION_THRESHOLD
from telemetra.schemas import ALERT_COLUMNS, ANOMALY_LOG_COLUMNS

# The alert's identity: which gold row it is about.
ALERT_KEY = ["window_start", "feature", "region"]

STAMPS = {"escalated": "escalated_at", "replayed": "replayed_at"}


def _now(now: str | datetime | None) -> Column:
    return F.current_timestamp() if now is None else ts_literal(now)


def flagged(anomalies: DataFrame) -> DataFrame:
    """Rows flagged as anomalous; false and NULL flags are left out."""
    return anomalies.where(F.col("is_anomaly"))


def escalation_candidates(anomalies: DataFrame, threshold: float = ESCALATION_THRESHOLD) -> DataFrame:
    """Flagged rows with either z-score at or above ``threshold``; copies count once."""
    strong = (F.col("event_count_zscore") >= F.lit(threshold)) | (F.col("latency_zscore") >= F.lit(threshold))
    return flagged(anomalies).where(strong).distinct()


def replay_candidates(anomalies: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Flagged rows whose window starts in ``[start, end]``, whatever their scores."""
    in_range = F.col("window_start").between(ts_literal(start), ts_literal(end))
    return flagged(anomalies).where(in_range).distinct()


def not_yet_alerted(candidates: DataFrame, alerts: DataFrame, kind: str) -> DataFrame:
    """Candidates without an alert of the same kind for the same gold row."""
    stamp = STAMPS[kind]
    earlier = alerts.where(F.col(stamp).isNotNull()).select(*ALERT_KEY).distinct()
    return candidates.join(earlier, ALERT_KEY, "left_anti")


def stamp_alerts(rows: DataFrame, kind: str, now: str | datetime | None = None) -> DataFrame:
    """Anomaly rows as alerts of ``kind``, stamped with the run time ``now``."""
    stamped = rows.select(*ANOMALY_LOG_COLUMNS)
    for k, col in STAMPS.items():
        value = _now(now) if k == kind else F.lit(None).cast("timestamp")
        stamped = stamped.withColumn(col, value)
    return stamped.select(*ALERT_COLUMNS)


def escalate(
    anomalies: DataFrame,
    alerts: DataFrame | None,
    now: str | datetime | None = None,
    threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """New escalated alerts: strong anomalies that were never escalated."""
    candidates = escalation_candidates(anomalies, threshold)
    if alerts is not None:
        candidates = not_yet_alerted(candidates, alerts, "escalated")
    return stamp_alerts(candidates, "escalated", now)


def replay(
    anomalies: DataFrame,
    alerts: DataFrame | None,
    start: str | datetime,
    end: str | datetime,
    now: str | datetime | None = None,
) -> DataFrame:
    """New replayed alerts: flagged rows of a range that were never replayed."""
    candidates = replay_candidates(anomalies, start, end)
    if alerts is not None:
        candidates = not_yet_alerted(candidates, alerts, "replayed")
    return stamp_alerts(candidates, "replayed", now)


def alert_kind() -> Column:
    return F.when(F.col("escalated_at").isNotNull(), F.lit("escalated")).otherwise(F.lit("replayed"))


def compact(alerts: DataFrame) -> DataFrame:
    """One row per gold row and kind: the earliest stamp, then the smallest batch.

    NULL stamps sort last and identical copies collapse. The choice is an
    aggregate (``min`` over an ordering struct), so repeated copies are
    reduced map-side rather than ranked in one task per key.
    """
    kind = alert_kind()
    stamp = F.when(kind == F.lit("escalated"), F.col("escalated_at")).otherwise(F.col("replayed_at"))
    payload = [F.col(c) for c in ALERT_COLUMNS]
    ordering = F.struct(stamp.isNull().alias("_no_stamp"), stamp.alias("_stamp"), F.col("batch_id").alias("_b"), *payload)
    keyed = alerts.select(*ALERT_KEY, kind.alias("kind"), ordering.alias("_o"))
    kept = keyed.groupBy(*ALERT_KEY, "kind").agg(F.min("_o").alias("_o"))
    return kept.select(*[F.col(f"_o.{c}").alias(c) for c in ALERT_COLUMNS], "kind")
