"""Gold and hourly metrics: tumbling-window counts, means and percentiles.

Every aggregate here is mergeable (count, sum, mean, and the percentile, which
counts each distinct latency), so Spark combines rows map-side before the
shuffle; a hot group costs one small table of whole milliseconds per task,
never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timeutil import parse_instant, ts_literal


def latency_p95(latency: str = "latency_ms", quantile: float = 0.95) -> Column:
    """The observed latency at rank ceil(quantile * n), exact for groups of any size."""
    return F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY `{latency}`)").cast("int")


def windowed_metrics(
    events: DataFrame,
    every: str = "1 minute",
    dims: Sequence[str] = ("feature", "region"),
    time_col: str = "event_time",
    with_percentile: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count, mean and p95 latency per epoch-aligned window and dimensions.

    Windows are ``[start, end)``, so an event on a boundary belongs to the
    later one. NULL dimensions form their own groups, text is grouped
    exactly, and a window without events gives no row. On a stream with a
    watermark this emits each window once, after the watermark passes it.
    ``extra`` adds further aggregates, kept after the standard columns.
    """
    aggs = [
        F.count(F.lit(1)).alias("events_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    ]
    if with_percentile:
        aggs.append(latency_p95().alias("p95_latency_ms"))
    grouped = events.groupBy(F.window(time_col, every).alias("w"), *dims).agg(*aggs, *extra)
    standard = [a for a in ("events_count", "avg_latency_ms", "p95_latency_ms") if a in grouped.columns]
    rest = [c for c in grouped.columns if c not in {"w", *dims, *standard}]
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *dims, *standard, *rest
    )


def minute_metrics(silver: DataFrame, dims: Sequence[str] = ("feature", "region")) -> DataFrame:
    """Gold: one row per minute and dimensions, with count, mean and p95 latency."""
    return windowed_metrics(silver, "1 minute", dims)


def hourly_from_metrics(gold: DataFrame, weighted: bool = True) -> DataFrame:
    """Roll minute rows up to epoch-aligned hours per feature and region.

    Weighted (the default), ``event_count`` sums the minutes' events and the
    mean is weighted by them, which equals the mean over the hour's events.
    Unweighted, ``event_count`` counts minute rows and the mean is the plain
    mean of minute means. Percentiles are not rolled up: they do not compose.
    """
    hour = F.window(F.col("window_start"), "1 hour").alias("w")
    if weighted:
        aggs = [
            F.sum("events_count").alias("event_count"),
            (F.sum(F.col("avg_latency_ms") * F.col("events_count")) / F.sum("events_count")).alias("avg_latency_ms"),
        ]
    else:
        aggs = [F.count(F.lit(1)).alias("event_count"), F.avg("avg_latency_ms").alias("avg_latency_ms")]
    return (
        gold.groupBy(hour, "feature", "region")
        .agg(*aggs)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "feature",
            "region",
            F.col("event_count").cast("bigint").alias("event_count"),
            "avg_latency_ms",
        )
    )


def hourly_from_events(silver: DataFrame) -> DataFrame:
    """Hourly event count and mean latency straight from silver events."""
    hourly = windowed_metrics(silver, "1 hour", ("feature", "region"), with_percentile=False)
    return hourly.select(
        "window_start", "window_end", "feature", "region", F.col("events_count").alias("event_count"), "avg_latency_ms"
    )


def hourly_p95(silver: DataFrame) -> DataFrame:
    """Hourly event count and p95 latency from events, not from minute p95s."""
    hourly = windowed_metrics(silver, "1 hour", ("feature", "region"))
    return hourly.select("window_start", "window_end", "feature", "region", "events_count", "p95_latency_ms")


def closed_windows(gold: DataFrame, silver: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """The gold rows an append-mode stream has emitted once all input is read.

    A window is closed when it ends at least ``lateness_minutes`` before the
    largest event time; later windows are still open and withheld.
    """
    latest = silver.select(F.max("event_time")).scalar()
    horizon = latest - F.make_dt_interval(mins=F.lit(lateness_minutes))
    return gold.where(F.col("window_end") <= horizon)


def closed_gold(gold: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """``closed_windows`` computed from gold alone.

    The largest event time lies in the minute of the latest window start,
    and window ends are whole minutes, so ``end <= max(event_time) - L``
    holds exactly when ``end <= max(window_start) - L``.
    """
    latest = gold.select(F.max("window_start")).scalar()
    horizon = latest - F.make_dt_interval(mins=F.lit(lateness_minutes))
    return gold.where(F.col("window_end") <= horizon)


def touched_hours(start: str | datetime, end: str | datetime) -> list[datetime]:
    """Every epoch-aligned hour that holds some instant of ``[start, end]``."""
    lo, hi = parse_instant(start), parse_instant(end)
    if hi < lo:
        return []
    first = lo.replace(minute=0, second=0, microsecond=0)
    hours = []
    h = first
    while h <= hi:
        hours.append(h)
        h += timedelta(hours=1)
    return hours


def in_hours(ts: Column, hours: Sequence[datetime]) -> Column:
    """``ts`` lies in one of the given whole hours, as a range predicate.

    Contiguous hours collapse into one ``[first, last + 1h)`` range, so the
    predicate stays a simple comparison that Parquet scans can push down.
    """
    if not hours:
        return F.lit(False)
    ordered = sorted(hours)
    ranges: list[tuple[datetime, datetime]] = []
    for h in ordered:
        if ranges and ranges[-1][1] == h:
            ranges[-1] = (ranges[-1][0], h + timedelta(hours=1))
        else:
            ranges.append((h, h + timedelta(hours=1)))
    cond = None
    for lo, hi in ranges:
        part = (ts >= ts_literal(lo)) & (ts < ts_literal(hi))
        cond = part if cond is None else (cond | part)
    return cond

