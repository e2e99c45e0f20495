"""Root cause: which region, feature or device value explains an anomaly.

Every minute is also aggregated per single dimension value (all events of
region R, of feature F, of operating system O), and each of these series
is scored against its own baseline: z-scores of its event count, its p95
latency and its mean latency. A flagged feature-region minute is explained
by the most abnormal of the slices it belongs to in that minute: its
region, its feature, or one of the device operating systems its events
came from. The mean latency separates slices whose p95 saturates alike
(every slice holding 5% of slow events has the slow p95), and among equal
scores the smaller, more specific slice wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.scoring import abs_zscore
from telemetra.operators.anomaly import detect_anomalies
from telemetra.operators.metrics import latency_p95

DIMENSIONS = ("region", "feature", "os")


def slice_metrics(silver: DataFrame, every: str = "1 minute", dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per window and single dimension value: count, mean and p95 latency.

    One grouping-sets aggregate computes all dimensions in a single pass over
    the events, with partial aggregation before the shuffle.
    """
    w = F.window("event_time", every)
    events = silver.select(w.start.alias("window_start"), w.end.alias("window_end"), *dims, "latency_ms")
    sets = [["window_start", "window_end", d] for d in dims]
    grouped = events.groupingSets(sets, "window_start", "window_end", *dims).agg(
        F.count(F.lit(1)).alias("events_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        latency_p95().alias("p95_latency_ms"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in dims:
        dimension = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(value)
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "window_start",
        "window_end",
        "events_count",
        "avg_latency_ms",
        "p95_latency_ms",
    )


_SLICE_METRICS = ("events_count", "p95_latency_ms", "avg_latency_ms")


def score_slices(slices: DataFrame) -> DataFrame:
    """Each slice row with its largest z-score against its own series.

    Slices with a NULL value are left out. The baseline is one row per
    slice, joined back without a hint so adaptive execution picks the join.
    """
    keys = ["dimension", "value"]
    keyed = slices.where(F.col("value").isNotNull())
    stats = keyed.groupBy(*keys).agg(
        *[F.avg(m).alias(f"_mean_{m}") for m in _SLICE_METRICS],
        *[F.stddev_samp(m).alias(f"_std_{m}") for m in _SLICE_METRICS],
    )
    scores = [abs_zscore(F.col(m), F.col(f"_mean_{m}"), F.col(f"_std_{m}")) for m in _SLICE_METRICS]
    return keyed.join(stats, keys).select(
        *keys,
        "window_start",
        F.col("events_count").alias("cause_events"),
        F.col("p95_latency_ms").alias("cause_p95_latency_ms"),
        F.greatest(*scores).alias("cause_zscore"),
    )


def root_causes(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Each flagged gold anomaly with the slice that best explains it.

    ``cause_zscore`` is the slice's larger z-score in that minute; the
    dimension and value are NULL when no candidate slice could be scored.
    """
    anomalies = detect_anomalies(gold).where(F.col("is_anomaly"))
    slices = score_slices(slice_metrics(silver))
    key = ["window_start", "feature", "region"]
    own = anomalies.select(
        *key,
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
                F.struct(F.lit("feature").alias("dimension"), F.col("feature").alias("value")),
            )
        ).alias("c"),
    ).select(*key, "c.dimension", "c.value")
    devices = (
        silver.where(F.col("os").isNotNull())
        .select(F.window("event_time", "1 minute").start.alias("window_start"), "feature", "region", "os")
        .distinct()
        .join(anomalies.select(*key), key, "left_semi")
        .select(*key, F.lit("os").alias("dimension"), F.col("os").alias("value"))
    )
    candidates = own.unionByName(devices).join(slices, ["window_start", "dimension", "value"], "inner")
    ranked = F.struct(
        F.col("cause_zscore").alias("_z"),
        (-F.col("cause_events")).alias("_specific"),
        F.col("dimension").alias("_d"),
        F.col("value").alias("_v"),
    )
    best = candidates.where(F.col("cause_zscore").isNotNull()).groupBy(*key).agg(
        F.max_by(F.struct("dimension", "value", "cause_zscore", "cause_events", "cause_p95_latency_ms"), ranked).alias("b")
    )
    return anomalies.join(best, key, "left").select(
        "window_start",
        "window_end",
        "feature",
        "region",
        "events_count",
        "p95_latency_ms",
        "event_count_zscore",
        "latency_zscore",
        F.col("b.dimension").alias("dimension"),
        F.col("b.value").alias("value"),
        F.col("b.cause_zscore").alias("cause_zscore"),
        F.col("b.cause_events").alias("cause_events"),
        F.col("b.cause_p95_latency_ms").alias("cause_p95_latency_ms"),
    )
