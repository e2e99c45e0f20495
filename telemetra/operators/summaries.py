"""Minute metrics that can be rolled up: mergeable summaries of latencies and users.

A percentile or a number of distinct users cannot be derived from those of single minutes.
So each minute row also stores a quantile sketch of its latencies and a distinct-count sketch
of its users. Sketches of any minutes merge into one of the same accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket
from telemetra.operators.metrics import windowed_metrics

#: Size of a latency sketch: ranks are off by about 0.3% at most. Up to so many latencies are kept as they are.
LATENCY_K = 1024

#: Binary logarithm of a user sketch's registers: distinct counts are off by about 0.8% (standard error).
USER_LOG_K = 14

SPANS = {"hour": 3600, "day": 86400}


def summarized_metrics(silver: DataFrame) -> DataFrame:
    """The minute metrics with ``latency_sketch`` and ``user_sketch``."""
    return windowed_metrics(
        silver,
        extra=[
            F.kll_sketch_agg_bigint(F.col("latency_ms").cast("bigint"), F.lit(LATENCY_K)).alias("latency_sketch"),
            F.hll_sketch_agg("user_id", F.lit(USER_LOG_K)).alias("user_sketch"),
        ],
    )


def _quantile(quantile: float) -> Column:
    return F.kll_sketch_get_quantile_bigint("latencies", F.lit(quantile)).cast("int")


def rollup_summaries(gold: DataFrame, span: str) -> DataFrame:
    """Events, distinct users, median and p95 latency per hour or day, from stored minute rows alone."""
    merged = gold.groupBy(epoch_bucket(F.col("window_start"), SPANS[span]).alias("window_start"), "feature", "region").agg(
        F.sum("events_count").alias("events_count"),
        F.hll_union_agg("user_sketch").alias("users"),
        F.kll_merge_agg_bigint("latency_sketch").alias("latencies"),
    )
    return merged.select(
        F.lit(span).alias("span"),
        "window_start",
        "feature",
        "region",
        "events_count",
        F.hll_sketch_estimate("users").alias("users"),
        _quantile(0.5).alias("p50_latency_ms"),
        _quantile(0.95).alias("p95_latency_ms"),
    )
