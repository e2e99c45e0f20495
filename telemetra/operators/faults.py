"""The combination of region, feature, device and app version behind very slow events."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timeutil import epoch_bucket
from telemetra.session import materialize

DIMENSIONS = ("region", "feature", "os", "app_version")


def slow_counts(silver: DataFrame, slow_ms: int = 2000, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Events and slow events of each hour and full combination of values."""
    slow = F.count(F.when(F.col("latency_ms") >= slow_ms, True))
    return silver.groupBy(epoch_bucket(F.col("event_time"), 3600).alias("hour"), *dims).agg(
        F.count(F.lit(1)).alias("events"), slow.alias("slow_events")
    )


def _only_supported(counts: DataFrame, min_slow: int, dims: Sequence[str]) -> DataFrame:
    """``counts`` with NULL for values that have fewer slow events in their hour.

    No combination can have more slow events than any of its values, so none that could be
    named is lost, and rare values no longer multiply the combinations to count.
    """
    for name in dims:
        common = (
            counts.where(F.col(name).isNotNull() & (F.col("slow_events") > 0))
            .groupBy("hour", name)
            .agg(F.sum("slow_events").alias("_slow"))
            .where(F.col("_slow") >= min_slow)
        )
        counts = counts.join(common, ["hour", name], "left").withColumn(name, F.when(F.col("_slow").isNotNull(), F.col(name))).drop("_slow")
    return counts.groupBy("hour", *dims).agg(F.sum("events").alias("events"), F.sum("slow_events").alias("slow_events"))


def fault_causes(counts: DataFrame, min_slow: int = 5, min_zscore: float = 3.0, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per hour, the combination with the most slow events beyond chance.

    ``counts`` comes from ``slow_counts``. A combination names values of one or more
    dimensions; the others are NULL, and NULL is never a value. Its z-score compares its
    slow events with the share of slow events over all of ``counts``. Among equal scores
    the one that names the fewest values wins; combinations still tied are all returned.
    """
    total = counts.agg((F.sum("slow_events") / F.sum("events")).alias("share"))
    # One set of grouping columns for each choice of dimensions to name.
    sets = [["hour", *names] for size in range(1, len(dims) + 1) for names in combinations(dims, size)]
    named = [F.grouping(name).alias(f"_free_{name}") for name in dims]
    grouped = materialize(_only_supported(counts, min_slow, dims)).groupingSets(sets, "hour", *dims).agg(
        F.sum("events").alias("events"), F.sum("slow_events").alias("slow_events"), *named
    )
    for name in dims:
        grouped = grouped.where((F.col(f"_free_{name}") == 1) | F.col(name).isNotNull())
    share, events = total.scalar(), F.col("events")
    score = F.try_divide(F.col("slow_events") - events * share, F.sqrt(events * share * (1 - share)))
    free = sum((F.col(f"_free_{name}") for name in dims), F.lit(0))
    best = Window.partitionBy("hour").orderBy(F.col("zscore").desc(), F.col("_free").desc())
    return (
        grouped.where(F.col("slow_events") >= min_slow)
        .select("hour", *dims, "events", "slow_events", score.alias("zscore"), free.alias("_free"))
        .where(F.col("zscore") > min_zscore)
        .withColumn("_place", F.rank().over(best))
        .where(F.col("_place") == 1)
        .drop("_place", "_free")
    )
