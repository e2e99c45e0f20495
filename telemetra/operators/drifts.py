"""Small but lasting rises in latency, by cumulative sums.

A rise of half a deviation never flags a single minute. Summed up over many minutes, less
what chance explains, it stands out, and the sum's last zero tells when it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLACK, LARGEST_STEP, THRESHOLD = 0.5, 3.0, 5.0


def latency_drifts(gold: DataFrame, slack: float = SLACK, threshold: float = THRESHOLD) -> DataFrame:
    """One row per lasting rise of ``avg_latency_ms`` of a feature and region.

    Each minute adds its z-score (3 at most, so no single spike makes a drift) less
    ``slack`` to a sum that never falls below 0. A stretch with a sum above 0 is a drift when
    the sum exceeds ``threshold`` in it. ``drift_start`` is where it began, ``detected_at``
    when the threshold was passed, ``drift_end`` when the sum was largest, and ``peak`` that
    sum. Rows without feature or region are left out, as are groups with constant latency.
    """
    known = gold.where(F.col("feature").isNotNull() & F.col("region").isNotNull())
    group = Window.partitionBy("feature", "region")
    mean, deviation = F.avg("avg_latency_ms").over(group), F.stddev_samp("avg_latency_ms").over(group)
    scored = known.withColumns({"mean": mean, "deviation": deviation}).where("deviation > 0")
    step = F.least((F.col("avg_latency_ms") - F.col("mean")) / F.col("deviation"), F.lit(LARGEST_STEP)) - slack
    # The sum held at 0 is the plain sum less its lowest value so far, which is 0 or less.
    upto = group.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    walked = scored.withColumn("plain", F.sum(step).over(upto))
    walked = walked.withColumn("sum", F.col("plain") - F.least(F.lit(0.0), F.min("plain").over(upto)))
    walked = walked.withColumn("stretch", F.count_if(F.col("sum") <= 0).over(upto)).where(F.col("sum") > 0)
    return (
        walked.groupBy("feature", "region", "stretch")
        .agg(
            F.min("window_start").alias("drift_start"),
            F.min(F.when(F.col("sum") > threshold, F.col("window_end"))).alias("detected_at"),
            F.min_by("window_end", F.struct(-F.col("sum"), "window_start")).alias("drift_end"),
            F.max("sum").alias("peak"),
        )
        .where(F.col("detected_at").isNotNull())
        .drop("stretch")
    )
