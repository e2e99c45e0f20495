"""Conversion drops: fewer checkouts or payments per page view than usual.

Per window and region, the conversion rate is the number of converting
events (checkout or payment) per page view. A region's usual rate is its
pooled rate over all windows (all conversions over all page views). A
window with ``v`` page views is expected to convert ``v * rate`` times;
counts of events scatter like a Poisson variable, so the shortfall is
scored in standard deviations of that count:
``(expected - conversions) / sqrt(expected)``. This weighs evidence by
volume: a window with one page view and no conversion is not a drop,
while the same rate over hundreds of views is. Rises are not alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The funnel: views that can convert, and the events that count as conversion.
VIEW_EVENTS = ("page_view",)
CONVERSION_EVENTS = ("checkout", "payment")
DROP_THRESHOLD = 3.0


def conversion_rates(
    silver: DataFrame,
    every: str = "10 minutes",
    dims: Sequence[str] = ("region",),
    views: Sequence[str] = VIEW_EVENTS,
    conversions: Sequence[str] = CONVERSION_EVENTS,
) -> DataFrame:
    """Page views, conversions and their ratio per window and dimensions."""
    w = F.window("event_time", every)
    grouped = silver.groupBy(w.alias("w"), *dims).agg(
        F.count_if(F.col("event_type").isin(*views)).alias("page_views"),
        F.count_if(F.col("event_type").isin(*conversions)).alias("conversions"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *dims,
        "page_views",
        "conversions",
        F.try_divide(F.col("conversions").cast("double"), F.nullif(F.col("page_views"), F.lit(0))).alias("conversion_rate"),
    )


def conversion_drops(rates: DataFrame, dims: Sequence[str] = ("region",), threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Every window with page views, its expected conversions and drop z-score.

    ``is_drop`` flags the alerts. Groups with a NULL dimension are left out,
    as in anomaly scoring. The pooled rates are one row per group, joined
    back without a hint so adaptive execution picks the join by size.
    """
    keyed = rates.where(F.col("page_views") > 0)
    for d in dims:
        keyed = keyed.where(F.col(d).isNotNull())
    pooled = keyed.groupBy(*dims).agg(
        (F.sum("conversions").cast("double") / F.sum("page_views")).alias("usual_rate")
    )
    expected = F.col("page_views") * F.col("usual_rate")
    z = F.try_divide(expected - F.col("conversions"), F.nullif(F.sqrt(expected), F.lit(0.0)))
    return keyed.join(pooled, list(dims)).select(
        "window_start",
        "window_end",
        *dims,
        "page_views",
        "conversions",
        "conversion_rate",
        "usual_rate",
        expected.alias("expected_conversions"),
        z.alias("drop_zscore"),
        (z > F.lit(threshold)).alias("is_drop"),
    )
