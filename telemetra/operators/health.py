"""Freshness: how old the newest row of a layer is, against a limit."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timeutil import minutes_between, ts_literal
from telemetra.schemas import HEALTH_COLUMNS

FRESHNESS_LIMIT_MINUTES = 15


class StaleDataError(RuntimeError):
    """A layer is empty or older than its freshness limit."""


def freshness(
    table: DataFrame,
    layer: str,
    time_col: str = "event_time",
    limit_minutes: float = FRESHNESS_LIMIT_MINUTES,
    now: str | datetime | None = None,
) -> DataFrame:
    """One row: the layer, its newest time, its age in minutes and a status.

    ``empty`` when the layer has no time at all, ``stale`` when the age is
    strictly above the limit, otherwise ``healthy``; a newest time after
    ``now`` gives a negative age and counts as healthy. The age is computed
    in Spark from microsecond times against the given clock, never the
    machine's local time zone.
    """
    clock = F.current_timestamp() if now is None else ts_literal(now)
    latest = table.agg(F.max(time_col).alias("latest"))
    age = minutes_between(clock, F.col("latest"))
    status = (
        F.when(F.col("latest").isNull(), F.lit("empty"))
        .when(age > F.lit(float(limit_minutes)), F.lit("stale"))
        .otherwise(F.lit("healthy"))
    )
    return latest.select(F.lit(layer).alias("layer"), "latest", age.alias("age_minutes"), status.alias("status"))


def layer_health(
    layers: Iterable[tuple[str, DataFrame, str]],
    limit_minutes: float = FRESHNESS_LIMIT_MINUTES,
    now: str | datetime | None = None,
) -> DataFrame:
    """Freshness of several layers as one table, one row per layer.

    ``layers`` holds ``(name, table, time column)`` triples. Every layer is
    reported, whatever the status of the others.
    """
    reports = [freshness(df, name, col, limit_minutes, now) for name, df, col in layers]
    return reduce(DataFrame.unionByName, reports).select(*HEALTH_COLUMNS)


def assert_healthy(report: DataFrame) -> list:
    """Raise ``StaleDataError`` unless every reported layer is healthy.

    The report has one row per layer, so collecting it is cheap.
    """
    rows = report.collect()
    bad = [r for r in rows if r["status"] != "healthy"]
    if bad:
        detail = ", ".join(
            f"{r['layer']} is {r['status']}" + (f" ({r['age_minutes']:.1f} min old)" if r["age_minutes"] is not None else "")
            for r in bad
        )
        raise StaleDataError(detail)
    return rows
